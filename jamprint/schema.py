"""Column names, category values and schemas of the raw feed and the stored layers."""

TEXT_FIELDS = (
    "predominant_color",
    "exponential_color_weighting",
    "linear_color_weighting",
    "diffuse_logic_traffic",
)
SNAPSHOT_COLUMNS = ("id", *TEXT_FIELDS)
COORDINATES = ("Coordx", "Coordy")
BRONZE_COLUMNS = (*SNAPSHOT_COLUMNS, *COORDINATES, "datatime")
FEATURE_PREFIX = "traffic_"

# The feed's colors and traffic classes, ordered from free flow to most congested.
COLORS = ("green", "orange", "red", "red_wine")
TRAFFIC_CLASSES = ("B", "MB", "MA", "A")

# A CSV file is treated as corrupt if any record has more fields than this.
MAX_CSV_FIELDS = 50

_TEXT_FIELDS_DDL = ", ".join(f"{name} STRING" for name in TEXT_FIELDS)
_BRONZE_FIELDS_DDL = (
    f"id INT, {_TEXT_FIELDS_DDL}, Coordx DOUBLE, Coordy DOUBLE, datatime STRING"
)

SNAPSHOT_SCHEMA = f"id STRING, {_TEXT_FIELDS_DDL}"
LINE_SCHEMA = f"{SNAPSHOT_SCHEMA}, file_path STRING, arrived_at TIMESTAMP_NTZ"
LISTING_SCHEMA = "file_path STRING, size_bytes BIGINT, arrived_at TIMESTAMP_NTZ"
DOCUMENT_SCHEMA = "file_path STRING, arrived_at TIMESTAMP_NTZ, csv_text STRING"
BRONZE_SCHEMA = f"{_BRONZE_FIELDS_DDL}, year_partition INT"
SILVER_SCHEMA = f"{_BRONZE_FIELDS_DDL}, datatime_ts TIMESTAMP_NTZ, datatime_iso STRING, year_partition INT"


def hour_column(hour: int) -> str:
    """Return the profile column name for a local hour, such as ``traffic_07``."""
    return f"{FEATURE_PREFIX}{hour:02d}"


def parse_column_hour(column: str) -> int:
    """Parse the local hour from the numeric suffix of a profile column name."""
    return int(column[len(column.rstrip("0123456789")) :])
