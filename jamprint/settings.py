"""Default parameters of the analysis."""

from dataclasses import dataclass

# The road network's time zone, and the local hours that make up a daily profile.
LOCAL_ZONE = "America/Mexico_City"
PROFILE_HOURS = (7, 9, 11, 13, 15, 17, 19, 21, 23)

# The number of daily profile clusters, and the seed for all random operations.
CLUSTER_COUNT = 4
SEED = 42

# The fraction of rows and the number of files sampled for data quality checks.
SAMPLE_FRACTION = 0.01
SAMPLE_FILE_COUNT = 50


@dataclass(frozen=True)
class ProfileSpec:
    """Configuration for building daily profiles.

    Attributes:
        measure: Column to average.
        hours: Local hours to output as columns. Hours are selected, not bucketed.
        zone: Time zone of the road network.
        source_zone: Time zone of the collectors' filename timestamps.
    """

    measure: str = "linear_color_weighting"
    hours: tuple[int, ...] = PROFILE_HOURS
    zone: str = LOCAL_ZONE
    source_zone: str = "UTC"

    def __post_init__(self) -> None:
        valid_hours = set(self.hours) & set(range(24))
        if not valid_hours or len(valid_hours) != len(self.hours):
            raise ValueError(
                f"hours must be distinct values from 0 to 23, got {self.hours}"
            )


DEFAULT_PROFILE = ProfileSpec()
