"""Parse raw snapshot lines into typed readings and build the bronze and silver rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from jamprint.frames import (
    exprs,
    require_columns,
    group_by_high_cardinality,
    with_columns,
    with_columns_no_pushdown,
)
from jamprint.functions import clock, paths, text
from jamprint.operators.joins import lookup_join
from jamprint.schema import BRONZE_COLUMNS, SNAPSHOT_COLUMNS, TEXT_FIELDS
from jamprint.settings import DEFAULT_PROFILE, LOCAL_ZONE, PROFILE_HOURS

log = logging.getLogger(__name__)

# Partition columns for merge targets. Merge cost scales with the partitions a batch touches, so
# daily partitioning is the default. Use monthly partitioning if daily would produce small files.
MONTH_PARTITION_COLUMNS = ("year_partition", "month_partition")
DAY_PARTITION_COLUMNS = (*MONTH_PARTITION_COLUMNS, "day_partition")

# Timestamp columns derived from the filename and shared by all lines in the file.
FILE_TIME_COLUMNS = ("datatime", "datatime_ts")

_ID = text.location_id("id")
_STAMP = paths.stamp("file_path")
WEIGHT = text.finite_number(DEFAULT_PROFILE.measure)


def with_location_id(lines: DataFrame) -> DataFrame:
    """Parse ``id`` as an integer, setting invalid values to null."""
    return with_columns(lines, id=_ID)


def trim_fields(lines: DataFrame) -> DataFrame:
    """Trim the four text fields and convert blank values to null."""
    return with_columns(lines, **{name: text.trimmed(name) for name in TEXT_FIELDS})


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse ``id`` as an integer and trim the text fields. No rows are dropped."""
    return trim_fields(with_location_id(lines))


def with_filename_timestamp(df: DataFrame) -> DataFrame:
    """Add ``datatime``, the timestamp string extracted from each row's source filename."""
    return with_columns(df, datatime=_STAMP)


def with_capture_time(df: DataFrame) -> DataFrame:
    """Add ``datatime_ts`` by parsing ``datatime`` as a timestamp."""
    return with_columns(df, datatime_ts=clock.capture_time("datatime"))


def with_file_time(df: DataFrame) -> DataFrame:
    """Add :data:`FILE_TIME_COLUMNS` to a DataFrame of files or lines, unless already present."""
    if set(FILE_TIME_COLUMNS) <= set(df.columns):
        return df
    return with_capture_time(with_columns_no_pushdown(df, datatime=_STAMP))


def clean_lines_with_timestamp(lines: DataFrame) -> DataFrame:
    """Clean the lines and add the filename timestamp."""
    return with_filename_timestamp(clean_lines(lines))


def dated_lines(lines: DataFrame, **columns: str) -> DataFrame:
    """Parse the integer ``id``, the capture time and any additional ``columns``.

    No rows are dropped. The capture time is added as both ``datatime_ts`` and ``capture_seconds``;
    the latter is cheaper to use in filters and arithmetic.
    """
    column_exprs = {
        "id": _ID,
        "capture_seconds": clock.capture_seconds("datatime"),
        **columns,
    }
    parsed_df = with_columns_no_pushdown(with_filename_timestamp(lines), **column_exprs)
    return with_columns(
        parsed_df, datatime_ts=clock.from_epoch_seconds("capture_seconds")
    )


def get_keyed_lines(lines: DataFrame, **columns: str) -> DataFrame:
    """Return the :func:`dated_lines` rows with a non-null location id and capture time."""
    return dated_lines(lines, **columns).filter(
        "id IS NOT NULL AND capture_seconds IS NOT NULL"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``id``, ``datatime_ts`` and a finite ``weight``, setting invalid values to null."""
    return dated_lines(lines, weight=WEIGHT)


def get_valid_readings(lines: DataFrame) -> DataFrame:
    """Return the rows that have a location id, a capture time and a finite weight."""
    return get_keyed_lines(lines, weight=WEIGHT).filter("weight IS NOT NULL")


def capture_seconds_expr(df: DataFrame) -> str:
    """Return a SQL expression for the capture time of each row of ``df``, in epoch seconds."""
    is_parsed = "capture_seconds" in df.columns
    return "capture_seconds" if is_parsed else clock.epoch_seconds("datatime_ts")


def ensure_capture_time(df: DataFrame) -> DataFrame:
    """Ensure ``df`` has a timezone-naive ``datatime_ts``, derived from ``datatime`` if missing."""
    dtype = dict(df.dtypes).get("datatime_ts")
    if dtype is None:
        require_columns(df, ["datatime"], "time")
        log.warning("the input has no datatime_ts; deriving it from datatime")
        return with_capture_time(df)
    if dtype == "timestamp":
        return with_columns(
            df, datatime_ts=clock.from_epoch_seconds("unix_seconds(datatime_ts)")
        )
    return df


def with_local_time(
    df: DataFrame, zone: str = LOCAL_ZONE, source_zone: str = "UTC"
) -> DataFrame:
    """Add the local capture time ``datatime_mx``, along with ``hour_mx`` and ``local_date``."""
    seconds_expr = clock.local_seconds(capture_seconds_expr(df), zone, source_zone)
    return with_columns(
        with_columns_no_pushdown(df, _local_seconds=seconds_expr),
        datatime_mx=clock.from_epoch_seconds("_local_seconds"),
        hour_mx=clock.hour_of_day("_local_seconds"),
        local_date=clock.calendar_date("_local_seconds"),
    ).drop("_local_seconds")


def with_date_partitions(
    df: DataFrame, time_col: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Derive :data:`MONTH_PARTITION_COLUMNS` or :data:`DAY_PARTITION_COLUMNS` from ``time_col``."""
    date_parts = {
        name: f"{name.removesuffix('_partition')}({time_col})"
        for name in partition_cols
    }
    return with_columns(df, **date_parts)


def is_in_hours(hours: Sequence[int] = PROFILE_HOURS) -> str:
    """Return a SQL predicate that checks whether ``hour_mx`` is in ``hours``."""
    return f"hour_mx IN ({', '.join(map(str, hours))})"


def filter_local_hours(
    df: DataFrame, hours: Sequence[int] = PROFILE_HOURS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the local time columns and keep rows captured during the given local ``hours``."""
    return with_local_time(df, zone).filter(is_in_hours(hours))


def is_late(hours: int) -> str:
    """Return a SQL predicate for rows arriving over ``hours`` after capture (false on nulls)."""
    return f"coalesce(arrived_at > datatime_ts + INTERVAL {hours} HOURS, false)"


def attach_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join location coordinates on ``id``. Unmatched rows get null coordinates."""
    return lookup_join(df, locations, ["id"])


def build_bronze_rows(
    lines: DataFrame, locations: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one bronze row per line, appending ``extra_cols`` and ``year_partition``."""
    timestamped_df = with_file_time(with_columns_no_pushdown(lines, id=_ID))
    enriched_df = attach_locations(trim_fields(timestamped_df), locations)
    return enriched_df.selectExpr(
        *BRONZE_COLUMNS, *extra_cols, "year(datatime_ts) AS year_partition"
    )


def build_silver_rows(
    bronze_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one silver row per bronze row, adding the capture timestamp, ISO string and year."""
    require_columns(bronze_df, BRONZE_COLUMNS, "bronze")
    timestamped_df = (
        bronze_df
        if "datatime_ts" in bronze_df.columns
        else with_capture_time(bronze_df)
    )
    return timestamped_df.selectExpr(
        *BRONZE_COLUMNS,
        *extra_cols,
        "datatime_ts",
        f"if(datatime_ts IS NULL, NULL, {clock.to_iso_string('datatime')}) AS datatime_iso",
        "year(datatime_ts) AS year_partition",
    )


def distinct_readings(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the distinct bronze rows, with each row's occurrence count in ``copies``."""
    grouped = group_by_high_cardinality(
        clean_lines_with_timestamp(lines), *SNAPSHOT_COLUMNS, "datatime"
    )
    counts_df = grouped.agg(*exprs("count(*) AS copies"))
    return attach_locations(counts_df, locations).selectExpr(*BRONZE_COLUMNS, "copies")


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading by arrival time for each location and capture time.

    Ties are broken by the greatest file path and then the greatest weight, so the result does not
    depend on input order.
    """
    return (
        group_by_high_cardinality(readings, "id", "datatime_ts")
        .agg(*exprs("max(struct(arrived_at, file_path, weight)) AS winner"))
        .selectExpr(
            "id",
            "datatime_ts",
            "winner.weight",
            "winner.file_path",
            "winner.arrived_at",
        )
    )
