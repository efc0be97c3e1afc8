"""Streaming jobs for historical tables: silver rows, deduplicated readings and window aggregates.

Files may arrive years late, so no watermark could safely evict state. These jobs are therefore
stateless and rely on the target table instead, with each batch reading only the affected partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from jamprint.frames import exprs, null_safe_anti_join
from jamprint.functions import clock, paths
from jamprint.operators import readings
from jamprint.operators.joins import lookup_join
from jamprint.plans.bronze import REJECTED_FOLDER, read_locations
from jamprint.plans.snapshots import stream_snapshots
from jamprint.schema import TEXT_FIELDS
from jamprint.sources.layers import report_files
from jamprint.sources.raw import RawLayout
from jamprint.sources.versioned import VersionedTable
from jamprint.sources.workspace import cached
from jamprint.streaming import sinks


def ingest_snapshots(
    lines: DataFrame, locations: DataFrame, silver_path: str, every: str | None = None
) -> StreamingQuery:
    """Append one silver row per line, with its ``file_path``, to Parquet partitioned by year."""
    bronze_df = readings.build_bronze_rows(
        lines, locations, ["file_path", "datatime_ts"]
    )
    silver_df = readings.build_silver_rows(bronze_df, ["file_path"])
    return sinks.append_rows(silver_df, silver_path, every, ["year_partition"])


def ingest_folders(
    spark: SparkSession, layout: RawLayout, silver_path: str, every: str | None = None
) -> list[StreamingQuery]:
    """Run :func:`ingest_snapshots` on raw folders, plus a query that records rejected files.

    Spark's file source skips empty files and names starting with ``_`` or ``.``, which producers
    use for in-progress writes. Any such files present at startup are listed in ``_reports``.
    """
    is_skipped = f"size_bytes = 0 OR {paths.is_hidden('file_path')}"
    skipped_df = layout.list_snapshots(spark).filter(is_skipped).select("file_path")
    report_files(
        skipped_df, "are hidden from the stream", f"{silver_path}/_reports/hidden"
    )
    lines, rejected_df = stream_snapshots(spark, layout)
    return [
        ingest_snapshots(lines, read_locations(spark, layout), silver_path, every),
        sinks.append_rows(rejected_df, f"{silver_path}/{REJECTED_FOLDER}", every),
    ]


def deduplicate(
    lines: DataFrame,
    table_path: str,
    partition_by: Sequence[str] = readings.DAY_PARTITION_COLUMNS,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each reading, dropping lines without an ID or timestamp."""
    columns = ["id", "datatime_ts", *TEXT_FIELDS]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch_df.sparkSession, table_path, partition_by)
        new_df = readings.with_date_partitions(
            batch_df.distinct(), "datatime_ts", partition_by
        )
        if not table.commits():
            table.append(new_df, batch_id)
            return
        with cached(new_df):
            # Limit the scan to the batch's time range, then semi-join so that only rows matching
            # the batch's capture times are shuffled.
            times_df = new_df.select("datatime_ts").distinct()
            bounds = times_df.selectExpr(
                "string(min(datatime_ts))", "string(max(datatime_ts))"
            ).first()
            in_range = col("datatime_ts").between(
                *(lit(t).cast("timestamp_ntz") for t in bounds)
            )
            existing_df = table.read_partitions_of(new_df).filter(in_range)
            candidate_df = lookup_join(
                existing_df, times_df, ["datatime_ts"], "left_semi"
            )
            table.append(null_safe_anti_join(new_df, candidate_df, columns), batch_id)

    keyed_df = readings.trim_fields(readings.get_keyed_lines(lines))
    return sinks.start_foreach_batch(
        keyed_df.select(columns), table_path, every, write_batch
    )


def aggregate_two_hour_windows(
    lines: DataFrame,
    table_path: str,
    late_path: str,
    late_hours: int = 24,
    partition_by: Sequence[str] = readings.DAY_PARTITION_COLUMNS,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate readings per location in two-hour tumbling windows starting at odd UTC hours.

    Readings that arrive more than ``late_hours`` after capture are routed to the table at
    ``late_path`` instead. Lateness is evaluated per row, so it is independent of batch boundaries.
    """
    is_late = readings.is_late(late_hours)

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        agg_exprs = exprs(
            "sum(readings) AS readings",
            "sum(weight_sum) / sum(readings) AS traffic_mean",
            "max(max_weight) AS max_weight",
            "sum(weight_sum) AS weight_sum",
        )
        windows_df = partials_df.groupBy("id", "window_start").agg(*agg_exprs)
        return readings.with_date_partitions(windows_df, "window_start", partition_by)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            partials_df = _to_partial_aggregates(batch_df.filter(f"NOT {is_late}"))
            window_table = VersionedTable(
                batch_df.sparkSession, table_path, partition_by
            )
            window_table.merge(
                partials_df, merge_aggregates, ["id", "window_start"], batch_id
            )
            VersionedTable(batch_df.sparkSession, late_path).append(
                batch_df.filter(is_late), batch_id
            )

    valid_df = readings.get_valid_readings(lines)
    projected_df = valid_df.select(
        "id", "datatime_ts", "weight", "file_path", "arrived_at"
    )
    return sinks.start_foreach_batch(projected_df, table_path, every, write_batch)


def _to_partial_aggregates(on_time_df: DataFrame) -> DataFrame:
    hour = clock.epoch_hour(clock.epoch_seconds("datatime_ts"))
    window_start = (
        f"{clock.hour_start(f'{hour} - pmod({hour} - 1, 2)')} AS window_start"
    )
    return on_time_df.selectExpr(
        "id",
        window_start,
        "1L AS readings",
        "weight AS weight_sum",
        "weight AS max_weight",
    )
