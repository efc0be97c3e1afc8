"""Queries that run each streaming job over all available feed data and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from jamprint.operators import readings, series
from jamprint.queries.feed import LATER_YEAR, Feed
from jamprint.schema import COORDINATES, SILVER_SCHEMA, SNAPSHOT_COLUMNS
from jamprint.sources.layers import read_layer, write_layer
from jamprint.sources.versioned import VersionedTable
from jamprint.streaming import history, live


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the snapshot stream into silver with exactly-once semantics."""
    feed = Feed(spark, data_dir)
    stream_df = feed.stream("snapshot_rows")
    path = feed.scratch("silver")
    history.ingest_snapshots(stream_df, feed.locations(), path).awaitTermination()
    return read_layer(spark, path, f"file_path STRING, {SILVER_SCHEMA}").selectExpr(
        "file_path", *SNAPSHOT_COLUMNS, *COORDINATES, "datatime_ts", "year_partition"
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed readings, regardless of how often or how late duplicates arrive."""
    feed = Feed(spark, data_dir)
    path = feed.scratch("first-seen")
    history.deduplicate(feed.stream("snapshot_rows"), path).awaitTermination()
    return VersionedTable(spark, path).read().drop(*readings.DAY_PARTITION_COLUMNS)


def stream_two_hour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by location and two-hour window, excluding those over a day late."""
    feed = Feed(spark, data_dir)
    path = feed.scratch("windows")
    late_path = feed.scratch("too-late")
    history.aggregate_two_hour_windows(
        feed.stream("snapshot_rows"), path, late_path
    ).awaitTermination()
    return (
        VersionedTable(spark, path)
        .read()
        .drop("weight_sum", *readings.DAY_PARTITION_COLUMNS)
    )


def stream_gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each location's daily profile and nearest pattern from the stream."""
    feed = Feed(spark, data_dir)
    stream_df = feed.stateful_stream("snapshot_rows")
    path = feed.scratch("profiles")
    live.upsert_profiles(stream_df, feed.patterns(), path).awaitTermination()
    return VersionedTable(spark, path).read()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each location's latest reading from the stream."""
    feed = Feed(spark, data_dir)
    stream_df = feed.stateful_stream("snapshot_rows")
    path = feed.scratch("status")
    live.upsert_latest_status(stream_df, feed.locations(), path).awaitTermination()
    return VersionedTable(spark, path).read()


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for the later year's streamed readings that far exceed the historical baseline."""
    feed = Feed(spark, data_dir)
    is_recent = f"year(datatime_ts) >= {LATER_YEAR}"
    historical_means_df = series.compute_baseline_weights(
        feed.readings().filter(f"NOT {is_recent}")
    )
    baseline_df = write_layer(historical_means_df, feed.scratch("baseline"))
    recent_df = readings.get_valid_readings(feed.stream("snapshot_rows")).filter(
        is_recent
    )
    path = feed.scratch("alerts")
    live.emit_alerts(recent_df, baseline_df, path).awaitTermination()
    return read_layer(spark, path)


def stream_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received, empty and late files per district and day."""
    feed = Feed(spark, data_dir)
    path = feed.scratch("delays")
    live.monitor_feeds(feed.stateful_stream("snapshot_files"), path).awaitTermination()
    return VersionedTable(spark, path).read()
