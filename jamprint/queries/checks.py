"""Data quality queries: file audits and checks on the feed's readings."""

from pyspark.sql import DataFrame, SparkSession

from jamprint.operators import (
    audit,
    catalogs,
    districts,
    features,
    quality,
    readings,
    series,
)
from jamprint.plans import validation
from jamprint.queries.feed import Feed
from jamprint.schema import BRONZE_COLUMNS, SNAPSHOT_COLUMNS


def file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw CSV files with their size and filename timestamp."""
    return audit.csv_files(Feed(spark, data_dir).listing()).selectExpr(
        "file_path", "file_name", "size_bytes", "datatime", "stamp_hour", "datatime_ts"
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshot files by hour of day, including hours with no files."""
    return audit.files_per_hour_zero_filled(Feed(spark, data_dir).listing())


def rows_per_file_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data rows, and the files that produced none, per filename hour."""
    feed = Feed(spark, data_dir)
    row_counts_df = audit.with_data_rows(
        audit.timestamped_files(feed.listing()), feed.lines()
    )
    row_counts_df = row_counts_df.select("file_path", "stamp_hour", "data_rows")
    return audit.rows_per_hour(
        validation.report_empty_files(row_counts_df, feed.scratch("rowless"))
    )


def sampled_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for up to 50 random files, each with the total for its filename hour."""
    feed = Feed(spark, data_dir)
    audit_df = audit.audit_sampled_files(feed.listing(), feed.lines())
    return validation.report_empty_files(audit_df, feed.scratch("rowless"))


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the records from each source file and flag whether it is still listed."""
    feed = Feed(spark, data_dir)
    return audit.lineage(feed.lines(), feed.listing())


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours in which a district delivered no snapshots."""
    return audit.find_capture_gaps(Feed(spark, data_dir).listing())


def incomplete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find truncated files by comparing them with their district's typical location count."""
    return audit.incomplete_snapshots(Feed(spark, data_dir).lines())


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files: exact copies, and stale records resent with a new timestamp."""
    return audit.repeated_snapshots(Feed(spark, data_dir).lines())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in each column of the bronze layer."""
    return quality.null_profile(
        Feed(spark, data_dir).bronze().selectExpr(*BRONZE_COLUMNS)
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate bronze rows. Coordinates are excluded because the id determines them."""
    timestamped_df = readings.clean_lines_with_timestamp(Feed(spark, data_dir).lines())
    return quality.duplicate_profile(
        timestamped_df.selectExpr(*SNAPSHOT_COLUMNS, "datatime")
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of the raw records."""
    return quality.sample_rows(Feed(spark, data_dir).lines())


def sampled_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null rates and duplicates in a 1% bronze sample. Only sampled records are parsed."""
    sample_df = readings.build_bronze_rows(
        sample_rows(spark, data_dir), Feed(spark, data_dir).locations()
    )
    return quality.check_sample(sample_df.selectExpr(*BRONZE_COLUMNS))


def hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which local hours have readings, which are used in profiles, and which are missing."""
    return quality.hour_coverage(Feed(spark, data_dir).dated_lines())


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid records with their rejection reason; valid records are stored separately."""
    feed = Feed(spark, data_dir)
    return validation.quarantine_lines(
        feed.lines(), feed.scratch("validated")
    ).quarantined


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose readings cannot be mapped, and catalogue entries with no readings."""
    feed = Feed(spark, data_dir)
    return catalogs.find_unmatched_locations(feed.lines(), feed.locations())


def misplaced_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with catalogue coordinates far from their district, and the likely cause."""
    feed = Feed(spark, data_dir)
    return districts.find_misplaced_locations(feed.lines(), feed.locations())


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that reported different weights for the same timestamp."""
    return quality.find_conflicting_readings(Feed(spark, data_dir).readings())


def stuck_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant weight per location, which indicate a stale feed."""
    return series.find_stuck_runs(Feed(spark, data_dir).readings())


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the locations with a missing value for each profile hour."""
    return features.summarize_missing_hours(Feed(spark, data_dir).profiles())
