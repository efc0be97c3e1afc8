"""Ingestion queries for raw snapshot files and location catalogues."""

from pyspark.sql import DataFrame, SparkSession

from jamprint.frames import union_by_name
from jamprint.operators import catalogs, documents, readings
from jamprint.plans import inbox
from jamprint.queries.feed import EARLIER_YEAR, LATER_YEAR, Feed
from jamprint.schema import COORDINATES, SNAPSHOT_COLUMNS


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load timestamped readings from inbox files whose header exactly matches the schema."""
    feed = Feed(spark, data_dir)
    lines_df = inbox.load_snapshot_files(
        feed.table("inbox_files"), feed.scratch("refused")
    )
    timestamped_df = readings.with_filename_timestamp(
        readings.with_location_id(lines_df)
    )
    return timestamped_df.selectExpr("file_path", *SNAPSHOT_COLUMNS, "datatime")


def snapshot_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each inbox file can be loaded, with the rejection reason if not."""
    return documents.validate_snapshots(Feed(spark, data_dir).table("inbox_files"))


def union_snapshots_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed records with those of inbox files that have the same columns in any order."""
    feed = Feed(spark, data_dir)
    files_df = feed.table("inbox_files")
    rejected_path = feed.scratch("refused")
    inbox_df = inbox.load_snapshot_files(files_df, rejected_path, any_order=True)
    union_df = union_by_name(
        [readings.clean_lines(feed.lines()), readings.with_location_id(inbox_df)]
    )
    return union_df.selectExpr("file_path", *SNAPSHOT_COLUMNS)


def normalize_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise catalogue update files with differing headers to a common schema."""
    feed = Feed(spark, data_dir)
    catalog_df = inbox.load_catalog_files(
        feed.table("catalog_files"), feed.scratch("refused")
    )
    return catalog_df.selectExpr("file_path", "id", *COORDINATES)


def load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both yearly catalogues into one coordinate pair per location."""
    return Feed(spark, data_dir).locations()


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that were added, removed or moved between the yearly catalogues."""
    return catalogs.diff_catalogs(*Feed(spark, data_dir).catalogs())


def attach_locations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to its location's coordinates for the capture year."""
    feed = Feed(spark, data_dir)
    catalogs_by_year = dict(
        zip((EARLIER_YEAR, LATER_YEAR), feed.catalogs(), strict=True)
    )
    return catalogs.attach_coordinates_by_year(feed.lines(), catalogs_by_year)


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bronze layer and count the occurrences of each row."""
    feed = Feed(spark, data_dir)
    return readings.distinct_readings(feed.lines(), feed.locations())
