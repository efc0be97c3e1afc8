"""Queries that expose individual pipeline steps, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession

from jamprint import frames
from jamprint.frames import exprs, with_columns
from jamprint.functions import numeric, text
from jamprint.ml import clustering
from jamprint.operators import (
    audit,
    catalogs,
    features,
    profiles,
    quality,
    readings,
    reports,
)
from jamprint.plans.inbox import load_snapshot_files
from jamprint.queries.feed import Feed
from jamprint.schema import BRONZE_COLUMNS, COORDINATES, SNAPSHOT_COLUMNS
from jamprint.settings import DEFAULT_PROFILE
from jamprint.sources.layers import write_layer

# File names


def extract_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp string from each listed file name."""
    return readings.with_filename_timestamp(Feed(spark, data_dir).listing()).select(
        "file_path", "datatime"
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each filename timestamp into a capture time, if it is valid."""
    return readings.with_capture_time(extract_stamp(spark, data_dir))


def to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's capture time in UTC and in local time."""
    local_time_df = readings.with_local_time(parse_timestamp(spark, data_dir))
    return local_time_df.select("file_path", "datatime_ts", "datatime_mx")


def local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date and hour that each file's readings are assigned to."""
    local_time_df = readings.with_local_time(parse_timestamp(spark, data_dir))
    return local_time_df.select("file_path", "local_date", "hour_mx")


def stamp_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour from each CSV file name."""
    return audit.csv_files(Feed(spark, data_dir).listing()).select(
        "file_path", "stamp_hour"
    )


def filter_stamped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped CSV files included in the audits."""
    return audit.timestamped_files(Feed(spark, data_dir).listing()).select(
        "file_path", "size_bytes"
    )


def files_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by the hour in their file name."""
    return audit.files_per_hour(Feed(spark, data_dir).listing())


def sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files sampled for the audit."""
    return audit.sample_files(Feed(spark, data_dir).listing()).select(
        "file_path", "size_bytes"
    )


def rows_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row counts of the sampled files by the hour in their file name."""
    feed = Feed(spark, data_dir)
    return audit.rows_per_hour(audit.audit_sampled_files(feed.listing(), feed.lines()))


# Catalogs


def keep_known_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ids and coordinates from both catalogs, dropping street names and remarks."""
    projected_dfs = map(catalogs.known_columns, Feed(spark, data_dir).catalogs())
    return frames.union_by_name(projected_dfs, pad_missing=True)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both catalogs with standard column names and types, plus a ``source`` column."""
    catalog_df = catalogs.union_catalogs(Feed(spark, data_dir).catalogs())
    return catalog_df.select("source", "id", *COORDINATES)


def union_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both catalogs with all their original columns, filling missing columns with null."""
    return frames.union_by_name(Feed(spark, data_dir).catalogs(), pad_missing=True)


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one coordinate pair per location, with priority reversed to prefer the later catalog."""
    return catalogs.merge_catalogs(Feed(spark, data_dir).catalogs()[::-1])


# Bronze and silver


def cast_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw id in the feed with its row count and parsed value."""
    counts_df = _spellings(Feed(spark, data_dir), "id")
    return with_columns(counts_df, id=text.location_id("spelling"))


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw weight in the feed with its row count and parsed value."""
    counts_df = _spellings(Feed(spark, data_dir), DEFAULT_PROFILE.measure)
    return with_columns(counts_df, weight=text.number("spelling"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned feed rows with the inbox files, whose columns may be in any order."""
    feed = Feed(spark, data_dir)
    inbox_df = load_snapshot_files(
        feed.table("inbox_files"), feed.scratch("refused"), any_order=True
    )
    feed_df = readings.clean_lines(feed.lines())
    return frames.union_by_name([feed_df, readings.with_location_id(inbox_df)])


def attach_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates joined to each row."""
    feed = Feed(spark, data_dir)
    enriched_df = readings.attach_locations(
        readings.clean_lines(feed.lines()), feed.locations()
    )
    return enriched_df.select("file_path", "id", *COORDINATES)


def project_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows without writing them."""
    return Feed(spark, data_dir).bronze().select(*BRONZE_COLUMNS)


def year_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each year partition."""
    return (
        Feed(spark, data_dir)
        .bronze()
        .groupBy("year_partition")
        .agg(*exprs("count(*) AS lines"))
    )


def format_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's filename timestamp in raw and ISO format."""
    return Feed(spark, data_dir).silver().select("id", "datatime", "datatime_iso")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows and the valid readings among them."""
    feed = Feed(spark, data_dir)
    return quality.count_rows_by_stage({"raw": feed.lines(), "usable": feed.readings()})


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer and reconcile its row count against the raw input."""
    feed = Feed(spark, data_dir)
    silver_df = write_layer(feed.silver(), feed.scratch("silver"), ["year_partition"])
    return quality.reconcile_row_counts(
        {"raw": feed.lines(), "silver": silver_df}, lossless=["silver"]
    )


def percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of rows with each of: a location id, a capture time, a finite weight."""
    percentage_exprs = (
        f"{numeric.percentage(f'count({name})', 'count(*)')} AS {name}_pct"
        for name in ("id", "datatime_ts", "weight")
    )
    return readings.parse_lines(Feed(spark, data_dir).lines()).selectExpr(
        *percentage_exprs
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw snapshot column."""
    return quality.count_nulls(Feed(spark, data_dir).lines().select(*SNAPSHOT_COLUMNS))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows within each file."""
    raw_df = Feed(spark, data_dir).lines()
    return (
        frames.group_by_high_cardinality(raw_df, *raw_df.columns).count().drop("count")
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a 1% bronze sample in one row, sampling by content to keep duplicates together."""
    summary_df = quality.summarize_sample(
        quality.sample_by_content(project_layer(spark, data_dir))
    )
    return summary_df.select(
        "sample_rows", "columns_with_nulls", "duplicate_rows"
    ).distinct()


# Gold


def ensure_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capture times that the gold job derives from bronze input."""
    timestamped_df = readings.ensure_capture_time(Feed(spark, data_dir).bronze())
    return timestamped_df.select("id", "datatime", "datatime_ts")


def select_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's metric value, the input to the profile aggregation."""
    measurements_df = profiles.prepare_measurements(Feed(spark, data_dir).dated_lines())
    return measurements_df.select("id", "hour_mx", "traffic_value")


def distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct local hours, with null for rows that have no capture time."""
    return select_metric(spark, data_dir).select("hour_mx").distinct()


def filter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows captured during a profile hour."""
    filtered_df = readings.filter_local_hours(Feed(spark, data_dir).dated_lines())
    return filtered_df.select("id", "datatime_ts", "hour_mx")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly means sorted by location and hour."""
    return profiles.compute_hourly_means(Feed(spark, data_dir).dated_lines()).orderBy(
        "id", "hour_mx"
    )


def preview_top_n(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` hourly means by location and hour, without a full sort."""
    return sort_rows(spark, data_dir).limit(count)


def pivot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the hourly means to one column per profile hour."""
    return profiles.pivot_hours(
        profiles.compute_hourly_means(Feed(spark, data_dir).dated_lines())
    )


def rename_hour_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the pivoted hour columns, giving the profiles that the gold job builds in one step."""
    return profiles.name_hour_columns(pivot_hours(spark, data_dir))


# Clustering


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the gold columns used as clustering features."""
    gold_df = Feed(spark, data_dir).gold()
    return gold_df.select("id", *features.get_feature_columns(gold_df))


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table with missing hourly values filled with zero."""
    return features.fill_missing_values(Feed(spark, data_dir).gold())


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed, unscaled feature vectors, exploded to one row per location and dimension."""
    vectors_df = features.build_feature_vectors(Feed(spark, data_dir).profiles())
    return vectors_df.selectExpr("id", "posexplode(curve) AS (dimension, value)")


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's fitted cluster and standardized distance from the centroid."""
    training_set = clustering.prepare_training_set(Feed(spark, data_dir).profiles())
    return (
        clustering.fit_clusters(training_set)
        .assign(training_set)
        .select("id", "cluster_id", "distance")
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and sum of squared errors of each fitted cluster."""
    agg_exprs = exprs(
        "count(*) AS locations", "sum(distance * distance) AS squared_error"
    )
    return kmeans_assign(spark, data_dir).groupBy("cluster_id").agg(*agg_exprs)


# Report


def drop_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that can be plotted on the map."""
    return reports.filter_mappable(Feed(spark, data_dir).gold())


def coordinate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and mappable locations in each cluster."""
    curves_df = reports.compute_cluster_curves(Feed(spark, data_dir).clustered())
    return curves_df.select("cluster_id", "locations", "mappable")


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size and mean curve without writing a report."""
    return reports.compute_cluster_curves(
        Feed(spark, data_dir).clustered(with_coordinates=False)
    )


def cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predefined patterns that are the nearest match for at least one location."""
    return cluster_means(spark, data_dir).selectExpr("count(*) AS clusters")


def cluster_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marker color of every location, including those without coordinates."""
    return _build_markers(Feed(spark, data_dir)).select("id", "cluster_id", "color")


def point_caption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marker caption of every location, including those without coordinates."""
    return _build_markers(Feed(spark, data_dir)).select("id", "caption")


# Storage


def partitioned_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by year in evenly sized files, and read it back."""
    feed = Feed(spark, data_dir)
    return write_layer(
        feed.bronze(), feed.scratch("bronze"), ["year_partition"], compact=True
    )


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold directly from the raw rows, skipping intermediate layers, and read it back."""
    feed = Feed(spark, data_dir)
    return write_layer(feed.gold(), feed.scratch("gold"))


def _spellings(feed: Feed, column: str) -> DataFrame:
    return (
        feed.lines()
        .groupBy(*exprs(f"{column} AS spelling"))
        .agg(*exprs("count(*) AS lines"))
    )


def _build_markers(feed: Feed) -> DataFrame:
    return reports.with_markers(feed.clustered(with_coordinates=False))
