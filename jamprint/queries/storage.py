"""Queries that build the stored layers with a full load or by replaying the feed in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from jamprint.frames import exprs, with_columns_no_pushdown
from jamprint.operators import profiles, quality, readings
from jamprint.operators.joins import lookup_join
from jamprint.plans import gold, incremental, maintenance, silver
from jamprint.queries.feed import LATER_YEAR, Feed
from jamprint.schema import BRONZE_SCHEMA, COORDINATES, SILVER_SCHEMA
from jamprint.settings import PROFILE_HOURS, ProfileSpec
from jamprint.sources.layers import read_layer
from jamprint.sources.workspace import materialize

_NEW_YEAR = f"TIMESTAMP_NTZ'{LATER_YEAR}-01-01 00:00:00'"
_MIDYEAR = f"TIMESTAMP_NTZ'{LATER_YEAR}-07-01 00:00:00'"
_IS_LATE = readings.is_late(hours=1)


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer from a stored bronze layer."""
    feed = Feed(spark, data_dir)
    bronze_path = feed.store(feed.bronze(), "bronze")
    return silver.run_silver(spark, bronze_path, feed.scratch("silver")).layer


def gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's mean weight at nine local hours from a stored silver layer."""
    feed = Feed(spark, data_dir)
    return gold.run_gold(
        spark, feed.store(feed.silver(), "silver"), feed.scratch("gold")
    ).layer


def gold_profile_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles directly from bronze, using the exponential weight and including 1 am."""
    spec = ProfileSpec(measure="exponential_color_weighting", hours=(1, *PROFILE_HOURS))
    return profiles.build_profiles(Feed(spark, data_dir).bronze(), spec)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from raw to gold, flagging row loss in stages that must be lossless."""
    feed = Feed(spark, data_dir)
    bronze_path = feed.store(feed.bronze(), "bronze")
    silver_path = feed.scratch("silver")
    silver_df = silver.run_silver(spark, bronze_path, silver_path).layer
    stages = {
        "raw": feed.lines(),
        "bronze": read_layer(spark, bronze_path, BRONZE_SCHEMA),
        "silver": silver_df,
        "target_hours": readings.filter_local_hours(silver_df),
        "gold": gold.run_gold(spark, silver_path, feed.scratch("gold")).layer,
    }
    return quality.reconcile_row_counts(stages, lossless=["bronze", "silver"])


def silver_sql_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored silver layer by year using Spark SQL."""
    feed = Feed(spark, data_dir)
    silver.register_silver(spark, feed.store(feed.silver(), "silver"))
    return silver.summarize_years(spark)


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per file after loading files up to New Year, then all files, then rerunning."""
    feed = Feed(spark, data_dir)
    raw_df = feed.lines()
    locations_df = feed.locations()
    path = feed.scratch("bronze")
    initial_files_df = (
        raw_df.filter(f"arrived_at < {_NEW_YEAR}").select("file_path").distinct()
    )
    for batch_df in (
        lookup_join(raw_df, initial_files_df, ["file_path"], "left_semi"),
        raw_df,
        raw_df,
    ):
        bronze_df = incremental.append_new_files(batch_df, locations_df, path)
    agg_exprs = exprs(
        "count(*) AS stored_rows", "count(Coordx, Coordy) AS located_rows"
    )
    return bronze_df.groupBy("file_path", "load_run", "year_partition").agg(*agg_exprs)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on-time and then late-arriving readings, keeping one per location and capture time."""
    feed = Feed(spark, data_dir)
    valid_df = feed.readings()
    path = feed.scratch("readings")
    incremental.upsert_readings(valid_df.filter(f"NOT {_IS_LATE}"), path)
    return incremental.upsert_readings(valid_df.filter(_IS_LATE), path)


def silver_year_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows per year without late files, and again after backfilling the later year."""
    feed = Feed(spark, data_dir)
    path = feed.scratch("silver")
    bronze_df = readings.build_bronze_rows(
        feed.lines(), feed.locations(), ["datatime_ts", "arrived_at"]
    )
    bronze_df = with_columns_no_pushdown(
        bronze_df, datatime_ts="datatime_ts", year_partition="year_partition"
    )
    initial_by_year = silver.store_silver(
        bronze_df.filter(f"NOT {_IS_LATE}"), path
    ).groupBy("year_partition")
    before_df = materialize(initial_by_year.agg(*exprs("count(*) AS rows_before")))
    backfilled_by_year = silver.reload_year(bronze_df, path, LATER_YEAR).groupBy(
        "year_partition"
    )
    after_df = backfilled_by_year.agg(
        *exprs("count(*) AS rows_after", "count(DISTINCT id) AS locations")
    )
    count_columns = ("rows_before", "rows_after", "locations")
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy("year_partition")
        .agg(*exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in count_columns)))
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after three incremental refreshes: at New Year, midyear and the end of the feed."""
    feed = Feed(spark, data_dir)
    raw_df = feed.lines()
    locations_df = materialize(feed.locations())
    paths = feed.scratch("gold-state"), feed.scratch("gold")
    batch_filters = (
        f"arrived_at < {_NEW_YEAR}",
        f"arrived_at >= {_NEW_YEAR} AND arrived_at < {_MIDYEAR}",
        f"arrived_at >= {_MIDYEAR}",
    )
    for batch_id, batch_filter in enumerate(batch_filters):
        gold_df = incremental.refresh_gold(
            raw_df.filter(batch_filter), batch_id, locations_df, *paths
        )
    return gold_df


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the field crews' update files into the location table and return the result."""
    feed = Feed(spark, data_dir)
    path = feed.scratch("locations")
    incremental.init_location_table(feed.locations(), path)
    return incremental.merge_catalog_files(feed.table("catalog_files"), path)


def file_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after purging the layers of rows whose source files are no longer listed."""
    feed = Feed(spark, data_dir)
    return maintenance.purge_deleted_files(
        feed.listing(), *_write_silver_and_gold(feed)
    )


def coordinate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize silver and gold by year and location after backfilling corrected coordinates."""
    silver_path, gold_path = _write_silver_and_gold(Feed(spark, data_dir))
    corrected_df = catalog_upsert(spark, data_dir)
    changes_df = maintenance.backfill_coordinates(corrected_df, silver_path, gold_path)
    group_keys = ["year_partition", "id", *COORDINATES]
    silver_counts_df = (
        read_layer(spark, silver_path, SILVER_SCHEMA).groupBy(*group_keys).count()
    )
    gold_df = read_layer(spark, gold_path).select("id", *COORDINATES)
    join_condition = expr("year_partition <=> year AND id <=> changed_id")
    return (
        silver_counts_df.join(
            changes_df.toDF("year", "changed_id", "changed_rows"), join_condition
        )
        .join(gold_df.toDF("gold_id", "gold_x", "gold_y"), expr("id = gold_id"), "left")
        .selectExpr(
            *group_keys, "count AS stored_rows", "changed_rows", "gold_x", "gold_y"
        )
    )


def _write_silver_and_gold(feed: Feed) -> tuple[str, str]:
    silver_path = feed.scratch("silver")
    gold_path = feed.scratch("gold")
    bronze_df = readings.build_bronze_rows(
        feed.lines(), feed.locations(), ["file_path"]
    )
    silver.store_silver(bronze_df, silver_path)
    gold.run_gold(feed.spark, silver_path, gold_path)
    return silver_path, gold_path
