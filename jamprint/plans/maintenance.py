"""Maintenance jobs that update the stored layers without reading raw files.

Each job is idempotent, rewrites only the affected year partitions and can be retried after an
interruption; see :mod:`jamprint.sources.rewrites`.
"""

import logging
import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from jamprint.frames import exprs, require_columns, with_columns
from jamprint.functions import numeric
from jamprint.operators.blocks import repartition_by_time_range
from jamprint.operators.joins import lookup_join
from jamprint.operators.profiles import build_profiles
from jamprint.schema import COORDINATES, SILVER_SCHEMA
from jamprint.settings import DEFAULT_PROFILE, SEED, ProfileSpec
from jamprint.sources.layers import read_layer, report_files, write_layer
from jamprint.sources.rewrites import read_for_rewrite, rewrite_table, rewrite_years
from jamprint.sources.workspace import materialize

log = logging.getLogger(__name__)

ROWS_PER_FILE = 250_000


def purge_deleted_files(
    listing: DataFrame,
    silver_path: str,
    gold_path: str,
    spec: ProfileSpec = DEFAULT_PROFILE,
) -> DataFrame:
    """Purge silver and gold data whose source files are no longer in ``listing``.

    The deleted files and their row counts are reported in the silver layer's ``_reports``.

    Returns:
        The stored gold table, with each location's ``removed_rows`` count for this run.
    """
    spark = listing.sparkSession
    silver = read_for_rewrite(spark, silver_path, f"file_path STRING, {SILVER_SCHEMA}")
    require_columns(silver, ["file_path"], "lineage")
    listed_files = listing.selectExpr("file_path", "true AS is_listed").distinct()
    file_stats = silver.groupBy("file_path", "year_partition").agg(
        *exprs("count(*) AS stored_rows")
    )
    file_stats = materialize(file_stats.join(listed_files, "file_path", "left"))
    deleted_files = file_stats.filter("is_listed IS NULL").select(
        "file_path", "stored_rows"
    )
    orphaned_df = lookup_join(silver, deleted_files, ["file_path"], "left_semi")
    removed_counts = materialize(
        orphaned_df.groupBy(col("id").alias("removed_id")).count()
    )

    if not deleted_files.isEmpty():
        report_files(
            deleted_files,
            "were withdrawn",
            f"{silver_path}/_reports/withdrawn/{uuid4().hex}",
        )
        retained_df = lookup_join(
            silver, deleted_files, ["file_path"], "left_anti"
        ).select(silver.columns)
        # Recompute the means, since subtraction cannot undo a NaN or a very large weight. Write
        # gold first: while the rows remain in silver, a retry will still detect the pending purge.
        write_layer(build_profiles(retained_df, spec), gold_path)
        count_exprs = (
            "sum(if(is_listed, stored_rows, 0)) AS kept",
            "sum(stored_rows) AS total",
        )
        affected_years = (
            file_stats.groupBy("year_partition")
            .agg(*exprs(*count_exprs))
            .filter("kept < total")
        )
        rewrites = {
            year: (_filter_year(retained_df, year), row_count)
            for year, row_count, _ in affected_years.collect()
        }
        rewrite_years(silver_path, rewrites)
    gold = read_layer(spark, gold_path)
    joined_df = gold.join(removed_counts, expr("id <=> removed_id"), "left")
    return joined_df.selectExpr(*gold.columns, "coalesce(count, 0) AS removed_rows")


def backfill_coordinates(
    locations: DataFrame, silver_path: str, gold_path: str
) -> DataFrame:
    """Update the coordinates of all silver and gold rows from ``locations``, joining on ``id``.

    Returns:
        The silver ``changed_rows`` count for each ``year_partition`` and ``id``, which may be 0.
    """
    spark = locations.sparkSession
    coord_lookup = materialize(
        locations.selectExpr("id", *(f"{axis} AS new_{axis}" for axis in COORDINATES))
    )

    def update_coordinates(df: DataFrame) -> DataFrame:
        is_changed = " OR ".join(f"NOT {axis} <=> new_{axis}" for axis in COORDINATES)
        updates = {axis: f"new_{axis}" for axis in COORDINATES}
        return with_columns(
            lookup_join(df, coord_lookup, ["id"]), is_changed=is_changed, **updates
        )

    count_exprs = exprs(
        "count(*) AS stored_rows", "count_if(is_changed) AS changed_rows"
    )
    silver = read_for_rewrite(spark, silver_path, SILVER_SCHEMA)
    updated_df = update_coordinates(silver)
    change_stats = materialize(
        updated_df.groupBy("year_partition", "id").agg(*count_exprs)
    )
    year_stats = (
        change_stats.groupBy("year_partition")
        .sum("stored_rows", "changed_rows")
        .collect()
    )
    rows = updated_df.select(silver.columns)
    rewrites = {
        year: (_filter_year(rows, year), row_count)
        for year, row_count, changed_count in year_stats
        if changed_count
    }
    rewrite_years(silver_path, rewrites)

    gold = read_for_rewrite(spark, gold_path)
    updated_df = update_coordinates(gold)
    row_count, changed_count = updated_df.agg(*count_exprs).first()
    if changed_count:
        rewrite_table(gold_path, updated_df.select(gold.columns), row_count)
    log.info(
        "moved %d silver rows and %d profiles",
        sum(row[2] for row in year_stats),
        changed_count,
    )
    return change_stats.drop("stored_rows")


def compact_silver(
    spark: SparkSession, silver_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact small files in each year partition into fewer, time-ordered files.

    A partition is skipped if its files have non-overlapping time ranges, contain at most
    ``rows_per_file`` rows each and are at least half full on average.

    Returns:
        The stored layer.
    """
    if rows_per_file < 1:
        raise ValueError(f"rows_per_file must be positive, got {rows_per_file}")
    silver = read_for_rewrite(spark, silver_path, SILVER_SCHEMA)
    stats_before = _summarize_file_layout(silver).collect()
    # Break ties with a salt from the file path and row index, so a skewed timestamp can span files.
    salt = numeric.uniform(SEED, "_metadata.file_path", "_metadata.row_index")
    rewrites = {}
    for year, file_count, row_count, max_file_rows, has_overlap in stats_before:
        if (
            has_overlap
            or max_file_rows > rows_per_file
            or file_count > 1 + 2 * row_count / rows_per_file
        ):
            num_partitions = math.ceil(row_count / rows_per_file)
            repartitioned_df = repartition_by_time_range(
                _filter_year(silver, year),
                num_partitions,
                "datatime_ts",
                salt,
                row_count,
            )
            rewrites[year] = (
                repartitioned_df.sortWithinPartitions("datatime_ts", "id"),
                row_count,
            )
    rewrite_years(silver_path, rewrites, rows_per_file)

    compacted_df = read_layer(spark, silver_path, SILVER_SCHEMA)
    stats_after = {
        year: stats[:2]
        for year, *stats in _summarize_file_layout(compacted_df).collect()
    }
    for year, *stats in stats_before:
        log.info(
            "year %s: %d files of %d rows, now %d of %d",
            year,
            *stats[:2],
            *stats_after[year],
        )
    return compacted_df


def _summarize_file_layout(silver: DataFrame) -> DataFrame:
    """Return each year's file count, row count, maximum rows per file and time overlap flag."""
    file_aggs = (
        "count(*) AS size",
        "min(datatime_ts) AS first",
        "max(datatime_ts) AS last",
    )
    file_stats = silver.groupBy("year_partition", "_metadata.file_path").agg(
        *exprs(*file_aggs)
    )
    overlap_expr = (
        "first < lag(last) OVER (PARTITION BY year_partition ORDER BY first, last)"
    )
    year_aggs = exprs("count(*)", "sum(size)", "max(size)", "any(overlap)")
    return (
        with_columns(file_stats, overlap=overlap_expr)
        .groupBy("year_partition")
        .agg(*year_aggs)
    )


def _filter_year(rows: DataFrame, year: int | None) -> DataFrame:
    return rows.filter(col("year_partition").eqNullSafe(year))
