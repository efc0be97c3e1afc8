"""Silver job: parse the bronze timestamps and expose the result to Spark SQL."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jamprint.operators.readings import build_silver_rows
from jamprint.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from jamprint.sources.layers import StoredLayer, read_layer, write_layer

log = logging.getLogger(__name__)

# Two distinct counts in one aggregation would expand every row into three. Aggregating separately
# avoids that and lets each scan read only the columns it needs.
_YEAR_SUMMARY_SQL = """
    WITH chosen AS (
        SELECT * FROM IDENTIFIER(:layer) WHERE :year IS NULL OR year_partition = :year
    ), places AS (
        SELECT year_partition,
               count(*) AS row_count,
               count(DISTINCT id) AS locations,
               count(Coordx, Coordy) AS located_rows
        FROM chosen GROUP BY year_partition
    ), times AS (
        SELECT year_partition AS year,
               count(DISTINCT datatime_ts) AS captures,
               min(datatime_ts) AS first_capture,
               max(datatime_ts) AS last_capture
        FROM chosen GROUP BY year_partition
    )
    SELECT year_partition, row_count, locations, captures, located_rows, first_capture, last_capture
    FROM places JOIN times ON year_partition <=> year
"""


def run_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> StoredLayer:
    """Build the silver layer from the stored bronze layer, without a shuffle, and return it."""
    bronze = read_layer(spark, bronze_path, BRONZE_SCHEMA)
    silver = store_silver(bronze, silver_path)
    bronze_count = bronze.count()
    silver_count = silver.count()
    log.info("silver: stored %d rows in %s", silver_count, silver_path)
    if silver_count != bronze_count:
        log.warning(
            "silver holds %d rows, but bronze holds %d", silver_count, bronze_count
        )
    return StoredLayer(silver, silver_count)


def store_silver(bronze: DataFrame, silver_path: str) -> DataFrame:
    """Overwrite the entire silver layer with rows built from ``bronze`` and return it."""
    return write_layer(
        _build_silver_with_lineage(bronze), silver_path, ["year_partition"]
    )


def reload_year(bronze: DataFrame, silver_path: str, year: int) -> DataFrame:
    """Rebuild one year partition from ``bronze`` and return the full silver layer.

    Other partitions are untouched, and the old rows remain until the new ones are written. If
    ``bronze`` has no rows for the year, its partition is left unchanged.
    """
    year_df = _build_silver_with_lineage(bronze.filter(f"year_partition = {year}"))
    return write_layer(
        year_df, silver_path, ["year_partition"], mode="replace_partitions"
    )


def register_silver(
    spark: SparkSession, silver_path: str, view_name: str = "silver"
) -> None:
    """Register the stored silver layer as the temporary view ``view_name``."""
    read_layer(spark, silver_path, SILVER_SCHEMA).createOrReplaceTempView(view_name)


def summarize_years(
    spark: SparkSession, view_name: str = "silver", year: int | None = None
) -> DataFrame:
    """Summarise a registered layer by year. Passing ``year`` prunes the other partitions."""
    return spark.sql(_YEAR_SUMMARY_SQL, {"layer": view_name, "year": year})


def _build_silver_with_lineage(bronze: DataFrame) -> DataFrame:
    """Build silver rows, keeping ``file_path`` if present to allow deletes by source file."""
    return build_silver_rows(
        bronze, [name for name in bronze.columns if name == "file_path"]
    )
