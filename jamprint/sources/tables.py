"""Readers for a feed stored as Parquet tables, one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from jamprint.schema import DOCUMENT_SCHEMA, LINE_SCHEMA, LISTING_SCHEMA, hour_column
from jamprint.settings import PROFILE_HOURS
from jamprint.sources.files import storage_errors

_PROFILE_COLUMNS_DDL = ", ".join(
    f"{hour_column(hour)} DOUBLE" for hour in PROFILE_HOURS
)

TABLE_SCHEMAS = {
    "snapshot_rows": LINE_SCHEMA,
    "snapshot_files": LISTING_SCHEMA,
    "locations_2024": "id STRING, coordx STRING, coordy STRING, avenida STRING",
    "locations_2025": "point_id STRING, lat STRING, lon STRING, remark STRING",
    "inbox_files": DOCUMENT_SCHEMA,
    "catalog_files": DOCUMENT_SCHEMA,
    "pattern_curves": f"cluster_id BIGINT, {_PROFILE_COLUMNS_DDL}",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed table with an explicit schema, which avoids a schema inference job."""
    with storage_errors(f"read table {name} in {folder}"):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{folder}/{name}.parquet"
        )


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Stream a feed table's files, reading about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    with storage_errors(f"stream table {name} in {folder}"):
        # A plain path must be a folder, whereas a glob also matches a single-file table.
        return reader.parquet(f"{folder}/{{{name}.parquet}}")
