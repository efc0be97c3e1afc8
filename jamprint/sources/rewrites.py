"""Rewrite a layer's year partitions with rows derived from that same layer.

Spark's overwrite mode would delete the old rows before the new ones are durable. A rewrite instead
writes to a staging folder, records the paths to replace in a manifest, and only then swaps them.
If it is interrupted after publishing the manifest, the next rewrite completes it. The old files are
retained under ``_rewrites``, so a correction can be rolled back until their owner expires them.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jamprint.errors import StorageError
from jamprint.sources import files
from jamprint.sources.layers import partition_folder, read_layer


def read_for_rewrite(
    spark: SparkSession, path: str, empty_schema: str | None = None
) -> DataFrame:
    """Read the layer at ``path``, first completing the last rewrite if it was interrupted."""
    if files.exists(spark, f"{path}/_spark_metadata"):
        raise StorageError(
            f"cannot rewrite {path}: a stream keeps the list of its files"
        )
    manifests = files.children(spark, f"{path}/_rewrites", "*.json")
    if manifests:
        _commit_staging(
            spark, path, **files.read_json(spark, f"{path}/_rewrites/{manifests[-1]}")
        )
    return read_layer(spark, path, empty_schema)


def rewrite_years(
    path: str, years: Mapping[int | None, tuple[DataFrame, int]], rows_per_file: int = 0
) -> None:
    """Replace each partition in ``years`` with its DataFrame, if all expected row counts match."""
    if not years:
        return
    staging = f"_rewrites/{uuid4().hex[:12]}"
    folders = [partition_folder("year_partition", year) for year in years]
    for folder, (df, expected_count) in zip(folders, years.values()):
        target = f"{path}/{staging}/new/{folder}"
        _write_staging(df.drop("year_partition"), target, expected_count, rows_per_file)
    _commit(df.sparkSession, path, staging, folders)


def rewrite_table(path: str, df: DataFrame, expected_count: int) -> None:
    """Replace an unpartitioned table with ``df``, if its row count equals ``expected_count``."""
    staging = f"_rewrites/{uuid4().hex[:12]}"
    _write_staging(df, f"{path}/{staging}/new", expected_count)
    _commit(
        df.sparkSession, path, staging, files.children(df.sparkSession, path, "[!_.]*")
    )


def _write_staging(
    df: DataFrame, folder: str, expected_count: int, rows_per_file: int = 0
) -> None:
    with files.storage_errors(f"write {folder}"):
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder, compression="snappy"
        )
        actual_count = df.sparkSession.read.schema(df.schema).parquet(folder).count()
    if actual_count != expected_count:
        raise StorageError(
            f"{folder} holds {actual_count} rows, not {expected_count}; nothing was replaced"
        )


def _commit(spark: SparkSession, path: str, staging: str, replaced: list[str]) -> None:
    commit_number = len(files.children(spark, f"{path}/_rewrites", "*.json"))
    manifest = {"staging": staging, "replaced": replaced}
    files.publish_json(spark, f"{path}/_rewrites/{commit_number:09d}.json", manifest)
    _commit_staging(spark, path, **manifest)


def _commit_staging(
    spark: SparkSession, path: str, staging: str, replaced: list[str]
) -> None:
    new_folder = f"{path}/{staging}/new"
    backup_folder = f"{path}/{staging}/old"
    if files.exists(spark, f"{path}/{staging}.done"):
        return
    for name in replaced:
        if not files.exists(spark, f"{backup_folder}/{name}"):
            files.move(spark, f"{path}/{name}", f"{backup_folder}/{name}")
    for name in files.children(spark, new_folder, "[!_.]*"):
        files.move(spark, f"{new_folder}/{name}", f"{path}/{name}")
    files.publish_json(spark, f"{path}/{staging}.done", {})
