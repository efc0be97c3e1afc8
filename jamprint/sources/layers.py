"""Read and write the layers shared between jobs as plain Snappy-compressed Parquet tables."""

import logging
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Literal, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from jamprint.errors import StorageError
from jamprint.session import default_setting
from jamprint.sources import files

log = logging.getLogger(__name__)

WriteMode = Literal["replace", "replace_partitions", "append", "create"]

_SAVE_MODES = {
    "replace": "overwrite",
    "replace_partitions": "overwrite",
    "append": "append",
    "create": "errorifexists",
}

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16

# Besides part files and hidden files, a table directory may contain only markers and partitions.
_NOT_A_PART_FILE = "{[!.p],p[!a],pa[!r],par[!t],part[!-]}*"
_MARKER_OR_PARTITION = re.compile(r"_[\w-]+(?:\.json)?|\w+=.*")


class StoredLayer(NamedTuple):
    """A ``layer`` read back from storage, and the number of ``rows`` counted by its job."""

    layer: DataFrame
    rows: int


def write_layer(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    mode: WriteMode = "replace",
    compact: bool = False,
) -> DataFrame:
    """Write ``rows`` to ``path`` and return the table read back from storage.

    Args:
        rows: DataFrame to write.
        path: Dedicated table directory. It is rejected if it contains anything but a Parquet
            table, so that a mistyped path cannot overwrite raw data.
        partition_by: Partition columns.
        mode: ``replace`` overwrites the table and ``replace_partitions`` only the partitions in
            ``rows``; both are idempotent, so an interrupted write can be retried. ``append`` adds
            rows, and ``create`` fails if the table exists.
        compact: Rebalance into evenly sized files, which is worth the shuffle when the input has
            no useful ordering. Large partitions are split across as many tasks as needed.
    """
    spark = rows.sparkSession
    _reject_unexpected_files(spark, path)
    output_df = rows.hint("rebalance", *partition_by) if compact else rows
    writer = output_df.write.mode(_SAVE_MODES[mode]).options(
        compression="snappy",
        partitionOverwriteMode="dynamic" if mode == "replace_partitions" else "static",
    )
    with files.storage_errors(f"write {path}"), unsorted_writes(spark, partition_by):
        writer.partitionBy(*partition_by).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)


def unsorted_writes(
    spark: SparkSession, partition_by: Sequence[str]
) -> AbstractContextManager:
    """Return a context manager that enables concurrent output writers for partitioned writes.

    Otherwise Spark first sorts each task's entire input by partition, buffering it in memory or
    spilling to disk. A task that writes more than 16 partitions still sorts its remaining rows.
    """
    if not partition_by:
        return nullcontext()
    return default_setting(spark, MAX_OPEN_FILES_SETTING, str(_MAX_OPEN_FILES))


def read_layer(
    spark: SparkSession, path: str, fallback_schema: str | None = None
) -> DataFrame:
    """Read a stored table, discovering its partition columns from the directory names.

    An empty partitioned table has no files to infer a schema from, so ``fallback_schema`` is
    used in that case.
    """
    if files.exists(spark, f"{path}/_temporary") and not files.exists(
        spark, f"{path}/_SUCCESS"
    ):
        raise StorageError(
            f"cannot read {path}: the job that writes it has not finished"
        )
    with files.storage_errors(f"read {path}"):
        try:
            df = spark.read.parquet(path)
        except AnalysisException:
            if not fallback_schema:
                raise
            df = spark.read.schema(fallback_schema).parquet(path)
    # A partition column is inferred as void when only the null partition exists.
    void_columns = [name for name, dtype in df.dtypes if dtype == "void"]
    return df.withColumns({name: expr("int(NULL)") for name in void_columns})


def read_parquet_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all ``*.parquet`` files under ``root``, merging their schemas."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet", mergeSchema=True
    )
    with files.storage_errors(f"find Parquet files under {root}"):
        return reader.parquet(root)


def partition_folder(column: str, value: int | None) -> str:
    """Return the Hive-style partition directory name for ``value``."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def report_files(findings_df: DataFrame, problem: str, path: str) -> int:
    """Write the full list of files with a ``problem``, warn if there are any and return the count."""
    report_df = write_layer(findings_df, path)
    count, example = report_df.selectExpr("count(*)", "min(concat_ws(': ', *))").first()
    if count:
        log.warning("%d files %s, such as %s; see %s", count, problem, example, path)
    return count


def _reject_unexpected_files(
    spark: SparkSession, path: str, partition_glob: str = ""
) -> None:
    names = files.children(spark, path, f"{partition_glob}{_NOT_A_PART_FILE}")
    for name in names:
        if not _MARKER_OR_PARTITION.fullmatch(name):
            raise StorageError(
                f"cannot write {path}: it holds {name}, which is no table's file"
            )
    if any("=" in name for name in names):
        _reject_unexpected_files(spark, path, f"{partition_glob}*=*/")
