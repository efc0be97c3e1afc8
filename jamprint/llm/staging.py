"""Helpers to repartition bounded-size groups and materialize large intermediate results."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jamprint.sources.workspace import new_scratch_path

# Rows can be megabytes each, so the writer must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_GROUPS_PER_TASK = 2


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory as Parquet and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, purpose: str, num_groups: int, key: str
) -> DataFrame:
    """Like :func:`materialize`, but bucket the table by ``key``.

    The buckets match the partitioning of :func:`repartition_by_group`, so the table can be joined
    or cogrouped with that function's output without being shuffled.
    """
    spark = df.sparkSession
    table_name = f"jamprint_{uuid4().hex}"
    writer = df.write.options(**_LARGE_ROW_WRITE_OPTIONS).bucketBy(
        _choose_num_partitions(spark, num_groups), key
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, purpose))
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog entry. The files and the plan stay valid after it is dropped.
        spark.sql(f"DROP TABLE {table_name}")


def repartition_by_group(df: DataFrame, num_groups: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, choosing the partition count from the estimated ``num_groups``.

    Data size is ignored because even small groups can be expensive to process.
    """
    return df.repartition(_choose_num_partitions(df.sparkSession, num_groups), *keys)


def _choose_num_partitions(spark: SparkSession, num_groups: int) -> int:
    min_partitions = min(num_groups, 2 * spark.sparkContext.defaultParallelism)
    max_partitions = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(num_groups // _GROUPS_PER_TASK, min_partitions, 1), max_partitions)
