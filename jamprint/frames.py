"""Small helpers for building DataFrames from SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from jamprint.errors import SchemaError
from jamprint.functions import text

# During aggregation, rows take about 20 times their on-disk size in memory.
_STORED_BYTES_PER_TASK = 4 * 2**20


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``groupBy`` and ``agg``."""
    return [expr(expression) for expression in expressions]


def with_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return df.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def with_columns_no_pushdown(df: DataFrame, **columns: str) -> DataFrame:
    """Like :func:`with_columns`, but block predicate pushdown on the computed columns.

    Use this for expensive expressions that will be filtered or joined on. Catalyst pushes a filter
    below a projection by inlining the projected expressions, so they are re-evaluated for every
    reference. Passing the results through a single-row generator keeps such filters above the
    projection, in the same codegen stage. Filters on other columns are still pushed to the scan.
    """
    passthrough_cols = [
        text.identifier(name) for name in df.columns if name not in columns
    ]
    computed_df = df.selectExpr(
        *passthrough_cols, *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    return computed_df.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )


def as_double(df: DataFrame, column: str) -> str:
    """Return a SQL expression that converts a string or numeric ``column`` to a double."""
    quoted_name = text.identifier(column)
    is_string = df.schema[column].dataType.typeName() == "string"
    return (
        text.number(quoted_name) if is_string else f"try_cast({quoted_name} AS DOUBLE)"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, derived from file sizes without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def require_columns(df: DataFrame, columns: Iterable[str], role: str) -> None:
    """Raise a :class:`SchemaError` unless ``df`` has all ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"missing {role} column {', '.join(missing)}; found {df.columns}"
        )


def union_by_name(dfs: Iterable[DataFrame], pad_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name. Mismatched columns raise unless ``pad_missing`` is set."""
    return reduce(lambda left, right: left.unionByName(right, pad_missing), dfs)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise pack into few tasks."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def group_by_high_cardinality(df: DataFrame, *keys: str) -> GroupedData:
    """Group by high-cardinality ``keys``, shuffling before the aggregation.

    Spark normally runs a partial aggregation on each input split. With high-cardinality keys that
    saves little and holds the whole split in memory, so repartition first: one partition per few
    MB of on-disk input, up to the session's shuffle partition count.
    """
    spark = df.sparkSession
    key_cols = [text.identifier(key) for key in keys]
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        estimate_size_bytes(df) // _STORED_BYTES_PER_TASK, shuffle_partitions
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key_cols
    ).groupBy(*key_cols)


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` with no match in ``other_df`` on ``keys``, using null-safe equality."""
    join_condition = " AND ".join(f"kept.{key} <=> other.{key}" for key in keys)
    return df.alias("kept").join(
        other_df.alias("other"), expr(join_condition), "left_anti"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order``, with a 1-based ``rank_no`` column.

    Spark applies the limit in each task before the shuffle, so large groups stay cheap.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return with_columns(df, rank_no=rank_expr).filter(f"rank_no <= {limit}")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of centroids, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
