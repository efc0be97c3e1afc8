"""Exact quantiles per group, including groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from jamprint.frames import exprs, with_columns
from jamprint.functions.numeric import double_literal
from jamprint.operators.joins import lookup_join
from jamprint.sources.workspace import materialize

GROUP_ROWS_PER_TASK = 50_000


def find_large_groups(
    sample: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Return the keys of groups too large for one task, based on a ``fraction`` of the rows."""
    group_sizes = sample.groupBy(*keys).agg(*exprs("count(*) AS drawn"))
    return group_sizes.filter(f"drawn > {GROUP_ROWS_PER_TASK * fraction}").drop("drawn")


def compute_exact_quantiles(
    rows: DataFrame, large: DataFrame, value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's row count (``total``) and linearly interpolated quantiles of ``value``.

    Spark's ``percentile`` collects all values of a group in one task. Here the groups in ``large``,
    whose columns are the grouping keys, are ranked across tasks instead. The choice of large groups
    affects performance only, not the result. Keys and values must not be null.
    """
    keys = large.columns
    values = rows.selectExpr(*keys, f"{value} AS value")
    large = materialize(large)
    if large.isEmpty():
        return _quantiles_from_sorted_lists(values, keys, quantiles)
    small_group_quantiles = _quantiles_from_sorted_lists(
        lookup_join(values, large, keys, "left_anti"), keys, quantiles
    )
    return small_group_quantiles.union(
        _quantiles_from_ranges(
            lookup_join(values, large, keys, "left_semi"), keys, quantiles
        )
    )


def _quantile_position_expr(quantile: float) -> str:
    return f"({double_literal(quantile)} * (total - 1))"


def _interpolation_expr(lower: str, upper: str, position: str) -> str:
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def _quantiles_from_sorted_lists(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    def quantile_expr(quantile: float) -> str:
        position = _quantile_position_expr(quantile)
        return _interpolation_expr(
            f"sorted[int(floor({position}))]",
            f"sorted[int(ceil({position}))]",
            position,
        )

    sorted_lists = values.groupBy(*keys).agg(
        *exprs("count(*) AS total", "sort_array(collect_list(value)) AS sorted")
    )
    quantile_columns = (
        f"{quantile_expr(quantile)} AS {name}" for name, quantile in quantiles.items()
    )
    return sorted_lists.selectExpr(*keys, "total", *quantile_columns)


def _quantiles_from_ranges(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles by range partitioning, adding each partition's offset to its local ranks."""

    def running_sum_expr(
        column: str, partition_by: Sequence[str], order_by: str
    ) -> str:
        return f"sum({column}) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"

    def quantile_expr(quantile: float) -> str:
        position = _quantile_position_expr(quantile)
        lower, upper = (
            f"min(if(upto > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return _interpolation_expr(lower, upper, position)

    value_counts = values.groupBy(*keys, "value").agg(*exprs("count(*) AS copies"))
    partitioned = materialize(
        with_columns(
            value_counts.repartitionByRange(*keys, "value"), part="spark_partition_id()"
        )
    )
    partition_keys = [*keys, "part"]
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*exprs("sum(copies) AS held"))
        .selectExpr(
            *partition_keys,
            f"{running_sum_expr('held', keys, 'part')} - held AS earlier",
            f"sum(held) OVER (PARTITION BY {', '.join(keys)}) AS total",
        )
    )
    ranked = with_columns(
        partitioned.join(offsets, partition_keys),
        upto=f"earlier + {running_sum_expr('copies', partition_keys, 'value')}",
    )
    quantile_columns = (
        f"{quantile_expr(quantile)} AS {name}" for name, quantile in quantiles.items()
    )
    return ranked.groupBy(*keys, "total").agg(*exprs(*quantile_columns))
