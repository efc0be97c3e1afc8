"""Clustering quality diagnostics: separation metrics and outlier detection."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from jamprint.frames import exprs, top_per_group, with_columns
from jamprint.functions import numeric
from jamprint.ml.patterns import MAX_PATTERNS
from jamprint.operators.features import get_feature_columns
from jamprint.schema import parse_column_hour
from jamprint.sources.workspace import materialize


class _ClusterSummary(NamedTuple):
    size: int
    mean: list[float]
    variance: float


def silhouettes(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's exact mean silhouette score using squared Euclidean distance.

    The mean squared distance from a point to a cluster's members equals its squared distance to
    their mean plus their variance, which avoids pairwise comparisons.
    """
    clustered = materialize(clustered)
    features = get_feature_columns(clustered)
    summaries = _summarize_clusters(clustered)
    if len(summaries) < 2:
        scored_df = with_columns(clustered, score="double(NULL)")
    else:
        distance_exprs = {
            cluster_id: f"({numeric.squared_distance(features, mean)} + {numeric.double_literal(variance)})"
            for cluster_id, (_, mean, variance) in summaries.items()
        }
        intra_cluster_exprs = {
            cluster_id: f"{distance_exprs[cluster_id]} * {size} / {size - 1}"
            for cluster_id, (size, _, _) in summaries.items()
            if size > 1
        }
        inter_cluster_exprs = (
            f"if(cluster_id = {label}, NULL, {expr})"
            for label, expr in distance_exprs.items()
        )
        distances_df = clustered.selectExpr(
            "cluster_id",
            f"double({numeric.case_by_key('cluster_id', intra_cluster_exprs)}) AS inside",
            f"least({', '.join(inter_cluster_exprs)}) AS outside",
        )
        score_expr = (
            "coalesce(try_divide(outside - inside, greatest(inside, outside)), 0)"
        )
        scored_df = with_columns(distances_df, score=score_expr)
    agg_exprs = exprs("count(*) AS locations", "avg(score) AS silhouette")
    return scored_df.groupBy("cluster_id").agg(*agg_exprs)


def outliers(clustered: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` members of each cluster with the largest ``distance`` from its mean."""
    clustered = materialize(clustered)
    features = get_feature_columns(clustered)
    sq_distance_exprs = {
        cluster_id: numeric.squared_distance(features, summary.mean)
        for cluster_id, summary in _summarize_clusters(clustered).items()
    }
    distances_df = with_columns(
        clustered,
        distance=f"sqrt({numeric.case_by_key('cluster_id', sq_distance_exprs)})",
    )
    order_by = f"{numeric.round_for_ranking('distance')} DESC, id NULLS FIRST"
    return top_per_group(distances_df.drop(*features), ["cluster_id"], order_by, top_n)


def hour_separation(clustered: DataFrame) -> DataFrame:
    """Compute each hour's between-cluster variance as a share of total variance across locations.

    An hour with a low ``explained_pct`` contributes little to cluster separation.
    """
    features = get_feature_columns(clustered)
    stack_args = ", ".join(f"{parse_column_hour(name)}, {name}" for name in features)
    unpivot_expr = f"stack({len(features)}, {stack_args}) AS (hour_mx, value)"
    grand_mean_expr = "sum(size * mean) OVER (PARTITION BY hour_mx) / sum(size) OVER (PARTITION BY hour_mx)"
    ss_between = "sum(size * pow(mean - overall, 2))"
    agg_exprs = exprs(
        "min(mean) AS lowest_cluster_mean",
        "max(mean) AS highest_cluster_mean",
        f"{numeric.percentage(ss_between, f'{ss_between} + sum(size * variance)')} AS explained_pct",
    )
    cluster_stats_df = (
        clustered.selectExpr("cluster_id", unpivot_expr)
        .groupBy("hour_mx", "cluster_id")
        .agg(
            *exprs(
                "count(*) AS size", "avg(value) AS mean", "var_pop(value) AS variance"
            )
        )
    )
    return (
        with_columns(cluster_stats_df, overall=grand_mean_expr)
        .groupBy("hour_mx")
        .agg(*agg_exprs)
    )


def _summarize_clusters(clustered: DataFrame) -> dict[int, _ClusterSummary]:
    features = get_feature_columns(clustered)
    agg_exprs = exprs(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in features)})",
        " + ".join(f"var_pop({name})" for name in features),
    )
    rows = clustered.groupBy("cluster_id").agg(*agg_exprs).take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"expected at most {MAX_PATTERNS} clusters")
    return {cluster_id: _ClusterSummary(*summary) for cluster_id, *summary in rows}
