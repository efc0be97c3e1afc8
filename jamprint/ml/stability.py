"""Cluster stability under bootstrap resampling of days and random initialization.

The tables broadcast in this module have at most ``k * k`` rows per refit.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, count, takewhile

import numpy as np
from pyspark.sql import DataFrame

from jamprint.frames import exprs, with_columns, with_columns_no_pushdown
from jamprint.functions import numeric
from jamprint.ml import lloyd
from jamprint.ml.clustering import fit_clusters
from jamprint.ml.scaling import FLAT_DEVIATION
from jamprint.operators.features import get_feature_columns, fill_missing_values
from jamprint.operators.profiles import (
    add_totals,
    build_profiles_from_totals,
    compute_partial_totals,
)
from jamprint.settings import CLUSTER_COUNT, DEFAULT_PROFILE, SEED, ProfileSpec
from jamprint.sources.workspace import materialize


def cluster_stability(
    df: DataFrame,
    k: int = CLUSTER_COUNT,
    refits: int = 10,
    seed: int = SEED,
    spec: ProfileSpec = DEFAULT_PROFILE,
) -> DataFrame:
    """Measure the stability of each location's cluster membership across bootstrap refits.

    Each refit builds profiles from a bootstrap sample of local days, standardizes them and runs
    K-Means with its own initial centers, sampled from all of those profiles. A location's refit
    cluster is compared with its baseline cluster, fitted on all days, using the Jaccard index. The
    index is derived from the two cluster sizes and their overlap, which avoids pairwise comparisons.

    Returns:
        ``id`` and baseline ``cluster_id``; ``refits``, the number of refits that included the
        location; ``stability`` and ``worst_stability``, the mean and minimum Jaccard index (0 to
        1); and ``kept_pct``, the percentage of refits in which the location stayed with the
        majority of its baseline cluster.
    """
    profiles = materialize(
        fill_missing_values(_bootstrap_profiles(df, refits, seed, spec))
    )
    full_sample_df = profiles.filter("model IS NULL")
    baseline_df = (
        fit_clusters(full_sample_df, k, seed)
        .assign(full_sample_df)
        .select("id", "cluster_id")
    )
    refit_df = _refit(profiles.filter("model IS NOT NULL"), k, refits, seed)
    assignments_df = materialize(baseline_df.join(refit_df, "id", "left"))

    join_keys = ["model", "cluster_id", "group"]
    baseline_size_expr = "sum(shared) OVER (PARTITION BY model, cluster_id)"
    refit_size_expr = "sum(shared) OVER (PARTITION BY model, group)"
    overlaps_df = with_columns(
        assignments_df.groupBy(*join_keys).agg(*exprs("count(*) AS shared")),
        jaccard=f"shared / ({baseline_size_expr} + {refit_size_expr} - shared)",
        kept=f"2 * shared > {baseline_size_expr}",
    )
    agg_exprs = exprs(
        "int(count(jaccard)) AS refits",
        "avg(jaccard) AS stability",
        "min(jaccard) AS worst_stability",
        f"{numeric.percentage('count_if(kept)', 'count(jaccard)')} AS kept_pct",
    )
    scored_df = assignments_df.join(overlaps_df.hint("broadcast"), join_keys, "left")
    return scored_df.groupBy("id", "cluster_id").agg(*agg_exprs)


def _bootstrap_profiles(
    df: DataFrame, refits: int, seed: int, spec: ProfileSpec
) -> DataFrame:
    """Build profiles for each ``model`` from a Poisson bootstrap of the days.

    A null ``model`` marks the baseline, which uses every day exactly once.
    """
    daily_df = add_totals(
        compute_partial_totals(df, spec, ["id", "local_date"]), ["id", "local_date"]
    )
    uniform_expr = numeric.uniform(seed, "model", "local_date")
    poisson_cdf = accumulate(1 / math.e / math.factorial(n) for n in count())
    thresholds = takewhile(lambda p: p <= numeric.MAX_UNIFORM, poisson_cdf)
    draws_expr = " + ".join(
        f"int({uniform_expr} >= {numeric.double_literal(p)})" for p in thresholds
    )
    resampled_df = with_columns_no_pushdown(
        with_columns(
            daily_df, model=f"explode(array_append(sequence(0, {refits - 1}), NULL))"
        ),
        draws=f"if(model IS NULL, 1, {draws_expr})",
    )
    group_keys = ["id", "model"]
    weighted_exprs = (
        f"{name} * draws AS {name}"
        for name in daily_df.drop("id", "local_date").columns
    )
    totals_df = add_totals(
        resampled_df.filter("draws > 0").selectExpr(*group_keys, *weighted_exprs),
        group_keys,
    )
    return build_profiles_from_totals(totals_df, spec.hours, group_keys).drop(
        "readings"
    )


def _refit(profiles: DataFrame, k: int, refits: int, seed: int) -> DataFrame:
    """Fit K-Means for each ``model`` and return each location's cluster label as ``group``."""
    points = materialize(_scale_by_model(profiles, get_feature_columns(profiles)))
    initial_centers = lloyd.init_kmeans_plus_plus(points, k, seed)
    placeholder = np.zeros((1, len(get_feature_columns(profiles))))
    fits = lloyd.run_lloyd(
        points,
        [initial_centers.get(model_id, placeholder) for model_id in range(refits)],
    )
    centers_by_model = {model_id: fit.centers for model_id, fit in enumerate(fits)}
    return lloyd.with_nearest_center(points, centers_by_model).selectExpr(
        "id", "model", "label AS group"
    )


def _scale_by_model(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    agg_exprs = (
        f"{stat}({name}) AS {stat}_{name}"
        for name in features
        for stat in ("avg", "std")
    )
    model_stats_df = profiles.groupBy("model").agg(*exprs(*agg_exprs))
    scaled_sql = ", ".join(
        f"if(std_{name} > {FLAT_DEVIATION}, ({name} - avg_{name}) / std_{name}, 0D)"
        for name in features
    )
    joined_df = profiles.join(model_stats_df.hint("broadcast"), "model")
    return joined_df.selectExpr("id", "model", f"array({scaled_sql}) AS point")
