"""K-Means clustering of locations by daily profile."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jamprint.frames import exprs, create_literal_df, with_columns
from jamprint.functions import numeric
from jamprint.ml import lloyd
from jamprint.ml.patterns import Patterns
from jamprint.ml.scaling import Scaling
from jamprint.operators.features import get_feature_columns, fill_missing_values
from jamprint.schema import FEATURE_PREFIX
from jamprint.session import map_concurrently
from jamprint.settings import CLUSTER_COUNT, SEED
from jamprint.sources import files
from jamprint.sources.workspace import materialize

_POINTS_PER_TASK = 250_000
_MIN_TASKS = 8

_FLAT_SPAN = 1e-6


@dataclass(frozen=True)
class ClusterModel:
    """A fitted K-Means model and its feature scaling.

    ``centers`` maps cluster IDs to scaled centers and may be empty. ``fill`` replaces missing values.
    """

    scaling: Scaling
    centers: Mapping[int, Sequence[float]]
    fill: float = 0.0

    def assign(self, profiles: DataFrame, label_type: str = "INT") -> DataFrame:
        """Fill missing values and add the nearest center's ``cluster_id`` and ``distance``."""
        filled_df = fill_missing_values(profiles, self.fill, self.scaling.features)
        if not self.centers:
            return with_columns(
                filled_df, cluster_id=f"{label_type}(NULL)", distance="double(NULL)"
            )
        scaled_exprs = {
            f"_scaled_{i}": expr for i, expr in enumerate(self.scaling.expressions())
        }
        nearest_expr = numeric.nearest_point(list(scaled_exprs), self.centers)
        scored_df = with_columns(
            with_columns(filled_df, **scaled_exprs), _nearest=nearest_expr
        )
        return with_columns(
            scored_df,
            cluster_id=f"{label_type}(_nearest.label)",
            distance="sqrt(_nearest.squared)",
        ).drop("_nearest", *scaled_exprs)

    def centroids(self, profiles: DataFrame) -> DataFrame:
        """Return the scaled center, unscaled center and cluster size per cluster and feature."""
        rows = [
            (cluster_id, *values)
            for cluster_id, center in self.centers.items()
            for values in zip(
                self.scaling.features, center, self.scaling.unscale(center)
            )
        ]
        schema = "cluster_id INT, feature STRING, center DOUBLE, center_weight DOUBLE"
        sizes_df = (
            self.assign(profiles)
            .groupBy("cluster_id")
            .agg(*exprs("count(*) AS locations"))
        )
        centroids_df = create_literal_df(profiles.sparkSession, rows, schema).join(
            sizes_df, "cluster_id", "left"
        )
        return with_columns(centroids_df, locations="coalesce(locations, 0)")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.publish_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Load a model written by :meth:`save`."""
        payload = files.read_json(spark, path)
        centers = {
            int(cluster_id): center for cluster_id, center in payload["centers"].items()
        }
        return cls(Scaling(**payload["scaling"]), centers, payload.get("fill", 0.0))


def prepare_training_set(profiles: DataFrame) -> DataFrame:
    """Fill missing values and materialize the result, since fitting reads it many times."""
    return materialize(fill_missing_values(profiles))


def fit_clusters(
    training_df: DataFrame,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
    scaling: Scaling | None = None,
) -> ClusterModel:
    """Fit K-Means to the output of :func:`prepare_training_set`.

    Features are standardized per hour unless ``scaling`` is given. Clusters are numbered from 0 in
    ascending order of congestion, and fewer than ``k`` distinct profiles produce fewer clusters.
    The model is independent of input partitioning. If the randomly initialized fit has a higher
    cost than the quantile centers, K-Means is rerun from those centers instead.
    """
    scaling = scaling or Scaling.fit(training_df)
    centers = _fit_centers(scaled_points(training_df, scaling), scaling, k, seed)
    return ClusterModel(scaling, dict(enumerate(centers.tolist())))


def refine_patterns(training_df: DataFrame, patterns: Patterns) -> ClusterModel:
    """Warm-start K-Means from ``patterns``, preserving their cluster IDs."""
    scaling = Scaling.fit(training_df.selectExpr(*patterns.features))
    initial_centers = np.array(
        [scaling.scale(curve) for curve in patterns.curves.values()]
    )
    (fit,) = lloyd.run_lloyd(scaled_points(training_df, scaling), [initial_centers])
    return ClusterModel(scaling, dict(zip(patterns.curves, fit.centers.tolist())))


def compare_cluster_counts(
    training_df: DataFrame, k_values: Iterable[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Return every cluster's size, squared error and scaled center for each ``k`` in ``k_values``.

    The models are identical to those :func:`fit_clusters` returns for the same ``seed``.
    """
    scaling = Scaling.fit(training_df)
    points = scaled_points(training_df, scaling)
    results = map_concurrently(
        lambda k: (k, _fit_centers(points, scaling, k, seed)), k_values
    )
    centers_by_k = {k: centers for k, centers in results if centers.size}
    rows = [
        (k, cluster_id, fit.sizes[cluster_id], fit.errors[cluster_id], *center)
        for k, fit in zip(
            centers_by_k,
            lloyd.run_lloyd(points, list(centers_by_k.values()), max_iterations=0),
        )
        for cluster_id, center in enumerate(fit.centers)
    ]
    columns = ["k INT", "cluster_id INT", "locations BIGINT", "squared_error DOUBLE"]
    columns += [
        f"center_{name.removeprefix(FEATURE_PREFIX)} DOUBLE"
        for name in scaling.features
    ]
    return create_literal_df(training_df.sparkSession, rows, ", ".join(columns))


def cluster_by_shape(
    profiles: DataFrame, k: int = CLUSTER_COUNT, seed: int = SEED
) -> DataFrame:
    """Cluster by congestion timing rather than magnitude by z-normalizing each profile.

    Profiles with missing values, constant values or a null ID are excluded.
    """
    features = get_feature_columns(profiles)
    array_expr = f"array({', '.join(features)})"
    valid_df = with_columns(profiles, average_weight=numeric.mean_of(features)).filter(
        "id IS NOT NULL AND abs(average_weight) < double('inf') "
        f"AND array_max({array_expr}) - array_min({array_expr}) > {_FLAT_SPAN}"
    )
    sum_squares_expr = " + ".join(
        f"pow({name} - average_weight, 2)" for name in features
    )
    stddev_expr = f"sqrt(({sum_squares_expr}) / {len(features) - 1})"
    scaled_exprs = (
        f"({name} - average_weight) / {stddev_expr} AS {name}" for name in features
    )
    normalized_df = materialize(
        valid_df.selectExpr("id", "average_weight", *scaled_exprs)
    )
    model = fit_clusters(normalized_df, k, seed, Scaling.identity(features))
    return model.assign(normalized_df).select("id", "average_weight", "cluster_id")


def scaled_points(training_df: DataFrame, scaling: Scaling) -> DataFrame:
    """Convert each profile to a scaled ``point``, with deterministic partitioning and ordering.

    MLlib samples initial centers per partition, so a seeded fit is reproducible only if the
    partitioning and row order are too.
    """
    num_profiles = scaling.profiles or training_df.count()
    num_partitions = min(
        max(num_profiles // _POINTS_PER_TASK, _MIN_TASKS), lloyd.MAX_TASKS
    )
    points = training_df.selectExpr(
        "id", f"array({', '.join(scaling.expressions())}) AS point"
    )
    return materialize(
        points.repartition(num_partitions, "id").sortWithinPartitions("id")
    )


def _fit_centers(points: DataFrame, scaling: Scaling, k: int, seed: int) -> np.ndarray:
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    quantile_centers = lloyd.init_quantile_centers(points, scaling.deviations, k)
    if not quantile_centers.size:
        return quantile_centers
    vectors_df = points.select(array_to_vector(col("point")).alias("features"))
    # The block solver fails when there are fewer than k distinct points.
    centers = np.array(
        KMeans(k=k, seed=seed, solver="row").fit(vectors_df).clusterCenters()
    )
    ranked_indices, cost_reduction = _rank_centers(
        points, scaling, centers, rivals=quantile_centers
    )
    if cost_reduction < 0:
        centers = lloyd.run_lloyd(points, [quantile_centers])[0].centers
        ranked_indices, _ = _rank_centers(
            points, scaling, centers, rivals=quantile_centers
        )
    return centers[ranked_indices]


def _rank_centers(
    points: DataFrame, scaling: Scaling, centers: np.ndarray, rivals: np.ndarray
) -> tuple[list[int], float]:
    """Rank ``centers`` by congestion and compare their cost with the baseline centers ``rivals``.

    Returns:
        The indices of non-empty clusters in ascending order of congestion, and the reduction in
        total squared error relative to the baseline.
    """
    coords = [f"point[{i}]" for i in range(len(scaling.features))]
    nearest_expr, baseline_expr = (
        numeric.nearest_point(coords, dict(enumerate(c))) for c in (centers, rivals)
    )
    level_expr = " + ".join(
        f"{coord} * {numeric.double_literal(std)}"
        for coord, std in zip(coords, scaling.deviations)
    )
    agg_exprs = exprs(
        f"{numeric.round_for_ranking('avg(level)')} AS level",
        "sum(rival.squared - own.squared) AS lead",
    )
    cluster_stats = (
        points.selectExpr(
            f"{nearest_expr} AS own",
            f"{baseline_expr} AS rival",
            f"{level_expr} AS level",
        )
        .groupBy("own.label")
        .agg(*agg_exprs)
        .collect()
    )
    ranked_indices = [
        row.label
        for row in sorted(cluster_stats, key=lambda row: (row.level, row.label))
    ]
    return ranked_indices, sum(row.lead for row in cluster_stats)
