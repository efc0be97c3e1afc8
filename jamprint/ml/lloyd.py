"""K-Means with explicit initial centers, fitting multiple models in shared passes over the data.

MLlib's ``KMeans`` handles the standard case, but it does not accept initial centers, which warm
starts need, and it fits one model at a time, which would cost dozens of passes per resampled model.
Here each task computes partial aggregates per model and center, and only those reach the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from jamprint.frames import exprs, create_literal_df, with_columns
from jamprint.functions import numeric
from jamprint.settings import SEED
from jamprint.sources.workspace import materialize

MAX_ITERATIONS = 20

# Each task returns a few KB per iteration, so this limits the data collected to the driver.
MAX_TASKS = 4000

# Histogram bins per standard deviation, used to approximate quantile boundaries.
_LEVELS = 64
_CONVERGENCE_TOLERANCE = 1e-12
_ALL_MODELS = -1


@dataclass(frozen=True)
class Fit:
    """K-Means result: final ``centers``, cluster ``sizes`` and sums of squared ``errors``."""

    centers: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray


def init_quantile_centers(
    points: DataFrame, weights: Sequence[float], k: int
) -> np.ndarray:
    """Bucket all scaled points into up to ``k`` quantiles by weighted sum and return the means."""
    coords = [f"point[{i}]" for i in range(len(weights))]
    scale = _LEVELS / (sum(weights) or 1)
    level_expr = " + ".join(
        f"{coord} * {numeric.double_literal(scale * w)}"
        for coord, w in zip(coords, weights)
    )
    agg_exprs = exprs("count(*)", *(f"sum({coord})" for coord in coords))
    bins = np.array(
        sorted(points.groupBy(expr(f"floor({level_expr})")).agg(*agg_exprs).collect())
    )
    if not bins.size:
        return bins
    counts = bins[:, 1]
    bucket_ids = (np.cumsum(counts) - counts / 2) * k // counts.sum()
    totals = np.array(
        [
            bins[bucket_ids == bucket_id].sum(axis=0)
            for bucket_id in np.unique(bucket_ids)
        ]
    )
    return totals[:, 2:] / totals[:, 1:2]


def init_kmeans_plus_plus(
    points: DataFrame, k: int, seed: int = SEED
) -> dict[int, np.ndarray]:
    """Sample up to ``k`` k-means++ centers per ``model`` from all its points, in ``k`` passes."""
    centers_by_model: dict[int, list[Sequence[float]]] = {}
    for step in range(k):
        distances_df = (
            with_nearest_center(points, centers_by_model)
            if step
            else with_columns(points, squared="1D")
        )
        # Weighted sampling: an exponential key is smallest with probability proportional to its rate.
        sampling_key = (
            f"-log1p(-{numeric.uniform(seed + step, 'model', 'id')}) / squared"
        )
        sampled_df = (
            distances_df.filter("squared > 0")
            .groupBy("model")
            .agg(expr(f"min_by(point, {sampling_key})"))
        )
        for model_id, point in sampled_df.collect():
            centers_by_model.setdefault(model_id, []).append(point)
    return {
        model_id: np.array(centers) for model_id, centers in centers_by_model.items()
    }


def with_nearest_center(
    points: DataFrame, centers_by_model: Mapping[int, Sequence[Sequence[float]]]
) -> DataFrame:
    """Add the ``label`` and ``squared`` distance of the nearest center in each row's ``model``."""
    rows = [
        (model_id, np.asarray(centers).tolist())
        for model_id, centers in centers_by_model.items()
    ]
    centers_df = create_literal_df(
        points.sparkSession, rows, "model INT, centers ARRAY<ARRAY<DOUBLE>>"
    )
    sq_distance_expr = "aggregate(zip_with(point, center, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b)"
    candidates_expr = f"transform(centers, (center, label) -> struct({sq_distance_expr} AS squared, label AS label))"
    joined_df = points.join(broadcast(centers_df), "model")
    return joined_df.selectExpr(
        *points.columns, f"inline(array(array_min({candidates_expr})))"
    )


def run_lloyd(
    points: DataFrame,
    initial_centers: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Fit]:
    """Run Lloyd's algorithm for each set of ``initial_centers``.

    Each point is assigned to its nearest center, with ties broken by lowest index. Centers of
    empty clusters are left unchanged.

    Args:
        points: Rows with a ``point`` array of doubles. If a ``model`` column is present, each
            row is used only by the model with that index.
        initial_centers: One array of centers per model.
        max_iterations: Maximum number of center updates.
    """
    blocks_df = _pack_points(points)
    fits: dict[int, Fit] = {}
    active_models = {
        model_id: np.asarray(init, dtype=float)
        for model_id, init in enumerate(initial_centers)
    }
    for iteration in range(max_iterations + 1):
        if not active_models:
            break
        for model_id, totals in _totals_by_center(blocks_df, active_models).items():
            centers = active_models.pop(model_id)
            sizes = totals[:, :1]
            errors = totals[:, 1]
            sums = totals[:, 2:]
            new_centers = np.where(sizes > 0, sums / np.maximum(sizes, 1), centers)
            if (
                iteration < max_iterations
                and np.abs(new_centers - centers).max() > _CONVERGENCE_TOLERANCE
            ):
                active_models[model_id] = new_centers
            else:
                fits[model_id] = Fit(centers, sizes.ravel().astype(np.int64), errors)
    return [fits[model_id] for model_id in range(len(initial_centers))]


def _pack_points(points: DataFrame) -> DataFrame:
    """Pack points into matrices of a few thousand to avoid per-row conversion in each iteration."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
            row_model_ids = batch["model"].to_numpy()
            model_ids = np.unique(row_model_ids)
            blocks = [
                matrix[row_model_ids == model_id].T.tobytes() for model_id in model_ids
            ]
            yield pa.record_batch({"model": model_ids, "block": blocks})

    model_expr = "int(model)" if "model" in points.columns else _ALL_MODELS
    model_points_df = points.selectExpr("point", f"{model_expr} AS model")
    return materialize(
        model_points_df.mapInArrow(to_blocks, "model INT, block BINARY").coalesce(
            MAX_TASKS
        )
    )


def _totals_by_center(
    blocks_df: DataFrame, centers_by_model: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Return one row per center for each model: point count, squared error and coordinate sums."""

    def init_totals() -> dict[int, np.ndarray]:
        return {
            model_id: np.zeros((len(c), c.shape[1] + 2))
            for model_id, c in centers_by_model.items()
        }

    def aggregate_block(block: bytes, centers: np.ndarray) -> np.ndarray:
        coords = np.frombuffer(block).reshape(centers.shape[1], -1)
        sq_distances = np.array(
            [np.square(coords - center[:, None]).sum(axis=0) for center in centers]
        )
        labels = sq_distances.argmin(axis=0)
        bincount_weights = [None, sq_distances.min(axis=0), *coords]
        return np.column_stack(
            [np.bincount(labels, weights, len(centers)) for weights in bincount_weights]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = init_totals()
        for batch in batches:
            for block_model_id, block in zip(
                batch["model"].to_pylist(), batch["block"].to_pylist()
            ):
                for model_id, centers in centers_by_model.items():
                    if block_model_id in (model_id, _ALL_MODELS):
                        totals[model_id] += aggregate_block(block, centers)
        flat_totals = [model_totals.ravel() for model_totals in totals.values()]
        yield pa.record_batch({"model": list(totals), "totals": flat_totals})

    merged_totals = init_totals()
    for row in blocks_df.mapInArrow(
        aggregate_partition, "model BIGINT, totals ARRAY<DOUBLE>"
    ).collect():
        merged_totals[row.model] += np.reshape(
            row.totals, merged_totals[row.model].shape
        )
    return merged_totals
