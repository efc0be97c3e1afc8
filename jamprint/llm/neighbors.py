"""Approximate nearest neighbor search using learned partitions.

A router (:mod:`jamprint.llm.partitions`) is fitted on a bounded sample and assigns each row to its
most likely partition. A query probes its top partitions and ranks their rows by exact distance. To
calibrate the probe count, rows held out from router training are searched by brute force against
the whole index, and the smallest count that reaches the target recall is used.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from jamprint.llm.partitions import Router, fit_router
from jamprint.llm.vectors import (
    BLOCK_ROWS,
    Blocks,
    Matches,
    Vectors,
    as_matrix,
    pack_blocks,
    rank_matches,
    route_to_cells,
    squared_distances,
    prepare_vectors,
    visit,
)
from jamprint.settings import SEED

TARGET_RECALL = 0.96
SAMPLE_ROWS = 8192
CALIBRATION_ROWS = 256

_SAMPLE_PER_PARTITION = 32
_QUERIES_PER_BLOCK = 1024
_PAIR_BATCH_SIZE = 2**14
# Error bound for squared distances computed by matrix product, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeighborIndex:
    """Vectors stored in ``blocks`` by partition. A top-``k`` search scans ``probes`` partitions."""

    router: Router
    blocks: Blocks
    partitions: int
    probes: int
    k: int

    def search(self, queries: DataFrame) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbors per query, excluding its own id.

        Queries are preprocessed in the same way as the input of :func:`build_index`.

        Returns:
            ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id``, and ``score``
            (the exact Euclidean distance).
        """
        return _search(self, _nonzero_vectors(queries))

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of true neighbors that :meth:`search` finds, or 1 if none exist."""
        query_vectors = _nonzero_vectors(queries)
        exact_df = _search(replace(self, probes=self.partitions), query_vectors).select(
            "query_id", "vec_id"
        )
        joined_df = exact_df.join(
            _search(self, query_vectors), exact_df.columns, "left"
        )
        return joined_df.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1)").first()[
            0
        ]


def build_index(
    df: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
    seed: int = SEED,
) -> NeighborIndex:
    """Build a nearest neighbor index from the ``vec_id`` and ``embedding`` columns.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors
    are zero-padded.

    Args:
        k: Number of neighbors to return per query.
        target_recall: Fraction of the true neighbors that searches should find.
        sample_rows: Maximum number of rows used to fit the router. Allows one partition per 32 rows.
        block_rows: Rows per block. Large partitions are split into multiple blocks.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            f"k must be positive and recall in (0, 1], got {k} and {target_recall}"
        )
    vectors = _nonzero_vectors(df)
    num_held_out = min(CALIBRATION_ROWS, math.ceil(vectors.count / 4))
    sample = vectors.sample(num_held_out + sample_rows).toArrow()
    points = as_matrix(sample["vector"], vectors.width)[num_held_out:]
    num_partitions = max(
        1, min(math.isqrt(vectors.count) // 2, len(points) // _SAMPLE_PER_PARTITION)
    )
    router = fit_router(points, num_partitions, seed)

    blocks = _pack_by_partition(vectors, router, 1, block_rows)
    index = NeighborIndex(router, blocks, num_partitions, num_partitions, k)
    return replace(
        index, probes=_calibrate_probes(index, vectors, num_held_out, target_recall)
    )


def _calibrate_probes(
    exact_index: NeighborIndex,
    vectors: Vectors,
    num_held_out: int,
    target_recall: float,
) -> int:
    held_out_df = vectors.sample(num_held_out)
    exact_df = _search(exact_index, vectors._replace(table=held_out_df))
    matches_df = exact_df.join(
        broadcast(held_out_df.toDF("query_id", "query")), "query_id"
    )
    pairs = (
        vectors.table.toDF("vec_id", "vector")
        .join(broadcast(matches_df), "vec_id")
        .toArrow()
    )
    if not pairs.num_rows:
        return exact_index.partitions
    queries, neighbors = (
        as_matrix(pairs[column], vectors.width) for column in ("query", "vector")
    )
    top_partitions = exact_index.router.likeliest
    _, probe_ranks = np.nonzero(
        top_partitions(queries, exact_index.partitions) == top_partitions(neighbors, 1)
    )
    # Probe enough partitions that even the smallest ones together hold k rows besides the query.
    sizes = sorted(
        exact_index.blocks.sizes.get(cell, 0) for cell in range(exact_index.partitions)
    )
    min_rank = np.searchsorted(np.cumsum(sizes), exact_index.k + 1)
    return int(
        min(
            max(np.quantile(probe_ranks, target_recall, method="higher"), min_rank) + 1,
            len(sizes),
        )
    )


def _search(index: NeighborIndex, queries: Vectors) -> DataFrame:
    k = index.k
    padded_queries = queries._replace(
        width=max(queries.width, len(index.router.center))
    )
    query_blocks = _pack_by_partition(
        padded_queries, index.router, index.probes, _QUERIES_PER_BLOCK
    ).table
    matches_df = visit(
        index.blocks,
        query_blocks,
        lambda batch, block: _find_nearest_neighbors(*batch, *block, k),
    )
    return rank_matches(matches_df, k, "ASC")


def _pack_by_partition(
    vectors: Vectors, router: Router, num_replicas: int, block_rows: int
) -> Blocks:
    cell = route_to_cells(
        lambda points: router.likeliest(points, num_replicas), vectors.width
    )
    return pack_blocks(vectors, cell, lambda ids, points: (ids, points), block_rows)


def _find_nearest_neighbors(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Matches:
    """Select candidate pairs with one matrix product, then rerank them by exact distance."""
    vectors = np.pad(vectors, ((0, 0), (0, queries.shape[1] - vectors.shape[1])))
    approx_sq_dists = squared_distances(queries, vectors)
    tolerance = _ROUNDING_TOLERANCE * (
        (queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max()
    )
    kth = min(k, len(ids) - 1)
    cutoff = np.partition(approx_sq_dists, kth)[:, kth] + tolerance
    query_idx, vector_idx = np.nonzero(
        (approx_sq_dists <= cutoff[:, None]) & (query_ids[:, None] != ids)
    )
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        distances[batch] = np.linalg.norm(
            queries[query_idx[batch]] - vectors[vector_idx[batch]], axis=1
        )
    nearest = Matches(query_ids[query_idx], ids[vector_idx], -distances).best(k)
    return nearest._replace(score=np.abs(nearest.score))


def _nonzero_vectors(df: DataFrame) -> Vectors:
    return prepare_vectors(df.filter("exists(embedding, x -> x != 0)"))
