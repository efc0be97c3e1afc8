"""Task-local k-d tree and nearest-neighbour routines for the profile similarity search."""

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUERY_BATCH_SIZE = 128


class Matches(NamedTuple):
    """Each query's neighbours and the search ``radius`` that any better match must fall within."""

    similar_ids: pa.ListArray
    distances: pa.ListArray
    radius: np.ndarray


@dataclass(frozen=True)
class Boxes:
    """An array-backed k-d tree. Node ``n`` splits at ``cut[n]`` along ``axis[n]``.

    Its children are ``lower[n]`` and ``lower[n] + 1``; ``lower[n]`` is 0 for a leaf.
    """

    axis: np.ndarray
    cut: np.ndarray
    lower: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, leaf_size: int) -> "Boxes":
        """Build a tree from ``sample`` using median splits along the axis of greatest spread.

        A node becomes a leaf once it has at most ``leaf_size`` points or they are all identical.
        """
        node_points, nodes = [sample], []
        while len(nodes) < len(node_points):
            points = node_points[len(nodes)]
            if len(points) <= leaf_size or not np.ptp(points, axis=0).any():
                nodes.append((0, 0.0, 0))
                continue
            axis = np.abs(points - np.median(points, axis=0)).sum(axis=0).argmax()
            values = np.sort(points[:, axis])
            pivot = max(values[len(values) // 2], values[values > values[0]][0])
            nodes.append((axis, pivot, len(node_points)))
            node_points += [
                points[points[:, axis] < pivot],
                points[points[:, axis] >= pivot],
            ]
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.zeros(len(points), dtype=int)
        while self.lower[nodes].any():
            is_upper = (
                points[np.arange(len(points)), self.axis[nodes]] >= self.cut[nodes]
            )
            nodes = np.where(self.lower[nodes] > 0, self.lower[nodes] + is_upper, nodes)
        return nodes

    def near(
        self, points: np.ndarray, radius: np.ndarray, max_leaves: int | None
    ) -> pa.ListArray:
        """Return the leaves closer than ``radius`` to each point, nearest first.

        All points traverse the tree together. If ``max_leaves`` is set, each point keeps only that
        many of its nearest nodes at every level (beam search).
        """
        rows = np.arange(len(points))
        gaps = np.zeros_like(points)
        nodes = np.zeros_like(rows)
        while (is_internal := self.lower[nodes] > 0).any():
            split_idx = np.flatnonzero(is_internal)
            axis = self.axis[nodes[is_internal]]
            delta = points[rows[split_idx], axis] - self.cut[nodes[split_idx]]
            far_gaps = gaps[split_idx]
            lower = self.lower[nodes[split_idx]]
            far_gaps[np.arange(len(split_idx)), axis] = np.abs(delta)
            nodes[split_idx] = lower + (delta >= 0)
            rows = np.append(rows, rows[split_idx])
            nodes = np.append(nodes, lower + (delta < 0))
            gaps = np.vstack([gaps, far_gaps])

            distance = np.linalg.norm(gaps, axis=1)
            order = np.lexsort((distance, rows))
            rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            beam_idx = order[
                (distance < radius[rows])[order] & (rank < (max_leaves or len(order)))
            ]
            rows = rows[beam_idx]
            nodes = nodes[beam_idx]
            gaps = gaps[beam_idx]
        offsets = np.searchsorted(rows, np.arange(len(points) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(nodes, pa.int32()))


def to_profile_matrix(
    table: pa.Table | pa.RecordBatch, column: str = "curve"
) -> np.ndarray:
    """Convert an array column to a matrix with one row per profile."""
    values = pa.chunked_array(table[column]).combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, len(values) // max(table.num_rows, 1))


def find_nearest_neighbors(
    queries: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
    within: np.ndarray | None = None,
    skip_own: bool = False,
) -> Matches:
    """Return up to ``k`` nearest ``candidates`` per query, at distances below ``within``.

    Set ``skip_own`` to exclude self-matches when the queries are the candidates themselves.
    """
    within = np.full(len(queries), np.inf) if within is None else within
    num_neighbors = min(k, len(candidates) - skip_own)
    ids = np.zeros((len(queries), k), dtype=np.int32)
    distances = np.full((len(queries), k), np.inf)

    # Rank candidates with a matrix product, centred on their median for numerical precision.
    # Then compute the distance to each selected candidate directly.
    candidates = candidates.reshape(
        len(candidates), queries.shape[1] or candidates.shape[1]
    )
    center = np.median(candidates, axis=0) if len(candidates) else 0
    weights = -2 * (candidates - center).T
    sq_norms = np.square(candidates - center).sum(axis=1)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
        scores = (queries[rows] - center) @ weights + sq_norms
        if skip_own:
            scores[rows - start, rows] = np.inf
        for rank in range(num_neighbors):
            nearest = scores.argmin(axis=1)
            scores[np.arange(len(rows)), nearest] = np.inf
            ids[rows, rank] = candidate_ids[nearest]
            distances[rows, rank] = np.linalg.norm(
                queries[rows] - candidates[nearest], axis=1
            )
            in_range = distances[rows, rank] < within[rows]
            rows, scores = rows[in_range], scores[in_range]

    is_match = distances < within[:, None]
    offsets = pa.array(np.concatenate([[0], is_match.sum(axis=1).cumsum()]), pa.int32())
    lists = (
        pa.ListArray.from_arrays(offsets, values[is_match])
        for values in (ids, distances)
    )
    return Matches(*lists, radius=distances.max(axis=1))
