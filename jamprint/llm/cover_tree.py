"""Cover trees over a block of vectors, and dual-tree maximum inner product search.

A node is a point with a radius that covers all its descendants. Its children are well-separated
points that together cover it at a smaller radius; the first is the point itself. For points
within ``r`` of ``q`` and within ``s`` of ``d``, the inner product is at most
``q . d + r |d| + s |q| + r s`` (Curtin and Ram, 2014). A pair of nodes is pruned if this bound is
below the lowest k-th score among the node's queries.
"""

from typing import NamedTuple

import numpy as np

from jamprint.llm.arrays import ranges, batch_by_size
from jamprint.llm.vectors import Matches

LEAF_POINTS = 128

_RADIUS_SHRINK_FACTOR = 0.5
# In high dimensions nearly all points are far apart, so one scale may span several tree levels.
_MAX_CHILDREN = 4
_ROW_BATCH_SIZE = 1024
# Relative tolerance added to bounds so that rounding errors never prune a tie.
_TOLERANCE = 1e-9


class Balls(NamedTuple):
    """Bounding balls: points lie within ``radius`` of ``center``, with norm at most ``reach``."""

    center: np.ndarray
    radius: np.ndarray
    reach: np.ndarray

    def best_product(self, other: "Balls") -> np.ndarray:
        """Return an upper bound on inner products between each ball and the single ball ``other``."""
        norm = np.linalg.norm(self.center, axis=-1)
        other_norm = np.linalg.norm(other.center)
        margin = self.radius * other_norm + other.radius * (norm + self.radius)
        norm_bound = self.reach * other.reach
        return (
            np.minimum(self.center @ other.center + margin, norm_bound)
            + _TOLERANCE * norm_bound
        )


class CoverTree(NamedTuple):
    """An array-backed cover tree: ``points`` and ``ids`` in tree order, with the root at node 0.

    Node ``n`` holds ``size[n]`` points starting at ``start[n]``, the first of which is its centre.
    It has ``children[n]`` children, numbered from ``first_child[n]``.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    reach: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def balls(self, nodes: np.ndarray | int) -> Balls:
        return Balls(
            self.points[self.start[nodes]], self.radius[nodes], self.reach[nodes]
        )

    def members(self, node: int) -> slice:
        return slice(self.start[node], self.start[node] + self.size[node])


def select_cover_centers(
    points: np.ndarray, radius: float, max_centers: int
) -> tuple[list[int], np.ndarray]:
    """Select centres more than ``radius`` apart by farthest-first traversal from point 0.

    Returns:
        The indices of the centres, and each point's nearest centre as a position in that list.
    """
    centers, nearest = [0], np.zeros(len(points), int)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(centers) < max_centers and distance.max() > radius:
        centers.append(int(distance.argmax()))
        new_distance = np.linalg.norm(points - points[centers[-1]], axis=1)
        nearest[new_distance < distance] = len(centers) - 1
        distance = np.minimum(distance, new_distance)
    return centers, nearest


def build_tree(
    ids: np.ndarray, points: np.ndarray, leaf_points: int = LEAF_POINTS
) -> CoverTree:
    """Build a cover tree. A node with at most ``leaf_points`` points, or all equal, is a leaf."""
    order = np.arange(len(ids))
    norms = np.linalg.norm(points, axis=1)
    spans, nodes = [(0, len(ids))], []
    while len(nodes) < len(spans):
        start, size = spans[len(nodes)]
        members = order[start : start + size]
        radius = np.linalg.norm(points[members] - points[members[0]], axis=1).max()
        first_child = len(spans)
        if size > leaf_points and 0 < radius < np.inf:
            centers, nearest = select_cover_centers(
                points[members], _RADIUS_SHRINK_FACTOR * radius, _MAX_CHILDREN
            )
            members[:] = members[
                np.lexsort((~np.isin(np.arange(size), centers), nearest))
            ]
            sizes = np.bincount(nearest)
            spans.extend(zip(start + np.cumsum(sizes) - sizes, sizes))
        max_norm = norms[members].max()
        n_children = len(spans) - first_child
        nodes.append((start, size, radius, max_norm, first_child, n_children))
    return CoverTree(ids[order], points[order], *map(np.array, zip(*nodes)))


class DualTreeSearch:
    """Find the top ``k`` ``rows`` for each query, subject to a per-query minimum score ``floor``.

    Attributes:
        floor: Each query's score threshold: the higher of its initial value and its k-th score.
        scored: Number of inner products computed.
    """

    def __init__(
        self,
        queries: CoverTree,
        rows: CoverTree,
        k: int,
        floor: np.ndarray | None = None,
    ):
        self._queries = queries
        self._rows = rows
        self._k = k
        self.floor = (
            np.full(len(queries.ids), -np.inf) if floor is None else floor.copy()
        )
        self.scored = 0
        self._found = [_empty_matches()]
        self._descend(0, np.array([0]))

    def matches(self) -> Matches:
        query_idx, vec_id, score = map(np.concatenate, zip(*self._found))
        return Matches(self._queries.ids[query_idx], vec_id, score)

    def _descend(self, query_node: int, row_nodes: np.ndarray) -> None:
        """Search ``row_nodes`` for ``query_node``, expanding the larger-radius side first."""
        queries, rows = self._queries, self._rows
        ball = queries.balls(query_node)
        threshold = self.floor[queries.members(query_node)].min()
        min_radius = ball.radius if queries.children[query_node] else -1
        while True:
            bounds = rows.balls(row_nodes).best_product(ball)
            row_nodes = row_nodes[~(bounds < threshold)]
            bounds = bounds[~(bounds < threshold)]
            to_expand = (rows.children[row_nodes] > 0) & (
                rows.radius[row_nodes] > min_radius
            )
            if not to_expand.any():
                break
            children = ranges(
                rows.first_child[row_nodes[to_expand]],
                rows.children[row_nodes[to_expand]],
            )
            row_nodes = np.concatenate([row_nodes[~to_expand], children])
        if not queries.children[query_node]:
            best_first = np.argsort(-bounds)
            self._score(
                queries.members(query_node), row_nodes[best_first], bounds[best_first]
            )
        elif len(row_nodes):
            for child in range(queries.children[query_node]):
                self._descend(queries.first_child[query_node] + child, row_nodes)

    def _score(
        self, query_slice: slice, leaves: np.ndarray, bounds: np.ndarray
    ) -> None:
        queries = self._queries
        rows = self._rows
        floor = self.floor[query_slice]
        top_k = _empty_matches()
        for batch in batch_by_size(rows.size[leaves], _ROW_BATCH_SIZE):
            unpruned = leaves[batch][~(bounds[batch] < floor.min())]
            if not len(unpruned):
                break
            candidates = ranges(rows.start[unpruned], rows.size[unpruned])
            scores = queries.points[query_slice] @ rows.points[candidates].T
            self.scored += scores.size
            is_not_self = queries.ids[query_slice, None] != rows.ids[candidates]
            if len(candidates) > self._k and np.isinf(floor).any():
                # One of the k + 1 highest scores may be a self-match.
                np.maximum(
                    floor,
                    np.partition(scores, -self._k - 1)[:, -self._k - 1],
                    out=floor,
                )
            query, row = np.nonzero(is_not_self & (scores >= floor[:, None]))
            matches = Matches(
                query_slice.start + query, rows.ids[candidates[row]], scores[query, row]
            )
            top_k = Matches(*map(np.concatenate, zip(top_k, matches))).best(self._k)
            is_kth = top_k.ranks() == self._k
            self.floor[top_k.query_id[is_kth]] = top_k.score[is_kth]
        self._found.append(top_k)


def _empty_matches() -> Matches:
    return Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
