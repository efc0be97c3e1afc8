"""Learned space partitioning from a sample of vectors (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict which partitions contain a vector's neighbors.
"""

from typing import NamedTuple

import numpy as np

from jamprint.llm.training import Adam
from jamprint.llm.vectors import squared_distances

_NUM_NEIGHBORS = 10
_ROW_BATCH_SIZE = 512
_SPECTRAL_STEPS = 40
_SWAP_STEPS = 12

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 400
_TRAINING_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class Router(NamedTuple):
    """A network with one hidden layer whose inputs are standardized by ``center`` and ``scale``."""

    center: np.ndarray
    scale: float
    layers: list[np.ndarray]

    def likeliest(self, points: np.ndarray, top_k: int) -> np.ndarray:
        """Return the ``top_k`` partitions most likely to contain each point's neighbors."""
        _, logits = self.forward(points)
        return np.argsort(-logits, axis=1, kind="stable")[:, :top_k]

    def standardize(self, points: np.ndarray) -> np.ndarray:
        return (points[:, : len(self.center)] - self.center) / self.scale

    def forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w_hidden, b_hidden, w_output, b_output = self.layers
        hidden = np.maximum(self.standardize(points) @ w_hidden + b_hidden, 0)
        return hidden, hidden @ w_output + b_output


def fit_router(points: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Partition ``points`` and train a router to predict the partitions of each point's neighbors."""
    rng = np.random.default_rng(seed)
    dim = points.shape[1]
    layers = [
        rng.normal(0, dim**-0.5, (dim, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros((_HIDDEN_UNITS, num_partitions)),
        np.zeros(num_partitions),
    ]
    # Deduplicate: identical vectors are indistinguishable and would be each other's only neighbors.
    points = np.unique(points, axis=0)
    if min(len(points), num_partitions) < 2:
        return Router(np.zeros(dim), 1.0, layers)
    neighbors = build_knn_graph(points)
    partition_ids = balanced_partition(neighbors, num_partitions, rng)
    neighborhood_labels = np.column_stack([partition_ids, partition_ids[neighbors]])

    router = Router(points.mean(axis=0), points.var(axis=0).mean() ** 0.5, layers)
    optimizer = Adam(layers, _LEARNING_RATE, _TRAINING_STEPS)
    for batch in rng.integers(
        len(points), size=(_TRAINING_STEPS, _TRAINING_BATCH_SIZE)
    ):
        hidden, logits = router.forward(points[batch])
        grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        for labels in neighborhood_labels[batch].T:
            grad_logits[np.arange(_TRAINING_BATCH_SIZE), labels] -= (
                1 / neighborhood_labels.shape[1]
            )
        grad_logits /= _TRAINING_BATCH_SIZE
        grad_hidden = grad_logits @ layers[2].T * (hidden > 0)
        grad_w_hidden = (
            router.standardize(points[batch]).T @ grad_hidden
            + _WEIGHT_DECAY * layers[0]
        )
        grad_w_output = hidden.T @ grad_logits + _WEIGHT_DECAY * layers[2]
        optimizer.step(
            [
                grad_w_hidden,
                grad_hidden.sum(axis=0),
                grad_w_output,
                grad_logits.sum(axis=0),
            ]
        )
    return router


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the unsorted indices of each point's nearest neighbors, excluding the point itself."""
    k = min(_NUM_NEIGHBORS, len(points) - 1)
    centered = points - points.mean(axis=0)
    scaled = (centered / np.abs(centered).max()).astype(np.float32)
    neighbors = []
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        distances = squared_distances(scaled[start : start + _ROW_BATCH_SIZE], scaled)
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbors.append(np.argpartition(distances, k - 1)[:, :k].copy())
    return np.concatenate(neighbors)


def balanced_partition(
    neighbors: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition by recursive bisection. Sizes differ by at most one node."""
    nodes = np.repeat(np.arange(len(neighbors)), neighbors.shape[1])
    edges = np.stack([nodes, neighbors.ravel()])
    sizes = np.bincount(np.arange(len(neighbors)) % num_partitions)
    return _split(np.hstack([edges, edges[::-1]]), sizes, rng)


def _split(
    edges: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    partition_ids = np.zeros(sizes.sum(), int)
    if len(sizes) > 1:
        mid = len(sizes) // 2
        is_left = _bisect(edges, len(partition_ids), sizes[:mid].sum(), rng)
        for mask, start, stop in ((is_left, 0, mid), (~is_left, mid, len(sizes))):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            partition_ids[mask] = start + _split(subgraph_edges, sizes[start:stop], rng)
    return partition_ids


def _bisect(
    edges: np.ndarray, num_nodes: int, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of ``size`` nodes with a small edge cut, using spectral bisection and node swaps."""

    def sum_over_neighbors(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], num_nodes)

    embedding = rng.normal(size=num_nodes)
    degree = sum_over_neighbors(np.ones(num_nodes)) + 2
    for _ in range(_SPECTRAL_STEPS):
        embedding = (sum_over_neighbors(embedding) + 2 * embedding) / degree
        embedding -= embedding.mean()
    side = np.where(np.argsort(np.argsort(embedding)) < size, 1.0, -1.0)

    # Moving adjacent nodes together invalidates their gains, so limit the swaps per step.
    max_swaps = min(size, num_nodes - size) // 8
    for _ in range(_SWAP_STEPS):
        gain = -side * sum_over_neighbors(side)
        ranked_nodes = np.argsort(-gain, kind="stable")
        pairs = np.stack(
            [ranked_nodes[side[ranked_nodes] == sign][:max_swaps] for sign in (1, -1)]
        )
        side[pairs[:, gain[pairs].sum(axis=0) > 0]] *= -1
    return side > 0
