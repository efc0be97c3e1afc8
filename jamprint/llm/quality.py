"""Document quality scoring with a byte-level convolutional network.

Each text is split into overlapping chunks that cover all of its bytes. A convolution, max pooling
and a dense layer produce features for each chunk. These are mean- and max-pooled across chunks to
predict a single probability. The model needs no tokenizer and is language-agnostic.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from jamprint.llm.arrays import lengths_to_offsets, ranges, offsets_to_row_indices
from jamprint.llm.examples import (
    MAX_EXAMPLE_BYTES,
    MAX_EXAMPLES,
    Examples,
    fit_on_sample,
)
from jamprint.llm.texts import map_texts, texts_to_bytes
from jamprint.llm.training import Adam, sigmoid
from jamprint.settings import SEED

THRESHOLD = 0.3

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
# Pads texts that are shorter than a chunk. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_NUM_FILTERS = 32
_FILTER_WIDTH = 5
_NUM_FEATURES = 16

_TRAINING_STEPS = 500
_TRAINING_BATCH_SIZE = 32
_TRAINING_CHUNKS_PER_TEXT = 16
_LEARNING_RATE = 0.02

# Sized so that one batch of filter activations fits in the CPU cache.
_CHUNK_BATCH_SIZE = 16


class QualityModel(NamedTuple):
    """The network's weights. ``filters[k, b]`` is each filter's weight for byte b at offset k."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps each text to its probability of being high quality."""

        def score(texts: pa.Array) -> pa.Array:
            chunks, offsets = chunk_texts(texts)
            text_features = _mean_max_pool(self.traits(self.pool(chunks)), offsets)
            return pa.array(sigmoid(text_features @ self.output + self.output_bias))

        return score

    def responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (position, chunk, filter) for each batch of chunks."""
        output_len = CHUNK_BYTES - len(self.filters) + 1
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            by_position = chunks[start : start + _CHUNK_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            activations = self.filters[0].take(by_position[:output_len], axis=0)
            for offset in range(1, len(self.filters)):
                activations += self.filters[offset].take(
                    by_position[offset : offset + output_len], axis=0
                )
            yield activations

    def pool(self, chunks: np.ndarray) -> np.ndarray:
        """Max-pool each filter's activations within each chunk."""
        return np.concatenate([batch.max(axis=0) for batch in self.responses(chunks)])

    def traits(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the dense layer to compute per-chunk features."""
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = SEED,
) -> QualityModel:
    """Train the network on a bounded sample.

    If either class is missing from the sample, training is skipped and every text scores 0.5.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and ``label`` columns, where 1 means high quality.
        max_examples: See :func:`jamprint.llm.examples.fit_on_sample` for this and ``max_bytes``.
        seed: Random seed for weight initialization and example order.
    """
    train = partial(train_quality, seed=seed)
    return QualityModel(
        *fit_on_sample(train, documents, labels, max_examples, max_bytes)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add or replace column ``output`` with the probability that the full ``text`` is high quality.

    Rows are scored independently, without a shuffle. A null or empty text is one chunk of padding.
    """
    return documents.withColumn(output, map_texts(model.scorer, "double"))


def keep_good(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, leaving the schema unchanged."""
    return documents.filter(map_texts(model.scorer, "double") >= threshold)


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split ``texts`` into chunks, returning one row of bytes per chunk and per-text chunk offsets."""
    data, byte_offsets = texts_to_bytes(texts)
    lengths = np.diff(byte_offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_start // CHUNK_STRIDE) + 1
    offsets = lengths_to_offsets(counts)
    text_idx = offsets_to_row_indices(offsets)
    starts = np.minimum(
        ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE, last_start[text_idx]
    )
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[byte_offsets[text_idx] + starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING
    return chunks, offsets


def train_quality(examples: Examples, seed: int = SEED) -> QualityModel:
    """Minimize the log loss with Adam on class-balanced batches."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        rng.normal(0, 0.3, (_FILTER_WIDTH, 256, _NUM_FILTERS)).astype(np.float32),
        rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _NUM_FEATURES)),
        np.zeros(_NUM_FEATURES),
        np.zeros(2 * _NUM_FEATURES),
        np.zeros(1),
    )
    if not examples.has_both_labels():
        return model
    chunks, offsets = chunk_texts(examples.texts)
    class_indices = [
        np.flatnonzero(examples.labels == label) for label in (False, True)
    ]
    # Center the initial filters so that a typical chunk does not saturate the dense layer.
    mean_activation = model.pool(chunks[rng.integers(len(chunks), size=256)]).mean(
        axis=0
    )
    model.filters[:] -= mean_activation / _FILTER_WIDTH

    optimizer = Adam(model, _LEARNING_RATE, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        batch = np.concatenate(
            [
                rng.choice(indices, _TRAINING_BATCH_SIZE // 2)
                for indices in class_indices
            ]
        )
        sampled = [
            offsets[text_idx] + rng.permutation(num_chunks)[:_TRAINING_CHUNKS_PER_TEXT]
            for text_idx, num_chunks in zip(batch, offsets[batch + 1] - offsets[batch])
        ]
        bounds = lengths_to_offsets([len(chunk_indices) for chunk_indices in sampled])
        optimizer.step(
            compute_gradients(
                model, chunks[np.concatenate(sampled)], bounds, examples.labels[batch]
            )
        )

    neg_weight, pos_weight = (
        examples.weights[indices].sum() for indices in class_indices
    )
    return model._replace(
        output_bias=model.output_bias + np.log(pos_weight / neg_weight)
    )


def compute_gradients(
    model: QualityModel, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Compute the gradient of a batch's mean log loss with respect to each model weight."""
    maxima = [
        (batch.argmax(axis=0), batch.max(axis=0)) for batch in model.responses(chunks)
    ]
    max_positions, pooled = map(np.concatenate, zip(*maxima))
    features = model.traits(pooled)
    text_features = _mean_max_pool(features, offsets)
    grad_logit = (
        sigmoid(text_features @ model.output + model.output_bias) - labels
    ) / len(labels)

    text_idx = offsets_to_row_indices(offsets)
    grad_mean, grad_max = np.split(np.outer(grad_logit, model.output), 2, axis=1)
    is_max = features == text_features[text_idx, features.shape[1] :]
    ties = np.add.reduceat(is_max, offsets[:-1], dtype=np.int64)
    grad_features = (grad_mean / np.diff(offsets)[:, None])[text_idx] + is_max * (
        grad_max / ties
    )[text_idx]
    grad_hidden = grad_features * (1 - features**2)
    grad_pooled = grad_hidden @ model.hidden.T

    # Max pooling passes the gradient only to the bytes in each filter's argmax window.
    grad_filters = np.zeros(model.filters.shape)
    for offset, grad_slice in enumerate(grad_filters):
        input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
        np.add.at(
            grad_slice, (input_bytes, np.arange(grad_slice.shape[1])), grad_pooled
        )
    grad_output = text_features.T @ grad_logit, grad_logit.sum(keepdims=True)
    return QualityModel(
        grad_filters, pooled.T @ grad_hidden, grad_hidden.sum(axis=0), *grad_output
    )


def _mean_max_pool(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the mean and maximum of each feature across each text's chunks."""
    means = np.add.reduceat(features, offsets[:-1]) / np.diff(offsets)[:, None]
    return np.hstack([means, np.maximum.reduceat(features, offsets[:-1])])
