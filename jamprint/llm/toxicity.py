"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Each sliding
window of words is compressed with both, and its *advantage* is the normalised difference between
the compressed sizes. A document is scored by its maximum advantage, so one insult in a long text
is not averaged away. The threshold is calibrated on out-of-fold scores.
"""

from collections.abc import Callable
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from jamprint.llm.arrays import offsets_to_row_indices
from jamprint.llm.examples import (
    MAX_EXAMPLE_BYTES,
    MAX_EXAMPLES,
    Examples,
    fit_on_sample,
)
from jamprint.llm.texts import (
    Words,
    bytes_to_texts,
    map_texts,
    split_words,
    texts_to_bytes,
)
from jamprint.llm.training import sigmoid
from jamprint.settings import SEED

THRESHOLD = 0.5

_TOXIC_DICTIONARY_BYTES = 2**15
_ORDINARY_DICTIONARY_BYTES = 2**19
_CALIBRATION_FOLDS = 3
_WINDOW_CACHE_SIZE = 2**19

# Prefix lengths used to group word forms by stem. The last length covers whole words.
_STEM_BYTES = (5, 6, 7, 64)
# Expected fraction of a discriminative word's occurrences that are in toxic documents.
_MIN_TOXIC_FRACTION = 0.98
# Approximate upper bound on the number of ordinary words flagged as discriminative by chance.
_EXPECTED_FALSE_POSITIVES = 10

# Zstandard stores very short input uncompressed and skips matching in any input's last 16 bytes.
_PADDING_BYTES = 32

_SPACE = pa.scalar(b" ", pa.large_binary())
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


class ToxicityModel(NamedTuple):
    """Two compression dictionaries and a sigmoid that maps an advantage of ``threshold`` to 0.5."""

    toxic: bytes = b""
    ordinary: bytes = b""
    window_words: int = 1
    threshold: float = 1.0
    steepness: float = 10.0

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps texts to toxicity probabilities."""
        max_advantage = self.worst_advantage()
        return lambda texts: pa.array(
            sigmoid(self.steepness * (max_advantage(texts) - self.threshold))
        )

    def worst_advantage(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps each text to its maximum window advantage (-1 if none)."""
        toxic_size_fn = _make_compressed_size_fn(self.toxic)
        ordinary_size_fn = _make_compressed_size_fn(self.ordinary)

        @lru_cache(_WINDOW_CACHE_SIZE)
        def score_window(window: bytes) -> float:
            toxic_size = toxic_size_fn(window)
            ordinary_size = ordinary_size_fn(window)
            return (ordinary_size - toxic_size) / max(ordinary_size, toxic_size, 1)

        def max_advantage(texts: pa.Array) -> np.ndarray:
            windows = _sliding_windows(
                _split_without_punctuation(texts), self.window_words
            )
            scores = np.array(list(map(score_window, windows.vocabulary.to_pylist())))
            max_scores = np.full(len(texts), -1.0)
            np.maximum.at(
                max_scores, offsets_to_row_indices(windows.offsets), scores[windows.ids]
            )
            return max_scores

        return max_advantage


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    window_words: int = 1,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train both dictionaries and calibrate the threshold on a bounded sample.

    If either class is missing from the sample, the model classifies every document as non-toxic.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``label``, where 1 means toxic.
        window_words: Words per window. Compressed sizes are whole bytes, so each ordinary word in
            a window dilutes the signal. Increase it only if toxicity comes from phrases rather
            than individual words.
        max_examples: See :func:`jamprint.llm.examples.fit_on_sample` for this and ``max_bytes``.
    """
    train_fn = partial(train_toxicity, window_words=window_words)
    return ToxicityModel(
        *fit_on_sample(train_fn, documents, labels, max_examples, max_bytes)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add or replace the ``output`` column with the toxicity probability of the full ``text``.

    Rows are scored independently, without a shuffle. Texts that are null or contain no words get
    the lowest score.
    """
    return documents.withColumn(output, map_texts(model.scorer, "double"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, limit: float = THRESHOLD
) -> DataFrame:
    """Keep only rows that score below ``limit``, leaving their columns unchanged."""
    return documents.filter(map_texts(model.scorer, "double") < limit)


def train_toxicity(examples: Examples, window_words: int = 1) -> ToxicityModel:
    """Train a model on ``examples`` and calibrate it on their out-of-fold scores."""
    if not examples.has_both_labels():
        return ToxicityModel()
    shuffle_keys = np.random.default_rng(SEED).random(len(examples.labels))
    folds = np.argsort(np.lexsort((shuffle_keys, examples.labels))) % _CALIBRATION_FOLDS
    advantages = np.empty(len(folds))
    for fold in np.unique(folds):
        fold_model = _train_dictionaries(examples.subset(folds != fold), window_words)
        advantages[folds == fold] = fold_model.worst_advantage()(
            examples.texts.filter(folds == fold)
        )
    threshold, steepness = _calibrate(advantages, examples)
    model = _train_dictionaries(examples, window_words)
    return model._replace(threshold=threshold, steepness=steepness)


def _train_dictionaries(examples: Examples, window_words: int) -> ToxicityModel:
    words = _split_without_punctuation(examples.texts)
    in_toxic = examples.labels[offsets_to_row_indices(words.offsets)]
    # Most of a toxic document is ordinary prose, so train only on its discriminative words.
    toxic_ids = words.ids[
        in_toxic & _flag_discriminative_words(words, in_toxic)[words.ids]
    ]
    toxic_samples = [
        _pad_window(word, 8) for word in words.vocabulary.take(toxic_ids).to_pylist()
    ]
    texts = pa.LargeListArray.from_arrays(
        words.offsets, words.vocabulary.take(words.ids)
    )
    ordinary_samples = pc.binary_join(
        texts.filter(~examples.labels), _SPACE
    ).to_pylist()
    ordinary_dict = _train_zstd_dictionary(ordinary_samples, _ORDINARY_DICTIONARY_BYTES)
    # Multi-word windows include ordinary words, which must cost the same under both dictionaries.
    shared_dict = ordinary_dict if window_words > 1 else b""
    toxic_dict = _train_zstd_dictionary(toxic_samples, _TOXIC_DICTIONARY_BYTES)
    return ToxicityModel(shared_dict + toxic_dict, ordinary_dict, window_words)


def _flag_discriminative_words(words: Words, in_toxic: np.ndarray) -> np.ndarray:
    """Flag vocabulary words whose stem is significantly overrepresented in toxic documents."""
    size = len(words.vocabulary)
    contexts = (
        offsets_to_row_indices(words.offsets),
        np.roll(words.ids, 1),
        np.roll(words.ids, -1),
    )

    def count_contexts(mask: np.ndarray) -> np.ndarray:
        # Duplicate passages have the same neighbouring words, so they count only once.
        pairs = (
            pc.unique(ctx[mask] * np.int64(size) + words.ids[mask]) for ctx in contexts
        )
        return np.min(
            [np.bincount(pair.to_numpy() % size, minlength=size) for pair in pairs], 0
        )

    toxic_counts = count_contexts(in_toxic)
    ordinary_counts = count_contexts(~in_toxic)
    base_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + ordinary_counts.sum() + 2
    )
    log_likelihood_ratio = toxic_counts * np.log(_MIN_TOXIC_FRACTION / base_rate)
    log_likelihood_ratio += ordinary_counts * np.log(
        (1 - _MIN_TOXIC_FRACTION) / (1 - base_rate)
    )
    is_discriminative = np.zeros(size, bool)
    for length in _STEM_BYTES:
        stems = (
            pc.binary_slice(words.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        stem_llr = np.bincount(stems, log_likelihood_ratio)
        is_discriminative |= stem_llr[stems] > np.log1p(
            len(stem_llr) / _EXPECTED_FALSE_POSITIVES
        )
    return is_discriminative & (log_likelihood_ratio > 0)


def _train_zstd_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to the raw samples as the dictionary.
        return b"".join(samples)[-size:]


def _make_compressed_size_fn(dict_bytes: bytes) -> Callable[[bytes], int]:
    """Return a function that measures a window's compressed size, excluding frame overhead."""
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=64, dict_size=len(dict_bytes), min_match=4
    )
    # Skip the dictionary's entropy tables so each unmatched byte measurably costs a full byte.
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    overhead = len(compress(bytes(_PADDING_BYTES)))
    return lambda window: len(compress(_pad_window(window))) - overhead


def _pad_window(window: bytes, padding: int = _PADDING_BYTES) -> bytes:
    return b" %b %b" % (window, bytes(padding))


def _calibrate(advantages: np.ndarray, examples: Examples) -> tuple[float, float]:
    """Choose the threshold by lowest weighted error, then the steepness by lowest log loss."""
    levels, level_idx = np.unique(advantages, return_inverse=True)
    signs = np.where(examples.labels, 1, -1)
    # Raising the threshold past a level makes its toxic texts false negatives and its ordinary
    # texts true negatives.
    errors = np.cumsum(np.bincount(level_idx, signs * examples.weights))
    candidate_thresholds = (levels + np.append(levels[1:], levels[-1] + 1)) / 2
    threshold = max(candidate_thresholds[errors.argmin()], 1e-3)
    slopes = np.geomspace(2, 40, 14)
    margins = np.outer(slopes, signs * (advantages - threshold))
    return float(threshold), float(
        slopes[(np.logaddexp(0, -margins) @ examples.weights).argmin()]
    )


def _split_without_punctuation(texts: pa.Array) -> Words:
    data, offsets = texts_to_bytes(texts)
    words = split_words(bytes_to_texts(_PUNCTUATION_TO_SPACE[data], offsets))
    return words._replace(vocabulary=words.vocabulary.cast(pa.large_binary()))


def _sliding_windows(words: Words, width: int) -> Words:
    """Return the window of ``width`` words starting at each word, truncated at the end of a text."""
    if width == 1:
        return words
    positions = np.arange(len(words.ids))
    remaining = words.offsets[1:][offsets_to_row_indices(words.offsets)] - positions
    columns = (
        pa.array(np.roll(words.ids, -step), mask=remaining <= step)
        for step in range(width)
    )
    parts = map(words.vocabulary.take, columns)
    encoded = pc.binary_join_element_wise(
        *parts, _SPACE, null_handling="skip"
    ).dictionary_encode()
    return Words(encoded.indices.to_numpy(), words.offsets, encoded.dictionary)
