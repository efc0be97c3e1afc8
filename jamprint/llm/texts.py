"""Word tokenization and array helpers for text columns. Null text is always treated as empty."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from jamprint.llm.arrays import lengths_to_offsets, batch_by_size

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 4 * 2**20


class Words(NamedTuple):
    """Texts encoded as ``ids`` into a local ``vocabulary``; text ``i`` starts at ``offsets[i]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def word_count(text_col: str) -> Column:
    """Count the words in ``text_col``."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets of each text."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a string array from :func:`texts_to_bytes` output without copying the bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_words(texts: pa.Array) -> Words:
    """Split ``texts`` into dictionary-encoded words, lowercasing ASCII letters only."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(pc.binary_length(tokens.values), 0)
    encoded = tokens.values.filter(is_word).dictionary_encode()
    word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    return Words(
        encoded.indices.to_numpy(), word_offsets[tokens.offsets], encoded.dictionary
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch ``texts`` into slices of about ``slice_bytes`` without splitting any text."""
    return batch_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def map_texts(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Column:
    """Compute a column of ``return_type`` from slices of the ``text`` column with an Arrow UDF.

    ``make_transform`` runs once per task and returns the function applied to each slice. Other
    columns stay in the JVM.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield pa.concat_arrays(
                [transform(texts[span]) for span in text_slices(texts)]
            )

    return arrow_udf(transform_batches, return_type)("text")
