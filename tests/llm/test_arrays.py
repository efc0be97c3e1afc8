"""Property-based tests for the array and text helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jamprint.llm.arrays import unique_with_inverse, pack, batch_by_size, unpack
from jamprint.llm.texts import split_words, texts_to_bytes
from tests.llm.support import reference_tokenize

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aZÉé🙂"), max_size=6
)
deterministic_settings = settings(derandomize=True, database=None, deadline=None)


@deterministic_settings
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


@deterministic_settings
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_unique_with_inverse_deduplicates_and_reconstructs_input(numbers):
    unique, inverse = unique_with_inverse(np.array(numbers, np.uint64))
    assert unique.tolist() == sorted(set(numbers))
    assert unique[inverse].tolist() == numbers


@deterministic_settings
@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_batch_by_size_covers_all_rows_within_size_limit(sizes, max_size):
    batches = [
        sizes[batch_slice]
        for batch_slice in batch_by_size(np.array(sizes, int), max_size)
    ]
    assert sum(batches, []) == sizes
    assert all(len(batch) == 1 or sum(batch) <= max_size for batch in batches)


@deterministic_settings
@given(TEXTS_STRATEGY)
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = words.vocabulary.take(words.ids).to_pylist()
    actual = [
        tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [reference_tokenize(text) for text in texts]


@deterministic_settings
@given(TEXTS_STRATEGY)
def test_texts_to_bytes_handles_sliced_array(texts):
    data, offsets = texts_to_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        data[start:stop].tobytes().decode() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [text or "" for text in texts]
