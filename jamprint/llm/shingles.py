"""Word shingle sets, ordered by ascending document frequency for adaptive prefix filtering.

Two sets that meet the similarity threshold must share a shingle in their prefixes. If both prefixes
are extended by ``m - 1`` shingles, they must share ``m``. A longer prefix costs more to look up but
yields fewer false positives, so each set uses the prefix length with the lowest estimated cost
(Wang, Li and Feng, 2012).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from jamprint.llm.arrays import (
    chain_hash,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
)
from jamprint.llm.word_blocks import Block

MAX_MATCHES = 12

SET_SCHEMA = (
    "doc_id BIGINT, size BIGINT, digest BINARY, family BIGINT, matches INT, prefix INT, "
    "shared BINARY"
)
_SET_METADATA_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "family": pa.int64(),
        "matches": pa.int32(),
        "prefix": pa.int32(),
        "shared": pa.binary(),
    }
)


class Shingles(NamedTuple):
    """Sorted, distinct shingle ``hashes`` per document; document ``i`` starts at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def compute_shingles(block: Block, width: int) -> Shingles:
    """Hash and deduplicate each document's shingles of ``width`` words.

    A text shorter than ``width`` yields one shingle, and an empty text yields none.
    """
    lengths = np.diff(block.offsets)
    counts = np.minimum(lengths, np.maximum(lengths - width + 1, 1))
    starts = ranges(block.offsets[:-1], counts)
    doc_idx = offsets_to_row_indices(lengths_to_offsets(counts))
    word_hashes = np.pad(block.hashes[block.ids], (0, width))
    hashes = np.zeros(len(starts), np.uint64)
    doc_lengths = lengths[doc_idx]
    for step in range(width):
        hashes = chain_hash(hashes, word_hashes[starts + step] * (step < doc_lengths))

    for doc_hashes in np.split(hashes, np.cumsum(counts)):
        doc_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return Shingles(
        hashes[is_first],
        lengths_to_offsets(np.bincount(doc_idx[is_first], minlength=len(counts))),
    )


def describe_sets(
    doc_ids: pa.ChunkedArray,
    shingles: Shingles,
    doc_freqs: np.ndarray,
    threshold_pct: int,
) -> pa.Table:
    """Build one :data:`SET_SCHEMA` row per document, given each shingle's document frequency.

    Shingles unique to a document only count towards ``size``. A set with too many of them cannot
    meet the similarity threshold, so its metadata columns are null. All other sets get:

    - ``shared``: the non-unique shingles, rarest first; the first ``prefix`` are in the prefix;
    - ``matches``: the number of prefix shingles a candidate must share;
    - ``digest``: a hash that is equal for identical sets;
    - ``family``: a key that is likely equal for similar sets, used only to co-locate them.
    """
    sizes = np.diff(shingles.offsets)
    shared_counts = np.diff(lengths_to_offsets(doc_freqs > 1)[shingles.offsets])
    metadata = [None] * len(sizes)
    for row in np.flatnonzero(
        (sizes > 0) & (100 * shared_counts >= threshold_pct * sizes)
    ):
        span = slice(*shingles.offsets[row : row + 2])
        metadata[row] = _describe_set(
            shingles.hashes[span], doc_freqs[span], threshold_pct
        )
    columns = dict(
        zip(_SET_METADATA_TYPE.names, pa.array(metadata, _SET_METADATA_TYPE).flatten())
    )
    return pa.table({"doc_id": doc_ids, "size": sizes, **columns})


def choose_prefix(doc_freqs: np.ndarray, threshold_pct: int) -> tuple[int, int]:
    """Return the lowest-cost prefix length and its required match count.

    ``doc_freqs`` must be sorted in ascending order. Each prefix shingle costs one lookup per other
    document that contains it. Dividing the lookups by the required matches bounds the number of
    candidates, and verifying a candidate costs the size of the set.
    """
    size = len(doc_freqs)
    min_overlap = -(-threshold_pct * size // 100)
    matches = np.arange(1, min(min_overlap, MAX_MATCHES) + 1)
    prefix_lengths = size - min_overlap + matches
    lookup_costs = np.cumsum(doc_freqs[: prefix_lengths[-1]] - 1)[prefix_lengths - 1]
    max_candidates = np.minimum.accumulate(lookup_costs // matches)
    best = np.argmin(lookup_costs + max_candidates * size)
    return int(prefix_lengths[best]), int(matches[best])


def _describe_set(
    hashes: np.ndarray, doc_freqs: np.ndarray, threshold_pct: int
) -> tuple:
    digest = xxhash.xxh3_128_digest(hashes.tobytes())
    freq_order = np.argsort(doc_freqs, kind="stable")
    hashes = hashes[freq_order].view(np.int64)
    doc_freqs = doc_freqs[freq_order]
    prefix_length, matches = choose_prefix(doc_freqs, threshold_pct)
    num_singletons = int(np.searchsorted(doc_freqs, 2))
    # Shingles near the median frequency come from the main content, not edits or boilerplate.
    median_freq = doc_freqs[(num_singletons + len(hashes)) // 2]
    family = hashes[
        (2 * doc_freqs > median_freq) & (doc_freqs <= 2 * median_freq)
    ].min()
    return (
        digest,
        family,
        matches,
        prefix_length - num_singletons,
        hashes[num_singletons:].tobytes(),
    )
