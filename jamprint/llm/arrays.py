"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ``values`` and the inverse indices that reconstruct the input.

    A stable sort only has to merge already sorted runs, and needs no hash table.
    """
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse = np.empty(len(values), np.int32)
    inverse[order] = is_first.cumsum(dtype=np.int32) - 1
    return sorted_values[is_first], inverse


def chain_hash(prefix_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Combine the hashes of a sequence's prefix and last word into a 64-bit hash."""
    # The multipliers and shifts come from SplitMix64.
    mixed = prefix_hash * np.uint64(0x9E3779B97F4A7C15) + word_hash
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def keep_leading_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Zero all but the most significant ``bits`` of ``hashes`` so that they compress better."""
    shift = np.uint64(max(64 - bits, 0))
    return hashes >> shift << shift


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard, one byte plane at a time."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    chunks = [bytes([width])]
    for plane in planes:
        chunks += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into unsigned 64-bit integers."""
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for position, plane in enumerate(planes):
        value_bytes[:, position] = plane
    return value_bytes.view("<u8").ravel()
