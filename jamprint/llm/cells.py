"""Compare the shingle sets of two cells in one task: prefix filtering, then verification."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from jamprint.llm.arrays import lengths_to_offsets, ranges, offsets_to_row_indices
from jamprint.llm.texts import texts_to_bytes

LINK_SCHEMA = "digest BINARY, partners BIGINT, a BIGINT, b BIGINT"

_MATRIX_ENTRIES = 2**22


class _Cell(NamedTuple):
    """Distinct ``sets``; set ``i`` has shared shingles ``shingles[starts[i]:starts[i + 1]]``."""

    sets: pa.StructArray
    shingles: np.ndarray
    starts: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return self.sets.field(name).to_numpy()

    def prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        return self.leading(self.column("prefix"))

    def whole(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.leading(np.diff(self.starts) * mask)

    def leading(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first ``lengths[i]`` shingles of each set as a flat array with offsets."""
        return self.shingles[ranges(self.starts[:-1], lengths)], lengths_to_offsets(
            lengths
        )


def _read_cell(sets: pa.ListScalar) -> _Cell:
    data, offsets = texts_to_bytes(sets.values.field("shared"))
    return _Cell(sets.values, data.view(np.int64), offsets // 8)


def prefix_shingles(sets: pa.ListScalar) -> np.ndarray:
    """Return the distinct shingles in the prefixes of a cell's ``sets``."""
    return np.unique(_read_cell(sets).prefixes()[0])


def link_similar_sets(
    left_sets: pa.ListScalar, right_sets: pa.ListScalar, percent: int
) -> pa.RecordBatch:
    """Find similar sets across two cells, or within one cell if ``right_sets`` is null.

    Each matched set is returned with its count of similar rows and an edge to its component root.
    """
    left = _read_cell(left_sets)
    right = _read_cell(right_sets) if right_sets.is_valid else left
    min_matches = np.minimum.outer(left.column("matches"), right.column("matches"))
    similar = _intersection_sizes(left.prefixes(), right.prefixes()) >= min_matches
    if right is left:
        similar = np.triu(similar, 1)
    overlap = _intersection_sizes(
        left.whole(similar.any(axis=1)), right.whole(similar.any(axis=0))
    )
    union = np.add.outer(left.column("size"), right.column("size")) - overlap
    similar &= 100 * overlap >= percent * union

    nodes, node_idx = np.unique(
        np.concatenate([left.column("doc_id"), right.column("doc_id")]),
        return_inverse=True,
    )
    rows, columns = np.nonzero(similar)
    roots = _find_component_roots(
        len(nodes), node_idx[rows], node_idx[len(similar) + columns]
    )
    link_counts = np.concatenate(
        [similar @ right.column("copies"), left.column("copies") @ similar]
    )
    digests = pa.concat_arrays([left.sets.field("digest"), right.sets.field("digest")])
    links = {
        "digest": digests,
        "partners": link_counts,
        "a": nodes[roots[node_idx]],
        "b": nodes[node_idx],
    }
    return pa.record_batch(links).filter(link_counts > 0)


def _intersection_sizes(*sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    (left, left_offsets), (right, right_offsets) = sides
    codes, distinct = pd.factorize(np.concatenate([left, right]))
    entries = [
        (offsets_to_row_indices(offsets), columns, len(offsets) - 1)
        for offsets, columns in zip(
            (left_offsets, right_offsets), np.split(codes, [len(left)])
        )
    ]
    overlaps = np.zeros([n_rows for _, _, n_rows in entries], np.int64)
    n_chunks = math.ceil(len(distinct) * max(overlaps.shape) / _MATRIX_ENTRIES)
    for chunk in range(n_chunks):
        matrices = []
        for rows, columns, n_rows in entries:
            in_chunk = columns % n_chunks == chunk
            matrices.append(
                np.zeros((n_rows, len(distinct) // n_chunks + 1), np.float32)
            )
            matrices[-1][rows[in_chunk], columns[in_chunk] // n_chunks] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
