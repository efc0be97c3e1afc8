"""An exact Jaccard self-join of documents on word shingles, with adaptive multi-match prefixes.

1. Count shingle frequencies across all documents and select each document's prefix
   (:mod:`jamprint.llm.shingles`). Most documents turn out to have no possible match.
2. Deduplicate identical sets, keeping one representative.
3. Partition the representatives into *cells* of bounded size, co-locating similar sets. A large
   family of near-duplicates is split across several cells.
4. Join cells on their prefix shingles, so a shingle shared by a whole cell takes only one row.
5. For each pair of cells, count the prefix matches between their sets and verify the candidates
   (:mod:`jamprint.llm.cells`). This emits one row per set rather than per pair, and the connected
   components are computed from those rows.

Counting every link among ``n`` distinct but similar texts takes ``n * n`` comparisons, run as
matrix products distributed across tasks. Computing only the components is cheaper: the cells of a
large family are first compared along a spanning tree, and sets connected this way are never
compared again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jamprint.frames import exprs, with_columns
from jamprint.functions.text import identifier
from jamprint.llm.arrays import keep_leading_bits
from jamprint.llm.cells import LINK_SCHEMA, link_similar_sets, prefix_shingles
from jamprint.llm.components import connected_components
from jamprint.llm.counting import Network
from jamprint.llm.shingles import SET_SCHEMA, describe_sets, compute_shingles
from jamprint.llm.staging import materialize
from jamprint.llm.word_blocks import BLOCK_BYTES, Block, map_with_totals, store_blocks
from jamprint.operators.joins import lookup_join

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
CELL_SHINGLES = 2**18

# A minimum cost per set bounds the number of sets in a cell.
_SIZE_COST_EXPR = "greatest(size, 256)"
# Frequencies are counted on truncated hashes. Collisions can only overcount, so no link is missed.
_SPARE_BITS = 8


def similarity_classes(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = True,
    cell_shingles: int = CELL_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A set holds 64-bit hashes of the distinct ``width``-word n-grams, with ASCII letters lowercased.
    A shorter text is a single shingle. A text that is null or has no words matches nothing. Rows
    with the same id belong to the same component, and rows with a null id are dropped.

    Args:
        documents: An integer ``doc_id`` and ``text``.
        count_links: Whether to compute ``n_links``. The components are exact either way.
        cell_shingles: Shingles per cell. Like ``block_bytes``, it affects only performance.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        connected component) and ``n_links`` (the number of other rows similar to it).
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            f"width must be positive and percent 1 to 100, got {width} and {percent}"
        )
    sets = materialize(
        _build_shingle_sets(documents, width, percent, block_bytes), "shingle-sets"
    )
    unique_sets = materialize(
        sets.filter("digest IS NOT NULL")
        .groupBy("digest", "family", "size")
        .agg(
            *exprs("min(doc_id) AS node", "count(*) AS copies", "false AS is_connected")
        ),
        "equal-sets",
    )
    if not count_links:
        unique_sets = _merge_large_connected_groups(
            sets, unique_sets, percent, cell_shingles
        )
    cells = _pack_cells(sets, unique_sets, cell_shingles)
    matches = _compare_cells(cells, _find_candidate_cell_pairs(cells), percent)

    link_counts = matches.groupBy("digest").agg(*exprs("sum(partners) AS partners"))
    set_stats = unique_sets.join(link_counts, "digest", "left").selectExpr(
        "digest",
        "if(is_connected, family, node) AS anchor",
        "copies - 1 + coalesce(partners, 0) AS n_links",
    )
    members = lookup_join(
        sets.select("doc_id", "size", "digest"), set_stats, ["digest"]
    )
    edges = matches.select("a", "b").union(members.select("anchor", "doc_id"))
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return lookup_join(members, components, ["doc_id"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    If several rows share that id, keep the one whose text sorts last by code point. All rows with
    a null id are kept.
    """
    clusters = similarity_classes(documents, width, percent, count_links=False)
    flag_exprs = exprs("any(component_id != doc_id) AS goes", "count(*) > 1 AS repeats")
    duplicates = materialize(
        clusters.groupBy("doc_id").agg(*flag_exprs).filter("goes OR repeats"),
        "duplicates",
    )
    deduped = lookup_join(
        documents, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("NOT goes").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = lookup_join(documents, repeated_ids, ["doc_id"], "left_semi")
        last_row = expr("max_by(struct(*), coalesce(text, '')) AS row")
        deduped = deduped.unionByName(
            repeated_rows.groupBy("doc_id").agg(last_row).select("row.*")
        )
    return deduped.select(*map(identifier, documents.columns))


def _build_shingle_sets(
    documents: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    valid_docs = documents.selectExpr("CAST(doc_id AS BIGINT)", "text").filter(
        "doc_id IS NOT NULL"
    )
    blocks = store_blocks(valid_docs, block_bytes)
    bits = blocks.words.bit_length() + _SPARE_BITS

    def count_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            keep_leading_bits(compute_shingles(block, width).hashes, bits),
            return_counts=True,
        )

    def build_sets(block: Block, totals: np.ndarray) -> pa.Table:
        shingles = compute_shingles(block, width)
        _, key_idx = np.unique(
            keep_leading_bits(shingles.hashes, bits), return_inverse=True
        )
        return describe_sets(block.rows["doc_id"], shingles, totals[key_idx], percent)

    return map_with_totals(
        blocks, count_shingles, build_sets, SET_SCHEMA, Network.for_keys(blocks.words)
    )


def _merge_large_connected_groups(
    sets: DataFrame, unique_sets: DataFrame, percent: int, cell_shingles: int
) -> DataFrame:
    """Assign each large group found to be connected its own family, keyed by its smallest node."""
    oversized = lookup_join(
        unique_sets,
        _find_oversized_groups(unique_sets, "family", cell_shingles),
        ["family"],
        "left_semi",
    )
    if oversized.isEmpty():
        return unique_sets
    cells = _pack_cells(sets, oversized, cell_shingles)
    tree_pairs = cells.selectExpr(
        "cell AS guest", "xxhash64(family, part DIV 2) AS host"
    )
    edges = _compare_cells(cells, tree_pairs.filter("guest != host"), percent)
    clustered = unique_sets.join(connected_components(edges), "node", "left")
    with_parts = lookup_join(
        clustered,
        _find_oversized_groups(clustered, "component", cell_shingles),
        ["component"],
    )
    updates = {
        "is_connected": "parts IS NOT NULL",
        "family": "nvl2(parts, component, family)",
    }
    return materialize(
        with_columns(with_parts, **updates).select(unique_sets.columns), "equal-sets"
    )


def _find_oversized_groups(
    unique_sets: DataFrame, key: str, cell_shingles: int
) -> DataFrame:
    """Return the ``key`` values whose sets need several cells, with the cell count as ``parts``."""
    parts = expr(f"ceil(sum({_SIZE_COST_EXPR}) / {cell_shingles}) AS parts")
    return unique_sets.groupBy(key).agg(parts).filter("parts > 1")


def _pack_cells(
    sets: DataFrame, unique_sets: DataFrame, cell_shingles: int
) -> DataFrame:
    """Group ``sets`` into one row per ``cell``. Cells sharing a ``circle`` need not be compared."""
    assignments = lookup_join(
        unique_sets,
        _find_oversized_groups(unique_sets, "family", cell_shingles),
        ["family"],
    ).selectExpr(
        "node AS doc_id",
        "digest",
        "copies",
        "family",
        "is_connected",
        "pmod(xxhash64(digest), coalesce(parts, 1)) AS part",
    )
    agg_exprs = exprs(
        "xxhash64(family, part) AS cell",
        "xxhash64(family, if(every(is_connected), -1, part)) AS circle",
        "sum(size) AS weight",
        "min(matches) AS matches",
        "collect_set(struct(doc_id, digest, copies, size, matches, prefix, shared)) AS sets",
    )
    assigned_sets = lookup_join(
        sets.drop("family"), assignments, ["doc_id", "digest"], "inner"
    )
    return materialize(assigned_sets.groupBy("family", "part").agg(*agg_exprs), "cells")


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return the cell pairs with enough prefix matches. The smaller cell is the ``guest``."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array(list(map(prefix_shingles, batch["sets"])))
            yield batch.drop_columns(["sets"]).append_column("tokens", tokens)

    cell_cols = "cell", "circle", "weight", "matches"
    schema = (
        "cell BIGINT, circle BIGINT, weight BIGINT, matches INT, tokens ARRAY<BIGINT>"
    )
    prefixes = materialize(
        cells.select(*cell_cols, "sets").mapInArrow(extract_prefixes, schema),
        "prefixes",
    )
    inverted_index = prefixes.selectExpr(*cell_cols, "explode(tokens) AS token")
    # Join through distinct (token, circle) rows so the many cells of one circle are never paired.
    token_groups = inverted_index.select("token", "circle").distinct()
    probes = inverted_index.selectExpr(
        "token", f"struct({', '.join(cell_cols)}) AS guest"
    )
    return (
        probes.join(token_groups.hint("merge"), "token")
        .filter("guest.circle != circle")
        .join(inverted_index.hint("merge"), ["token", "circle"])
        .filter("(guest.weight, guest.cell) < (weight, cell)")
        .groupBy(*exprs("guest.cell AS guest", "cell AS host"))
        .agg(*exprs("count(*) >= min(least(guest.matches, matches)) AS is_candidate"))
        .filter("is_candidate")
    )


def _compare_cells(cells: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Find links within each cell and between the ``guest`` and ``host`` cells of each pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                link_similar_sets(left, right, percent)
                for left, right in zip(*batch.columns)
            ]
            yield from pa.Table.from_batches(links).combine_chunks().to_batches()

    for side in ("guest", "host"):
        cell_sets = cells.selectExpr(f"cell AS {side}", f"sets AS {side}s")
        pairs = pairs.join(cell_sets.hint("merge"), side)
    self_pairs = cells.filter("size(sets) > 1").selectExpr("sets", "NULL")
    comparisons = pairs.select("hosts", "guests").union(self_pairs)
    return materialize(comparisons.mapInArrow(compare, LINK_SCHEMA), "similar-sets")
