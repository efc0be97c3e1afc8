"""Exact top-k inner-product search with dual cover trees.

Queries and rows are indexed together: one set of well-separated pivots forms the top level of both
trees, and each block of a pivot's cell has its own :mod:`jamprint.llm.cover_tree`. A query block
first searches one block of its own cell, which gives each query a lower bound on its k-th score.
Cells whose covering radius rules out even the lowest of these bounds are pruned before the
shuffle, and the same rule prunes node pairs within the blocks that are compared.

Pruning depends on the data. If it has no structure, every pair of blocks is compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr

from jamprint.llm.cover_tree import (
    LEAF_POINTS,
    Balls,
    CoverTree,
    DualTreeSearch,
    build_tree,
    select_cover_centers,
)
from jamprint.llm.vectors import (
    BLOCK_ROWS,
    Blocks,
    Matches,
    Vectors,
    as_matrix,
    dump_arrays,
    load_arrays,
    pack_blocks,
    rank_matches,
    route_to_cells,
    squared_distances,
    prepare_vectors,
    visit,
)

MAX_CELLS = 1024
_SAMPLE_PER_CELL = 16


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    leaf_points: int = LEAF_POINTS,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Return up to ``k`` rows with the highest inner product per query, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Rows with a null id, a null vector or a null or
    non-finite component are ignored. Ids are deduplicated, keeping the vector that sorts first.
    Shorter vectors are zero-padded. Scores are doubles, so for integer vectors they are exact
    below 2**53. The remaining arguments affect only performance; pivots are selected from a sample
    of 16 rows per cell, for at most ``max_cells`` cells.

    Returns:
        ``query_id``, one-based ``rank`` (ties go to the smaller id), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    sides = prepare_vectors(queries), prepare_vectors(rows)
    width = max(side.width for side in sides)
    query_vectors, row_vectors = (side._replace(width=width) for side in sides)
    pivots = _select_pivots(
        row_vectors, min(row_vectors.count // block_rows + 1, max_cells)
    )
    cell = route_to_cells(
        lambda points: squared_distances(points, pivots).argmin(axis=1)[:, None], width
    )
    build_index = partial(build_tree, leaf_points=leaf_points)
    query_trees = pack_blocks(query_vectors, cell, build_index, block_rows)
    row_trees = pack_blocks(row_vectors, cell, build_index, block_rows)

    def search(probe: list[np.ndarray], row_block: list[np.ndarray]) -> Matches:
        return DualTreeSearch(
            CoverTree(*probe[1:]), CoverTree(*row_block), k, probe[0]
        ).matches()

    probes = _plan_cell_probes(
        query_trees, row_trees, _compute_bounding_balls(row_trees, pivots), k
    )
    return rank_matches(visit(row_trees, probes, search), k, "DESC")


def _select_pivots(vectors: Vectors, count: int) -> np.ndarray:
    if not vectors.count:
        return np.zeros((1, vectors.width))
    sample = as_matrix(
        vectors.sample(_SAMPLE_PER_CELL * count).toArrow()["vector"], vectors.width
    )
    return sample[select_cover_centers(sample, 0, count)[0]]


def _compute_bounding_balls(trees: Blocks, pivots: np.ndarray) -> Balls:
    """Compute the ball around each pivot that covers all rows in its cell."""

    @arrow_udf("array<double>")
    def compute_extents(cells: pa.Array, blocks: pa.Array) -> pa.Array:
        results = []
        for cell, block in zip(cells.to_pylist(), blocks):
            tree = CoverTree(*load_arrays(block.as_py()))
            results.append(
                [
                    np.linalg.norm(tree.points - pivots[cell], axis=1).max(),
                    tree.reach[0],
                ]
            )
        return pa.array(results)

    extents = trees.table.select(
        "cell", compute_extents("cell", "arrays").alias("extent")
    )
    balls = Balls(pivots, np.zeros(len(pivots)), np.zeros(len(pivots)))
    max_extents = extents.groupBy("cell").agg(
        expr("max(extent[0])"), expr("max(extent[1])")
    )
    for cell, radius, max_norm in max_extents.collect():
        balls.radius[cell], balls.reach[cell] = radius, max_norm
    return balls


def _plan_cell_probes(
    query_trees: Blocks, row_trees: Blocks, cells: Balls, k: int
) -> DataFrame:
    """Emit each query block and its score thresholds once per cell that cannot be pruned."""

    @arrow_udf("arrays BINARY, cells ARRAY<BIGINT>")
    def plan_probes(query_blocks: pa.Array, seed_blocks: pa.Array) -> pa.Array:
        plans = []
        for query_block, seed_block in zip(query_blocks, seed_blocks):
            tree = CoverTree(*load_arrays(query_block.as_py()))
            floor = np.full(len(tree.ids), -np.inf)
            if seed_block.is_valid:
                floor = DualTreeSearch(
                    tree, CoverTree(*load_arrays(seed_block.as_py())), k
                ).floor
            to_probe = np.zeros(len(cells.center), bool)
            for leaf in np.flatnonzero(tree.children == 0):
                to_probe |= ~(
                    cells.best_product(tree.balls(leaf))
                    < floor[tree.members(leaf)].min()
                )
            plans.append(
                {
                    "arrays": dump_arrays([floor, *tree]),
                    "cells": np.flatnonzero(to_probe),
                }
            )
        return pa.array(plans)

    seed_probes = query_trees.table.withColumnRenamed("arrays", "queries")
    seed_probes = row_trees.with_parts(seed_probes, "left").withColumn(
        "part", col("part") % col("parts")
    )
    planned = row_trees.join(seed_probes, "left").select(
        plan_probes("queries", "arrays").alias("plan")
    )
    return planned.select(explode("plan.cells").alias("cell"), "plan.arrays")
