"""Connected components of a graph whose edges connect nearby grid cells.

Label propagation takes as many shuffles as the graph's diameter, which is large for roads. Instead,
each grid region is solved in a single task, and the few edges that cross region boundaries are
solved recursively in larger regions. The number of iterations depends only on the grid size, and
a task's input on the size of its region.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jamprint.frames import exprs
from jamprint.sources.workspace import materialize

LINKS_PER_TASK = 200_000

# A node id interleaves its three grid coordinates in three-bit digits, so dropping its lowest
# nine bits gives a region that is eight times as wide.
_DIGIT_BITS = 3
_DIGITS = 7
_REGION_STEP_BITS = 3 * _DIGIT_BITS
_INITIAL_REGION_BITS = 2 * _REGION_STEP_BITS
_GRID_BITS = _DIGITS * _REGION_STEP_BITS


def grid_node_expr(cell_coords: Sequence[str], cells_per_axis: float) -> str:
    """Build the node id expression for a cell with three non-negative grid coordinates."""
    if cells_per_axis > 2 ** (_DIGITS * _DIGIT_BITS):
        raise ValueError(
            f"a grid of {cells_per_axis:.0f} cells per axis is too fine to number"
        )
    digit_exprs = (
        f"shiftleft(shiftright({coordinate}, {_DIGIT_BITS * digit}) & {2**_DIGIT_BITS - 1}, "
        f"{_REGION_STEP_BITS * digit + _DIGIT_BITS * axis})"
        for digit in range(_DIGITS)
        for axis, coordinate in enumerate(cell_coords)
    )
    return f"({' | '.join(digit_exprs)})"


def connected_components(
    edges: DataFrame, graph_col: str, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest reachable node id.

    Args:
        edges: Pairs ``a`` and ``b`` of non-negative node ids whose high bits identify a region,
            such as those from :func:`grid_node_expr`.
        graph_col: Column that identifies separate graphs on the same grid.
        edges_per_task: Maximum number of cross-region edges to resolve in one final iteration.
    """
    return _compute_components(edges, graph_col, _INITIAL_REGION_BITS, edges_per_task)


def _compute_components(
    edges: DataFrame, graph_col: str, region_bits: int, edges_per_task: int
) -> DataFrame:
    # A node with edges in several regions has a root in each, so those roots must be merged.
    nodes = materialize(
        _find_roots_by_region(edges, graph_col, region_bits)
        .groupBy(graph_col, "node")
        .agg(*exprs("min(root) AS component", "collect_set(root) AS roots"))
    )
    boundary_edges = (
        nodes.selectExpr(graph_col, "component AS a", "explode(roots) AS b")
        .filter("a != b")
        .distinct()
    )
    num_remaining = boundary_edges.count()
    if not num_remaining:
        return nodes.drop("roots")
    next_region_bits = (
        _GRID_BITS
        if num_remaining <= edges_per_task
        else region_bits + _REGION_STEP_BITS
    )
    merged_components = _compute_components(
        boundary_edges, graph_col, next_region_bits, edges_per_task
    )
    component_mapping = merged_components.selectExpr(
        graph_col, "node AS component", "component AS merged"
    )
    return nodes.join(component_mapping, [graph_col, "component"], "left").selectExpr(
        graph_col, "node", "coalesce(merged, component) AS component"
    )


def _find_roots_by_region(
    edges: DataFrame, graph_col: str, region_bits: int
) -> DataFrame:
    def find_roots(region: pa.Table) -> pa.Table:
        endpoints = np.concatenate([region["a"].to_numpy(), region["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        a, b = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        graph_ids = pa.repeat(region[graph_col][0], len(nodes))
        return pa.table({graph_col: graph_ids, "node": nodes, "root": nodes[root]})

    region_edges = edges.selectExpr(
        graph_col, "a", "b", f"shiftright(a, {region_bits}) AS region"
    )
    schema = f"{graph_col} {dict(edges.dtypes)[graph_col]}, node BIGINT, root BIGINT"
    return region_edges.groupBy(graph_col, "region").applyInArrow(find_roots, schema)
