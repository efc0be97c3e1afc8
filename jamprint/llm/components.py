"""Connected components of an arbitrary graph, by iterative contraction.

In each step, every node merges into the lowest-ranked node among itself and its neighbours, with a
different ranking per step. Each step is expected to remove a constant fraction of the nodes, so
even a long chain takes a logarithmic number of steps (Boegeholz, Brand and Todor, 2020). Adjacency
lists are never collected, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from jamprint.frames import exprs
from jamprint.llm.staging import materialize
from jamprint.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of edges ``(a, b)`` with its ``component``, the smallest reachable node.

    Self-loops and edges with a null endpoint are ignored. ``edges`` is read twice.
    """
    return _contract_graph(edges.filter("a != b").select("a", "b"), step=0)


def _contract_graph(edges: DataFrame, step: int) -> DataFrame:
    # Most components are stars around their smallest node; ranking by id contracts them in one step.
    rank = f"xxhash64(other, {step})" if step else "other"
    adjacency = "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    hubs = (
        edges.selectExpr(adjacency)
        .groupBy("node")
        .agg(*exprs(f"min_by(other, {rank}) AS hub"))
    )
    hubs = materialize(hubs, "hubs")
    # Label each merged node with its smallest member so that final labels are also the minimum.
    labels = hubs.groupBy("hub").agg(*exprs("min(node) AS component"))
    components = materialize(
        lookup_join(hubs, labels, ["hub"]).select("node", "component"), "components"
    )

    for endpoint in "ab":
        edges = _relabel_nodes(edges, endpoint, components)
    remaining_edges = materialize(
        edges.filter("a != b").select("a", "b").distinct(), "links"
    )
    if remaining_edges.isEmpty():
        return components
    return _relabel_nodes(
        components, "component", _contract_graph(remaining_edges, step + 1)
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    labels = components.selectExpr(f"node AS {column}", "component AS renamed")
    joined = lookup_join(df, labels, [column])
    return joined.withColumn(column, coalesce("renamed", column)).select(df.columns)
