"""Test exact and approximate vector search against brute force."""

import math

import numpy as np
import pytest

from jamprint.frames import create_literal_df
from jamprint.llm import exact_search, queries
from jamprint.llm.cover_tree import DualTreeSearch, build_tree
from jamprint.llm.equivalents import QUANTIZED_TOP_MATCHES_SQL
from jamprint.llm.exact_search import top_inner_products
from jamprint.llm.neighbors import build_index
from jamprint.llm.partitions import balanced_partition, build_knn_graph
from jamprint.llm.tables import read_table
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    make_embeddings_df,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_table, get_data_folder

EDGE_CASE_ROWS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, [2.0]),
    (1, [9.0, 9.0]),
    (2, [2.0, 0.0]),
    (3, [0.0, -0.0]),
    (4, None),
    (5, [1.0, None]),
    (6, [math.nan, 1.0]),
    (7, [-math.inf, 1.0]),
    (8, []),
    (None, [5.0, 5.0]),
]


def clustered(num_points, width=6, clusters=12, noise=2):
    """Generate clustered points, rounded to integer coordinates so that ties are common."""
    rng = np.random.default_rng(0)
    centers = rng.normal(0, 30, (clusters, width))
    return np.rint(rng.normal(centers[rng.integers(clusters, size=num_points)], noise))


def brute_force_top_k(scores, query_ids, k):
    """Return each query's top k matches by descending score, then id, excluding self-matches."""
    return [
        (query_id, rank, vec_id, scores[i, vec_id])
        for i, query_id in enumerate(query_ids)
        for order in [np.argsort(-scores[i], kind="stable")]
        for rank, vec_id in enumerate(order[order != query_id][:k], start=1)
    ]


def assert_near_neighbors(matches, points, query_ids, k):
    distances = np.linalg.norm(points[query_ids, None] - points, axis=2)
    expected = brute_force_top_k(-distances, query_ids, k)
    assert [row[:2] for row in matches] == [row[:2] for row in expected]
    assert matches == sorted(
        matches, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    exact_distances = [
        distances[query_ids.index(row.query_id), row.vec_id] for row in matches
    ]
    assert [row.score for row in matches] == pytest.approx(exact_distances, rel=1e-12)
    recall = len({row[::2] for row in matches} & {row[::2] for row in expected}) / len(
        expected
    )
    assert recall >= 0.9
    return recall


def test_exact_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.1")
    expected = run_sql(
        QUANTIZED_TOP_MATCHES_SQL, embeddings=f"{folder}/embeddings.parquet"
    )
    assert_same_table(queries.quantized_top_matches(spark, folder).toArrow(), expected)


@pytest.mark.parametrize("k", [1, 7])
def test_exact_search_prunes_cells_and_splits_skewed_cells(spark, monkeypatch, k):
    original_visit = exact_search.visit
    visit_stats = []

    def visit_spy(blocks, visitors, search):
        visit_stats.extend([visitors.count(), blocks.parts])
        return original_visit(blocks, visitors, search)

    monkeypatch.setattr(exact_search, "visit", visit_spy)
    points = clustered(1500)
    points[::3] = points[0]
    embeddings = make_embeddings_df(spark, points)
    query_ids = range(0, 1500, 5)
    matches = top_inner_products(
        embeddings.filter("vec_id % 5 = 0"),
        embeddings,
        k,
        block_rows=128,
        leaf_points=8,
    )
    assert sorted(matches.collect()) == brute_force_top_k(
        points[query_ids] @ points.T, query_ids, k
    )
    num_probes, splits_per_cell = visit_stats
    assert (
        max(splits_per_cell.values()) > 1 and num_probes < len(splits_per_cell) ** 2 / 2
    )


def test_every_node_covers_its_points_and_most_pairs_are_pruned():
    points = clustered(4000)
    tree, query_tree = (
        build_tree(np.arange(count), points[:count], 16) for count in (4000, 400)
    )
    assert (points[tree.ids] == tree.points).all() and len(set(tree.ids)) == 4000
    for node, radius in enumerate(tree.radius):
        members = tree.points[tree.members(node)]
        assert np.linalg.norm(members - tree.balls(node).center, axis=1).max() == radius
    search = DualTreeSearch(query_tree, tree, 5)
    expected = brute_force_top_k(points[:400] @ points.T, range(400), 5)
    assert list(zip(*search.matches().best(5))) == [
        (row[0], *row[2:]) for row in expected
    ]
    assert search.scored < 0.4 * 400 * 4000


def test_exact_search_handles_edge_case_rows(spark):
    embeddings = with_clashing_columns(
        create_literal_df(spark, EDGE_CASE_ROWS, EMBEDDING_SCHEMA)
    )
    matches = top_inner_products(
        embeddings.filter("vec_id IN (0, 4, 6)"), embeddings, 9
    )
    assert sorted(matches.collect()) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 3, 0),
        (0, 4, 8, 0),
    ]
    assert top_inner_products(embeddings, embeddings.limit(0), 3).isEmpty()
    assert top_inner_products(embeddings.limit(0), embeddings, 3).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_query_recall_is_at_least_90_percent(spark, scale):
    rows = (
        read_table(spark, get_data_folder(scale), "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    points = np.array([row.embedding for row in rows])
    matches = sorted(
        queries.nearest_embeddings(spark, get_data_folder(scale)).collect()
    )
    assert_near_neighbors(matches, points, range(0, len(points), 100), 10)


def test_clustered_vectors_are_fully_indexed_and_need_few_probes(spark):
    points = clustered(6000, width=16, clusters=40, noise=5)
    points[::3] = points[0]
    embeddings = make_embeddings_df(spark, points)
    index = build_index(embeddings, 10, sample_rows=1500, block_rows=500)
    assert (
        sum(index.blocks.sizes.values()) == 6000
        and max(index.blocks.parts.values()) > 1
    )
    assert index.probes <= index.partitions / 8
    query_df = embeddings.filter("vec_id % 50 = 0")
    matches = sorted(index.search(query_df).collect())
    recall = assert_near_neighbors(matches, points, range(0, 6000, 50), 10)
    assert index.recall(query_df) == pytest.approx(recall)


def test_graph_partitions_are_balanced_with_small_edge_cut():
    rng = np.random.default_rng(0)
    neighbors = build_knn_graph(rng.random((1000, 2)))
    partition_ids = balanced_partition(neighbors, 7, rng)
    assert set(np.bincount(partition_ids)) == {142, 143}
    assert (partition_ids[neighbors] != partition_ids[:, None]).mean() < 0.2


def test_approximate_search_handles_edge_case_rows(spark):
    embeddings = with_clashing_columns(
        create_literal_df(spark, EDGE_CASE_ROWS, EMBEDDING_SCHEMA)
    )
    matches = build_index(embeddings, 9).search(embeddings.filter("vec_id != 2"))
    assert sorted(matches.collect()) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (1, 1, 2, 0),
        (1, 2, 0, 1),
    ]
    assert build_index(embeddings.limit(0), 3).search(embeddings).isEmpty()
