"""Tests for the Jaccard similarity join (checked against brute force) and connected components."""

import random

import numpy as np
import pytest

from jamprint.frames import create_literal_df
from jamprint.llm import jaccard, queries
from jamprint.llm.components import connected_components
from jamprint.llm.equivalents import NEAR_DUPLICATE_CLASSES_SQL
from jamprint.llm.jaccard import drop_near_duplicates, similarity_classes
from jamprint.llm.shingles import choose_prefix
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_table, collect_multiset, get_data_folder


def generate_overlapping_texts():
    """Generate exact and near-threshold duplicates, a long similarity chain and shared passages."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[generate_text(30, 0)] * 40]
    for group_seed, group_size in enumerate([2, 3, 5, 8, 90], start=1):
        for _ in range(group_size):
            words = generate_words(100, group_seed)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(100)] = rng.choice("xyz")
            texts.append(" ".join(words[: rng.randint(85, 100)]))
    chain_words = generate_words(400, 10)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    passages = [generate_text(25, seed) for seed in range(20, 24)]
    texts += [
        " ".join([*rng.sample(passages, 2), generate_text(i % 12, i)])
        for i in range(80)
    ]
    rng.shuffle(texts)
    return texts


def test_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    expected = run_sql(
        NEAR_DUPLICATE_CLASSES_SQL, documents=f"{folder}/documents.parquet"
    )
    assert_same_table(queries.near_duplicate_classes(spark, folder).toArrow(), expected)


@pytest.mark.parametrize("sizes", [{}, {"cell_shingles": 2000, "block_bytes": 20_000}])
def test_finds_all_similar_pairs_regardless_of_cell_and_block_size(spark, sizes):
    documents = with_clashing_columns(
        make_documents_df(spark, generate_overlapping_texts())
    )
    expected = run_sql(
        NEAR_DUPLICATE_CLASSES_SQL, documents=documents.select("doc_id", "text")
    )
    assert_same_table(similarity_classes(documents, **sizes).toArrow(), expected)


def test_components_are_exact_without_link_counts(spark):
    documents = make_documents_df(spark, generate_overlapping_texts())
    expected = run_sql(NEAR_DUPLICATE_CLASSES_SQL, documents=documents).drop_columns(
        ["n_links"]
    )
    classes = similarity_classes(documents, count_links=False, cell_shingles=2000)
    assert_same_table(classes.toArrow(), expected)


def test_large_group_compares_cells_only_along_spanning_tree(spark, monkeypatch):
    original_compare = jaccard._compare_cells
    input_counts = []

    def compare_spy(cells, pairs, percent):
        input_counts.append((cells.count(), pairs.count()))
        return original_compare(cells, pairs, percent)

    monkeypatch.setattr(jaccard, "_compare_cells", compare_spy)
    documents = make_documents_df(
        spark, [f"{generate_text(80, 1)} {i}" for i in range(1000)]
    )
    classes = similarity_classes(documents, count_links=False, cell_shingles=8000)
    assert collect_multiset(classes.select("component_id")) == {(0,): 1000}
    assert input_counts == [(32, 31), (32, 0)]


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c", "A b c d", "k l m n o p q", "k l m n o x"]
    classes = similarity_classes(make_documents_df(spark, texts), width=1)
    assert sorted(classes.collect()) == [
        (0, 3, 0, 1),
        (1, 4, 0, 1),
        (2, 7, 2, 0),
        (3, 6, 3, 0),
    ]


def test_prefix_is_extended_only_while_cost_decreases():
    assert choose_prefix(np.array([2] * 26 + [10**6] * 74), 75) == (26, 1)
    assert choose_prefix(np.array([3] * 29 + [10**6] * 71), 75) == (29, 4)
    length, matches = choose_prefix(np.full(100, 50), 75)
    assert matches > 4 and length == 25 + matches
    assert choose_prefix(np.array([9]), 75) == (1, 1)


@pytest.mark.usefixtures("nothing_is_small")
def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(50, 1)
    other_text = generate_text(50, 2)
    expected_rows = [
        (1, text, "a"),
        (4, other_text, None),
        (5, None, "a"),
        (6, "", "a"),
        (None, text, "a"),
    ]
    duplicates = [(2, text, "b"), (3, f"{text} more", "c"), (4, other_text, None)]
    documents = with_clashing_columns(
        create_literal_df(spark, expected_rows + duplicates, DOCUMENT_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_multiset(deduplicated_df) == collect_multiset(
        with_clashing_columns(create_literal_df(spark, expected_rows, DOCUMENT_SCHEMA))
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    classes = similarity_classes(make_documents_df(spark, texts))
    assert sorted(classes.collect()) == [
        (doc_id, 0, doc_id, 0) for doc_id in range(len(texts))
    ]


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(10, 310), 300)
    edges = [*zip(chain, chain[1:]), *((1999, leaf) for leaf in range(1000, 1500))]
    edges_df = create_literal_df(
        spark, [*edges, (5, 5), (6, None), edges[0]], "a BIGINT, b BIGINT"
    )
    expected = {node: 10 if node < 1000 else 1000 for edge in edges for node in edge}
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())
