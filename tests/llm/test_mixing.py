"""Test source mixing against a sequential implementation of weighted fair queuing."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from jamprint.frames import create_literal_df
from jamprint.llm import queries
from jamprint.llm.mixing import (
    assign_round_robin_weights,
    mix_documents,
    plan_mix,
    running_total,
)
from jamprint.settings import SEED
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    reference_tokenize,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, get_data_folder, get_executed_plan

WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def test_plan_matches_weighted_fair_queuing(spark):
    sources = (
        ["big"] * 150 + ["mid"] * 40 + [None] * 30 + ["tiny"] * 3 + ["unweighted"] * 5
    )
    rows = [
        (doc_id, generate_text(doc_id % 23, doc_id), source)
        for doc_id, source in enumerate(sources)
    ]
    documents = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    weights = {"big": 1.0, "mid": 2.0, None: 1.0, "tiny": 3.0}

    queue, source_tokens = [], Counter()
    for row in documents.orderBy(xxhash64("doc_id", lit(SEED))).collect() * 3:
        if row.source in weights and (num_tokens := len(reference_tokenize(row.text))):
            source_tokens[row.source] += num_tokens
            finish_time = source_tokens[row.source] / weights[row.source]
            queue.append((finish_time, row.source or "", row.doc_id, num_tokens))
    budget = sum(len(reference_tokenize(text)) for _, text, _ in rows)
    cumulative_tokens = 0
    positions = {doc_id: [] for doc_id, _, _ in rows}
    for _, _, doc_id, num_tokens in sorted(queue):
        if (cumulative_tokens := cumulative_tokens + num_tokens) <= budget:
            positions[doc_id].append(cumulative_tokens - num_tokens)

    weights_df = create_literal_df(spark, list(weights.items()), WEIGHT_SCHEMA)
    plan = plan_mix(
        with_clashing_columns(documents).repartition(7), weights_df
    ).collect()
    assert {row.doc_id: row.positions for row in plan} == positions
    assert all(row.taken == row.size * len(row.positions) for row in plan)
    unit_target = (budget - source_tokens["tiny"]) / 4
    targets = {
        "big": unit_target,
        "mid": 2 * unit_target,
        None: unit_target,
        "tiny": source_tokens["tiny"],
        "unweighted": 0,
    }
    assert {row.source: row.target for row in plan} == pytest.approx(targets)


def test_each_source_is_within_one_document_of_its_target(spark):
    plan = queries.source_mix(spark, get_data_folder("sf0.1")).toPandas()
    sources = plan.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(plan["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"]).all()
    assert (plan.taken <= 3 * plan["size"]).all()


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    rows = [(0, "", source) for source in ("b", None, "é", "B", "a", "b")]
    weights = assign_round_robin_weights(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), (1, 2, 3)
    )
    assert dict(weights.collect()) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}


@pytest.mark.usefixtures("nothing_is_small")
def test_edge_case_rows_are_repeated_as_planned(spark):
    selected_rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, "d " * 50_000, "x"),
    ]
    rows = [*selected_rows, (3, None, "x"), (4, " ", "y")]
    documents = with_clashing_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))
    plan = plan_mix(
        documents,
        assign_round_robin_weights(documents, [1]),
        budget=10**6,
        max_epochs=2,
    )
    mixed_df = mix_documents(documents, plan)
    assert mixed_df.columns == documents.columns
    assert collect_multiset(mixed_df) == collect_multiset(
        with_clashing_columns(
            create_literal_df(spark, selected_rows * 2, DOCUMENT_SCHEMA)
        )
    )
    ordered_rows = (
        mix_documents(documents, plan, position="position")
        .orderBy("position")
        .collect()
    )
    assert [(row.doc_id, row.position) for row in ordered_rows[:2]] == [
        (None, 0),
        (None, 1),
    ]


def test_empty_corpus_produces_empty_mix(spark):
    documents = create_literal_df(spark, [], DOCUMENT_SCHEMA)
    assert mix_documents(
        documents, plan_mix(documents, assign_round_robin_weights(documents, [1]))
    ).isEmpty()


def test_running_total_avoids_single_partition(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals = running_total(spark.range(1000), [col("id")], col("id"), "total")
    assert "SinglePartition" not in get_executed_plan(totals)
    assert dict(totals.collect()) == {i: i * (i + 1) // 2 for i in range(1000)}
