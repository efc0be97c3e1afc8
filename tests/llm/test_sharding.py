"""Tests for slot table balance and stability, and for writing shards."""

from collections import Counter

import pytest
from pyspark.sql.functions import pmod, xxhash64

from jamprint.errors import StorageError
from jamprint.frames import create_literal_df
from jamprint.llm import queries
from jamprint.llm.sharding import (
    TABLE_SLOTS,
    assign_shards,
    build_slot_table,
    write_shards,
)
from jamprint.llm.tables import read_table
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import collect_multiset, get_data_folder, get_executed_plan


@pytest.mark.parametrize("count", [1, 7, 64, 1000])
def test_slots_are_balanced_across_shards(count):
    slots_per_shard = Counter(build_slot_table(range(count)))
    assert set(slots_per_shard) == set(range(count))
    assert max(slots_per_shard.values()) - min(slots_per_shard.values()) <= 1


@pytest.mark.parametrize("changed", [17, 64])
def test_adding_or_removing_shard_reassigns_few_unrelated_slots(changed):
    before = build_slot_table(range(64))
    after = build_slot_table(set(range(64)) ^ {changed})
    num_reassigned = sum(
        old != new and changed not in (old, new) for old, new in zip(before, after)
    )
    assert num_reassigned < 0.01 * TABLE_SLOTS


@pytest.mark.parametrize(
    ("shards", "slots"), [([1], 9), ([1], 1), ([], 7), (range(8), 7)]
)
def test_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError, match="must be"):
        build_slot_table(shards, slots)


def test_shards_are_assigned_from_slot_table_without_shuffle(spark):
    sharded_df = assign_shards(spark.range(2000), range(5), "id", 101)
    slot_table = build_slot_table(range(5), 101)
    assignments = sharded_df.select("shard", pmod(xxhash64("id"), 101)).collect()
    assert len(assignments) == 2000 and all(
        shard == slot_table[slot] for shard, slot in assignments
    )
    assert "Shuffle" not in get_executed_plan(sharded_df)


@pytest.mark.parametrize("copies", [0, 2])
def test_write_shards_preserves_edge_case_rows(spark, tmp_path, copies):
    rows = [
        (doc_id or None, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * copies
    documents = with_clashing_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))
    path = f"{tmp_path}/out"
    stored_df = write_shards(documents, path, range(3))
    assert collect_multiset(stored_df.drop("shard")) == collect_multiset(
        documents.drop("shard")
    )
    sharded_df = assign_shards(documents, range(3))
    assert collect_multiset(stored_df.select("doc_id", "shard")) == collect_multiset(
        sharded_df.select("doc_id", "shard")
    )
    with pytest.raises(StorageError, match="already exists"):
        write_shards(documents, path, range(3))


def test_query_writes_each_document_exactly_once(spark):
    folder = get_data_folder("sf0.01")
    documents = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "octet_length(text)"
    )
    assert collect_multiset(
        queries.document_shards(spark, folder).drop("shard")
    ) == collect_multiset(documents)
