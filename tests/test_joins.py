"""Tests that each lookup join strategy matches a regular join and hot keys are spread across partitions."""

import pytest

from jamprint.operators.joins import (
    BROADCAST_SETTING,
    lookup_join,
    split_by_bloom_filter,
)
from tests.support import collect_multiset, get_executed_plan


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(60_000, numPartitions=24).selectExpr(
        key_expr, "id % 2 AS payload"
    )


@pytest.fixture
def table(spark):
    return spark.range(500).selectExpr(
        "nullif(id, 0) AS key", "repeat('x', 100) AS name"
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(facts, table, how):
    assert collect_multiset(
        lookup_join(facts, table, ["key"], how)
    ) == collect_multiset(facts.join(table, "key", how))


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_and_null_keys_are_spread_across_partitions(facts, table, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_partitions_df = lookup_join(facts, table, ["key"]).selectExpr(
        "key", "spark_partition_id()"
    )
    assert max(collect_multiset(key_partitions_df).values()) <= 10_000


@pytest.mark.parametrize(("limit", "is_salted"), [(100_000, False), (40_000, True)])
def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    facts, table, configure, limit, is_salted
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, str(limit))
    assert (
        "SortMergeJoin" in get_executed_plan(lookup_join(facts, table, ["key"]))
    ) == is_salted


@pytest.mark.usefixtures("nothing_is_small")
def test_lookup_join_handles_empty_inputs(facts, table):
    assert lookup_join(facts, table.limit(0), ["key"]).count() == 60_000
    assert lookup_join(facts.limit(0), table, ["key"]).isEmpty()


@pytest.mark.parametrize(("limit", "most_strays"), [(2**20, 500), (-1, 10_000)])
def test_bloom_filter_split_has_no_false_negatives(
    facts, table, configure, limit, most_strays
):
    configure(BROADCAST_SETTING, str(limit))
    candidates_df, unmatched_df = split_by_bloom_filter(
        facts, table.selectExpr("int(key)"), ["key"]
    )
    assert collect_multiset(candidates_df) + collect_multiset(
        unmatched_df
    ) == collect_multiset(facts)
    assert unmatched_df.filter("key IS NULL OR key BETWEEN 1 AND 499").isEmpty()
    assert candidates_df.filter("key >= 500").count() <= most_strays
