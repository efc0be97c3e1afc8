"""Tests for physical plan properties that determine query cost on a large cluster."""

import re

import pytest

from jamprint.cli import QUERIES
from jamprint.frames import estimate_size_bytes
from jamprint.operators import profiles
from jamprint.sources.layers import read_layer
from tests.support import get_executed_plan

JVM_COMPILE_LIMIT_BYTES = 8000


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    configure("spark.sql.debug.maxToStringFields", "2000")


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_gold_shuffles_once_and_reads_five_silver_columns(spark, odd_feed):
    silver_df = read_layer(spark, odd_feed.store(odd_feed.silver(), "silver"))
    plan = get_executed_plan(profiles.build_profiles(silver_df))
    assert count_shuffles(plan) == 1
    columns = re.findall(r"(\w+):", plan.split("ReadSchema: ")[1])
    assert columns == [
        "id",
        "linear_color_weighting",
        "Coordx",
        "Coordy",
        "datatime_ts",
    ]


def test_bronze_shuffles_only_catalogs(odd_feed):
    plan = get_executed_plan(odd_feed.bronze())
    assert "BroadcastHashJoin" in plan
    assert count_shuffles(plan.split("BroadcastExchange")[0]) == 0


@pytest.mark.parametrize("name", ["quality_summary", "gold_profile_custom"])
def test_catalog_with_underestimated_size_is_still_broadcast(
    spark, feed, configure, name
):
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        str(estimate_size_bytes(feed.locations())),
    )
    plan = get_executed_plan(QUERIES[name](spark, feed.folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filters_are_pushed_down_without_reparsing(odd_feed):
    recent_df = odd_feed.readings().where(
        "arrived_at > TIMESTAMP_NTZ'2025-01-01' AND weight > 0.5"
    )
    plan = get_executed_plan(recent_df)
    filter_nodes = [node for node in plan.splitlines() if ") Filter " in node]
    assert filter_nodes and not any(
        "RLIKE" in node or "regexp" in node for node in filter_nodes
    )
    assert "GreaterThan(arrived_at" in plan.split("PushedFilters: ")[1]


@pytest.mark.parametrize("name", ["top_congested_locations", "cluster_outliers"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_feed, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_feed.folder))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name", ["snapshot_schema_check", "load_snapshots", "normalize_catalogs"]
)
def test_csv_parsing_uses_no_shuffle_or_python_udfs(spark, odd_feed, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_feed.folder))
    assert count_shuffles(plan) == 0
    assert not re.search("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "color_class_mix",
        "daily_pattern_mix",
        "distinct_readings",
        "gold_profile_custom",
        "load_snapshots",
        "normalize_catalogs",
        "union_snapshots_by_name",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, odd_feed, configure, capsys, name
):
    configure("spark.sql.adaptive.enabled", "false")
    QUERIES[name](spark, odd_feed.folder).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JVM_COMPILE_LIMIT_BYTES
