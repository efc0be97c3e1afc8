"""Test that rows shuffled in compressed blocks reach their target partitions unchanged."""

from itertools import pairwise

from jamprint.frames import exprs
from jamprint.functions import numeric
from jamprint.operators.blocks import repartition_by_index, repartition_by_time_range
from jamprint.plans import maintenance
from tests.support import collect_multiset, get_executed_plan


def test_repartition_by_index_routes_rows_unchanged_to_target_partition(odd_feed):
    df = odd_feed.silver().selectExpr("*", "pmod(hash(id), 5) AS task")
    repartitioned_df = repartition_by_index(
        df, 7, lambda table: table["task"].to_numpy(), drop=["task"]
    )
    assert collect_multiset(
        repartitioned_df.selectExpr("*", "spark_partition_id()")
    ) == collect_multiset(df)


def test_time_range_partitions_are_balanced_despite_nulls_and_skew(spark):
    seconds_expr = "CASE id % 3 WHEN 0 THEN 500 WHEN 1 THEN NULL ELSE id END"
    time_expr = f"TIMESTAMP_NTZ'2024-03-10 02:00:00' + ({seconds_expr}) * INTERVAL 1 SECOND AS time"
    df = spark.range(30_000).selectExpr("id", time_expr)
    repartitioned_df = repartition_by_time_range(
        df, 9, "time", numeric.uniform(1, "id"), 30_000
    )
    assert collect_multiset(repartitioned_df) == collect_multiset(df)
    agg_exprs = exprs("count(*) AS held", "min(time) AS first", "max(time) AS last")
    partition_stats = sorted(
        repartitioned_df.groupBy(*exprs("spark_partition_id()"))
        .agg(*agg_exprs)
        .collect()
    )
    assert max(row.held for row in partition_stats) < 6000
    assert all(
        prev.last <= curr.first
        for prev, curr in pairwise(row for row in partition_stats if row.first)
    )


def test_compaction_shuffles_blocks_instead_of_rows(spark, odd_feed, monkeypatch):
    rewritten = {}
    monkeypatch.setattr(
        maintenance, "rewrite_years", lambda _, years, __: rewritten.update(years)
    )
    path = odd_feed.store(odd_feed.silver().repartition(3), "silver")
    maintenance.compact_silver(spark, path, 1000)
    plan = get_executed_plan(rewritten[2025][0])
    (shuffle_input,) = (
        child for parent, child in pairwise(plan.splitlines()) if "Exchange" in parent
    )
    assert "MapInArrow pack" in shuffle_input
