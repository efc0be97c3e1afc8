"""Tests that compare queries with their DuckDB SQL equivalents and run them on an empty feed."""

import pytest
from pyspark.errors import AnalysisException

from jamprint.cli import QUERIES
from jamprint.frames import union_by_name
from jamprint.queries import get_equivalent_sql, has_sql, steps
from jamprint.queries.feed import Feed
from jamprint.streaming.live import monitor_feeds
from tests.support import assert_same_table, collect_multiset, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
END_TO_END_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ != steps.__name__
]

EMPTY_INPUT_ROW_COUNTS = {
    "duplicate_profile": 1,
    "gold_to_report": 1,
    "hour_coverage": 24,
    "layer_reconciliation": 5,
    "map_center": 1,
    "null_profile": 8,
    "profile_completeness": 9,
    "raw_file_audit": 24,
    "sampled_quality_summary": 8,
}


def assert_equals_sql(name, feed):
    actual = QUERIES[name](feed.spark, feed.folder).toArrow()
    assert_same_table(actual, run_sql(get_equivalent_sql(name), feed.folder))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(name, odd_feed):
    assert_equals_sql(name, odd_feed)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "attach_locations_by_year",
        "incomplete_snapshots",
        "neighbor_contrast",
        "reading_anomalies",
        "repeated_snapshots",
        "stream_snapshot_ingest",
    ],
)
def test_query_matches_sql_with_broadcast_disabled(name, odd_feed):
    assert_equals_sql(name, odd_feed)


def test_small_stream_uses_few_state_partitions_without_changing_session_conf(odd_feed):
    conf_key = "spark.sql.shuffle.partitions"
    feed = Feed(odd_feed.spark.newSession(), odd_feed.folder)
    feed.spark.conf.set(conf_key, "200")
    assert feed.stateful_stream("snapshot_rows").sparkSession.conf.get(conf_key) == "4"
    assert_equals_sql("stream_latest_status", feed)
    assert feed.spark.conf.get(conf_key) == "200"


@pytest.mark.parametrize("partitions", ["2", "200"])
def test_stream_uses_configured_state_store_and_partition_count(
    odd_feed, tmp_path, partitions
):
    feed = Feed(odd_feed.spark.newSession(), odd_feed.folder)
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    feed.spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    feed.spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query = monitor_feeds(
        feed.stateful_stream("snapshot_files", state_partitions=3), str(tmp_path)
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)


def test_sort_rows_orders_ascending_with_nulls_first(spark, odd_feed):
    rows = steps.sort_rows(spark, odd_feed.folder).collect()
    sort_keys = [(row.id is not None, row.id, row.hour_mx) for row in rows]
    assert sort_keys == sorted(sort_keys) and rows[0].id is None


def test_union_by_name_aligns_columns_and_rejects_schema_mismatch(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    assert collect_multiset(union_by_name([df, df.select("b", "a")])) == {(1, 2): 2}
    with pytest.raises(AnalysisException):
        union_by_name([df, df.toDF("a", "c")])


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_query_handles_empty_feed(name, spark, empty_feed):
    rows = QUERIES[name](spark, empty_feed.folder).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
