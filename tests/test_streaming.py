"""Tests that streaming results match batch results regardless of batching, row order or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from jamprint.operators import readings, series
from jamprint.plans.snapshots import stream_snapshots
from jamprint.queries import get_equivalent_sql
from jamprint.sources.layers import read_layer
from jamprint.sources.raw import RawLayout
from jamprint.sources.tables import stream_table
from jamprint.sources.versioned import VersionedTable
from jamprint.streaming import history, live
from tests.support import (
    HEADER,
    assert_same_table,
    collect_multiset,
    run_sql,
    write_files,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def replay(spark, odd_feed, tmp_path):
    """Replay a table in three randomly ordered batches, restarting the query for each.

    The second batch's checkpoint commit is deleted to simulate a failure right after the sink
    write, so Spark reprocesses that batch on restart.
    """

    def replay_table(start_query, table_name="snapshot_rows"):
        table = pq.read_table(f"{odd_feed.folder}/{table_name}.parquet")
        landing_dir = tmp_path / f"{table_name}.parquet"
        landing_dir.mkdir()
        shuffled_indices = np.random.default_rng(1).permutation(table.num_rows)
        for batch_id, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
            pq.write_table(table.take(row_indices), landing_dir / f"{batch_id}.parquet")
            start_query(
                stream_table(spark, str(tmp_path), table_name)
            ).awaitTermination()
            if batch_id == 1:
                commits_dir = tmp_path / "out/_checkpoint/commits"
                commit_files = [*commits_dir.glob("1*"), *commits_dir.glob(".1*")]
                assert commit_files
                for commit_file in commit_files:
                    commit_file.unlink()

    return replay_table


@pytest.fixture
def assert_result(odd_feed):
    def assert_matches_sql(actual_df, query_name):
        expected = run_sql(get_equivalent_sql(query_name), odd_feed.folder)
        assert_same_table(actual_df.select(expected.column_names).toArrow(), expected)

    return assert_matches_sql


def test_ingest(spark, odd_feed, out, replay, assert_result):
    replay(
        lambda lines_df: history.ingest_snapshots(lines_df, odd_feed.locations(), out)
    )
    assert_result(read_layer(spark, out), "stream_snapshot_ingest")


@pytest.mark.parametrize(
    "partitions", [readings.MONTH_PARTITION_COLUMNS, readings.DAY_PARTITION_COLUMNS]
)
def test_deduplication(spark, out, replay, assert_result, partitions):
    replay(lambda lines_df: history.deduplicate(lines_df, out, partitions))
    assert_result(VersionedTable(spark, out).read(), "stream_deduplicate")


def test_windows_and_late_readings(spark, odd_feed, out, replay, assert_result):
    replay(
        lambda lines_df: history.aggregate_two_hour_windows(
            lines_df, out, f"{out}-late"
        )
    )
    assert_result(VersionedTable(spark, out).read(), "stream_two_hour_windows")
    late_df = VersionedTable(spark, f"{out}-late").read()
    expected_df = odd_feed.readings().filter(
        "arrived_at - datatime_ts > INTERVAL 24 HOURS"
    )
    assert (
        collect_multiset(late_df)
        == collect_multiset(expected_df.select(late_df.columns))
        != {}
    )


def test_processing_time_trigger_ingests_new_files_while_running(
    spark, odd_feed, out, tmp_path
):
    landing_dir = tmp_path / "raw 1%/feed/snapshots"
    landing_dir.mkdir(parents=True)
    lines_df = stream_snapshots(spark, RawLayout(f"{tmp_path}/raw 1%")).rows
    query = history.ingest_snapshots(
        lines_df, odd_feed.locations(), out, every="1 second"
    )
    try:
        for year in (2024, 2025):
            file_name = f"s {year}0101000000.csv"
            write_files(tmp_path, {file_name: f"{HEADER}\n7,green,0.125,0.25,B"})
            (tmp_path / file_name).rename(landing_dir / file_name)
            query.processAllAvailable()
    finally:
        query.stop()
    actual_df = read_layer(spark, out).select("id", "year_partition", "file_path")
    assert collect_multiset(actual_df) == {
        (7, year, f"feed/s {year}0101000000.csv"): 1 for year in (2024, 2025)
    }


def test_profiles(spark, odd_feed, out, replay, assert_result):
    replay(lambda lines_df: live.upsert_profiles(lines_df, odd_feed.patterns(), out))
    assert_result(VersionedTable(spark, out).read(), "stream_gold_profile")


def test_latest_status(spark, odd_feed, out, replay, assert_result):
    replay(
        lambda lines_df: live.upsert_latest_status(lines_df, odd_feed.locations(), out)
    )
    assert_result(VersionedTable(spark, out).read(), "stream_latest_status")


def test_alerts(spark, odd_feed, out, replay, assert_result):
    def start_query(lines_df):
        recent_df = readings.get_valid_readings(lines_df).filter(
            "year(datatime_ts) >= 2025"
        )
        return live.emit_alerts(recent_df, baseline_df, out)

    baseline_df = series.compute_baseline_weights(
        odd_feed.readings().filter("year(datatime_ts) < 2025")
    )
    replay(start_query)
    assert_result(read_layer(spark, out), "stream_congestion_alerts")


def test_feed_delays(spark, out, replay, assert_result):
    replay(lambda files_df: live.monitor_feeds(files_df, out), "snapshot_files")
    assert_result(VersionedTable(spark, out).read(), "stream_feed_delay")
