"""Tests that incremental jobs match batch results regardless of input order, reruns or interruptions."""

import pytest

from jamprint.errors import StorageError
from jamprint.operators.joins import BROADCAST_SETTING
from jamprint.plans import incremental, silver, snapshots
from jamprint.queries import get_equivalent_sql
from jamprint.sources import files
from jamprint.sources.layers import read_layer
from jamprint.sources.listing import read_documents
from jamprint.sources.raw import RawLayout
from tests.support import (
    HEADER,
    assert_same_table,
    collect_multiset,
    get_executed_plan,
    get_parquet_mtimes,
    run_sql,
    write_files,
)


def stop(*_, **__):
    raise InterruptedError


def select_file_subset(df, bucket, of):
    """Hash file paths into `of` disjoint buckets and return the rows in `bucket`."""
    return df.filter(f"pmod(hash(file_path), {of}) = {bucket}")


def test_retrying_interrupted_load_does_not_duplicate_rows(
    odd_feed, tmp_path, monkeypatch
):
    def load(lines_df):
        return incremental.append_new_files(
            lines_df, odd_feed.locations(), str(tmp_path)
        )

    lines_df = odd_feed.lines()
    load(select_file_subset(lines_df, 0, of=3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_json", stop)
        load(select_file_subset(lines_df, 1, of=3))
    assert collect_multiset(
        load(lines_df).select(odd_feed.bronze().columns)
    ) == collect_multiset(odd_feed.bronze())

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert load(lines_df).count() == lines_df.count()
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_folder_load_reads_only_new_files_and_reports_rejected_files(
    spark, tmp_path, monkeypatch
):
    def load(contents):
        layout = RawLayout(write_files(tmp_path / "raw", contents))
        bronze_df = incremental.append_from_folders(
            spark, layout, f"{tmp_path}/bronze", rejected_path
        )
        return set(collect_multiset(bronze_df.select("file_path", "id", "load_run")))

    rejected_path = f"{tmp_path}/refused"
    catalogs = {f"{feed}/locations.csv": "id,lon,lat" for feed in "ab"}
    assert load({**catalogs, "a/snapshots/d/s.csv": f"{HEADER}\n1"}) == {
        ("a/d/s.csv", 1, 1)
    }
    second_batch = {
        "a/snapshots/d/s.csv": "changed after its load",
        "b/snapshots/d/s.csv": f"{HEADER}\n2",
        "b/snapshots/d/empty.csv": "",
    }
    assert load(second_batch) == {("a/d/s.csv", 1, 1), ("b/d/s.csv", 2, 2)}
    assert collect_multiset(read_layer(spark, rejected_path)) == {
        ("b/d/empty.csv", "empty"): 1
    }

    opened_paths = []

    def read_documents_spy(listing_df, *args):
        opened_paths.extend(row.file_path for row in listing_df.collect())
        return read_documents(listing_df, *args)

    monkeypatch.setattr(snapshots, "read_documents", read_documents_spy)
    assert len(load({})) == 2 and not opened_paths
    assert collect_multiset(read_layer(spark, rejected_path)) == {
        ("b/d/empty.csv", "empty"): 1
    }
    assert ("b/d/empty.csv", 3, 3) in load({"b/snapshots/d/empty.csv": f"{HEADER}\n3"})
    assert (
        opened_paths == ["b/d/empty.csv"] and read_layer(spark, rejected_path).isEmpty()
    )


def test_filtering_against_large_ledger_does_not_shuffle_lines(
    odd_feed, tmp_path, configure
):
    lines_df = odd_feed.lines()
    is_new = "file_path = 'feed/d9/twin.csv'"
    incremental.append_new_files(
        lines_df.filter(f"NOT {is_new}"), odd_feed.locations(), str(tmp_path)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "1000")
    unprocessed_df = incremental.filter_unprocessed_lines(lines_df, str(tmp_path))
    assert collect_multiset(
        unprocessed_df.select(lines_df.columns)
    ) == collect_multiset(lines_df.filter(is_new))
    assert "Shuffle" not in get_executed_plan(unprocessed_df)


def test_late_reading_rewrites_only_one_day_partition(odd_feed, tmp_path):
    row_count = incremental.upsert_readings(odd_feed.readings(), str(tmp_path)).count()
    mtimes_before = get_parquet_mtimes(tmp_path)
    late_df = odd_feed.readings().filter("id = 7").limit(1)
    assert incremental.upsert_readings(late_df, str(tmp_path)).count() == row_count
    (partition_dir,) = {
        file.parent for file in get_parquet_mtimes(tmp_path).keys() - mtimes_before
    }
    assert (
        partition_dir.name.startswith("day_partition=")
        and len({file.parent for file in mtimes_before}) > 10
    )


def test_append_fails_when_layer_has_no_ledger(odd_feed):
    full_load_path = odd_feed.store(odd_feed.bronze(), "bronze")
    with pytest.raises(StorageError, match="records no files"):
        incremental.append_new_files(
            odd_feed.lines(), odd_feed.locations(), full_load_path
        )


def test_upserts_are_idempotent_and_independent_of_batching_and_order(
    odd_feed, tmp_path
):
    for bucket in (2, 0, 2, 1, 0):
        result_df = incremental.upsert_readings(
            select_file_subset(odd_feed.readings(), bucket, of=3), str(tmp_path)
        )
    assert_same_table(
        result_df.toArrow(),
        run_sql(get_equivalent_sql("silver_upsert"), odd_feed.folder),
    )


def test_gold_refresh_applies_each_batch_exactly_once_after_interruption(
    odd_feed, tmp_path, monkeypatch
):
    def refresh(batch_id):
        lines_df = select_file_subset(odd_feed.lines(), batch_id, of=2)
        paths = f"{tmp_path}/state", f"{tmp_path}/gold"
        return incremental.refresh_gold(
            lines_df, batch_id, odd_feed.locations(), *paths
        )

    refresh(0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "write_layer", stop)
        refresh(1)
    refresh(1)
    expected = run_sql(get_equivalent_sql("gold_incremental_refresh"), odd_feed.folder)
    assert_same_table(refresh(0).toArrow(), expected)


def test_reload_year_does_not_rewrite_other_partitions(odd_feed, tmp_path):
    def get_other_year_mtimes():
        mtimes = get_parquet_mtimes(tmp_path).items()
        return {
            file: mtime
            for file, mtime in mtimes
            if "year_partition=2025" not in str(file)
        }

    bronze_df = odd_feed.bronze()
    silver.store_silver(
        bronze_df.filter("id = 7 OR NOT year_partition <=> 2025"), str(tmp_path)
    )
    mtimes_before = get_other_year_mtimes()
    for _ in range(2):
        assert collect_multiset(
            silver.reload_year(bronze_df, str(tmp_path), 2025)
        ) == collect_multiset(odd_feed.silver())
    assert mtimes_before and get_other_year_mtimes() == mtimes_before


def test_catalog_merge_is_idempotent_and_order_independent(odd_feed, tmp_path):
    def merge_batches(name, batches):
        for batch_df in batches:
            incremental.init_location_table(odd_feed.locations(), f"{tmp_path}/{name}")
            merged_df = incremental.merge_catalog_files(batch_df, f"{tmp_path}/{name}")
        return collect_multiset(merged_df)

    updates_df = odd_feed.table("catalog_files")
    actual = merge_batches(
        "piecemeal",
        [select_file_subset(updates_df, bucket, of=2) for bucket in (1, 0, 1)],
    )
    assert actual == merge_batches("at_once", [updates_df])
