"""Tests for raw folders, Parquet layers, versioned tables and scratch space."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from jamprint.errors import StorageError
from jamprint.frames import create_literal_df
from jamprint.operators.joins import BROADCAST_SETTING
from jamprint.plans.snapshots import SnapshotFiles
from jamprint.sources import files, listing, versioned, workspace
from jamprint.sources.layers import read_layer, read_parquet_tree, write_layer
from jamprint.sources.listing import list_files, read_documents
from jamprint.sources.raw import RawLayout
from jamprint.sources.versioned import VersionedTable
from tests.support import (
    HEADER,
    collect_multiset,
    get_executed_plan,
    get_parquet_mtimes,
    write_files,
)

KEYS = ["key", "year"]


@pytest.fixture
def amounts(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "key STRING, amount BIGINT, year INT"
    )


def add_up(rows):
    return rows.groupBy("key", "year").sum("amount").toDF("key", "year", "amount")


def collect_table_rows(table):
    return collect_multiset(table.read().select("key", "amount", "year"))


def test_snapshot_reader_follows_csv_dialect(spark, tmp_path):
    text = f'\ufeff{HEADER.upper()}\n 1.0 ,"a,""b""\nc", 0.5,,B,extra\n\n2\n'
    path = "a b+c/deep/snap 20240101000000.csv.tmp"
    root = write_files(tmp_path, {path: text})
    lines_df = SnapshotFiles(root, list_files(spark, root)).lines()
    assert collect_multiset(lines_df.select(*HEADER.split(","), "file_path")) == {
        ("1.0", 'a,"b"\nc', "0.5", None, "B", path): 1,
        ("2", None, None, None, None, path): 1,
    }


@pytest.mark.parametrize(
    "text",
    [",".join(reversed(HEADER.split(","))) + "\nB,1,1,red,7", f"{HEADER}\n{'1,' * 60}"],
)
def test_reordered_or_too_wide_snapshot_is_reported_as_rejected(spark, tmp_path, text):
    root = write_files(tmp_path, {"culprit.csv": text})
    snapshot_files = SnapshotFiles(root, list_files(spark, root), any_order=False)
    (rejection,) = snapshot_files.without_rows(snapshot_files.lines()).collect()
    assert rejection.file_path == "culprit.csv" and rejection.reason in (
        "reordered",
        "too_wide",
    )


def test_wide_and_deep_directory_tree_is_listed_in_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 1)
    monkeypatch.setattr(listing, "ENTRIES_PER_BATCH", 2)
    paths = [f"{a}/{b}/{c}/file" for a in "abc" for b in "de" for c in "fgh"]
    listing_df = list_files(spark, write_files(tmp_path, dict.fromkeys(paths, "")))
    assert sorted(row.file_path for row in listing_df.collect()) == paths


def test_feeds_are_discovered_in_name_order(spark, tmp_path):
    base = write_files(
        tmp_path, {"Y25/snapshots/a": "", "y24/snapshots/a": "", "other/a": ""}
    )
    catalog_paths = RawLayout(base).catalog_files(spark)
    assert catalog_paths == [f"{base}/y24/locations.csv", f"{base}/Y25/locations.csv"]
    with pytest.raises(StorageError, match="no folder"):
        RawLayout(base, snapshots="archive").snapshot_folders(spark)


def test_listing_includes_empty_hidden_and_unreadable_files(spark, tmp_path):
    contents = {
        "a.csv": "ñ",
        "x/y z/empty.csv": "",
        "x/_hidden": b"\xff\xfe",
        "x/b.gz": "plain",
    }
    root = write_files(tmp_path / "raw 1%", contents)
    listing_df = list_files(spark, root)
    sizes = dict(listing_df.select("file_path", "size_bytes").collect())
    assert sizes == {"a.csv": 2, "x/y z/empty.csv": 0, "x/_hidden": 2, "x/b.gz": 5}
    texts = dict(
        read_documents(listing_df, root).select("file_path", "csv_text").collect()
    )
    assert texts == {**contents, "x/_hidden": None}
    with pytest.raises(StorageError, match="does not exist"):
        list_files(spark, f"{root}/absent")


def test_write_modes(amounts, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = str(tmp_path)
    old_rows = [("a", 1, 2024), ("a", 1, None)]
    new_row = ("b", 2, 2024)
    write_layer(amounts(*old_rows), path, ["year"])
    replaced_df = write_layer(
        amounts(new_row), path, ["year"], mode="replace_partitions"
    )
    assert collect_multiset(replaced_df) == {old_rows[1]: 1, new_row: 1}
    assert collect_multiset(
        write_layer(amounts(new_row), path, ["year"], mode="append")
    ) == {old_rows[1]: 1, new_row: 2}
    assert collect_multiset(
        write_layer(amounts(new_row), path, ["year"], compact=True)
    ) == {new_row: 1}
    assert all(
        file.name.endswith(".snappy.parquet") for file in get_parquet_mtimes(path)
    )


@pytest.mark.parametrize("name", ["feed/snap.csv", "_notes.txt", "year=2024/snap.csv"])
def test_folder_with_unrelated_files_is_never_overwritten(amounts, tmp_path, name):
    with pytest.raises(StorageError, match="cannot write"):
        write_layer(amounts(("a", 1, 2024)), write_files(tmp_path, {name: "precious"}))
    assert (tmp_path / name).read_text() == "precious"


def test_read_layer_rejects_missing_and_incomplete_layers(spark, tmp_path):
    with pytest.raises(StorageError, match="absent"):
        read_layer(spark, f"{tmp_path}/absent", "id INT")
    with pytest.raises(StorageError, match="has not finished"):
        read_layer(spark, write_files(tmp_path, {"_temporary/0/attempt": ""}))


def test_all_null_partition_column_keeps_its_type(spark, amounts, tmp_path):
    write_layer(amounts(("a", 1, None)), str(tmp_path), ["year"])
    assert read_layer(spark, str(tmp_path)).dtypes[-1] == ("year", "int")


def test_parquet_tree_is_read_recursively(spark, amounts, tmp_path):
    root = write_files(tmp_path, {"notes.txt": "no table"})
    with pytest.raises(StorageError, match="find Parquet files"):
        read_parquet_tree(spark, root)
    write_layer(amounts(("a", 1, 2024)), f"{root}/one")
    write_layer(amounts(("b", 2, 2025)).drop("year"), f"{root}/two/deeper")
    assert collect_multiset(read_parquet_tree(spark, root)) == {
        ("a", 1, 2024): 1,
        ("b", 2, None): 1,
    }


def test_merge_rewrites_only_affected_partitions(spark, amounts, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["year"])
    initial_df = amounts(("a", 1, 2024), ("a", 2, 2025), ("b", 1, 2025), ("a", 4, None))
    table.merge(initial_df, add_up, KEYS)
    mtimes_before = get_parquet_mtimes(tmp_path)
    table.merge(amounts(("a", 10, 2025), ("a", 10, None)), add_up, KEYS)
    assert set(collect_table_rows(table)) == {
        ("a", 1, 2024),
        ("a", 12, 2025),
        ("b", 1, 2025),
        ("a", 14, None),
    }
    assert not any(
        "year=2024" in str(file)
        for file in get_parquet_mtimes(tmp_path).keys() - mtimes_before
    )
    superseded = [folder.rpartition("=")[2] for folder in table.superseded_folders()]
    assert superseded == ["2025", "__HIVE_DEFAULT_PARTITION__"]


def test_merge_avoids_shuffle_join_when_batch_exceeds_broadcast_threshold(
    spark, tmp_path, configure, monkeypatch
):
    def spy_write_layer(rows, *args, **kwargs):
        plans.append(get_executed_plan(rows))
        return write_layer(rows, *args, **kwargs)

    table = VersionedTable(spark, str(tmp_path), ["year"])
    plans = []
    rows = spark.range(5000).selectExpr(
        "string(id) AS key", "1L AS amount", "2024 AS year"
    )
    table.merge(rows, add_up, KEYS)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure(BROADCAST_SETTING, "10000")
    monkeypatch.setattr(versioned, "write_layer", spy_write_layer)
    table.merge(rows.filter("key LIKE '%0'"), add_up, KEYS)
    assert collect_table_rows(table) == {
        (str(key), 1 if key % 10 else 2, 2024): 1 for key in range(5000)
    }
    assert "SortMergeJoin" not in plans[0] and "ShuffledHashJoin" not in plans[0]


def test_append_is_idempotent_and_rejects_out_of_order_batches(
    spark, amounts, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 0):
        table.append(amounts(("a", 1, 2024)), batch_id)
    assert collect_table_rows(table) == {("a", 1, 2024): 2}
    with pytest.raises(StorageError, match="needs batch 2"):
        table.append(amounts(("a", 1, 2024)), 3)


def test_append_rejects_mismatched_partition_columns(spark, amounts, tmp_path):
    VersionedTable(spark, str(tmp_path), ["year"]).append(amounts(("a", 1, 2024)))
    with pytest.raises(StorageError, match="is partitioned by"):
        VersionedTable(spark, str(tmp_path)).append(amounts(("a", 1, 2024)))


def test_uncommitted_merge_is_not_visible_to_readers(
    spark, amounts, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    table = VersionedTable(spark, str(tmp_path), ["year"])
    table.merge(amounts(("a", 1, 2024)), add_up, KEYS, batch=0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_json", fail_commit)
        table.merge(amounts(("a", 5, 2024)), add_up, KEYS, batch=1)
    assert collect_table_rows(table) == {("a", 1, 2024): 1}
    table.merge(amounts(("a", 5, 2024)), add_up, KEYS, batch=1)
    assert collect_table_rows(table) == {("a", 6, 2024): 1}


def test_upsert_matches_null_keys(spark, amounts, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(StorageError, match="nothing has been committed"):
        table.read()
    table.upsert(amounts((None, 1, 2024), ("a", 1, 2024)), ["key"])
    table.upsert(amounts((None, 2, 2024), ("b", 2, 2024)), ["key"])
    assert collect_table_rows(table) == {
        (None, 2, 2024): 1,
        ("a", 1, 2024): 1,
        ("b", 2, 2024): 1,
    }


def test_upserts_write_deltas_and_compact_periodically(spark, amounts, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.upsert(amounts(*((str(key), 0, 2024) for key in range(100))), ["key"])
    for batch_id in range(1, 18):
        table.upsert(amounts((str(batch_id % 5), batch_id, 2024)), ["key"])
    latest_amounts = {batch_id % 5: batch_id for batch_id in range(18)}
    assert collect_table_rows(table) == {
        (str(key), latest_amounts.get(key, 0), 2024): 1 for key in range(100)
    }
    rows_per_version = [
        pq.read_table(folder).num_rows for folder in sorted(tmp_path.glob("version=*"))
    ]
    assert rows_per_version == [
        100,
        1,
        1,
        100,
        1,
        1,
        1,
        4,
        1,
        1,
        1,
        4,
        1,
        1,
        1,
        100,
        1,
        1,
    ]
    assert len(rows_per_version) - len(table.superseded_folders()) == 3


def test_appends_compact_only_affected_partitions(spark, amounts, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["year"])
    for years in [(2024, None)] * 3 + [(None,)]:
        table.append(amounts(*(("a", 1, year) for year in years)))
    assert collect_table_rows(table) == {("a", 1, 2024): 3, ("a", 1, None): 4}
    superseded = [folder.rpartition("=")[2] for folder in table.superseded_folders()]
    assert superseded == ["__HIVE_DEFAULT_PARTITION__"] * 3


def test_published_file_is_never_overwritten(spark, tmp_path):
    files.publish_json(spark, f"{tmp_path}/a.json", {"first": 1})
    with pytest.raises(StorageError, match="exists already"):
        files.publish_json(spark, f"{tmp_path}/a.json", {"second": 2})
    assert files.read_json(spark, f"{tmp_path}/a.json") == {"first": 1}


def test_scratch_path_on_cluster_uses_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=str, setCheckpointDir=str
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_scratch_path(session, "gold").startswith(
        "hdfs:///shared/gold-"
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(make_cluster_session({}), "gold")
