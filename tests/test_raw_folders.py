"""Tests for loading and validating folders that mix snapshots with unrelated and corrupt files."""

import pytest

from jamprint.operators import quality, readings
from jamprint.plans import bronze, incremental, snapshots, validation
from jamprint.schema import BRONZE_COLUMNS
from jamprint.sources.layers import read_layer
from jamprint.sources.listing import list_files, read_documents
from jamprint.sources.raw import RawLayout
from jamprint.streaming.history import ingest_folders
from tests.support import HEADER, collect_multiset, get_executed_plan, write_files

# Synthetic test files with deliberately unusual or malformed names and contents.
SNAPSHOTS = {
    "d/s_20240610130005.csv": f'{HEADER}\r\n1,"a\r\nb",0,0.5,A\r\n1,red,0,0.25,A\r\n',
    "d/s_20250610130005.csv.tmp": f"{HEADER}\n2,red,0,NaN,A",
    "d/plain.csv.gz": f"\ufeff\n{HEADER}\n3",
    "d/_x.csv": f"{HEADER}\n4",
    ".late/y.csv": f"{HEADER}\n5",
    "d/z.csv._COPYING_": f"{HEADER}\n6",
    "d/header.csv": HEADER,
}
INVALID_FILES = {
    "d/map.png": (b"\x89PNG\r\n\x1a\n", "unreadable"),
    "d/s.csv.md5": ("0cc175b9 s.csv", "wrong_columns"),
    "d/run.log": ('started "job\nstopped', "wrong_columns"),
    "d/zero.csv": ("", "empty"),
    "d/torn.csv": (
        f"{HEADER}\n".encode() + b"7,red,0,0,A\n" * 2000 + b"\xff",
        "unreadable",
    ),
}
EXPECTED_REJECTIONS = {
    (f"feed/{name}", reason): 1 for name, (_, reason) in INVALID_FILES.items()
}


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    contents = {
        **SNAPSHOTS,
        **{name: content for name, (content, _) in INVALID_FILES.items()},
    }
    contents_by_path = {
        f"feed/snapshots/{name}": content for name, content in contents.items()
    }
    contents_by_path["feed/locations.csv"] = "id,lon,lat\n1,-103.3,20.6"
    return RawLayout(write_files(tmp_path_factory.mktemp("raw"), contents_by_path))


@pytest.mark.parametrize("piece_chars", [snapshots.PIECE_CHARS, 3])
def test_full_and_incremental_loads_store_all_rows_and_report_rejected_files(
    spark, raw, tmp_path, monkeypatch, piece_chars
):
    monkeypatch.setattr(snapshots, "PIECE_CHARS", piece_chars)
    full_df = bronze.run_bronze(spark, raw, f"{tmp_path}/full")
    expected = {
        (1, "a\r\nb"),
        (1, "red"),
        (2, "red"),
        *((i, None) for i in range(3, 7)),
    }
    assert collect_multiset(full_df.select("id", "predominant_color")) == dict.fromkeys(
        expected, 1
    )
    incremental_df = incremental.append_from_folders(
        spark, raw, f"{tmp_path}/added", f"{tmp_path}/refused"
    )
    assert collect_multiset(incremental_df.select(full_df.columns)) == collect_multiset(
        full_df
    )
    for report_path in (f"full/{bronze.REJECTED_FOLDER}", "refused"):
        assert (
            collect_multiset(read_layer(spark, f"{tmp_path}/{report_path}"))
            == EXPECTED_REJECTIONS
        )


def test_filename_timestamp_is_parsed_once_per_file(spark, raw, configure):
    configure("spark.sql.debug.maxToStringFields", "2000")
    snapshot_files = snapshots.SnapshotFiles.of_feeds(spark, raw)
    per_file_df, per_line_df = (
        readings.build_bronze_rows(lines_df, bronze.read_locations(spark, raw))
        for lines_df in (snapshot_files.timed_lines(), snapshot_files.lines())
    )
    assert collect_multiset(per_file_df) == collect_multiset(per_line_df)
    post_explode_plan, pre_explode_plan = get_executed_plan(per_file_df).split(
        "Generate posexplode"
    )
    assert r"\d{14}" in pre_explode_plan and "make_date" in pre_explode_plan
    assert r"\d{14}" not in post_explode_plan and "make_date" not in post_explode_plan


def test_stream_loads_or_reports_every_file(spark, raw, tmp_path):
    for query in ingest_folders(spark, raw, str(tmp_path)):
        query.awaitTermination()
    assert collect_multiset(read_layer(spark, str(tmp_path)).select("id")) == {
        (1,): 2,
        (2,): 1,
        (3,): 1,
    }
    rejections = collect_multiset(
        read_layer(spark, f"{tmp_path}/{bronze.REJECTED_FOLDER}")
    )
    assert {**rejections, ("feed/d/zero.csv", "empty"): 1} == EXPECTED_REJECTIONS
    hidden_paths = {
        row.file_path
        for row in read_layer(spark, f"{tmp_path}/_reports/hidden").collect()
    }
    skipped_files = "d/_x.csv", ".late/y.csv", "d/z.csv._COPYING_", "d/zero.csv"
    assert hidden_paths == {f"feed/{name}" for name in skipped_files}


def test_load_tree_reports_every_file_after_rerun(spark, raw, tmp_path):
    root = f"{raw.base}/feed/snapshots"
    locations_df = bronze.read_locations(spark, raw)
    for _ in range(2):
        load_result = bronze.load_tree(root, locations_df, str(tmp_path))
    report = {row[0]: row[1:] for row in load_result.account().collect()}
    assert report.keys() == SNAPSHOTS.keys() | INVALID_FILES.keys()
    assert report["d/s_20240610130005.csv"] == (True, None, 2, 2, 2024, 0.375)
    assert report["d/s_20250610130005.csv.tmp"] == (True, None, 1, 0, 2025, None)
    assert report["d/header.csv"] == (True, None, 0, 0, None, None)
    assert report["d/map.png"] == (False, "unreadable", 0, 0, None, None)


def test_quality_warning_is_deterministic_and_estimates_duplicate_rate(
    spark, tmp_path, caplog
):
    records = "".join(f"{i % 8000},red,0,0,A\n" for i in range(10_000))
    contents = {
        "y/snapshots/s.csv": f"{HEADER}\n{records}",
        "y/locations.csv": "id,lon,lat",
    }
    for _ in range(2):
        bronze_df = bronze.run_bronze(
            spark, write_files(tmp_path / "raw", contents), f"{tmp_path}/b", 0.2
        )
    first_args, second_args = (
        record.args for record in caplog.records if "repeats" in record.msg
    )
    exact_duplicate_pct = (
        quality.duplicate_profile(bronze_df.select(*BRONZE_COLUMNS))
        .first()
        .duplicate_pct
    )
    assert first_args == second_args and first_args[1] == pytest.approx(
        exact_duplicate_pct, abs=2.5
    )


def test_sample_audit_opens_only_sampled_files(spark, tmp_path, monkeypatch, caplog):
    contents = {
        "a_20240101070000.csv": 'x,y\n1,"two\nlines"\n\n3\n',
        "deep/_b_20240102079999.CSV": "x\n1\n1\n1",
        "wide_20240101070000.csv": "x\n1,2",
        "zero_20240101990000.csv": "",
        "binary.csv": b"\xff",
        "map_20240101070000.png": b"\xff",
    }
    root = write_files(tmp_path, contents)
    assert set(collect_multiset(validation.audit_folder_sample(spark, root))) == {
        ("a_20240101070000.csv", True, 2, 7, 5),
        ("deep/_b_20240102079999.CSV", True, 3, 7, 5),
        ("wide_20240101070000.csv", False, None, 7, 5),
        ("zero_20240101990000.csv", False, None, 99, 0),
        ("binary.csv", False, None, None, None),
    }
    assert caplog.text.count("cannot read") == 3

    opened_paths = []

    def spy_read_documents(listing, *args):
        opened_paths.extend(row.file_path for row in listing.collect())
        return read_documents(listing, *args)

    monkeypatch.setattr(validation, "read_documents", spy_read_documents)
    sampled_rows = validation.audit_folder_sample(spark, root, count=2).collect()
    assert len(opened_paths) == 2 and {row.file_path for row in sampled_rows} == set(
        opened_paths
    )


def test_read_documents_groups_small_files_and_spreads_large_files_across_partitions(
    spark, tmp_path
):
    small_files = {f"d{i // 10}/{i:02d}.csv": f"ñ{i}\r\n" for i in range(80)}
    large_files = {f"d0/00_{i}.csv": f"{i}\n" * 40_000 for i in range(10)}
    root = write_files(tmp_path, {**small_files, **large_files})
    documents_df = read_documents(list_files(spark, root), root)
    rows = sorted(
        documents_df.selectExpr(
            "file_path", "csv_text", "spark_partition_id()"
        ).collect()
    )
    assert [row[:2] for row in rows] == sorted({**small_files, **large_files}.items())
    partition_ids = [
        partition_id for path, _, partition_id in rows if path in small_files
    ]
    assert partition_ids == sorted(partition_ids) and len(set(partition_ids)) > 1
    assert (
        len({partition_id for path, _, partition_id in rows if path in large_files}) > 1
    )


def test_load_report_does_not_rescan_layer(spark, raw, tmp_path):
    root = f"{raw.base}/feed/snapshots"
    locations_df = bronze.read_locations(spark, raw)
    assert "FileScan" not in get_executed_plan(
        bronze.load_tree(root, locations_df, str(tmp_path)).account()
    )
