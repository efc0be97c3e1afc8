"""End-to-end tests for the batch jobs and CLI, from a small CSV dataset to the final report."""

import logging

import pytest

from jamprint import cli
from jamprint.errors import SchemaError, StorageError
from jamprint.ml.clustering import ClusterModel, fit_clusters, prepare_training_set
from jamprint.operators import quality
from jamprint.operators.profiles import build_profiles
from jamprint.operators.reports import compute_cluster_curves
from jamprint.plans import bronze, chain, clusters, gold, report, silver, validation
from jamprint.session import map_concurrently
from jamprint.settings import ProfileSpec
from jamprint.sources.files import read_json
from jamprint.sources.layers import read_layer
from jamprint.sources.raw import RawLayout
from tests.support import (
    FEATURES,
    HEADER,
    collect_multiset,
    get_executed_plan,
    get_parquet_mtimes,
    utc,
    write_files,
)

# Synthetic data with an invalid weight, an invalid id, a duplicate row and a file name without a timestamp.
SNAPSHOTS = {
    "y24/snapshots/s_20240610130005.csv": "1,green,0.125,0.25,B\n2,red,0.5,0.75,A\n3,green,0,0,B",
    "y24/snapshots/late/s_20240611135959.csv": "1.0,red,0.5,0.75,A\n2.0,red,0.5,n/a,A",
    "y25/snapshots/s_20250101050000.csv": "1,orange,0.25,0.5,MB\n" * 2
    + "x,red_wine,1.0,1.0,A",
    "y25/snapshots/s_20250309023000.csv": "4.0,green,0.125,0.25,B",
    "y25/snapshots/nostamp.csv": "2.0,green,0.125,0.25,B",
    "y25/snapshots/s_20250101150000.csv": "",
}
RAW_FILES = {
    **{path: f"{HEADER}\n{records}" for path, records in SNAPSHOTS.items()},
    "y24/locations.csv": "id,Coordx,Coordy,avenida\n1.0,-103.35,20.67,North\n2.0,,20.70,South",
    "y25/locations.csv": "Id,lon,lat\n1,-103.99,20.99\n2,-103.40,20.71\n4,-103.3,20.6\n9,-103,20",
}
STAGES = ("bronze", "silver", "gold", "clusters")


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("raw"), RAW_FILES)


@pytest.fixture(scope="module")
def built(spark, raw, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("layers"))
    chain.run_pipeline(spark, raw, output_dir, k=2)
    return output_dir


def test_bronze_keeps_all_rows_partitioned_by_year(spark, built):
    bronze_df = read_layer(spark, f"{built}/bronze")
    assert collect_multiset(bronze_df.select("year_partition")) == {
        (2024,): 5,
        (2025,): 4,
        (None,): 1,
    }
    null_counts = quality.count_nulls(bronze_df.drop("year_partition")).first().asDict()
    assert {name: count for name, count in null_counts.items() if count} == {
        "id": 1,
        "Coordx": 2,
        "Coordy": 2,
    }


def test_silver_preserves_timestamp_in_session_timezone_dst_gap(spark, built):
    row = read_layer(spark, f"{built}/silver").where("id = 4").first()
    assert (row.datatime_ts, row.datatime_iso) == (
        utc("2025-03-09 02:30"),
        "2025-03-09T02:30:00",
    )


def test_gold_computes_mean_per_location_and_hour(spark, built):
    gold_df = read_layer(spark, f"{built}/gold")
    assert set(collect_multiset(gold_df.drop(*FEATURES[1:-1]))) == {
        (None, None, None, None, 1.0),
        (1, -103.35, 20.67, 0.5, 0.5),
        (2, -103.40, 20.70, 0.75, None),
        (3, None, None, 0.0, None),
    }
    assert collect_multiset(gold_df.select(FEATURES[1:-1])) == {(None,) * 7: 4}


def test_gold_builds_from_bronze_and_logs_metrics(spark, built, tmp_path, caplog):
    caplog.set_level(logging.INFO, "jamprint")
    gold_df = gold.run_gold(spark, f"{built}/bronze", str(tmp_path)).layer
    assert collect_multiset(gold_df) == collect_multiset(
        read_layer(spark, f"{built}/gold")
    )
    assert "deriving it from datatime" in caplog.text
    assert "present [7, 20, 23], after the filter [7, 23]" in caplog.text
    assert "read 10 rows and kept 8" in caplog.text


def test_gold_logs_hours_when_all_rows_are_filtered_out(spark, built, tmp_path, caplog):
    caplog.set_level(logging.INFO, "jamprint")
    gold_df, row_count = gold.run_gold(
        spark, f"{built}/silver", str(tmp_path), ProfileSpec(hours=(3,))
    )
    assert gold_df.isEmpty() and row_count == 0
    assert "present [7, 20, 23], after the filter []" in caplog.text


def test_jobs_raise_descriptive_errors_for_invalid_input(spark, built, tmp_path):
    output_dir = f"{tmp_path}/out"
    with pytest.raises(SchemaError, match="measure column speed"):
        gold.run_gold(
            spark, f"{built}/silver", output_dir, ProfileSpec(measure="speed")
        )
    with pytest.raises(SchemaError, match="no feature column"):
        clusters.run_clusters(spark, f"{built}/silver", output_dir)
    with pytest.raises(SchemaError, match="cluster_id"):
        report.run_report(spark, f"{built}/gold", output_dir)
    with pytest.raises(StorageError, match="locations.csv"):
        bronze.run_bronze(
            spark, write_files(tmp_path / "raw", {"y/snapshots/a": HEADER}), output_dir
        )
    with pytest.raises(ValueError, match="hours"):
        ProfileSpec(hours=(7, 7, 24))


def test_single_year_summary_uses_partition_pruning(spark, built):
    silver.register_silver(spark, f"{built}/silver", "small_silver")
    summary_df = silver.summarize_years(spark, "small_silver", year=2024)
    assert [tuple(row)[:5] for row in summary_df.collect()] == [(2024, 5, 3, 2, 4)]
    plan = get_executed_plan(summary_df)
    _, *scans = plan.split("PartitionFilters: ")
    assert scans and all("= 2024)" in scan.split("]")[0] for scan in scans)
    assert "Expand" not in plan


@pytest.mark.parametrize("stage", STAGES)
def test_receipt_row_count_matches_layer(spark, built, stage):
    receipt = read_json(spark, f"{built}/{stage}/_receipt.json")
    assert receipt["rows"] == read_layer(spark, f"{built}/{stage}").count()


def test_concurrent_jobs_inherit_caller_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        assert (
            map_concurrently(lambda _: set(sc.getJobTags()), range(3))
            == [{"nightly"}] * 3
        )
    finally:
        sc.removeJobTag("nightly")


def test_saved_model_reproduces_stored_assignments(spark, built):
    model = ClusterModel.load(spark, f"{built}/clusters/{clusters.MODEL_FILE}")
    stored_df = read_layer(spark, f"{built}/clusters")
    scored_df = model.assign(read_layer(spark, f"{built}/gold"))
    assert collect_multiset(scored_df.select(stored_df.columns)) == collect_multiset(
        stored_df
    )


def test_operators_compose_with_custom_hours(spark, built):
    silver_df = read_layer(spark, f"{built}/silver")
    evening_profiles = prepare_training_set(
        build_profiles(silver_df, ProfileSpec(hours=(20, 23)))
    )
    curves_df = compute_cluster_curves(
        fit_clusters(evening_profiles, k=3).assign(evening_profiles)
    )
    assert curves_df.columns == [
        "cluster_id",
        "locations",
        "mappable",
        "traffic_20",
        "traffic_23",
    ]
    assert set(collect_multiset(curves_df)) == {
        (0, 1, 1, 0.25, 0),
        (1, 1, 1, 0, 0.5),
        (2, 1, 0, 0, 1),
    }


def test_report_writes_all_output_tables(spark, built, tmp_path):
    tables = report.run_report(spark, f"{built}/clusters", str(tmp_path))
    assert sum(row.locations for row in tables.curves.collect()) == 4
    assert {row.label for row in tables.legend.collect()} == {"level 1", "level 2"}
    assert {row.id for row in tables.map_points.collect()} == {1, 2}
    assert tables.series.count() == 2 * len(FEATURES)
    assert collect_multiset(
        tables.map_groups.where("zoom = 14").select("first_id")
    ) == {(1,): 1, (2,): 1}
    assert tables.map_center.first().center_x == pytest.approx(-103.375)
    assert {folder.name for folder in tmp_path.iterdir()} == set(tables._fields)


def test_report_with_custom_features_uses_stored_clusters(spark, built, tmp_path):
    column_mapping = {name: name.replace("traffic_", "h") for name in FEATURES}
    read_layer(spark, f"{built}/gold").withColumnsRenamed(column_mapping).write.parquet(
        f"{tmp_path}/gold"
    )
    for k in (2, 4):
        report_df = report.cluster_and_report(
            spark, f"{tmp_path}/gold", f"{tmp_path}/out", k, "h", 0.1
        )
    layers = dict(list(report_df.toPandas().groupby("layer")))
    row_counts = {name: len(rows) for name, rows in layers.items()}
    assert row_counts == {
        "location": 4,
        "series": 36,
        "legend": 4,
        "group": 6,
        "center": 1,
    }
    location = layers["location"].set_index("item_id").loc[2]
    assert (location.x, location.y) == (-103.40, 20.70)
    assert (
        location.color
        == layers["legend"].set_index("cluster_id").color[location.cluster_id]
    )
    series = (
        layers["series"]
        .query(f"cluster_id == {location.cluster_id}")
        .sort_values("item_id")
    )
    assert list(series.y) == [0.75, *[0.1] * 8] and list(series.item_id) == list(
        range(7, 24, 2)
    )
    assert (
        ClusterModel.load(spark, f"{tmp_path}/out/clusters/{clusters.MODEL_FILE}").fill
        == 0.1
    )


def test_pipeline_reprocesses_modified_file_with_unchanged_size(spark, tmp_path):
    snapshot_path = "y24/snapshots/s_20240610130005.csv"
    raw_dir = write_files(tmp_path / "raw", {"y24/locations.csv": "id,lon,lat"})
    for weight in ("0.50", "0.99"):
        write_files(
            tmp_path / "raw", {snapshot_path: f"{HEADER}\n1,red,0.5,{weight},A"}
        )
        assert chain.run_pipeline(
            spark, raw_dir, f"{tmp_path}/out"
        ).first().traffic_07 == float(weight)


def test_curves_from_raw_match_staged_pipeline(spark, raw, built):
    curves_df = chain.compute_curves_from_raw(spark, RawLayout(raw), k=2)
    assert collect_multiset(curves_df) == collect_multiset(
        compute_cluster_curves(read_layer(spark, f"{built}/clusters"))
    )


def test_silver_warns_on_row_count_mismatch(
    spark, built, tmp_path, monkeypatch, caplog
):
    original_store = silver.store_silver
    monkeypatch.setattr(
        silver, "store_silver", lambda df, path: original_store(df.limit(9), path)
    )
    silver.run_silver(spark, f"{built}/bronze", str(tmp_path))
    assert "silver holds 9 rows, but bronze holds 10" in caplog.text


def test_empty_files_are_reported(spark, tmp_path, caplog):
    counts_df = spark.sql(
        "VALUES ('a.csv', 0), ('b.csv', 3) AS files(file_path, data_rows)"
    )
    assert collect_multiset(
        validation.report_empty_files(counts_df, str(tmp_path))
    ) == collect_multiset(counts_df)
    assert collect_multiset(read_layer(spark, str(tmp_path))) == {("a.csv",): 1}
    assert "1 files gave no rows, such as a.csv" in caplog.text


def test_pipeline_resumes_from_first_stale_stage(spark, tmp_path, monkeypatch):
    raw_dir = write_files(tmp_path / "raw", RAW_FILES)
    output_dir = tmp_path / "out"

    def run_and_get_rebuilt_stages(**options):
        mtimes_before = {
            stage: get_parquet_mtimes(output_dir / stage) for stage in STAGES
        }
        chain.run_pipeline(spark, raw_dir, str(output_dir), **options)
        return [
            stage
            for stage in STAGES
            if get_parquet_mtimes(output_dir / stage) != mtimes_before[stage]
        ]

    def fail_after_write(*args):
        gold.run_gold(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "run_gold", fail_after_write)
        run_and_get_rebuilt_stages(k=2)
    assert run_and_get_rebuilt_stages(k=2) == ["gold", "clusters"]
    assert run_and_get_rebuilt_stages(k=2) == []
    assert run_and_get_rebuilt_stages(k=3) == ["clusters"]
    write_files(
        tmp_path / "raw",
        {"y25/snapshots/s_20250601130000.csv": f"{HEADER}\n9,red,1,1,A"},
    )
    assert run_and_get_rebuilt_stages(k=3) == list(STAGES)
    assert run_and_get_rebuilt_stages(k=3, rebuild=True) == list(STAGES)
    assert run_and_get_rebuilt_stages(k=3) == []
    assert read_layer(spark, f"{output_dir}/silver").count() == 11


def test_union_of_valid_and_quarantined_lines_equals_input(odd_feed, tmp_path):
    valid_df, quarantined_df = validation.quarantine_lines(
        odd_feed.lines(), str(tmp_path)
    )
    input_df = odd_feed.lines().select(valid_df.columns)
    assert collect_multiset(valid_df) + collect_multiset(
        quarantined_df.drop("reason")
    ) == collect_multiset(input_df)


def test_reconciliation_warns_when_lossless_stage_drops_rows(spark, caplog):
    stages = {"raw": spark.range(5), "bronze": spark.range(4), "gold": spark.range(1)}
    assert set(
        collect_multiset(quality.reconcile_row_counts(stages, lossless=["bronze"]))
    ) == {
        (1, "raw", 5, None, False),
        (2, "bronze", 4, -1, True),
        (3, "gold", 1, -3, False),
    }
    assert "bronze differs from its input by -1 rows" in caplog.text


def test_cli_runs_each_job(spark, raw, built, tmp_path):
    commands = [
        f"bronze {raw} {tmp_path}/bronze --feeds y24 y25 --fraction 0.5 --seed 7",
        f"silver {tmp_path}/bronze {tmp_path}/silver",
        f"silver {tmp_path}/bronze {tmp_path}/silver --year 2025",
        f"gold {tmp_path}/silver {tmp_path}/gold",
        f"cluster {tmp_path}/gold {tmp_path}/clusters -k 2 --prefix traffic_ --fill 0",
        f"report {tmp_path}/clusters {tmp_path}/report",
        f"run {raw} {built} -k 2",
        f"append {raw} {tmp_path}/appended {tmp_path}/refused",
        f"stream {raw} {tmp_path}/streamed",
        f"quarantine {raw} {tmp_path}/judged",
        f"audit {raw} --save {tmp_path}/hours",
        f"check {raw} --save {tmp_path}/checked",
        f"sample {raw} --files 3 --save {tmp_path}/sampled",
        f"retract {raw} {tmp_path}/silver {tmp_path}/gold",
        f"backfill {raw} {tmp_path}/silver {tmp_path}/gold",
        f"compact {tmp_path}/silver --rows 100",
    ]
    assert [cli.main(command.split()) for command in commands] == [0] * len(commands)

    def read_output(name):
        return read_layer(spark, f"{tmp_path}/{name}")

    assert collect_multiset(read_output("clusters")) == collect_multiset(
        read_layer(spark, f"{built}/clusters")
    )
    assert collect_multiset(
        read_output("appended").select(read_output("bronze").columns)
    ) == collect_multiset(read_output("bronze"))
    assert collect_multiset(read_output("streamed")) == collect_multiset(
        read_output("silver")
    )
    assert read_output("sampled").count() == 3
    assert read_output("judged/verdict=quarantined").count() == 3
    files_per_hour = dict(
        read_output("hours")
        .where("NOT is_missing")
        .select("stamp_hour", "files")
        .collect()
    )
    assert files_per_hour == {2: 1, 5: 1, 13: 2, 15: 1}
    statuses = collect_multiset(read_output("checked").select("status"))
    assert statuses == {("ok",): 5, ("header_only",): 1, ("wrong_columns",): 2}


def test_cli_prints_query_result_or_logs_error(odd_feed, tmp_path, capsys, caplog):
    assert cli.main(["query", "null_profile", odd_feed.folder]) == 0
    assert "linear_color_weighting" in capsys.readouterr().out
    assert cli.main(["query", "nothing", odd_feed.folder]) == 1
    assert cli.main(["silver", f"{tmp_path}/absent", f"{tmp_path}/silver"]) == 1
    assert "unknown query" in caplog.text and "cannot read" in caplog.text
