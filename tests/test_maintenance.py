"""Tests for silver and gold maintenance jobs: rewrite scope, idempotency and failure recovery."""

from itertools import pairwise

import pytest

from jamprint.errors import SchemaError, StorageError
from jamprint.frames import exprs
from jamprint.operators import profiles, readings
from jamprint.plans import maintenance
from jamprint.plans.gold import run_gold
from jamprint.plans.silver import store_silver
from jamprint.queries import storage
from jamprint.sources import files
from jamprint.sources.layers import read_layer
from jamprint.sources.rewrites import rewrite_years
from tests.support import (
    assert_same_table,
    collect_multiset,
    make_line,
    make_lines_df,
    get_parquet_mtimes,
    utc,
)

MORNINGS = utc("2023-06-10 13:00"), utc("2024-06-10 13:00"), utc("2025-06-10 13:00")
RETAINED_LINES = [
    make_line(1, 0.25, MORNINGS[1]),
    make_line(1, 0.75, MORNINGS[2]),
    make_line(3, 0.5, MORNINGS[2]),
]
WITHDRAWN_LINES = [
    make_line(1, "NaN", MORNINGS[0], folder="gone"),
    *(make_line(location, 1e18, MORNINGS[2], folder="gone") for location in (1, 2)),
]


def points(spark, *rows):
    return spark.createDataFrame(rows, "id INT, Coordx DOUBLE, Coordy DOUBLE")


def make_bronze_with_file_path(spark, rows, locations):
    return readings.build_bronze_rows(
        make_lines_df(spark, rows), locations, ["file_path"]
    )


@pytest.fixture
def layers(spark, tmp_path):
    paths = f"{tmp_path}/silver", f"{tmp_path}/gold"
    store_silver(
        make_bronze_with_file_path(
            spark, RETAINED_LINES + WITHDRAWN_LINES, points(spark, (1, 1.0, 1.0))
        ),
        paths[0],
    )
    run_gold(spark, *paths)
    return paths


@pytest.fixture
def stopped_once(monkeypatch):
    """Return a helper that runs a job and interrupts it after `moves` successful file or folder moves."""

    def run_until_interrupted(job, moves):
        original_move = files.move
        remaining_moves = iter(range(moves))

        def failing_move(*args):
            if next(remaining_moves, None) is None:
                raise InterruptedError
            original_move(*args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "move", failing_move)
            job()

    return run_until_interrupted


@pytest.mark.parametrize("moves", [0, 2, 4])
def test_purge_removes_rows_of_deleted_files(
    spark, tmp_path, layers, stopped_once, caplog, moves
):
    def purge():
        return maintenance.purge_deleted_files(
            make_lines_df(spark, RETAINED_LINES), *layers
        )

    mtimes_2024 = get_parquet_mtimes(f"{layers[0]}/year_partition=2024")
    stopped_once(purge, moves)
    assert collect_multiset(purge().select("id", "traffic_07")) == {
        (1, 0.5): 1,
        (3, 0.5): 1,
    }
    remaining_df = read_layer(spark, layers[0]).select("id", "year_partition")
    assert collect_multiset(remaining_df) == {(1, 2024): 1, (1, 2025): 1, (3, 2025): 1}
    assert get_parquet_mtimes(f"{layers[0]}/year_partition=2024") == mtimes_2024
    assert "2 files were withdrawn" in caplog.text

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert collect_multiset(purge().select("removed_rows")) == {(0,): 2}
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_purge_rejects_layer_without_file_path_column(odd_feed, tmp_path):
    silver_path = odd_feed.store(odd_feed.silver(), "silver")
    with pytest.raises(SchemaError, match="file_path"):
        maintenance.purge_deleted_files(odd_feed.listing(), silver_path, str(tmp_path))


@pytest.mark.parametrize("moves", [2, 6])
def test_backfill_updates_coordinates_in_silver_and_gold(
    spark, tmp_path, layers, stopped_once, moves
):
    def backfill():
        return maintenance.backfill_coordinates(corrected_df, *layers)

    corrected_df = points(spark, (1, 1.0, 1.0), (3, 7.0, None), (None, 9.0, 9.0))
    mtimes_2024 = get_parquet_mtimes(f"{layers[0]}/year_partition=2024")
    stopped_once(backfill, moves)
    backfill()
    silver_df = readings.build_silver_rows(
        make_bronze_with_file_path(
            spark, RETAINED_LINES + WITHDRAWN_LINES, corrected_df
        ),
        ["file_path"],
    )
    assert collect_multiset(read_layer(spark, layers[0])) == collect_multiset(silver_df)
    gold_df = profiles.build_profiles(silver_df)
    assert_same_table(read_layer(spark, layers[1]).toArrow(), gold_df.toArrow())

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert backfill().where("changed_rows > 0").isEmpty()
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_backfill_query_counts_rows_with_changed_coordinates(spark, odd_feed):
    corrected_rows = storage.catalog_upsert(spark, odd_feed.folder).collect()
    coords_by_id = {
        row.id: (row.Coordx, row.Coordy) for row in corrected_rows if row.id is not None
    }
    profiled_ids = {row.id for row in odd_feed.profiles().collect()}
    rows_before = collect_multiset(
        odd_feed.silver().select("year_partition", "id", "Coordx", "Coordy")
    )
    expected = set()
    for (year, location, *old_coords), count in rows_before.items():
        new_coords = coords_by_id.get(location, (None, None))
        gold_coords = new_coords if location in profiled_ids else (None, None)
        expected.add(
            (
                year,
                location,
                *new_coords,
                count,
                count * (new_coords != tuple(old_coords)),
                *gold_coords,
            )
        )
    assert collect_multiset(
        storage.coordinate_backfill(spark, odd_feed.folder)
    ) == dict.fromkeys(expected, 1)


def test_compaction_orders_files_by_time_and_preserves_rows(
    spark, odd_feed, stopped_once
):
    skewed_df = readings.build_bronze_rows(
        make_lines_df(spark, RETAINED_LINES[:1] * 4000), odd_feed.locations()
    )
    silver_df = odd_feed.silver().union(readings.build_silver_rows(skewed_df))
    path = odd_feed.store(silver_df.repartition(30), "silver")
    stopped_once(lambda: maintenance.compact_silver(spark, path, 1000), moves=3)
    compacted_df = maintenance.compact_silver(spark, path, 1000)
    assert collect_multiset(compacted_df) == collect_multiset(silver_df)

    agg_exprs = exprs(
        "min(datatime_ts) AS start", "max(datatime_ts) AS end", "count(*) AS held"
    )
    file_stats = (
        compacted_df.groupBy("year_partition", "_metadata.file_path")
        .agg(*agg_exprs)
        .toPandas()
    )
    for _, year_files in file_stats.sort_values(["start", "end"]).groupby(
        "year_partition", dropna=False
    ):
        assert (
            year_files.held.max() <= 1000
            and len(year_files) <= 1 + 2 * year_files.held.sum() / 1000
        )
        assert not any(
            previous.end > current.start
            for previous, current in pairwise(year_files.itertuples())
        )

    mtimes_before = get_parquet_mtimes(path)
    maintenance.compact_silver(spark, path, 1000)
    assert get_parquet_mtimes(path) == mtimes_before


def test_rewrite_replaces_no_partitions_on_row_count_mismatch(spark, layers):
    silver_df = read_layer(spark, layers[0])
    rows_before = collect_multiset(silver_df)
    with pytest.raises(StorageError, match="holds 1 rows, not 4"):
        rewrite_years(
            layers[0], {2024: (silver_df.limit(1), 1), 2025: (silver_df.limit(1), 4)}
        )
    assert collect_multiset(read_layer(spark, layers[0])) == rows_before
