"""Incremental updates to the stored tables. All jobs in this module are idempotent."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jamprint.errors import StorageError
from jamprint.frames import exprs, with_columns, null_safe_anti_join
from jamprint.operators import catalog_updates, profiles, readings
from jamprint.operators.joins import lookup_join
from jamprint.plans import bronze, inbox
from jamprint.plans.snapshots import SnapshotFiles
from jamprint.settings import DEFAULT_PROFILE, ProfileSpec
from jamprint.sources import files
from jamprint.sources.layers import report_files, write_layer
from jamprint.sources.raw import RawLayout
from jamprint.sources.versioned import VersionedTable
from jamprint.sources.workspace import materialize

log = logging.getLogger(__name__)


def append_new_files(
    lines: DataFrame, locations: DataFrame, bronze_path: str
) -> DataFrame:
    """Append unprocessed files to the bronze layer and return the full layer.

    Each row also records its ``file_path`` and ``load_run``. A run writes its own partition under
    each year, then commits its files to a ledger. If it fails before the commit, the next run
    reuses the run id and overwrites those partitions, so no rows are duplicated.
    """
    return _append_to_bronze(
        filter_unprocessed_lines(lines, bronze_path), locations, bronze_path
    )


def filter_unprocessed_lines(lines: DataFrame, bronze_path: str) -> DataFrame:
    """Return ``lines`` from files not in the ledger, anti-joining only distinct paths to it."""
    ledger = _get_ledger(lines.sparkSession, bronze_path)
    if not ledger.commits():
        return lines
    new_paths = (
        lines.select("file_path")
        .distinct()
        .join(ledger.read(), "file_path", "left_anti")
    )
    return lookup_join(lines, materialize(new_paths), ["file_path"], "left_semi")


def append_from_folders(
    spark: SparkSession, raw: RawLayout, bronze_path: str, rejected_path: str
) -> DataFrame:
    """Ingest raw directories like :func:`append_new_files`, opening only unprocessed files.

    Files that cannot be loaded are reported at ``rejected_path``. They are retried only when
    their size or modification time changes.
    """
    listing = raw.list_snapshots(spark)
    version_keys = ["file_path", "size_bytes", "arrived_at"]
    load_ledger = _get_ledger(spark, bronze_path)
    zero_row_ledger = VersionedTable(spark, f"{bronze_path}/_rowless")
    unprocessed_df = listing
    for ledger, join_keys in (
        (load_ledger, ["file_path"]),
        (zero_row_ledger, version_keys),
    ):
        if ledger.commits():
            unprocessed_df = null_safe_anti_join(
                unprocessed_df, ledger.read(), join_keys
            )
    new_files = SnapshotFiles(raw.base, materialize(unprocessed_df))
    bronze_df = _append_to_bronze(
        new_files.timed_lines(), bronze.read_locations(spark, raw), bronze_path
    )
    if not (zero_row_ledger.commits() and new_files.listing.isEmpty()):
        zero_row_ledger.append(new_files.without_rows(load_ledger.read()))
    rejected_files = (
        zero_row_ledger.read()
        .filter("reason IS NOT NULL")
        .join(listing, version_keys, "left_semi")
    )
    report_files(
        rejected_files.select("file_path", "reason"),
        "were refused as snapshots",
        rejected_path,
    )
    return bronze_df


def upsert_readings(
    batch: DataFrame,
    table_path: str,
    partition_cols: Sequence[str] = readings.DAY_PARTITION_COLUMNS,
) -> DataFrame:
    """Upsert readings into a table keyed by location and capture time, and return the table.

    The reading with the latest arrival time is kept, regardless of batch order. By default the
    table is partitioned by capture year, month and day. Only affected partitions are rewritten.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return readings.with_date_partitions(
            readings.get_latest_readings(df), "datatime_ts", partition_cols
        )

    table = VersionedTable(batch.sparkSession, table_path, partition_cols)
    table.merge(batch, deduplicate, ["id", "datatime_ts"])
    return table.read().drop(*partition_cols)


def refresh_gold(
    lines: DataFrame,
    batch: int,
    locations: DataFrame,
    state_path: str,
    gold_path: str,
    spec: ProfileSpec = DEFAULT_PROFILE,
) -> DataFrame:
    """Merge a batch of new ``lines`` into the stored profiles and return the updated profiles.

    The state table holds a sum and count per location and hour, so history is never rescanned.
    Batch ids start at 0. Replaying a batch leaves the state unchanged and only rewrites gold.
    """
    state = VersionedTable(lines.sparkSession, state_path)
    partial_totals = profiles.compute_partial_totals(readings.dated_lines(lines), spec)
    state.merge(partial_totals, profiles.add_totals, ["id"], batch)
    profiles_df = profiles.build_profiles_from_totals(state.read(), spec.hours)
    return write_layer(profiles.with_coordinates(profiles_df, locations), gold_path)


def init_location_table(locations: DataFrame, table_path: str) -> None:
    """Seed the location table for :func:`merge_catalog_files`, unless already initialised."""
    table = VersionedTable(locations.sparkSession, table_path)
    table.append(catalog_updates.entries_from_locations(locations), batch=0)


def merge_catalog_files(update_files: DataFrame, table_path: str) -> DataFrame:
    """Merge catalogue update files into the location table and return the current locations.

    Files with an unrecognised header are reported in the table's ``_refused`` directory.
    """
    table = VersionedTable(update_files.sparkSession, table_path)
    updates = inbox.load_catalog_files(
        update_files, f"{table_path}/_refused/{table.commits()}"
    )
    table.merge(
        catalog_updates.entries_from_updates(updates), catalog_updates.combine, ["id"]
    )
    return catalog_updates.get_current_locations(table.read())


def _get_ledger(spark: SparkSession, bronze_path: str) -> VersionedTable:
    return VersionedTable(spark, f"{bronze_path}/_ledger")


def _append_to_bronze(
    new_lines: DataFrame, locations: DataFrame, bronze_path: str
) -> DataFrame:
    spark = new_lines.sparkSession
    if files.children(spark, bronze_path, "year_partition=*/part-*"):
        raise StorageError(f"cannot add to {bronze_path}: a full load records no files")
    ledger = _get_ledger(spark, bronze_path)
    run_id = ledger.commits() + 1
    new_rows = readings.build_bronze_rows(new_lines, locations, ["file_path"])
    new_rows = with_columns(new_rows, load_run=str(run_id))
    if run_id > 1 and new_lines.isEmpty():
        log.info("no new file for %s", bronze_path)
        return spark.read.schema(new_rows.schema).parquet(bronze_path)

    partition_cols = ["year_partition", "load_run"]
    bronze_df = write_layer(
        new_rows, bronze_path, partition_cols, mode="replace_partitions"
    )
    rows_by_file = bronze_df.filter(f"load_run = {run_id}").groupBy(
        "file_path", "load_run"
    )
    ledger.append(rows_by_file.agg(*exprs("count(*) AS stored_rows")))
    log.info("finished load %d of %s", run_id, bronze_path)
    return bronze_df
