"""Tests that year-partitioned writes avoid buffering rows in tasks and restore the session config."""

import time

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from jamprint.cli import QUERIES
from jamprint.session import default_setting
from jamprint.sources.layers import MAX_OPEN_FILES_SETTING, write_layer
from jamprint.streaming.sinks import append_rows
from tests.support import collect_multiset


def generate_rows_with_file_count(source_df, output_dir):
    """Generate rows for two years, then a final row with the number of part files created so far."""

    def generate_batches(_):
        for _ in range(20):
            yield pa.record_batch(
                {"year_partition": [2025, 2024] * 5000, "begun": [0] * 10_000}
            )
        deadline = time.time() + 10
        while (
            file_count := len(list(output_dir.rglob("part-*")))
        ) < 2 and time.time() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({"year_partition": [2024], "begun": [file_count]})

    return source_df.mapInArrow(generate_batches, "year_partition BIGINT, begun BIGINT")


@pytest.fixture
def open_files(spark, monkeypatch):
    """Record the per-task open file limit for each partitioned write. A limit of 0 forces a sort."""
    limits = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        if columns:
            limits.append(int(spark.conf.get(MAX_OPEN_FILES_SETTING)))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return limits


def test_batch_write_starts_before_task_input_is_exhausted(spark, tmp_path):
    input_df = generate_rows_with_file_count(spark.range(1, numPartitions=1), tmp_path)
    actual_df = write_layer(input_df, str(tmp_path), ["year_partition"]).select(
        input_df.columns
    )
    assert collect_multiset(actual_df) == {
        (2024, 0): 100_000,
        (2025, 0): 100_000,
        (2024, 2): 1,
    }
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None


def test_default_setting_resets_on_last_exit_and_respects_session_config(
    spark, configure
):
    first_context, second_context = (
        default_setting(spark, MAX_OPEN_FILES_SETTING, "5") for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_OPEN_FILES_SETTING) == "5"
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
    configure(MAX_OPEN_FILES_SETTING, "0")
    with default_setting(spark, MAX_OPEN_FILES_SETTING, "5"):
        assert spark.conf.get(MAX_OPEN_FILES_SETTING) == "0"
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) == "0"


@pytest.mark.parametrize(
    "name",
    [
        "coordinate_backfill",
        "file_retraction",
        "layer_reconciliation",
        "silver_layer",
        "bronze_incremental_load",
        "gold_profile",
        "reconcile_counts",
        "silver_sql_summary",
        "silver_year_reload",
    ],
)
def test_job_writes_year_partitions_without_sorting(spark, odd_feed, open_files, name):
    QUERIES[name](spark, odd_feed.folder)
    assert min(open_files) > 4


def test_bronze_is_materialized_without_sorting(odd_feed, open_files):
    odd_feed.store(odd_feed.bronze(), "bronze")
    assert min(open_files) > 4


def test_streaming_write_starts_before_task_input_is_exhausted(spark, tmp_path):
    spark.range(1, numPartitions=1).write.parquet(f"{tmp_path}/landed")
    stream_df = spark.readStream.schema("id BIGINT").parquet(f"{tmp_path}/landed")
    layer_dir = tmp_path / "silver"
    append_rows(
        generate_rows_with_file_count(stream_df, layer_dir),
        str(layer_dir),
        None,
        ["year_partition"],
    ).awaitTermination()
    assert collect_multiset(spark.read.parquet(str(layer_dir)).select("begun")) == {
        (0,): 200_000,
        (2,): 1,
    }
    deadline = time.time() + 10
    while spark.conf.get(MAX_OPEN_FILES_SETTING, None) and time.time() < deadline:
        time.sleep(0.05)
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
