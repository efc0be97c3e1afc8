"""Tests for quantiles, stuck runs, sampling and sketches against exact results from pandas."""

import itertools
import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jamprint.frames import create_literal_df
from jamprint.operators import network, quality, quantiles, readings, series
from jamprint.queries import checks, congestion, get_equivalent_sql, steps
from tests.support import (
    assert_same_table,
    collect_multiset,
    make_line,
    make_lines_df,
    run_sql,
    utc,
)


def assert_about_one_percent(sample_count, total_count):
    expected = total_count / 100
    assert abs(sample_count - expected) <= 5 * math.sqrt(expected) + 2


@pytest.mark.parametrize("large", ["false", "true", "key < 2"])
def test_quantiles_are_exact_for_any_set_of_large_keys(spark, large):
    rng = np.random.default_rng(5)
    groups = [
        rng.random(3001),
        rng.integers(3, size=1000) / 4,
        [0.5],
        [0.1, 0.9],
        [0.3] * 50,
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = create_literal_df(spark, rows, "key INT, weight DOUBLE")
    probabilities = {"low": 0, "median": 0.5, "p90": 0.9, "high": 1}
    large_keys_df = df.select("key").distinct().where(large)
    actual = (
        quantiles.compute_exact_quantiles(df, large_keys_df, "weight", probabilities)
        .orderBy("key")
        .collect()
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())))
        for key, values in enumerate(groups)
    ]
    np.testing.assert_allclose(actual, expected)


def test_percentile_profile_matches_sql_with_large_groups(spark, feed, monkeypatch):
    monkeypatch.setattr(quantiles, "GROUP_ROWS_PER_TASK", 100)
    actual = congestion.percentile_profile(spark, feed.folder).toArrow()
    assert_same_table(
        actual, run_sql(get_equivalent_sql("percentile_profile"), feed.folder)
    )


def test_stuck_runs_are_merged_across_days(spark):
    rng = np.random.default_rng(6)
    rows, expected = [], Counter()
    for location, interval in enumerate(
        [timedelta(minutes=20), timedelta(hours=5), timedelta(days=2)]
    ):
        weights = np.repeat(
            rng.choice([0, 0.25, 0.4, 0.7], 150), rng.integers(1, 9, 150)
        )
        captures = [
            (utc("2024-12-25") + i * interval, weight)
            for i, weight in enumerate(weights)
        ]
        rows += [
            make_line(location, weight - offset, ts)
            for ts, weight in captures
            for offset in (0, 0.1)
        ]
        for weight, run in itertools.groupby(captures, key=lambda capture: capture[1]):
            timestamps = [ts for ts, _ in run]
            if len(timestamps) >= 6 and weight > 0.25:
                expected[
                    (location, timestamps[0], timestamps[-1], len(timestamps), weight)
                ] += 1
    assert (
        collect_multiset(
            series.find_stuck_runs(
                readings.get_valid_readings(make_lines_df(spark, rows))
            )
        )
        == expected
    )


def test_row_sample_is_deterministic_subset_of_input(spark, feed):
    first_sample, second_sample = (
        collect_multiset(checks.sample_rows(spark, feed.folder)) for _ in range(2)
    )
    all_rows = collect_multiset(feed.lines())
    assert first_sample == second_sample <= all_rows
    assert_about_one_percent(first_sample.total(), all_rows.total())


def test_row_sample_selects_duplicates_independently_regardless_of_partitioning(
    spark, tmp_path, configure
):
    pq.write_table(
        pa.table({"value": np.arange(90_000) % 3}), tmp_path / "a", row_group_size=1000
    )
    baseline_sample = collect_multiset(
        quality.sample_rows(spark.read.parquet(str(tmp_path)))
    )
    configure("spark.sql.files.maxPartitionBytes", "4k")
    assert (
        collect_multiset(quality.sample_rows(spark.read.parquet(str(tmp_path))))
        == baseline_sample
    )
    for value in range(3):
        assert_about_one_percent(baseline_sample[(value,)], 30_000)


def test_content_sample_keeps_duplicates_together_regardless_of_partitioning(spark):
    source_df = spark.range(60_000).selectExpr("id DIV 3 AS value")
    first, second = (
        collect_multiset(quality.sample_by_content(df))
        for df in (source_df, source_df.repartition(7))
    )
    assert first == second and set(first.values()) == {3}
    assert_about_one_percent(len(first), 20_000)


def test_sampled_summary_estimates_null_profile(spark, feed, caplog):
    exact = {
        row.column_name: row
        for row in checks.null_profile(spark, feed.folder).collect()
    }
    estimates = checks.sampled_quality_summary(spark, feed.folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert_about_one_percent(row.null_rows, exact[row.column_name].null_rows)
        assert_about_one_percent(row.sample_rows, exact[row.column_name].total_rows)
    assert "Coordx is null in about" in caplog.text


def test_content_sample_summary_estimates_duplicate_count(spark, feed):
    exact = checks.duplicate_profile(spark, feed.folder).first()
    (estimate,) = steps.quality_summary(spark, feed.folder).collect()
    assert_about_one_percent(estimate.sample_rows, exact.total_rows)
    assert_about_one_percent(estimate.duplicate_rows, exact.duplicate_rows)


def test_check_sample_counts_nulls_and_duplicates(spark, caplog):
    sample_df = create_literal_df(
        spark, [(1, None)] * 3 + [(2, "x")], "a INT, b STRING"
    )
    assert set(collect_multiset(quality.check_sample(sample_df))) == {
        ("a", 0, 0, 4, 1, 2),
        ("b", 3, 75, 4, 1, 2),
    }
    assert "2 sampled rows (50.00%) are repeats" in caplog.text
    assert {
        row[1:] for row in collect_multiset(quality.check_sample(sample_df.limit(0)))
    } == {(0, 0, 0, 0, 0)}
    assert "sample is empty" in caplog.text


def test_file_audit_counts_are_exact_for_sampled_files(spark, feed):
    lines_per_file = feed.lines().toPandas().file_path.value_counts()
    audit_pdf = checks.sampled_file_audit(spark, feed.folder).toPandas()
    assert audit_pdf.file_path.nunique() == len(audit_pdf) == 50
    assert set(steps.sample_files(spark, feed.folder).toPandas().file_path) == set(
        audit_pdf.file_path
    )
    assert list(audit_pdf.data_rows) == [
        lines_per_file.get(path, 0) for path in audit_pdf.file_path
    ]
    by_hour = audit_pdf.groupby("stamp_hour").data_rows
    np.testing.assert_array_equal(audit_pdf.hour_rows, by_hour.transform("sum"))
    hourly_totals_df = steps.rows_per_hour(spark, feed.folder).select(
        "stamp_hour", "data_rows"
    )
    assert dict(hourly_totals_df.collect()) == by_hour.sum().to_dict()


def test_sketches_estimate_distinct_locations_per_period(spark, feed):
    lines_df = readings.with_local_time(readings.get_keyed_lines(feed.lines()))
    lines_df = lines_df.selectExpr("id", "string(local_date) AS day").toPandas()
    periods = [lines_df.day, lines_df.day.str[:7], np.full(len(lines_df), "all")]
    ids_by_period = {
        label: ids for period in periods for label, ids in lines_df.id.groupby(period)
    }
    actual = congestion.approx_daily_locations(spark, feed.folder).collect()
    assert len(actual) == len(ids_by_period)
    for label, count, estimate in actual:
        assert count == len(ids_by_period[label])
        assert estimate == pytest.approx(ids_by_period[label].nunique(), rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, feed):
    readings_pdf = (
        readings.with_local_time(feed.readings()).select("hour_mx", "weight").toPandas()
    )
    actual = congestion.approx_weight_quantiles(spark, feed.folder).collect()
    assert len(actual) == readings_pdf.hour_mx.nunique()
    for hour, count, *estimates in actual:
        weights = readings_pdf.weight[readings_pdf.hour_mx == hour]
        assert count == len(weights)
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75, 0.9, 0.99), estimates, strict=True
        ):
            assert (weights < estimate).mean() - 0.002 <= quantile
            assert (weights <= estimate).mean() + 0.002 >= quantile


def test_finds_frequent_locations_in_high_cardinality_input(spark):
    id_expr = """
        CASE WHEN id % 1000 < 11 THEN if(id % 2 = 0, '7', '7.0') WHEN id % 1000 < 15 THEN '8'
             ELSE string(id) END"""
    valid_df = spark.range(200_000, numPartitions=8).selectExpr(f"{id_expr} AS id")
    lines_df = valid_df.union(spark.range(200_000).selectExpr("'junk' AS id"))
    actual = dict(network.find_frequent_locations(lines_df).collect())
    assert actual == {7: pytest.approx(2200, abs=200)}
