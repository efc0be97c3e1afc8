"""Tests for the ML models: holdout accuracy and no leakage of future data."""

import logging

import numpy as np

from jamprint.frames import with_columns
from jamprint.ml.forecast import forecast_next_hour
from jamprint.ml.traffic_class import predict_classes
from jamprint.queries import congestion, get_equivalent_sql
from tests.support import assert_same_table, run_sql


def test_classifier_is_as_accurate_as_majority_class_per_bin(spark, feed, caplog):
    caplog.set_level(logging.INFO, "jamprint")
    predictions = congestion.traffic_class_model(spark, feed.folder).toArrow()
    labelled_readings = run_sql(get_equivalent_sql("labelled_readings"), feed.folder)
    is_holdout = labelled_readings["datatime_ts"].to_numpy() >= np.datetime64("2025")
    assert_same_table(
        predictions.drop(["predicted_class"]), labelled_readings.filter(is_holdout)
    )

    training = labelled_readings.to_pandas()[~is_holdout].dropna()
    holdout = predictions.to_pandas().dropna()
    labels_by_bin = training.groupby(
        np.floor(10 * training.linear_weight)
    ).traffic_class
    baseline = np.floor(10 * holdout.linear_weight).map(
        labels_by_bin.agg(lambda labels: labels.mode()[0])
    )
    accuracy = (holdout.predicted_class == holdout.traffic_class).mean()
    assert accuracy >= (baseline == holdout.traffic_class).mean() - 0.005
    assert f"accuracy: {accuracy:.4f}" in caplog.text


def test_classifier_does_not_train_on_holdout_labels(odd_feed):
    label_expr = "if(year(datatime_ts) < 2025, 'B', 'A')"
    readings_df = with_columns(odd_feed.readings(), diffuse_logic_traffic=label_expr)
    assert set(predict_classes(readings_df, 2025).toPandas().predicted_class) == {"B"}
    assert predict_classes(readings_df, 2000).isEmpty()


def test_forecast_beats_previous_hour_baseline(spark, feed, caplog):
    caplog.set_level(logging.INFO, "jamprint")
    forecasts = congestion.congestion_forecast(spark, feed.folder).toArrow()
    expected = run_sql(get_equivalent_sql("forecast_cases"), feed.folder)
    assert_same_table(forecasts.drop(["forecast"]), expected)
    forecasts_pdf = forecasts.to_pandas()
    rmse, baseline_rmse = (
        np.sqrt(np.square(predictions - forecasts_pdf.actual_mean).mean(skipna=False))
        for predictions in (forecasts_pdf.forecast, forecasts_pdf.previous_mean)
    )
    assert rmse <= 0.92 * baseline_rmse
    assert f"RMSE {rmse:.4f}, against {baseline_rmse:.4f}" in caplog.text


def test_forecast_uses_only_data_before_target_hour(odd_feed):
    readings_df = odd_feed.readings()
    original_df = forecast_next_hour(readings_df, 2025)
    cutoff = original_df.toPandas().hour_start.quantile(0.5, interpolation="lower")
    weight_expr = f"if(datatime_ts >= TIMESTAMP_NTZ'{cutoff}', 1 - weight, weight)"
    perturbed_df = forecast_next_hour(
        with_columns(readings_df, weight=weight_expr), 2025
    )
    expected, actual = (
        df.where(f"hour_start <= TIMESTAMP_NTZ'{cutoff}'").drop("actual_mean").toArrow()
        for df in (original_df, perturbed_df)
    )
    assert_same_table(expected, actual)
    assert forecast_next_hour(readings_df, 2000).isEmpty()
