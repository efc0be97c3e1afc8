"""One-hour-ahead congestion forecasts for each location."""

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from jamprint.frames import exprs, with_columns
from jamprint.functions import clock, numeric
from jamprint.operators.series import build_hourly_series
from jamprint.settings import LOCAL_ZONE
from jamprint.sources.workspace import materialize

log = logging.getLogger(__name__)

# Days of history at which a location's same-hour mean weighs as much as the network seasonal prior.
_SEASONAL_PRIOR_DAYS = 3

# Minimal regularization to keep the fit solvable with collinear features, e.g. on one day of data.
_RIDGE_PENALTY = 1e-4


def forecast_next_hour(
    readings: DataFrame, first_test_year: int, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Forecast each hour from ``first_test_year`` onward whose previous hour has readings.

    A linear model trained on earlier years combines three predictors: the previous hour and the
    location's historical mean, both adjusted for network-wide daily seasonality, and the location's
    smoothed mean for the same hour of day. Each uses only data from before the target hour. The
    test RMSE is logged alongside that of a naive baseline that repeats the previous hour. The
    result is empty if there are no training examples.
    """
    examples_df = materialize(_build_hourly_examples(readings, time_zone))
    is_training = f"year(hour_start) < {first_test_year}"
    hourly_factors = _compute_hourly_factors(examples_df.filter(is_training))
    predictors = _build_predictor_exprs(hourly_factors)
    features_df = with_columns(examples_df, **predictors)
    test_df = features_df.filter(f"NOT {is_training}")
    output_columns = ("id", "hour_start", "previous_mean", "actual_mean")
    if not hourly_factors:
        return test_df.limit(0).selectExpr(*output_columns, "double(NULL) AS forecast")

    assembler = VectorAssembler(inputCols=list(predictors), outputCol="features")
    estimator = LinearRegression(
        labelCol="actual_mean", solver="normal", regParam=_RIDGE_PENALTY
    )
    model = estimator.fit(assembler.transform(features_df.filter(is_training)))
    terms = (
        f"{numeric.double_literal(coef)} * {name}"
        for name, coef in zip(predictors, model.coefficients)
    )
    forecast_expr = " + ".join([numeric.double_literal(model.intercept), *terms])
    forecasts_df = test_df.selectExpr(*output_columns, f"{forecast_expr} AS forecast")

    rmse_exprs = (
        f"sqrt(avg(pow({name} - actual_mean, 2)))"
        for name in ("forecast", "previous_mean")
    )
    rmse, naive_rmse = forecasts_df.selectExpr(*rmse_exprs).first()
    if rmse is not None:
        log.info(
            "held-out RMSE %.4f, against %.4f for repeating the last hour",
            rmse,
            naive_rmse,
        )
    return forecasts_df


def _build_hourly_examples(readings: DataFrame, time_zone: str) -> DataFrame:
    """Build lag and expanding-window features for each hour whose previous hour has readings."""
    preceding_frame = (
        "ORDER BY hour_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    history_window = f"OVER (PARTITION BY id {preceding_frame})"
    same_hour_window = f"OVER (PARTITION BY id, hour_mx {preceding_frame})"
    lag_window = "OVER (PARTITION BY id ORDER BY hour_no)"
    hourly_df = with_columns(
        build_hourly_series(readings, "avg(weight) AS actual_mean"),
        hour_mx=clock.hour_of_day(clock.local_seconds("hour_no * 3600", time_zone)),
        plausible="least(1D, greatest(0D, actual_mean))",
    )
    return (
        hourly_df.selectExpr(
            "id",
            "hour_mx",
            "actual_mean",
            f"{clock.hour_start('hour_no')} AS hour_start",
            f"hour_no - lag(hour_no) {lag_window} AS hours_since",
            f"lag(actual_mean) {lag_window} AS previous_mean",
            f"avg(plausible) {history_window} AS level",
            f"coalesce(sum(plausible) {same_hour_window}, 0) AS habit_sum",
            f"count(*) {same_hour_window} AS habit_days",
        )
        .filter("hours_since = 1")
        .drop("hours_since")
    )


def _compute_hourly_factors(training_df: DataFrame) -> dict[int, tuple[float, float]]:
    """Compute network-wide congestion ratios for each local hour.

    The first ratio is relative to the previous hour and the second to the historical mean.
    """
    ratio_exprs = (
        f"coalesce(try_divide(sum(actual_mean), sum({denominator})), 1)"
        for denominator in ("previous_mean", "level")
    )
    rows = training_df.groupBy("hour_mx").agg(*exprs(*ratio_exprs)).collect()
    return {
        hour: (lag_factor, seasonal_factor)
        for hour, lag_factor, seasonal_factor in rows
    }


def _build_predictor_exprs(factors: dict[int, tuple[float, float]]) -> dict[str, str]:
    lag_factor, seasonal_factor = (
        numeric.case_by_key(
            "hour_mx",
            {hour: numeric.double_literal(factors[hour][i]) for hour in factors},
            "1D",
        )
        for i in range(2)
    )
    clipped_lag = "least(1D, greatest(0D, previous_mean))"
    seasonal_prior = f"level * {seasonal_factor}"
    return {
        "last_hour": clipped_lag,
        "carried": f"least(1D, {clipped_lag} * {lag_factor})",
        "expected": seasonal_prior,
        "habit": f"(habit_sum + {_SEASONAL_PRIOR_DAYS} * {seasonal_prior}) / (habit_days + {_SEASONAL_PRIOR_DAYS})",
    }
