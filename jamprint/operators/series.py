"""Per-location time series analysis: congestion episodes, smoothing, anomalies and stuck feeds.

Readings are aggregated to one row per location and hour (or second) before any window function is
applied, so window size depends on the time range rather than the polling frequency.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jamprint.frames import exprs, with_columns
from jamprint.functions import clock, text
from jamprint.functions.numeric import double_literal
from jamprint.operators.joins import lookup_join
from jamprint.operators.readings import capture_seconds_expr, with_local_time
from jamprint.schema import COLORS
from jamprint.settings import LOCAL_ZONE

HEAVY_COLORS = ("red", "red_wine")

# Weights that can stay constant for hours in a healthy feed: no traffic shown, and free flow.
IDLE_WEIGHTS = (0.0, 0.25)

_MIN_STDDEV = 1e-6


def build_hourly_series(readings: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate readings by location and UTC epoch hour (``hour_no``) using ``agg_exprs``."""
    hour_expr = f"{clock.epoch_hour(capture_seconds_expr(readings))} AS hour_no"
    return readings.groupBy(*exprs("id", hour_expr)).agg(*exprs(*agg_exprs))


def trailing_hours_window(start: int | str, end: int) -> str:
    """Return a :func:`build_hourly_series` window from ``start`` to ``end`` hours preceding."""
    frame = f"RANGE BETWEEN {start} PRECEDING AND {end} PRECEDING"
    return f"OVER (PARTITION BY id ORDER BY hour_no {frame})"


def find_congestion_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which most of a location's readings show heavy traffic."""
    is_heavy = text.is_one_of(
        text.parse_category("predominant_color", COLORS), HEAVY_COLORS
    )
    hourly_df = build_hourly_series(
        readings,
        f"2 * count_if({is_heavy}) > count(*) AS is_congested",
        "max(weight) AS max_weight",
    )
    # Gaps and islands: hour_no minus the row number is constant across consecutive hours.
    episode_key = "hour_no - row_number() OVER (PARTITION BY id ORDER BY hour_no)"
    agg_exprs = exprs(
        f"{clock.hour_start('min(hour_no)')} AS episode_start",
        f"{clock.hour_start('max(hour_no) + 1')} AS episode_end",
        "int(count(*)) AS duration_hours",
        "max(max_weight) AS max_weight",
    )
    congested_df = with_columns(hourly_df.filter("is_congested"), episode=episode_key)
    return congested_df.groupBy("id", "episode").agg(*agg_exprs).drop("episode")


def compute_rolling_means(readings: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute hourly means, their trailing average and the mean for the same hour a day earlier."""
    rolling_window = trailing_hours_window(window_hours - 1, 0)
    return build_hourly_series(readings, "avg(weight) AS hour_mean").selectExpr(
        "id",
        f"{clock.hour_start('hour_no')} AS hour_start",
        "hour_mean",
        f"avg(hour_mean) {rolling_window} AS rolling_mean",
        f"int(count(*) {rolling_window}) AS rolling_hours",
        f"max(hour_mean) {trailing_hours_window(24, 24)} AS day_before_mean",
    )


def compute_baseline_weights(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the baseline mean weight (``usual_mean``) per location and local hour."""
    grouped = with_local_time(readings, zone).groupBy("id", "hour_mx")
    return grouped.agg(*exprs("avg(weight) AS usual_mean"))


def filter_above_baseline(
    readings: DataFrame,
    baseline_df: DataFrame,
    margin: float = 0.3,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return readings more than ``margin`` above their :func:`compute_baseline_weights` mean."""
    return (
        lookup_join(
            with_local_time(readings, zone), baseline_df, ["id", "hour_mx"], "inner"
        )
        .filter(f"weight - usual_mean > {double_literal(margin)}")
        .select("id", "datatime_ts", "hour_mx", "weight", "usual_mean")
    )


def detect_anomalies(
    readings: DataFrame, z_threshold: float = 2.5, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Find readings whose absolute z-score per location and local hour exceeds ``z_threshold``."""

    def z_score_expr(weight_col: str) -> str:
        return f"try_divide({weight_col} - usual_mean, deviation)"

    keys = ["id", "hour_mx"]
    local_time_df = with_local_time(readings, zone)
    agg_exprs = exprs(
        "avg(weight) AS usual_mean",
        "stddev_samp(weight) AS deviation",
        "min(weight) AS lowest",
        "max(weight) AS highest",
    )
    # Keep the lookup small: a group can only contain anomalies if its min or max is an outlier.
    max_abs_z_score = f"greatest({z_score_expr('highest')}, -{z_score_expr('lowest')})"
    outlier_groups = (
        local_time_df.groupBy(*keys)
        .agg(*agg_exprs)
        .filter(f"deviation >= {_MIN_STDDEV} AND {max_abs_z_score} > {z_threshold}")
        .drop("lowest", "highest")
    )
    return (
        with_columns(
            lookup_join(local_time_df, outlier_groups, keys, "inner"),
            z_score=z_score_expr("weight"),
        )
        .filter(f"abs(z_score) > {z_threshold}")
        .select("id", "datatime_ts", "hour_mx", "weight", "usual_mean", "z_score")
    )


def find_stuck_runs(
    readings: DataFrame,
    min_captures: int = 6,
    idle_weights: Sequence[float] = IDLE_WEIGHTS,
) -> DataFrame:
    """Find runs of consecutive captures in which a location's maximum weight is constant.

    Runs are first detected as segments within each day. Only a day's first and last segments can
    cross a day boundary, so only those are then ordered per location and merged.
    """
    captures = readings.groupBy("id", "datatime_ts").agg(
        *exprs("max(weight) AS weight")
    )
    day_window = "OVER (PARTITION BY id, day ORDER BY datatime_ts)"
    flagged_captures = with_columns(
        with_columns(captures, day="date(datatime_ts)"),
        changes=f"int(NOT weight <=> lag(weight) {day_window})",
        closes_day=f"lead(weight) {day_window} IS NULL",
    )
    segment_aggs = exprs(
        "min(datatime_ts) AS first_capture",
        "max(datatime_ts) AS last_capture",
        "count(*) AS captures",
        "max(weight) AS weight",
        "piece = 1 OR bool_or(closes_day) AS at_edge",
    )
    segments = (
        with_columns(flagged_captures, piece=f"sum(changes) {day_window}")
        .groupBy("id", "day", "piece")
        .agg(*segment_aggs)
        .filter(f"at_edge OR captures >= {min_captures}")
    )

    merge_window = "OVER (PARTITION BY id, lane ORDER BY first_capture)"
    keyed_segments = with_columns(segments, lane="if(at_edge, NULL, day)")
    flagged_segments = with_columns(
        keyed_segments,
        starts=f"int(piece > 1 OR NOT weight <=> lag(weight) {merge_window})",
    )
    run_aggs = exprs(
        "min(first_capture) AS first_capture",
        "max(last_capture) AS last_capture",
        "sum(captures) AS captures",
        "max(weight) AS weight",
    )
    stuck_conditions = [
        f"captures >= {min_captures}",
        *(f"weight != {double_literal(w)}" for w in idle_weights),
    ]
    return (
        with_columns(flagged_segments, run=f"sum(starts) {merge_window}")
        .groupBy("id", "lane", "run")
        .agg(*run_aggs)
        .filter(" AND ".join(stuck_conditions))
        .drop("lane", "run")
    )
