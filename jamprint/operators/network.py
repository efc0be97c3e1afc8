"""Network-wide traffic statistics, computed exactly or estimated from fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jamprint.frames import exprs, with_columns
from jamprint.functions import numeric, text
from jamprint.operators.readings import get_keyed_lines, with_local_time
from jamprint.schema import COLORS, TRAFFIC_CLASSES
from jamprint.settings import LOCAL_ZONE

# 2^14 HyperLogLog registers: 8 KB per day and a standard error below 1%.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_calendar_rollup(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Roll up readings, distinct locations and mean weight by local day, month, year and overall."""
    period_columns = ("local_year", "local_month", "local_day")
    location_days = with_columns(
        with_local_time(readings, zone)
        .groupBy("id", "local_date")
        .agg(*exprs("count(*) AS readings", "sum(weight) AS total")),
        local_year="year(local_date)",
        local_month="month(local_date)",
        local_day="day(local_date)",
    )
    grain = numeric.case_by_key(
        "grouping_id()", {0: "'day'", 1: "'month'", 3: "'year'"}, "'all'"
    )
    agg_exprs = exprs(
        f"{grain} AS grain",
        "sum(readings) AS readings",
        "count(DISTINCT id) AS locations",
        "sum(total) / sum(readings) AS traffic_mean",
    )
    rollup = location_days.rollup(*period_columns).agg(*agg_exprs)
    return rollup.selectExpr(
        "grain", *period_columns, "readings", "locations", "traffic_mean"
    )


def color_class_mix(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the distribution of readings by colour and traffic class for each local hour."""
    group_keys = exprs(
        "hour_mx",
        f"coalesce({text.parse_category('predominant_color', COLORS)}, 'other') AS color",
        f"coalesce({text.parse_category('diffuse_logic_traffic', TRAFFIC_CLASSES)}, 'other') "
        "AS traffic_class",
    )
    share_pct = numeric.percentage(
        "readings", "sum(readings) OVER (PARTITION BY hour_mx)"
    )
    return (
        with_local_time(readings, zone)
        .groupBy(*group_keys)
        .agg(*exprs("count(*) AS readings", "avg(weight) AS traffic_mean"))
        .selectExpr(
            "* EXCEPT (traffic_mean)", f"{share_pct} AS share_pct", "traffic_mean"
        )
    )


def build_daily_location_sketches(
    lines: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the reading count and a HyperLogLog ``sketch`` of location IDs per local date."""
    agg_exprs = exprs(
        "count(*) AS readings", f"hll_sketch_agg(id, {_SKETCH_BITS}) AS sketch"
    )
    return (
        with_local_time(get_keyed_lines(lines), zone)
        .groupBy("local_date")
        .agg(*agg_exprs)
    )


def estimate_locations_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct locations per day, per month and overall by merging daily sketches."""
    day = "CAST(local_date AS STRING)"
    periods = with_columns(
        sketches, period_name=f"explode(array({day}, left({day}, 7), 'all'))"
    )
    estimate = "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_locations"
    return periods.groupBy("period_name").agg(
        *exprs("sum(readings) AS readings", estimate)
    )


def estimate_weight_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Estimate weight percentiles for each local hour."""
    probabilities = ", ".join(
        numeric.double_literal(percentile / 100) for percentile in percentiles
    )
    estimates = f"percentile_approx(weight, array({probabilities}), {_QUANTILE_ACCURACY}) AS estimates"
    percentile_exprs = (
        f"estimates[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)
    )
    return (
        with_local_time(readings, zone)
        .groupBy("hour_mx")
        .agg(*exprs("count(*) AS readings", estimates))
        .selectExpr("hour_mx", "readings", *percentile_exprs)
    )


def find_frequent_locations(lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Find heavy hitters: all locations whose share of the lines exceeds ``support``.

    Locations below half of ``support`` are never returned. Each task builds one frequent-items
    sketch instead of counting every location. The sketch error is well below a quarter of
    ``support``, so a threshold at three quarters separates the two groups.
    """
    num_candidates = int(2 / support)
    top_k_expr = f"approx_top_k(id, {num_candidates}, {50 * num_candidates}) AS top"
    return (
        lines.selectExpr(f"{text.location_id('id')} AS id")
        .agg(*exprs("count(id) AS total", top_k_expr))
        .selectExpr("total", "inline(top) AS (id, approx_readings)")
        .filter(
            f"id IS NOT NULL AND approx_readings > total * {numeric.double_literal(0.75 * support)}"
        )
        .drop("total")
    )
