"""Daily profiles: a location's mean congestion at selected local hours.

A single conditional aggregation computes both the mean and the pivot. Map-side aggregation leaves
one row per location per task before the only shuffle, so frequently polled locations cause no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jamprint.frames import as_double, exprs, require_columns, with_columns
from jamprint.operators.quantiles import compute_exact_quantiles, find_large_groups
from jamprint.operators.readings import (
    filter_local_hours,
    ensure_capture_time,
    is_in_hours,
    get_valid_readings,
    with_local_time,
)
from jamprint.schema import COORDINATES, hour_column
from jamprint.settings import (
    DEFAULT_PROFILE,
    LOCAL_ZONE,
    PROFILE_HOURS,
    SAMPLE_FRACTION,
    SEED,
    ProfileSpec,
)


def prepare_measurements(
    df: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE
) -> DataFrame:
    """Add local time columns and the measure as ``traffic_value`` to bronze or silver rows."""
    require_columns(df, [spec.measure], "measure")
    localized = with_local_time(ensure_capture_time(df), spec.zone, spec.source_zone)
    return with_columns(localized, traffic_value=as_double(df, spec.measure))


def build_profiles(df: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Build one row per location with its mean measure at each profile hour, across all dates.

    Rows with a null ID are grouped into one profile. Non-numeric values are ignored, and ``NaN``
    propagates to the mean. Coordinates are included if ``df`` has them.
    """
    return aggregate_profiles(prepare_measurements(df, spec), spec.hours)


def aggregate_profiles(
    measurements: DataFrame, hours: Sequence[int] = PROFILE_HOURS
) -> DataFrame:
    """Aggregate the output of :func:`prepare_measurements` into profiles."""
    means = _hourly_mean_exprs("traffic_value", hours)
    return (
        measurements.filter(is_in_hours(hours))
        .groupBy("id")
        .agg(*exprs(*_coordinate_agg_exprs(measurements), *means))
    )


def with_coordinates(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add coordinates after ``id`` to a table that has only a few rows per location."""
    other_columns = [name for name in df.columns if name != "id"]
    return df.join(locations, "id", "left").selectExpr(
        "id", *COORDINATES, *other_columns
    )


def compute_hourly_means(
    df: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE
) -> DataFrame:
    """Compute profiles in long format, for every hour of the day that has data."""
    agg_exprs = (
        "count(*) AS readings",
        "avg(traffic_value) AS traffic_mean",
        *_coordinate_agg_exprs(df),
    )
    measurements = prepare_measurements(df, spec).filter("hour_mx IS NOT NULL")
    return measurements.groupBy("id", "hour_mx").agg(*exprs(*agg_exprs))


def pivot_hours(means: DataFrame, hours: Sequence[int] = PROFILE_HOURS) -> DataFrame:
    """Pivot the output of :func:`compute_hourly_means` to one column per hour.

    This allows trying different hours without rescanning the source.
    """
    keys = [name for name in ("id", *COORDINATES) if name in means.columns]
    filtered = means.filter(is_in_hours(hours))
    return filtered.groupBy(*keys).pivot("hour_mx", list(hours)).max("traffic_mean")


def name_hour_columns(pivoted: DataFrame) -> DataFrame:
    """Rename the columns of :func:`pivot_hours` to profile names: ``7`` becomes ``traffic_07``."""
    hours = [name for name in pivoted.columns if name.isdigit()]
    return pivoted.withColumnsRenamed({name: hour_column(int(name)) for name in hours})


def compute_partial_totals(
    df: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Convert each row to partial sums and counts per hour, which are additive, unlike means."""
    partial_exprs = []
    for hour in spec.hours:
        partial_exprs.append(f"if(hour_mx = {hour}, traffic_value, NULL) AS sum_{hour}")
        partial_exprs.append(
            f"if(hour_mx = {hour} AND traffic_value IS NOT NULL, 1L, 0L) AS count_{hour}"
        )
    filtered = prepare_measurements(df, spec).filter(is_in_hours(spec.hours))
    return filtered.selectExpr(*keys, *partial_exprs, "1L AS readings")


def add_totals(totals: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Sum the output of :func:`compute_partial_totals` to one row per key."""
    sums = (f"sum({name}) AS {name}" for name in totals.columns if name not in keys)
    return totals.groupBy(*keys).agg(*exprs(*sums))


def build_profiles_from_totals(
    totals: DataFrame,
    hours: Sequence[int] = PROFILE_HOURS,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Build profiles from aggregated sums and counts, keeping each ``readings`` count."""
    means = (
        f"try_divide(sum_{hour}, count_{hour}) AS {hour_column(hour)}" for hour in hours
    )
    return totals.selectExpr(*keys, *means, "readings")


def build_daily_profiles(
    readings: DataFrame, hours: Sequence[int] = PROFILE_HOURS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build one profile per location and local date, with an ``hours_present`` count."""
    grouped = filter_local_hours(readings, hours, zone).groupBy("id", "local_date")
    hours_present = " + ".join(
        f"int({hour_column(hour)} IS NOT NULL)" for hour in hours
    )
    return with_columns(
        grouped.agg(*exprs(*_hourly_mean_exprs("weight", hours))),
        hours_present=hours_present,
    )


def build_weekday_weekend_profiles(
    readings: DataFrame, hours: Sequence[int] = PROFILE_HOURS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build separate weekday and weekend profiles for each location, based on the local date."""
    day_type = "if(weekday(local_date) >= 5, 'weekend', 'weekday') AS day_type"
    agg_exprs = exprs(
        "count(DISTINCT local_date) AS local_days", *_hourly_mean_exprs("weight", hours)
    )
    return (
        filter_local_hours(readings, hours, zone)
        .groupBy(*exprs("id", day_type))
        .agg(*agg_exprs)
    )


def build_percentile_profiles(
    lines: DataFrame, hours: Sequence[int] = PROFILE_HOURS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each location's exact median and 90th percentile weight at every profile hour.

    All valid readings are included. The sample, taken before parsing, only detects large groups.
    """
    readings, sample = (
        filter_local_hours(get_valid_readings(df), hours, zone)
        for df in (lines, lines.sample(fraction=SAMPLE_FRACTION, seed=SEED))
    )
    large_groups = find_large_groups(sample, ["id", "hour_mx"], SAMPLE_FRACTION)
    quantiles = compute_exact_quantiles(
        readings, large_groups, "weight", {"median_weight": 0.5, "p90_weight": 0.9}
    )
    return quantiles.withColumnRenamed("total", "readings")


def build_yearly_profiles(
    readings: DataFrame,
    years: Sequence[int],
    hours: Sequence[int] = PROFILE_HOURS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build one profile per location and ``utc_year`` for the given ``years``."""
    filtered = filter_local_hours(_filter_years(readings, years), hours, zone)
    return filtered.groupBy("id", "utc_year").agg(
        *exprs(*_hourly_mean_exprs("weight", hours))
    )


def compare_year_over_year(
    readings: DataFrame,
    base_year: int,
    comparison_year: int,
    hours: Sequence[int] = PROFILE_HOURS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute mean weights per location and profile hour for two UTC years, and their ``ratio``."""
    years = (base_year, comparison_year)
    counts = (f"count_if(utc_year = {year}) AS readings_{year}" for year in years)
    means = (
        f"avg(if(utc_year = {year}, weight, NULL)) AS mean_{year}" for year in years
    )
    grouped = filter_local_hours(_filter_years(readings, years), hours, zone).groupBy(
        "id", "hour_mx"
    )
    ratio = f"try_divide(mean_{comparison_year}, mean_{base_year})"
    return with_columns(grouped.agg(*exprs(*counts, *means)), ratio=ratio)


def _filter_years(readings: DataFrame, years: Sequence[int]) -> DataFrame:
    with_year = with_columns(readings, utc_year="year(datatime_ts)")
    return with_year.filter(f"utc_year IN ({', '.join(map(str, years))})")


def _hourly_mean_exprs(value_column: str, hours: Sequence[int]) -> list[str]:
    return [
        f"avg(if(hour_mx = {hour}, {value_column}, NULL)) AS {hour_column(hour)}"
        for hour in hours
    ]


def _coordinate_agg_exprs(df: DataFrame) -> list[str]:
    return [f"min({axis}) AS {axis}" for axis in COORDINATES if axis in df.columns]
