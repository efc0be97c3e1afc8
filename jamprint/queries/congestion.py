"""Congestion by location and time: profiles, time series, network-wide metrics and predictions."""

from pyspark.sql import DataFrame, SparkSession

from jamprint.ml import forecast, traffic_class
from jamprint.operators import districts, features, network, profiles, series
from jamprint.queries.feed import EARLIER_YEAR, LATER_YEAR, Feed
from jamprint.schema import COORDINATES
from jamprint.sources.layers import write_layer


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean congestion per location and local hour, with coordinates."""
    feed = Feed(spark, data_dir)
    return profiles.compute_hourly_means(feed.dated_lines()).join(
        feed.locations(), "id", "left"
    )


def daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per location and day."""
    return profiles.build_daily_profiles(Feed(spark, data_dir).readings())


def percentile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and upper-percentile congestion per location and profile hour."""
    return profiles.build_percentile_profiles(Feed(spark, data_dir).lines())


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate weekday and weekend profiles for each location."""
    return profiles.build_weekday_weekend_profiles(Feed(spark, data_dir).readings())


def year_over_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare congestion year over year for each location and profile hour."""
    return profiles.compare_year_over_year(
        Feed(spark, data_dir).readings(), EARLIER_YEAR, LATER_YEAR
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's most and least congested profile hour."""
    return features.find_peak_hours(Feed(spark, data_dir).profiles())


def top_congested_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested locations per profile hour, with coordinates."""
    feed = Feed(spark, data_dir)
    ranked_df = features.find_most_congested(feed.profiles())
    return ranked_df.join(feed.locations(), "id", "left").selectExpr(
        *ranked_df.columns, *COORDINATES
    )


def profile_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the missing hours in each profile."""
    return features.interpolate_gaps(Feed(spark, data_dir).profiles())


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of continuous heavy congestion per location."""
    return series.find_congestion_episodes(Feed(spark, data_dir).readings())


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers for their location and local hour."""
    return series.detect_anomalies(Feed(spark, data_dir).readings())


def rolling_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's hourly series with a trailing 24-hour mean and a one-day lag."""
    return series.compute_rolling_means(Feed(spark, data_dir).readings())


def congestion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up network-wide congestion by local day, month and year."""
    return network.build_calendar_rollup(Feed(spark, data_dir).readings())


def district_day_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's daily deviation from the baseline congestion of its locations."""
    return districts.compute_daily_excess(Feed(spark, data_dir).readings())


def color_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of readings by colour and traffic class for each local hour."""
    return network.color_class_mix(Feed(spark, data_dir).readings())


def approx_daily_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations per day, per month and overall, from stored daily sketches."""
    feed = Feed(spark, data_dir)
    sketches_df = write_layer(
        network.build_daily_location_sketches(feed.lines()), feed.scratch("sketches")
    )
    return network.estimate_locations_per_period(sketches_df)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate congestion quantiles for each local hour."""
    return network.estimate_weight_quantiles(Feed(spark, data_dir).readings())


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: locations polled often enough to dominate network-wide means."""
    return network.find_frequent_locations(Feed(spark, data_dir).lines())


def traffic_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the later year's traffic classes with a model trained on earlier readings."""
    return traffic_class.predict_classes(Feed(spark, data_dir).readings(), LATER_YEAR)


def congestion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one hour ahead for the later year with a model trained on earlier readings."""
    return forecast.forecast_next_hour(Feed(spark, data_dir).readings(), LATER_YEAR)
