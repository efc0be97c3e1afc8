"""Streaming jobs for current-state tables: profiles, latest readings, alerts and feed health.

State is bounded to one entry per location, or per district and day, regardless of input volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jamprint.frames import exprs
from jamprint.ml.patterns import Patterns
from jamprint.operators import audit, profiles, readings, series
from jamprint.settings import DEFAULT_PROFILE, ProfileSpec
from jamprint.sources.workspace import materialize
from jamprint.streaming import sinks


def upsert_profiles(
    lines: DataFrame,
    patterns: Patterns,
    table_path: str,
    spec: ProfileSpec = DEFAULT_PROFILE,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each location's daily profile and the ``cluster_id`` of its nearest pattern."""

    def build_labeled_profiles(totals_df: DataFrame) -> DataFrame:
        profiles_df = profiles.build_profiles_from_totals(totals_df, spec.hours)
        return patterns.label(profiles_df).drop("readings", "distance")

    totals_df = profiles.add_totals(
        profiles.compute_partial_totals(readings.dated_lines(lines), spec)
    )
    return sinks.upsert_changes(
        totals_df, ["id"], table_path, every, build_labeled_profiles
    )


def upsert_latest_status(
    lines: DataFrame, locations: DataFrame, table_path: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each location's latest reading by capture time; older late data never replaces it."""
    lookup_df = materialize(locations)

    def enrich_status(status_df: DataFrame) -> DataFrame:
        latest_fields = ("latest.datatime_ts", "latest.weight", "latest.arrived_at")
        return status_df.selectExpr("id", *latest_fields, "readings").join(
            lookup_df, "id", "left"
        )

    agg_exprs = exprs(
        "max(struct(datatime_ts, arrived_at, weight)) AS latest", "count(*) AS readings"
    )
    status_df = readings.get_valid_readings(lines).groupBy("id").agg(*agg_exprs)
    return sinks.upsert_changes(status_df, ["id"], table_path, every, enrich_status)


def emit_alerts(
    valid_df: DataFrame,
    baseline: DataFrame,
    alerts_path: str,
    margin: float = 0.3,
    every: str | None = None,
) -> StreamingQuery:
    """Append each valid reading that exceeds its stored ``baseline`` by more than ``margin``.

    The baseline is the output of :func:`jamprint.operators.series.compute_baseline_weights`.
    """
    alerts_df = series.filter_above_baseline(valid_df, baseline, margin)
    return sinks.append_rows(alerts_df, alerts_path, every)


def monitor_feeds(
    listing: DataFrame, table_path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain total, empty and late file counts per district and arrival date."""
    delays_df = audit.summarize_feed_delays(listing)
    return sinks.upsert_changes(
        delays_df, ["district", "arrival_date"], table_path, every
    )
