"""Cluster distributions, daily anomalies and spatial outliers per district (one collector each)."""

from pyspark.sql import DataFrame

from jamprint.frames import exprs, with_columns, with_columns_no_pushdown
from jamprint.functions import geo, numeric, paths, text
from jamprint.operators.joins import lookup_join
from jamprint.operators.readings import with_local_time
from jamprint.schema import COORDINATES
from jamprint.settings import LOCAL_ZONE
from jamprint.sources.workspace import materialize

_DISTRICT = f"{paths.district('file_path')} AS district"


def assign_primary_districts(lines: DataFrame) -> DataFrame:
    """Assign each location the ``district`` that reports it most often, breaking ties by name."""
    valid_lines = with_columns_no_pushdown(lines, id=text.location_id("id")).filter(
        "id IS NOT NULL"
    )
    line_counts = valid_lines.groupBy(*exprs("id", _DISTRICT)).count()
    return line_counts.groupBy("id").agg(
        *exprs("min(struct(-count, district)).district AS district")
    )


def compute_cluster_distribution(lines: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the count and percentage of each district's locations in each cluster."""
    grouped = (
        assign_primary_districts(lines)
        .join(assignments, "id")
        .groupBy("district", "cluster_id")
    )
    pct_expr = numeric.percentage(
        "locations", "sum(locations) OVER (PARTITION BY district)"
    )
    return with_columns(
        grouped.agg(*exprs("count(*) AS locations")), share_pct=pct_expr
    )


def compute_daily_excess(readings: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the mean deviation from baseline congestion per district and local date.

    Holidays, storms and closures produce a large positive or negative ``excess``, and they distort
    profiles that average few days. Each location and hour is compared with its own mean over all
    days, so the result is not biased by which hours or locations reported that day.
    """
    hourly_means = (
        with_local_time(readings, time_zone)
        .groupBy(*exprs(_DISTRICT, "id", "local_date", "hour_mx"))
        .agg(*exprs("avg(weight) AS seen"))
    )
    baseline_df = with_columns(
        hourly_means, usual="avg(seen) OVER (PARTITION BY district, id, hour_mx)"
    )
    aggregates = exprs(
        "count(*) AS location_hours",
        "avg(seen) AS traffic_mean",
        "avg(usual) AS usual_mean",
        "avg(seen - usual) AS excess",
    )
    return baseline_df.groupBy("district", "local_date").agg(*aggregates)


def find_misplaced_locations(
    lines: DataFrame, locations: DataFrame, max_distance_m: float = 50_000
) -> DataFrame:
    """Find locations more than ``max_distance_m`` from their district's median center.

    The likely ``cause`` is ``zero`` for the placeholder (0, 0), ``swapped`` if swapping coordinates
    puts the point within range, and ``far`` otherwise. A few outliers can shift the map's center.
    """
    valid_locations = locations.filter(geo.has_coordinates()).select("id", *COORDINATES)
    points = materialize(assign_primary_districts(lines).join(valid_locations, "id"))
    # Bin to 0.01 degrees so the median needs one counter per bin, regardless of the point count.
    center_exprs = (
        f"median(floor({axis} * 100)) / 100 AS middle_{axis}" for axis in COORDINATES
    )
    centers = points.groupBy("district").agg(*exprs(*center_exprs))
    distance_expr, swapped_distance_expr = (
        geo.great_circle_m(*point, "middle_Coordx", "middle_Coordy")
        for point in (COORDINATES, COORDINATES[::-1])
    )
    cause_expr = f"""
        CASE WHEN Coordx = 0 AND Coordy = 0 THEN 'zero'
             WHEN {swapped_distance_expr} <= {max_distance_m} THEN 'swapped'
             ELSE 'far' END AS cause"""
    return (
        lookup_join(points, centers, ["district"], "inner")
        .selectExpr(
            "id", "district", *COORDINATES, f"{distance_expr} AS distance_m", cause_expr
        )
        .filter(f"distance_m > {max_distance_m}")
    )
