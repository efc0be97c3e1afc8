"""Detect traffic incidents as spatiotemporal clusters of anomalous congestion."""

from pyspark.sql import DataFrame

from jamprint.frames import exprs, with_columns
from jamprint.functions import clock, geo, numeric
from jamprint.operators.components import connected_components
from jamprint.operators.maps import find_contiguous_zones
from jamprint.operators.readings import capture_seconds_expr, with_local_time
from jamprint.schema import COORDINATES
from jamprint.settings import LOCAL_ZONE
from jamprint.sources.workspace import materialize

# Cell ids are positive and sort by hour, then by location id.
_CELL_ID = f"shiftleft(bigint(hour_no) + {2**25}, 32) + id + {2**31}"


def find_incidents(
    readings: DataFrame,
    locations: DataFrame,
    excess_threshold: float = 0.25,
    max_distance_m: float = 250,
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the start, end, extent and severity of each incident spanning two or more locations.

    A *cell* is a location during one clock hour. It is congested if its readings exceed the
    location's mean for that local hour by more than ``excess_threshold``. Congested cells at most
    ``max_distance_m`` and one hour apart are adjacent, and an incident is a connected component.

    To avoid enumerating pairs, the cells in each sliding two-hour window are grouped into zones,
    and each cell then connects the two zones it belongs to.
    """
    congested_cells = _compute_hourly_excess(readings, time_zone).filter(
        f"{numeric.round_for_ranking('excess')} > {numeric.double_literal(excess_threshold)}"
    )
    cells_with_coords = congested_cells.join(
        locations.filter(geo.is_in_mercator_bounds()), "id"
    )
    cells = materialize(with_columns(cells_with_coords, node=_CELL_ID))
    span_expr = "explode(array(hour_no - 1, hour_no)) AS span"
    zones = find_contiguous_zones(
        cells.selectExpr("node AS id", *COORDINATES, span_expr), "span", max_distance_m
    )
    edges = zones.selectExpr("0 AS graph", "id AS a", "zone_id AS b")
    components = connected_components(edges, "graph")
    aggregates = exprs(
        f"{clock.hour_start('min(hour_no)')} AS first_hour",
        "min_by(id, node) AS first_id",
        f"{clock.hour_start('max(hour_no)')} AS last_hour",
        "count(DISTINCT id) AS locations",
        "count(*) AS cells",
        "max(excess) AS peak_excess",
    )
    incidents = cells.join(components, "node").groupBy("component").agg(*aggregates)
    return incidents.filter("locations > 1").drop("component")


def _compute_hourly_excess(readings: DataFrame, time_zone: str) -> DataFrame:
    hour_expr = f"{clock.epoch_hour(capture_seconds_expr(readings))} AS hour_no"
    hourly_totals = (
        with_local_time(readings, time_zone)
        .groupBy(*exprs("id", "hour_mx", hour_expr))
        .agg(*exprs("sum(weight) AS total", "count(*) AS readings"))
    )
    window = "OVER (PARTITION BY id, hour_mx)"
    baseline_df = with_columns(
        hourly_totals, habit=f"sum(total) {window} / sum(readings) {window}"
    )
    excess_expr = "sum(total - readings * habit) / sum(readings) AS excess"
    return baseline_df.groupBy("id", "hour_no").agg(*exprs(excess_expr))
