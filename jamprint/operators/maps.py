"""Spatial aggregations: marker groups, heat maps, neighbourhoods and contiguous zones."""

import math

from pyspark.sql import DataFrame

from jamprint.frames import exprs, with_columns
from jamprint.functions import geo
from jamprint.operators.components import connected_components, grid_node_expr
from jamprint.operators.joins import lookup_join
from jamprint.operators.proximity import arc_to_chord_m, aggregate_within_radius
from jamprint.operators.readings import with_local_time
from jamprint.schema import COORDINATES
from jamprint.settings import LOCAL_ZONE
from jamprint.sources.workspace import materialize

INITIAL_ZOOM = 12
DETAIL_ZOOM = 14


def group_markers_by_tile(
    points: DataFrame, first_zoom: int = INITIAL_ZOOM, detail_zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Group points by map tile at each zoom level, keeping them separate at ``detail_zoom``."""
    points_by_zoom = with_columns(
        points.filter(geo.is_in_mercator_bounds()),
        zoom=f"explode(sequence({first_zoom}, {detail_zoom}))",
    )
    group_keys = exprs(
        "zoom",
        f"{geo.tile_x('Coordx', 'zoom')} AS tile_x",
        f"{geo.tile_y('Coordy', 'zoom')} AS tile_y",
        f"if(zoom = {detail_zoom}, id, NULL) AS single_id",
    )
    agg_exprs = exprs(
        "min(id) AS first_id",
        "count(*) AS locations",
        *(f"avg({axis}) AS {axis}" for axis in COORDINATES),
    )
    groups = points_by_zoom.groupBy(*group_keys).agg(*agg_exprs)
    return groups.select(
        "zoom", "first_id", "tile_x", "tile_y", "locations", *COORDINATES
    )


def build_tile_heatmap(
    readings: DataFrame,
    locations: DataFrame,
    zoom: int = DETAIL_ZOOM,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute mean congestion per map tile and local hour, weighting locations equally."""
    location_means = (
        with_local_time(readings, zone)
        .groupBy("id", "hour_mx")
        .agg(*exprs("count(*) AS readings", "avg(weight) AS traffic_mean"))
    )
    tiles = locations.filter(geo.is_in_mercator_bounds()).selectExpr(
        "id",
        f"{geo.tile_x('Coordx', zoom)} AS tile_x",
        f"{geo.tile_y('Coordy', zoom)} AS tile_y",
    )
    agg_exprs = exprs(
        "count(*) AS locations",
        "sum(readings) AS readings",
        "avg(traffic_mean) AS traffic_mean",
    )
    return (
        location_means.join(tiles, "id")
        .groupBy("tile_x", "tile_y", "hour_mx")
        .agg(*agg_exprs)
    )


def neighbor_contrast(
    readings: DataFrame, locations: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Compare each location's mean weight with the average of all others within ``radius_m``."""
    location_means = readings.groupBy("id").agg(*exprs("avg(weight) AS traffic_mean"))
    points = materialize(
        location_means.join(locations.filter(geo.is_in_mercator_bounds()), "id")
    )
    # Each location's mean is subtracted from its neighbourhood total. Sum in separate buckets by
    # magnitude, so that a very large mean cannot cause its neighbours' to be lost to rounding.
    bucket_expr = "int(least(log2(greatest(abs(traffic_mean), 1)), 1024) / 16)"
    buckets = [
        row[0] for row in points.selectExpr(bucket_expr).distinct().collect()
    ] or [0]
    bucket_columns = {
        f"total_{i}": f"if({bucket_expr} = {i}, traffic_mean, 0)"
        for i in sorted(buckets)
    }
    aggregations = dict.fromkeys(["members", *bucket_columns], "sum")
    neighborhood_totals = (
        aggregate_within_radius(
            with_columns(points, members="1L", **bucket_columns), radius_m, aggregations
        )
        .groupBy(*COORDINATES)
        .agg(
            *exprs(
                "sum(members) - 1 AS neighbors",
                *(f"sum({name}) AS {name}" for name in bucket_columns),
            )
        )
    )
    neighbor_sum = " + ".join(
        f"({name} - {own_value})" for name, own_value in bucket_columns.items()
    )
    return lookup_join(points, neighborhood_totals, COORDINATES).selectExpr(
        "id",
        "traffic_mean",
        "neighbors",
        f"try_divide({neighbor_sum}, neighbors) AS neighbor_mean",
    )


def find_cluster_zones(clustered: DataFrame, link_m: float = 250) -> DataFrame:
    """Group each cluster's locations into zones connected by links of at most ``link_m``."""
    return find_contiguous_zones(
        clustered.filter(geo.is_in_mercator_bounds()), "cluster_id", link_m
    )


def find_contiguous_zones(
    locations: DataFrame, group_column: str, link_m: float
) -> DataFrame:
    """Assign each location to a zone: a connected component of linked locations.

    Two locations are linked if they share ``group_column`` and are at most ``link_m`` apart.
    Space is divided into cubes small enough that all points in a cube are within that distance.
    Only edges between cubes are then needed, and a cube's degree is bounded at any point density.
    """
    cube_size_m = 0.999 * arc_to_chord_m(link_m) / math.sqrt(3)
    cube_columns = {
        f"cube_{i}": f"floor(({axis} + {geo.EARTH_RADIUS_M}) / {cube_size_m})"
        for i, axis in enumerate(geo.cartesian_m())
    }
    node = grid_node_expr(
        list(cube_columns), cells_per_axis=2 * geo.EARTH_RADIUS_M / cube_size_m + 1
    )
    indexed = with_columns(locations, **cube_columns).selectExpr(
        "id", group_column, *COORDINATES, f"{node} AS node"
    )
    points = materialize(indexed)
    neighbors = aggregate_within_radius(
        points, link_m, {"node": "min"}, same=[group_column]
    )
    edges = with_columns(neighbors, **cube_columns).selectExpr(
        group_column, f"{node} AS a", "node AS b"
    )
    # Every point is within its own radius, so isolated cubes still appear in the graph.
    components = connected_components(edges.distinct(), group_column)

    zone_keys = [group_column, "component"]
    members = materialize(
        lookup_join(points, components, [group_column, "node"]).select("id", *zone_keys)
    )
    zones = members.groupBy(*zone_keys).agg(
        *exprs("min(id) AS zone_id", "count(*) AS zone_size")
    )
    return lookup_join(members, zones, zone_keys).select(
        "id", group_column, "zone_id", "zone_size"
    )
