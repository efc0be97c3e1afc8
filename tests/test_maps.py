"""Tests for map tables, with neighbourhoods and zones checked against brute-force results."""

import json
from datetime import timedelta

import numpy as np
import pytest

from jamprint.frames import create_literal_df
from jamprint.functions.geo import EARTH_RADIUS_M, is_in_mercator_bounds
from jamprint.operators.components import connected_components, grid_node_expr
from jamprint.operators.districts import find_misplaced_locations
from jamprint.operators.incidents import find_incidents
from jamprint.operators.maps import neighbor_contrast, find_cluster_zones
from jamprint.operators.proximity import aggregate_within_radius
from jamprint.operators.readings import get_valid_readings
from jamprint.operators.reports import to_geojson_features
from jamprint.queries import mapping
from tests.support import collect_multiset, make_line, make_lines_df, utc

RNG = np.random.default_rng(4)
LOCATION_SCHEMA = "id INT, Coordx DOUBLE, Coordy DOUBLE"


def generate_points(count, lon, lat, max_offset_deg):
    points = (lon, lat) + RNG.uniform(-max_offset_deg, max_offset_deg, (count, 2))
    return np.column_stack([(points[:, 0] + 180) % 360 - 180, points[:, 1]])


POINTS = np.vstack(
    [
        generate_points(900, -103.3, 20.6, 0.004),
        generate_points(300, -103.3, 20.6, 0.03),
        generate_points(300, -103.31, 20.6, 1e-7),
        generate_points(100, 180, 0, 0.01),
        generate_points(100, 10, 84.9, 0.05),
        np.zeros((200, 2)),
    ]
)


def pairwise_haversine_metres(points):
    lon, lat = np.radians(points).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )


def make_points_df(spark, points, clusters=1):
    rows = [(i, *point, i % clusters) for i, point in enumerate(points)]
    return create_literal_df(
        spark, rows, "id INT, Coordx DOUBLE, Coordy DOUBLE, cluster_id BIGINT"
    )


def test_radius_aggregation_matches_brute_force_with_far_fewer_rows(spark):
    within_radius = pairwise_haversine_metres(POINTS) <= 500
    partial_sums = aggregate_within_radius(
        make_points_df(spark, POINTS), 500, {"id": "sum"}, open_cube_positions=8
    )
    partial_sums = partial_sums.toPandas()
    totals = partial_sums.groupby(["Coordx", "Coordy"]).id.sum()
    assert [totals[tuple(point)] for point in POINTS] == list(
        within_radius @ np.arange(len(POINTS))
    )
    assert len(partial_sums) < within_radius.sum() / 4


def test_zones_match_brute_force_connected_components(spark):
    ids = np.arange(len(POINTS))
    adjacency = (pairwise_haversine_metres(POINTS) <= 250) & (
        ids[:, None] % 2 == ids % 2
    )
    zone_ids, previous_zone_ids = ids, None
    while not np.array_equal(zone_ids, previous_zone_ids):
        zone_ids, previous_zone_ids = (
            np.where(adjacency, zone_ids, len(ids)).min(axis=1),
            zone_ids,
        )
    actual = (
        find_cluster_zones(make_points_df(spark, POINTS, clusters=2))
        .orderBy("id")
        .toPandas()
    )
    assert list(actual.zone_id) == list(zone_ids)
    assert list(actual.zone_size) == list(np.bincount(zone_ids)[zone_ids])


def test_long_road_splits_into_zones_only_at_gap(spark):
    steps = np.delete(np.arange(5001), 4000)
    road_points = np.column_stack([np.full(5000, -103.0), 10 + 0.002 * steps])
    zones_df = (
        find_cluster_zones(make_points_df(spark, road_points))
        .select("zone_id", "zone_size")
        .distinct()
    )
    assert dict(zones_df.collect()) == {0: 4000, 4000: 1000}


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_connected_components_merge_across_regions_of_any_size(spark, links_per_task):
    src_expr, dst_expr = (
        grid_node_expr([cell, "5L", "0L"], cells_per_axis=10_000)
        for cell in ("id", "id + 1")
    )
    edges_df = (
        spark.range(9000)
        .where("id != 5000")
        .selectExpr("0 AS graph", f"{src_expr} AS a", f"{dst_expr} AS b")
    )
    sizes_df = (
        connected_components(edges_df, "graph", links_per_task)
        .groupBy("component")
        .count()
    )
    assert sorted(size for _, size in sizes_df.collect()) == [4000, 5001]


def test_geojson_features_match_markers(spark, odd_feed):
    markers_df = mapping.map_points(spark, odd_feed.folder).where(
        is_in_mercator_bounds()
    )
    features = [
        json.loads(row.feature) for row in to_geojson_features(markers_df).collect()
    ]
    assert {(feature["type"], feature["geometry"]["type"]) for feature in features} == {
        ("Feature", "Point")
    }
    assert set(collect_multiset(markers_df)) == {
        (
            feature["id"],
            *feature["geometry"]["coordinates"],
            *feature["properties"].values(),
        )
        for feature in features
    }


def test_misplaced_locations_are_labelled_with_likely_cause(spark):
    misplaced_points = [(0, 0), (20.6, -103.3), (-99.1, 19.4)]
    locations_df = make_points_df(
        spark, [*misplaced_points, *generate_points(20, -103.3, 20.6, 0.1)]
    )
    lines_df = make_lines_df(
        spark, [make_line(i, 0.5, utc("2025-01-01")) for i in range(23)]
    )
    cause_by_id = dict(
        find_misplaced_locations(lines_df, locations_df).select("id", "cause").collect()
    )
    assert cause_by_id == {0: "zero", 1: "swapped", 2: "far"}


def test_neighbor_mean_keeps_precision_with_extreme_weight(spark):
    weights = {1: 1e18, 2: 0.5, 3: 0.25}
    lines_df = make_lines_df(
        spark,
        [make_line(*reading, utc("2025-01-01 13:00")) for reading in weights.items()],
    )
    locations_df = create_literal_df(
        spark, [(1, 10.0, 10.0), (2, 10.0, 10.0), (3, 10.001, 10.0)], LOCATION_SCHEMA
    )
    neighbor_means_df = neighbor_contrast(
        get_valid_readings(lines_df), locations_df
    ).select("id", "neighbor_mean")
    assert dict(neighbor_means_df.collect()) == {1: 0.375, 2: 5e17, 3: 5e17}


def test_incidents_group_jams_adjacent_in_space_and_time(spark):
    start = utc("2025-01-01 00:10")
    # Synthetic data: locations are 222 m apart. One jam advances a location per hour; another trails it by two hours.
    jams = [
        *((40 - step, step) for step in range(30)),
        (40, 3),
        (41, 3),
        (45, 0),
        (45, 1),
        (47, 1),
    ]
    rows = [
        make_line(location, weight, start + timedelta(hours=hour, weeks=week))
        for location, hour in jams
        for week, weight in enumerate([1.0, 0.0])
    ]
    locations_df = create_literal_df(
        spark, [(i, 0.002 * i, 0.0) for i in range(50)], LOCATION_SCHEMA
    )
    assert sorted(
        find_incidents(
            get_valid_readings(make_lines_df(spark, rows)), locations_df
        ).collect()
    ) == [
        (utc("2025-01-01 00:00"), 40, utc("2025-01-02 05:00"), 30, 30, 0.5),
        (utc("2025-01-01 03:00"), 40, utc("2025-01-01 03:00"), 2, 2, 0.5),
    ]
