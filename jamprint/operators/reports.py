"""Report tables for clustered profiles: curves, legend, map points and map centre."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from jamprint.frames import as_double, exprs, with_columns
from jamprint.functions import geo, numeric, text
from jamprint.operators.features import get_feature_columns
from jamprint.schema import FEATURE_PREFIX, parse_column_hour

# Marker colours by cluster id (orange, red, green, blue), with black as the fallback.
CLUSTER_COLORS = {0: "#ff7f0e", 1: "#d62728", 2: "#2ca02c", 3: "#1f77b4"}
OTHER_COLOR = "#000000"

# Labels and colours for a four-cluster model, ordered from least to most congested.
LEVEL_COLORS = {
    "very low": "#2ca02c",
    "medium-low": "#1f77b4",
    "medium-high": "#ff7f0e",
    "high": "#d62728",
}


def compute_cluster_curves(
    clustered_df: DataFrame, prefix: str = FEATURE_PREFIX
) -> DataFrame:
    """Compute each cluster's size and mean curve, weighting all locations equally.

    Null and NaN values are ignored. If the input has coordinate columns, ``mappable`` counts the
    locations that have both coordinates.
    """
    count_exprs = ["count(*) AS locations"]
    if "Coordx" in clustered_df.columns:
        count_exprs.append(f"count_if({geo.has_coordinates()}) AS mappable")
    mean_exprs = (
        f"avg(nanvl({as_double(clustered_df, name)}, NULL)) AS {name}"
        for name in get_feature_columns(clustered_df, prefix)
    )
    return clustered_df.groupBy("cluster_id").agg(*exprs(*count_exprs, *mean_exprs))


def unpivot_curves(
    curves: DataFrame, cluster_id: int | None = None, prefix: str = FEATURE_PREFIX
) -> DataFrame:
    """Unpivot :func:`compute_cluster_curves` output for line charts, optionally for one cluster."""
    if cluster_id is not None:
        curves = curves.filter(f"cluster_id = {cluster_id}")
    point_exprs = (
        f"struct({parse_column_hour(name)} AS hour_mx, '{name}' AS feature, {name} AS traffic_mean)"
        for name in get_feature_columns(curves, prefix)
    )
    return curves.selectExpr(
        "cluster_id",
        f"inline(array({', '.join(point_exprs)}))",
        "concat('Cluster ', cluster_id) AS series_label",
    )


def legend(curves: DataFrame, prefix: str = FEATURE_PREFIX) -> DataFrame:
    """Label and colour :func:`compute_cluster_curves` output by congestion rank, not cluster id."""
    level_expr = numeric.mean_of(get_feature_columns(curves, prefix))
    levels = curves.selectExpr("cluster_id", "locations", f"{level_expr} AS mean_level")
    # Unpartitioned windows are safe here because the table has only one row per cluster.
    rank_expr = f"row_number() OVER (ORDER BY {numeric.round_for_ranking('mean_level')}, cluster_id)"
    ranked_df = with_columns(
        levels, level_rank=rank_expr, named=f"count(*) OVER () = {len(LEVEL_COLORS)}"
    )
    labels = ", ".join(map(text.literal, LEVEL_COLORS))
    colors = ", ".join(map(text.literal, LEVEL_COLORS.values()))
    return with_columns(
        ranked_df,
        label=f"if(named, elt(level_rank, {labels}), concat('level ', level_rank))",
        color=f"if(named, elt(level_rank, {colors}), '{OTHER_COLOR}')",
    ).drop("named")


def get_palette(legend_df: DataFrame) -> Mapping[int, str]:
    """Return the :func:`legend` marker colours, or the defaults if it has no named levels."""
    named_levels = legend_df.filter(f"color != '{OTHER_COLOR}'").take(len(LEVEL_COLORS))
    return {row.cluster_id: row.color for row in named_levels} or CLUSTER_COLORS


def filter_mappable(df: DataFrame) -> DataFrame:
    """Return the rows that have both coordinates."""
    return df.filter(geo.has_coordinates())


def with_markers(
    clustered_df: DataFrame, palette: Mapping[int, str] = CLUSTER_COLORS
) -> DataFrame:
    """Add the marker ``color`` and ``caption`` for each location."""
    colors = {cluster_id: text.literal(color) for cluster_id, color in palette.items()}
    return with_columns(
        clustered_df,
        color=numeric.case_by_key("cluster_id", colors, text.literal(OTHER_COLOR)),
        caption="concat('id: ', id, ', Cluster: ', cluster_id)",
    )


def map_points(
    clustered_df: DataFrame, palette: Mapping[int, str] = CLUSTER_COLORS
) -> DataFrame:
    """Return one marker per location that has coordinates."""
    markers = with_markers(filter_mappable(clustered_df), palette)
    return markers.select("id", "Coordx", "Coordy", "cluster_id", "color", "caption")


def to_geojson_features(points: DataFrame) -> DataFrame:
    """Serialise each :func:`map_points` marker within Mercator bounds as a GeoJSON ``feature``."""
    geometry = (
        "struct('Point' AS type, array(Coordx, Coordy) AS coordinates) AS geometry"
    )
    properties = (
        "struct(cluster_id, color AS `marker-color`, caption AS title) AS properties"
    )
    feature = (
        f"to_json(struct('Feature' AS type, id, {geometry}, {properties})) AS feature"
    )
    return points.filter(geo.is_in_mercator_bounds()).selectExpr("id", feature)


def map_center(clustered_df: DataFrame) -> DataFrame:
    """Return one row with location and cluster counts, coordinate coverage and the map centre."""
    has_coords = geo.has_coordinates()
    agg_exprs = exprs(
        "count(*) AS locations",
        "count(DISTINCT cluster_id) AS clusters",
        f"count_if({has_coords}) AS mappable",
        f"{numeric.percentage(f'count_if({has_coords})', 'count(*)')} AS mappable_pct",
        f"avg(if({has_coords}, Coordx, NULL)) AS center_x",
        f"avg(if({has_coords}, Coordy, NULL)) AS center_y",
    )
    return clustered_df.agg(*agg_exprs)
