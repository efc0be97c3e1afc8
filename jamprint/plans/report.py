"""Report job: build the map and chart tables from a directory of clustered profiles."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jamprint.frames import require_columns, union_by_name
from jamprint.operators import maps, reports
from jamprint.plans.clusters import run_clusters
from jamprint.schema import COORDINATES, FEATURE_PREFIX
from jamprint.session import map_concurrently
from jamprint.settings import CLUSTER_COUNT
from jamprint.sources.layers import read_parquet_tree, write_layer

log = logging.getLogger(__name__)


class Report(NamedTuple):
    """Report output tables, each stored in a subdirectory named after its field."""

    curves: DataFrame
    legend: DataFrame
    series: DataFrame
    map_points: DataFrame
    map_groups: DataFrame
    map_center: DataFrame

    def items(self, clustered_df: DataFrame) -> DataFrame:
        """Union the report tables and clustered locations for display, tagged by ``layer``."""
        colors_df = self.legend.select("cluster_id", "color")
        xy_exprs = "Coordx AS x", "Coordy AS y"
        layers = {
            "location": clustered_df.join(colors_df, "cluster_id").selectExpr(
                "cluster_id", "id AS item_id", *xy_exprs, "color"
            ),
            "series": self.series.selectExpr(
                "cluster_id", "hour_mx AS item_id", "traffic_mean y"
            ),
            "legend": self.legend.select("cluster_id", "locations", "label", "color"),
            "group": self.map_groups.selectExpr(
                "zoom", "first_id AS item_id", *xy_exprs, "locations"
            ),
            "center": self.map_center.selectExpr(
                "center_x x", "center_y y", "mappable locations"
            ),
        }
        tagged_dfs = (
            df.selectExpr(f"'{name}' AS layer", "*") for name, df in layers.items()
        )
        return union_by_name(tagged_dfs, pad_missing=True).select(
            "layer",
            "cluster_id",
            "zoom",
            "item_id",
            "x",
            "y",
            "locations",
            "label",
            "color",
        )


def run_report(
    spark: SparkSession,
    clusters_path: str,
    report_path: str,
    prefix: str = FEATURE_PREFIX,
) -> Report:
    """Aggregate all Parquet files under ``clusters_path`` and write the report tables.

    Markers use the legend colours, which are assigned by each cluster's congestion level.
    """

    def write_tables(**tables: DataFrame) -> list[DataFrame]:
        return map_concurrently(
            lambda name: write_layer(tables[name], f"{report_path}/{name}"), tables
        )

    clustered_df = read_parquet_tree(spark, clusters_path)
    require_columns(clustered_df, ["id", *COORDINATES, "cluster_id"], "cluster")
    curves_df, groups_df, center_df = write_tables(
        curves=reports.compute_cluster_curves(clustered_df, prefix),
        map_groups=maps.group_markers_by_tile(clustered_df),
        map_center=reports.map_center(clustered_df),
    )
    legend_df, series_df = write_tables(
        legend=reports.legend(curves_df, prefix),
        series=reports.unpivot_curves(curves_df, prefix=prefix),
    )
    (points_df,) = write_tables(
        map_points=reports.map_points(clustered_df, reports.get_palette(legend_df))
    )
    counts = center_df.select("clusters", "mappable", "locations").first()
    log.info("report: %d clusters; %d of %d locations have coordinates", *counts)
    return Report(curves_df, legend_df, series_df, points_df, groups_df, center_df)


def cluster_and_report(
    spark: SparkSession,
    gold_path: str,
    output_path: str,
    k: int = CLUSTER_COUNT,
    prefix: str = FEATURE_PREFIX,
    fill_value: float = 0.0,
) -> DataFrame:
    """Overwrite ``clusters`` and ``report`` under ``output_path``; return :meth:`Report.items`."""
    clusters_path = f"{output_path}/clusters"
    clustered_df = run_clusters(
        spark, gold_path, clusters_path, k, prefix=prefix, fill=fill_value
    ).layer
    return run_report(spark, clusters_path, f"{output_path}/report", prefix).items(
        clustered_df
    )
