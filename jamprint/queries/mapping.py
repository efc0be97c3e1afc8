"""Tables for maps and charts. Clusters use the reference patterns unless a model is fitted."""

from pyspark.sql import DataFrame, SparkSession

from jamprint.operators import incidents, maps, reports
from jamprint.plans import report
from jamprint.queries.feed import Feed


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on a stored cluster table; return each cluster's size and mean curve."""
    feed = Feed(spark, data_dir)
    clusters_path = feed.store(feed.clustered(), "clusters")
    return report.run_report(spark, clusters_path, feed.scratch("report")).curves


def gold_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run K-Means on a stored gold table, write the report and return all of its items."""
    feed = Feed(spark, data_dir)
    return report.cluster_and_report(
        spark, feed.store(feed.gold(), "gold"), feed.scratch("report")
    )


def cluster_series(
    spark: SparkSession, data_dir: str, cluster_id: int | None = None
) -> DataFrame:
    """Return mean curves in long format for line charts, optionally filtered by ``cluster_id``."""
    curves_df = reports.compute_cluster_curves(
        Feed(spark, data_dir).clustered(with_coordinates=False)
    )
    return reports.unpivot_curves(curves_df, cluster_id)


def cluster_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cluster a label and colour based on its congestion level."""
    curves_df = reports.compute_cluster_curves(
        Feed(spark, data_dir).clustered(with_coordinates=False)
    )
    return reports.legend(curves_df)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one marker per location with its position, cluster, colour and caption."""
    return reports.map_points(Feed(spark, data_dir).clustered())


def map_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert markers with valid map coordinates to GeoJSON features."""
    return reports.to_geojson_features(map_points(spark, data_dir))


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map centre and the number of mappable locations."""
    return reports.map_center(Feed(spark, data_dir).clustered())


def map_point_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markers by map tile at each zoom level from 12 to 14."""
    return maps.group_markers_by_tile(Feed(spark, data_dir).gold())


def tile_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate congestion by map tile and local hour."""
    feed = Feed(spark, data_dir)
    return maps.build_tile_heatmap(feed.readings(), feed.locations())


def pattern_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous zones of neighbouring locations with the same daily pattern."""
    return maps.find_cluster_zones(Feed(spark, data_dir).clustered())


def neighbor_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's congestion with that of its neighbours within 500 metres."""
    feed = Feed(spark, data_dir)
    return maps.neighbor_contrast(feed.readings(), feed.locations())


def traffic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find congestion anomalies spanning nearby locations, with start, end, extent and severity."""
    feed = Feed(spark, data_dir)
    return incidents.find_incidents(feed.readings(), feed.locations())
