"""Group locations by daily pattern: clustering, cluster evaluation and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from jamprint.ml import clustering, diagnostics, scaling, similarity, stability
from jamprint.operators import districts, profiles
from jamprint.plans import clusters
from jamprint.queries.feed import EARLIER_YEAR, LATER_YEAR, Feed
from jamprint.schema import COORDINATES


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare profiles for clustering by imputing missing values and standardising each hour."""
    return scaling.standardize(Feed(spark, data_dir).profiles())


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's K-Means cluster and imputed profile, from a stored gold table."""
    feed = Feed(spark, data_dir)
    gold_path = feed.store(feed.gold(), "gold")
    return clusters.run_clusters(spark, gold_path, feed.scratch("clusters")).layer


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids of the four-cluster model in standardised and original units."""
    training_set = clustering.prepare_training_set(Feed(spark, data_dir).profiles())
    return clustering.fit_clusters(training_set).centroids(training_set)


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations with K-Means initialised from the reference patterns."""
    feed = Feed(spark, data_dir)
    training_set = clustering.prepare_training_set(feed.profiles())
    model = clustering.refine_patterns(training_set, feed.patterns())
    return model.assign(training_set, label_type="BIGINT").select(
        "id", "cluster_id", "distance"
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster sizes, costs and centroids for each K from 2 to 8."""
    training_set = clustering.prepare_training_set(Feed(spark, data_dir).profiles())
    return clustering.compare_cluster_counts(training_set)


def shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by the shape of their congestion profile, ignoring its magnitude."""
    return clustering.cluster_by_shape(Feed(spark, data_dir).profiles())


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's cluster in both years, using a saved model fit on the earlier year."""
    feed = Feed(spark, data_dir)
    model_path = f"{feed.scratch('migration')}/model.json"
    return clusters.track_cluster_migration(
        feed.readings(), model_path, EARLIER_YEAR, LATER_YEAR
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each location's co-assignment stability across resampled days and initialisations."""
    return stability.cluster_stability(Feed(spark, data_dir).dated_lines())


def nearest_pattern_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location to its nearest reference pattern."""
    feed = Feed(spark, data_dir)
    return (
        feed.patterns()
        .label(feed.gold())
        .select("id", *COORDINATES, "cluster_id", "distance")
    )


def daily_pattern_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each location's days across the reference patterns."""
    feed = Feed(spark, data_dir)
    return feed.patterns().daily_mix(profiles.build_daily_profiles(feed.readings()))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the reference pattern clusters."""
    return diagnostics.silhouettes(
        Feed(spark, data_dir).clustered(with_coordinates=False)
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten worst-fitting locations in each cluster."""
    outliers_df = diagnostics.outliers(Feed(spark, data_dir).clustered())
    return outliers_df.select("cluster_id", "rank_no", "id", "distance", *COORDINATES)


def hour_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each profile hour separates the reference pattern clusters."""
    return diagnostics.hour_separation(
        Feed(spark, data_dir).clustered(with_coordinates=False)
    )


def district_pattern_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each district's locations across the reference patterns."""
    feed = Feed(spark, data_dir)
    return districts.compute_cluster_distribution(
        feed.lines(), feed.clustered(with_coordinates=False)
    )


def similar_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five nearest neighbours by daily profile similarity."""
    return similarity.similar_profiles(Feed(spark, data_dir).profiles())
