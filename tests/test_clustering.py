"""Tests for K-Means and its diagnostics, using synthetic clusters and NumPy reference results."""

from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pytest

from jamprint.ml import clustering, diagnostics, lloyd
from jamprint.ml.patterns import Patterns
from jamprint.ml.scaling import standardize
from jamprint.ml.stability import cluster_stability
from jamprint.operators import profiles, readings, reports
from jamprint.queries import grouping, steps
from tests.support import (
    FEATURES,
    collect_multiset,
    make_line,
    make_lines_df,
    make_profiles_df,
    utc,
)

CLUSTERED_PROFILES = np.array(
    [
        [0.1 + 0.25 * (i % 4) + 0.001 * ((7 * i + h) % 10) for h in range(9)]
        for i in range(40)
    ]
)


def standardized(matrix, like=None):
    like = matrix if like is None else like
    return (matrix - like.mean(axis=0)) / like.std(axis=0, ddof=1)


def squared_distances(points, centers):
    return np.square(points[:, None] - centers).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_baseline_cost(points, level, k):
    bands = np.array_split(points[np.argsort(level)], k)
    return sum(np.square(band - band.mean(axis=0)).sum() for band in bands)


def assert_good_clustering(points, labels, level):
    sq_distances = squared_distances(points, compute_centroids(points, labels))
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert sq_distances[np.arange(len(points)), labels].sum() <= compute_baseline_cost(
        points, level, 4
    )


def predict_labels(model, df):
    return [row.cluster_id for row in model.assign(df).orderBy("id").collect()]


def to_pandas_by_id(df):
    return df.orderBy("id").toPandas()


@pytest.fixture(scope="module")
def matrix(feed):
    return to_pandas_by_id(feed.profiles())[FEATURES].fillna(0).to_numpy()


def test_recovers_synthetic_clusters_ordered_by_traffic_level(spark):
    df = make_profiles_df(spark, CLUSTERED_PROFILES)
    assert predict_labels(clustering.fit_clusters(df), df) == [i % 4 for i in range(40)]


def test_poor_initialization_falls_back_to_quantile_bands(spark, monkeypatch):
    poor_model = SimpleNamespace(
        clusterCenters=lambda: list(standardized(CLUSTERED_PROFILES)[[0, 4, 8, 2]])
    )
    monkeypatch.setattr(clustering.KMeans, "fit", lambda *_: poor_model)
    df = make_profiles_df(spark, CLUSTERED_PROFILES)
    assert predict_labels(clustering.fit_clusters(df), df) == [i % 4 for i in range(40)]


def test_fit_is_independent_of_partitioning(spark):
    df = make_profiles_df(spark, np.random.default_rng(1).random((300, 9)))
    partitioned_dfs = df.coalesce(1), df.repartition(5, "traffic_09")
    first, second = (
        predict_labels(clustering.fit_clusters(train_df), df)
        for train_df in partitioned_dfs
    )
    assert first == second


@pytest.mark.parametrize("different", [1, 3])
def test_cluster_count_is_capped_by_distinct_profiles(spark, different):
    df = make_profiles_df(spark, np.tile(CLUSTERED_PROFILES[:different], (2, 1)))
    assert (
        predict_labels(clustering.fit_clusters(df, k=5), df)
        == list(range(different)) * 2
    )


def test_standardize_zero_fills_nulls_and_scales_constant_features_to_zero(spark):
    df = make_profiles_df(spark, [[first] + [0.1] * 8 for first in (None, 1.0, 2.0)])
    scaled = standardize(df).orderBy("feature_index", "id").toPandas().scaled_value
    assert list(scaled) == [-1, 0, 1] + [0] * 24


@pytest.mark.parametrize("query", [grouping.cluster_profiles, steps.kmeans_assign])
def test_feed_clustering_meets_quality_baseline(spark, feed, matrix, query):
    labels = to_pandas_by_id(query(spark, feed.folder)).cluster_id.to_numpy()
    assert_good_clustering(standardized(matrix), labels, matrix.mean(axis=1))


def test_cluster_sizes_and_errors_match_assignments(spark, odd_feed):
    points = standardized(
        to_pandas_by_id(odd_feed.profiles())[FEATURES].fillna(0).to_numpy()
    )
    labels = to_pandas_by_id(
        steps.kmeans_assign(spark, odd_feed.folder)
    ).cluster_id.to_numpy()
    errors = np.square(points - compute_centroids(points, labels)[labels]).sum(axis=1)
    fit = steps.kmeans_fit(spark, odd_feed.folder).orderBy("cluster_id").toPandas()
    assert list(fit.locations) == list(np.bincount(labels))
    assert list(fit.squared_error) == pytest.approx(np.bincount(labels, errors))


def test_cluster_curves_are_ordered_by_mean_and_preserve_totals(spark, feed, matrix):
    clustered_df = grouping.cluster_profiles(spark, feed.folder)
    curves = (
        reports.compute_cluster_curves(clustered_df).orderBy("cluster_id").toPandas()
    )
    assert curves[FEATURES].mean(axis=1).is_monotonic_increasing
    assert curves.locations @ curves[FEATURES].to_numpy() == pytest.approx(
        matrix.sum(axis=0)
    )


def test_centroids_equal_cluster_means(spark, feed, matrix):
    centroids = grouping.kmeans_centroids(spark, feed.folder).toPandas()
    wide = centroids.pivot(index="cluster_id", columns="feature")
    labels = squared_distances(standardized(matrix), wide.center.to_numpy()).argmin(
        axis=1
    )
    assert list(wide.locations.traffic_07) == list(np.bincount(labels))
    np.testing.assert_allclose(
        wide.center_weight, compute_centroids(matrix, labels), atol=0.005
    )


def test_warm_start_matches_reference_lloyd_iterations(spark, feed, matrix):
    points = standardized(matrix)
    centers = standardized(np.array(list(feed.patterns().curves.values())), like=matrix)
    for _ in range(20):
        centers = compute_centroids(
            points, squared_distances(points, centers).argmin(axis=1)
        )
    sq_distances = squared_distances(points, centers)
    actual = to_pandas_by_id(grouping.kmeans_warm_start(spark, feed.folder))
    assert list(actual.cluster_id) == list(sq_distances.argmin(axis=1))
    np.testing.assert_allclose(actual.distance, np.sqrt(sq_distances.min(axis=1)))


def test_empty_cluster_keeps_its_initial_center_and_id(spark):
    patterns = Patterns(FEATURES, {3: [0.1] * 9, 10: [0.8] * 9, 2**40: [50.0] * 9})
    model = clustering.refine_patterns(
        make_profiles_df(spark, CLUSTERED_PROFILES), patterns
    )
    assert list(model.centers) == [3, 10, 2**40]
    assert model.scaling.unscale(model.centers[2**40]) == pytest.approx([50.0] * 9)


def test_lloyd_respects_max_iterations(spark):
    points_df = spark.sql(
        "SELECT array(double(x)) AS point FROM VALUES 0, 1, 2, 9 AS t(x)"
    )
    (fit,) = lloyd.run_lloyd(points_df, [np.array([[0.0], [1.0]])], max_iterations=1)
    assert fit.centers.tolist() == [[0], [4]]
    assert (fit.sizes.tolist(), fit.errors.tolist()) == ([3, 1], [5, 25])


def test_every_cluster_count_reports_exact_sizes_and_costs(spark, feed, matrix):
    points = standardized(matrix)
    fits = grouping.choose_cluster_count(spark, feed.folder).toPandas().groupby("k")
    assert list(fits.groups) == list(range(2, 9))
    for k, fit in fits:
        sq_distances = squared_distances(points, fit.filter(like="center_").to_numpy())
        labels = sq_distances.argmin(axis=1)
        assert list(fit.locations) == list(np.bincount(labels))
        np.testing.assert_allclose(
            fit.squared_error, np.bincount(labels, sq_distances.min(axis=1))
        )
        assert fit.squared_error.sum() <= compute_baseline_cost(
            points, matrix.mean(axis=1), k
        )


def test_shape_clustering_is_invariant_to_offset_and_scale(spark):
    shapes = [np.eye(9)[i % 4] * (0.1 + 0.01 * i) + 0.02 * i for i in range(20)]
    invalid_shapes = [[0.5] * 9, [None, *range(8)], [np.nan, *range(8)]]
    actual = to_pandas_by_id(
        clustering.cluster_by_shape(make_profiles_df(spark, [*shapes, *invalid_shapes]))
    )
    assert list(actual.id) == list(range(20))
    assert actual.cluster_id.nunique() == 4
    assert list(actual.cluster_id) == list(actual.cluster_id[:4]) * 5


def test_feed_shape_clustering_meets_quality_baseline(spark, feed):
    actual = to_pandas_by_id(
        grouping.shape_clusters(spark, feed.folder).join(feed.profiles(), "id")
    )
    shapes = standardized(actual[FEATURES].to_numpy().T).T
    assert_good_clustering(shapes, actual.cluster_id.to_numpy(), shapes[:, 0])


def test_migration_scores_both_years_with_first_year_model(spark, feed):
    migration_df = grouping.cluster_migration(spark, feed.folder)
    yearly_df = (
        profiles.build_yearly_profiles(feed.readings(), [2024, 2025])
        .fillna(0)
        .join(migration_df, "id")
    )
    (_, first_year), (_, second_year) = yearly_df.toPandas().groupby("utc_year")
    x_train = first_year[FEATURES].to_numpy()
    x_test = second_year[FEATURES].to_numpy()
    labels = first_year.cluster_2024.to_numpy(int)
    assert_good_clustering(standardized(x_train), labels, x_train.mean(axis=1))
    centers = compute_centroids(standardized(x_train), labels)
    nearest = squared_distances(standardized(x_test, like=x_train), centers).argmin(
        axis=1
    )
    assert (nearest == second_year.cluster_2025).mean() >= 0.95


def test_silhouettes_match_pairwise_reference(spark):
    points = np.random.default_rng(2).random((31, 9))
    labels = np.array([i % 3 for i in range(30)] + [9])
    sq_distances = squared_distances(points, points)

    def silhouette(i):
        same_cluster = labels == labels[i]
        if same_cluster.sum() == 1:
            return 0
        intra_distance = sq_distances[i, same_cluster].sum() / (same_cluster.sum() - 1)
        inter_distance = min(
            sq_distances[i, labels == other].mean()
            for other in set(labels[~same_cluster])
        )
        return (inter_distance - intra_distance) / max(intra_distance, inter_distance)

    df = make_profiles_df(spark, points).selectExpr(
        "*", "if(id = 30, 9, id % 3) AS cluster_id"
    )
    actual = diagnostics.silhouettes(df).orderBy("cluster_id").toPandas().silhouette
    np.testing.assert_allclose(
        actual, compute_centroids(np.array([*map(silhouette, range(31))]), labels)
    )
    assert collect_multiset(diagnostics.silhouettes(df.where("cluster_id = 0"))) == {
        (0, 10, None): 1
    }


def test_location_with_alternating_daily_traffic_is_unstable(spark):
    days = [utc("2025-03-01 13:00") + timedelta(days=day) for day in range(8)]
    stable_lines = [
        make_line(i, 0.1 + 0.8 * (i % 2), day) for i in range(40) for day in days
    ]
    unstable_lines = [make_line(40, 0.1 + 0.8 * (day.day % 2), day) for day in days]
    df = readings.dated_lines(make_lines_df(spark, stable_lines + unstable_lines))
    actual = to_pandas_by_id(cluster_stability(df, k=2, refits=12))
    assert (actual.refits == 12).all()
    assert (actual.kept_pct[:40] == 100).all() and actual.worst_stability[
        :40
    ].min() > 0.9
    assert actual.stability[40] < 0.85 and actual.kept_pct[40] < 90


def test_curves_skip_non_numeric_values_and_filter_by_cluster(spark):
    df = spark.sql(
        "FROM VALUES (0, '0.5'), (0, 'junk'), (0, 'NaN'), (7, '1') AS t(cluster_id, traffic_07)"
    )
    series_df = reports.unpivot_curves(reports.compute_cluster_curves(df), cluster_id=0)
    assert collect_multiset(series_df) == {(0, 7, "traffic_07", 0.5, "Cluster 0"): 1}
    markers_df = reports.with_markers(df.selectExpr("1 AS id", "cluster_id"))
    assert dict(markers_df.select("cluster_id", "color").collect()) == {
        0: "#ff7f0e",
        7: "#000000",
    }


def make_imbalanced_profiles():
    """Generate 20,000 similar profiles plus four distant clusters of ten profiles each."""
    rng = np.random.default_rng(5)
    outliers = np.repeat(20 * np.eye(9)[:4], 10, axis=0)
    return rng.normal(np.vstack([np.zeros((20_000, 9)), outliers]), 0.05)


def test_cluster_count_comparison_matches_fitted_models(spark):
    training_set = clustering.prepare_training_set(
        make_profiles_df(spark, make_imbalanced_profiles())
    )
    comparison = clustering.compare_cluster_counts(training_set, [5, 8]).toPandas()
    for k, clusters in comparison.groupby("k"):
        assignments = (
            clustering.fit_clusters(training_set, k).assign(training_set).toPandas()
        )
        assert clusters.squared_error.sum() == pytest.approx(
            (assignments.distance**2).sum()
        )
        assert list(clusters.locations) == list(
            assignments.groupby("cluster_id").size()
        )


def test_kmeans_plus_plus_samples_from_all_points_and_finds_rare_clusters(spark):
    point_expr = f"array({', '.join(FEATURES)}) AS point"
    points_df = make_profiles_df(spark, make_imbalanced_profiles()).selectExpr(
        "id", point_expr, "0 AS model"
    )
    (initial_centers,) = lloyd.init_kmeans_plus_plus(points_df, 6).values()
    assert (initial_centers.max(axis=0) > 10).sum() == 4
