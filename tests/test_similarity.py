"""Tests for nearest-neighbour search over profiles, checked against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from jamprint.ml import similarity
from jamprint.ml.similarity import similar_profiles
from jamprint.queries.grouping import similar_locations
from tests.support import FEATURES, make_profiles_df

RNG = np.random.default_rng(3)
RANDOM_PROFILES = RNG.random((600, 9)) * RNG.random((600, 1))
PROFILES_WITH_DUPLICATES = np.vstack(
    [RANDOM_PROFILES[:300], np.zeros((200, 9)), *[RANDOM_PROFILES[:4]] * 5]
)


def assert_exact_neighbors(neighbors, matrix, k=5):
    filled = np.nan_to_num(matrix)
    distances = np.linalg.norm(filled[:, None] - filled, axis=2)
    np.fill_diagonal(distances, np.inf)
    num_neighbors = min(k, len(matrix) - 1)
    neighbors = neighbors.orderBy("id", "rank_no").toPandas()
    assert list(neighbors.rank_no) == list(range(1, num_neighbors + 1)) * len(matrix)
    assert not neighbors.duplicated(["id", "similar_id"]).any()
    np.testing.assert_allclose(
        neighbors.distance, distances[neighbors.id, neighbors.similar_id]
    )
    np.testing.assert_allclose(
        neighbors.distance, np.sort(distances)[:, :num_neighbors].ravel()
    )


@pytest.mark.parametrize(
    "matrix",
    [
        RANDOM_PROFILES,
        PROFILES_WITH_DUPLICATES,
        RANDOM_PROFILES.round(),
        np.where(RANDOM_PROFILES < 0.2, np.nan, RANDOM_PROFILES),
    ],
    ids=["scattered", "copies", "ties", "gaps"],
)
def test_neighbors_are_exact_across_spatial_partitions(spark, matrix):
    neighbors = similar_profiles(
        make_profiles_df(spark, matrix), profiles_per_block=32, probes=None
    )
    assert_exact_neighbors(neighbors, matrix)


@pytest.mark.parametrize(("block", "max_boxes"), [(32, 4), (4, 16), (4, 1000)])
def test_neighbors_are_exact_for_any_spatial_partition_size(
    spark, monkeypatch, block, max_boxes
):
    monkeypatch.setattr(similarity, "_VISITORS_PER_HOST", 2)
    neighbors = similar_profiles(
        make_profiles_df(spark, RANDOM_PROFILES), 5, block, max_boxes, probes=None
    )
    assert_exact_neighbors(neighbors, RANDOM_PROFILES)


@pytest.mark.parametrize("size", [40_000, 400_000])
def test_fixed_probe_count_reaches_90_percent_recall_at_any_size(spark, size):
    matrix = np.random.default_rng(size).random((size, 9))
    columns = {"id": np.arange(size, dtype=np.int32), **dict(zip(FEATURES, matrix.T))}
    neighbors = (
        similar_profiles(spark.createDataFrame(pa.table(columns)))
        .where("id < 200")
        .toPandas()
    )
    kth_distances = [
        np.partition(np.linalg.norm(matrix - vector, axis=1), 5)[5]
        for vector in matrix[:200]
    ]
    assert len(neighbors) == 1000
    assert (
        neighbors.distance <= np.take(kth_distances, neighbors.id) + 1e-12
    ).mean() >= 0.9


@pytest.mark.parametrize("size", [1, 2, 6])
def test_small_input_returns_all_other_locations_as_neighbors(spark, size):
    assert_exact_neighbors(
        similar_profiles(make_profiles_df(spark, RANDOM_PROFILES[:size])),
        RANDOM_PROFILES[:size],
    )


def test_profile_with_null_id_is_excluded(spark, odd_feed):
    profiles = odd_feed.profiles().where("id IS NOT NULL").orderBy("id").toPandas()
    matrix = profiles[FEATURES].fillna(0).to_numpy()
    expected_distances = np.sort(np.linalg.norm(matrix[:, None] - matrix, axis=2))[
        :, 1:6
    ]
    neighbors = (
        similar_locations(spark, odd_feed.folder).orderBy("id", "rank_no").toPandas()
    )
    assert list(neighbors.id) == list(profiles.id.repeat(5))
    np.testing.assert_allclose(neighbors.distance, expected_distances.ravel())
