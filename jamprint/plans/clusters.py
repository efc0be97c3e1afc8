"""Clustering jobs: cluster the stored profiles and track year-over-year cluster changes."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from jamprint.frames import exprs
from jamprint.ml.clustering import ClusterModel, fit_clusters, prepare_training_set
from jamprint.ml.scaling import Scaling
from jamprint.operators.features import get_feature_columns, fill_missing_values
from jamprint.operators.profiles import build_yearly_profiles
from jamprint.schema import COORDINATES, FEATURE_PREFIX
from jamprint.settings import CLUSTER_COUNT, SEED
from jamprint.sources.layers import StoredLayer, read_layer, write_layer

log = logging.getLogger(__name__)

MODEL_FILE = "_model.json"


def run_clusters(
    spark: SparkSession,
    gold_path: str,
    output_path: str,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
    prefix: str = FEATURE_PREFIX,
    fill: float = 0.0,
) -> StoredLayer:
    """Cluster the stored profiles, overwrite the previous result and return the stored table.

    Columns starting with ``prefix`` are the features, and missing values are imputed with ``fill``.
    The table holds each location's cluster and its imputed, unscaled profile. The model is saved in
    the same directory and can be read with :meth:`ClusterModel.load`.
    """
    gold_df = read_layer(spark, gold_path)
    feature_cols = get_feature_columns(gold_df, prefix)
    profiles = fill_missing_values(gold_df, fill, feature_cols)
    model = replace(
        fit_clusters(profiles, k, seed, Scaling.fit(profiles, feature_cols)), fill=fill
    )
    for cluster_id, centroid in model.centers.items():
        log.info(
            "cluster %d: standardised centroid %s",
            cluster_id,
            [f"{x:.3f}" for x in centroid],
        )
    clustered_df = model.assign(profiles).select(
        "id", *COORDINATES, "cluster_id", *feature_cols
    )
    stored_df = write_layer(clustered_df, output_path)
    model.save(spark, f"{output_path}/{MODEL_FILE}")
    return StoredLayer(stored_df, model.scaling.profiles)


def track_cluster_migration(
    readings: DataFrame,
    model_path: str,
    base_year: int,
    comparison_year: int,
    k: int = CLUSTER_COUNT,
) -> DataFrame:
    """Return each location's cluster in two UTC years, using a model fitted on ``base_year`` only.

    The model is saved to ``model_path``, which must be a new file, and reloaded to score both years.
    """
    spark = readings.sparkSession
    years = (base_year, comparison_year)
    profiles = prepare_training_set(build_yearly_profiles(readings, years))
    fit_clusters(profiles.filter(f"utc_year = {base_year}"), k).save(spark, model_path)
    scored_df = ClusterModel.load(spark, model_path).assign(profiles)
    pivot_exprs = (
        f"max(if(utc_year = {year}, cluster_id, NULL)) AS cluster_{year}"
        for year in years
    )
    return scored_df.groupBy("id").agg(*exprs(*pivot_exprs))
