"""Resumable end-to-end pipeline from raw files to cluster curves."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jamprint.ml.clustering import fit_clusters, prepare_training_set
from jamprint.operators.profiles import build_profiles
from jamprint.operators.readings import build_bronze_rows, build_silver_rows
from jamprint.operators.reports import compute_cluster_curves
from jamprint.plans.bronze import load_files, read_locations
from jamprint.plans.clusters import run_clusters
from jamprint.plans.gold import run_gold
from jamprint.plans.silver import run_silver
from jamprint.plans.snapshots import SnapshotFiles
from jamprint.settings import CLUSTER_COUNT, DEFAULT_PROFILE, ProfileSpec
from jamprint.sources import files
from jamprint.sources.layers import read_layer
from jamprint.sources.listing import fingerprint_listing
from jamprint.sources.raw import RawLayout

log = logging.getLogger(__name__)

_MANIFEST_FILE = "_receipt.json"


def run_pipeline(
    spark: SparkSession,
    raw: RawLayout | str,
    output_path: str,
    k: int = CLUSTER_COUNT,
    spec: ProfileSpec = DEFAULT_PROFILE,
    rebuild: bool = False,
) -> DataFrame:
    """Write bronze, silver, gold and clusters under ``output_path``; return the cluster curves.

    On completion, each stage writes a manifest with its parameters and upstream build id. Later
    runs skip stages whose manifest still matches and resume at the first stage that is incomplete
    or whose parameters or input have changed. Raw input changes are detected by file path, size and
    modification time. Set ``rebuild`` to force all stages to run.
    """
    raw = RawLayout(raw) if isinstance(raw, str) else raw
    bronze_path, silver_path, gold_path, clusters_path = (
        f"{output_path}/{name}" for name in ("bronze", "silver", "gold", "clusters")
    )
    source_files = SnapshotFiles.of_feeds(spark, raw)
    stages = [
        (
            bronze_path,
            raw,
            lambda: load_files(source_files, read_locations(spark, raw), bronze_path),
        ),
        (silver_path, None, lambda: run_silver(spark, bronze_path, silver_path)),
        (gold_path, spec, lambda: run_gold(spark, silver_path, gold_path, spec)),
        (clusters_path, k, lambda: run_clusters(spark, gold_path, clusters_path, k)),
    ]
    upstream_build_id = fingerprint_listing(
        source_files.listing.union(raw.list_catalogs(spark))
    )
    for path, parameters, job in stages:
        stage_inputs = {"input": upstream_build_id, "parameters": repr(parameters)}
        manifest_path = f"{path}/{_MANIFEST_FILE}"
        use_manifest = not rebuild and files.exists(spark, manifest_path)
        manifest = files.read_json(spark, manifest_path) if use_manifest else {}
        if manifest.get("made_from") == stage_inputs:
            log.info("%s is up to date with %d rows", path, manifest["rows"])
        else:
            manifest = {
                "made_from": stage_inputs,
                "rows": job().rows,
                "build": uuid4().hex,
            }
            files.publish_json(spark, manifest_path, manifest)
            log.info("%s is finished with %d rows", path, manifest["rows"])
        upstream_build_id = manifest["build"]
    return compute_cluster_curves(read_layer(spark, clusters_path)).drop("mappable")


def compute_curves_from_raw(
    spark: SparkSession,
    raw: RawLayout,
    k: int = CLUSTER_COUNT,
    spec: ProfileSpec = DEFAULT_PROFILE,
) -> DataFrame:
    """Compute the same curves as :func:`run_pipeline` in one pass, without writing any layers."""
    lines = SnapshotFiles.of_feeds(spark, raw).timed_lines()
    bronze_df = build_bronze_rows(lines, read_locations(spark, raw), ["datatime_ts"])
    gold_df = prepare_training_set(build_profiles(build_silver_rows(bronze_df), spec))
    return compute_cluster_curves(fit_clusters(gold_df, k).assign(gold_df))
