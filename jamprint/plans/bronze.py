"""Bronze job: ingest raw snapshots and enrich them with timestamps and catalogue coordinates."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jamprint.frames import exprs
from jamprint.operators import catalogs, quality
from jamprint.operators.readings import WEIGHT, build_bronze_rows
from jamprint.plans.snapshots import SnapshotFiles
from jamprint.schema import BRONZE_COLUMNS
from jamprint.session import map_concurrently
from jamprint.settings import SAMPLE_FRACTION, SEED
from jamprint.sources.layers import report_files, write_layer
from jamprint.sources.listing import list_files
from jamprint.sources.raw import RawLayout, read_catalog
from jamprint.sources.workspace import materialize

log = logging.getLogger(__name__)

# Path of the rejected files report, relative to the layer directory.
REJECTED_FOLDER = "_reports/refused"


class BronzeLoadResult(NamedTuple):
    """Result of a bronze load: the stored ``layer``, its row count (``rows``) and its source files.

    ``rowless`` lists files that produced no rows, with a ``reason`` if they were rejected.
    ``loaded`` holds per-file statistics for the ingested files.
    """

    layer: DataFrame
    rows: int
    rowless: DataFrame
    loaded: DataFrame

    def account(self) -> DataFrame:
        """Return the acceptance status and load statistics for each source file."""
        return self.loaded.unionByName(
            self.rowless, allowMissingColumns=True
        ).selectExpr(
            "file_path",
            "reason IS NULL AS accepted",
            "reason",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("stored_rows", "located_rows")
            ),
            "year_partition",
            "traffic_mean",
        )


def read_locations(spark: SparkSession, raw: RawLayout) -> DataFrame:
    """Read the catalogues of all feeds and merge them into one point per location."""
    return catalogs.merge_catalogs(
        [read_catalog(spark, path) for path in raw.catalog_files(spark)]
    )


def run_bronze(
    spark: SparkSession,
    raw: RawLayout | str,
    bronze_path: str,
    sample_fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Run :func:`load_files` on all feeds under a base path and return the stored layer."""
    raw = RawLayout(raw) if isinstance(raw, str) else raw
    locations = read_locations(spark, raw)
    return load_files(
        SnapshotFiles.of_feeds(spark, raw),
        locations,
        bronze_path,
        sample_fraction,
        seed,
    )[0]


def load_tree(
    raw_path: str,
    locations: DataFrame,
    bronze_path: str,
    sample_fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> BronzeLoadResult:
    """Run :func:`load_files` on any directory tree, enforcing the snapshot column order."""
    source_files = SnapshotFiles(
        raw_path, list_files(locations.sparkSession, raw_path), any_order=False
    )
    return load_files(source_files, locations, bronze_path, sample_fraction, seed)


def load_files(
    source_files: SnapshotFiles,
    locations: DataFrame,
    bronze_path: str,
    sample_fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> BronzeLoadResult:
    """Write the valid snapshot files to the bronze layer, recording each row's ``file_path``.

    No rows are dropped. Images, logs and corrupt files are listed in the layer's ``_reports`` and
    do not fail the job. The quality check samples ``sample_fraction`` of the stored rows and only
    logs warnings.
    """
    bronze_rows = build_bronze_rows(
        source_files.timed_lines(), locations, ["file_path"]
    )
    bronze_df = write_layer(bronze_rows, bronze_path, ["year_partition"])

    def audit_files() -> BronzeLoadResult:
        agg_exprs = exprs(
            "count(*) AS stored_rows",
            "count(Coordx, Coordy) AS located_rows",
            "min(year_partition) AS year_partition",
            f"avg({WEIGHT}) AS traffic_mean",
        )
        loaded_files = materialize(bronze_df.groupBy("file_path").agg(*agg_exprs))
        counts = loaded_files.selectExpr(
            "coalesce(sum(stored_rows), 0)", "count(*)"
        ).first()
        log.info("bronze: stored %d rows of %d files in %s", *counts, bronze_path)
        zero_row_files = materialize(source_files.without_rows(loaded_files))
        rejected_files = zero_row_files.filter("reason IS NOT NULL").select(
            "file_path", "reason"
        )
        report_files(
            rejected_files,
            "were refused as snapshots",
            f"{bronze_path}/{REJECTED_FOLDER}",
        )
        return BronzeLoadResult(bronze_df, counts[0], zero_row_files, loaded_files)

    def check_quality() -> None:
        sample_df = quality.sample_by_content(
            bronze_df.select(*BRONZE_COLUMNS), sample_fraction, seed
        )
        quality.check_sample(sample_df)

    result, _ = map_concurrently(lambda step: step(), [audit_files, check_quality])
    return result
