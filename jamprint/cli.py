"""Run Jamprint's jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from jamprint.errors import JamprintError
from jamprint.operators import documents
from jamprint.plans import (
    bronze,
    chain,
    clusters,
    gold,
    inbox,
    incremental,
    maintenance,
    report,
    silver,
    validation,
)
from jamprint.plans.snapshots import SnapshotFiles
from jamprint.queries import (
    checks,
    congestion,
    grouping,
    ingestion,
    mapping,
    steps,
    storage,
    streams,
)
from jamprint.schema import FEATURE_PREFIX
from jamprint.session import build_session
from jamprint.settings import (
    CLUSTER_COUNT,
    DEFAULT_PROFILE,
    SAMPLE_FILE_COUNT,
    SAMPLE_FRACTION,
    SEED,
    ProfileSpec,
)
from jamprint.sources.layers import read_layer, write_layer
from jamprint.sources.raw import RawLayout
from jamprint.streaming.history import ingest_folders

log = logging.getLogger("jamprint")

Arguments = argparse.Namespace

QUERIES = {
    name: function
    for module in (
        ingestion,
        storage,
        checks,
        congestion,
        grouping,
        mapping,
        streams,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except (JamprintError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run bronze, silver, gold and clustering, resuming where an earlier run stopped."""
    curves = chain.run_pipeline(
        spark,
        _build_raw_layout(args),
        args.output,
        args.k,
        _build_profile_spec(args),
        args.rebuild,
    )
    curves.orderBy("cluster_id").show(_MAX_DISPLAY_ROWS)


def _bronze(spark: SparkSession, args: Arguments) -> None:
    """Ingest the raw snapshot files and catalogues."""
    bronze.run_bronze(
        spark, _build_raw_layout(args), args.bronze, args.fraction, args.seed
    )


def _append(spark: SparkSession, args: Arguments) -> None:
    """Add the raw files that an incrementally loaded bronze layer does not hold yet."""
    incremental.append_from_folders(
        spark, _build_raw_layout(args), args.bronze, args.refused
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Turn raw files into silver rows as they land."""
    for query in ingest_folders(
        spark, _build_raw_layout(args), args.silver, args.every
    ):
        query.awaitTermination()


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Turn the bronze layer's stamps into timestamps."""
    if args.year is None:
        silver.run_silver(spark, args.bronze, args.silver)
    else:
        silver.reload_year(read_layer(spark, args.bronze), args.silver, args.year)


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Build each location's daily profile."""
    gold.run_gold(spark, args.silver, args.gold, _build_profile_spec(args))


def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Group the profiles by K-Means."""
    options = args.k, args.seed, args.prefix, args.fill
    clusters.run_clusters(spark, args.gold, args.clusters, *options)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Store the tables behind the map and the charts."""
    report.run_report(spark, args.clusters, args.output, args.prefix).legend.show(
        _MAX_DISPLAY_ROWS
    )


def _retract(spark: SparkSession, args: Arguments) -> None:
    """Take the readings of files that have left the raw folders out of silver and gold."""
    listing = _build_raw_layout(args).list_snapshots(spark)
    maintenance.purge_deleted_files(
        listing, args.silver, args.gold, _build_profile_spec(args)
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Give silver and gold the coordinates that the catalogues hold now."""
    locations = bronze.read_locations(spark, _build_raw_layout(args))
    maintenance.backfill_coordinates(locations, args.silver, args.gold)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the silver layer's small files into few that are ordered by time."""
    maintenance.compact_silver(spark, args.silver, args.rows)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Count a folder's snapshot files by the hour in their name."""
    _save_or_show(validation.audit_raw_folder(spark, args.folder), args)


def _sample(spark: SparkSession, args: Arguments) -> None:
    """Open a few random CSV files of a folder and total their rows by the hour in their name."""
    _save_or_show(
        validation.audit_folder_sample(spark, args.folder, args.files, args.seed), args
    )


def _check(spark: SparkSession, args: Arguments) -> None:
    """Tell for each CSV file in a folder whether it can be loaded as a snapshot."""
    _save_or_show(
        documents.validate_snapshots(inbox.read_inbox(spark, args.folder)), args
    )


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Separate the valid raw lines from the others."""
    validation.quarantine_lines(
        SnapshotFiles.of_feeds(spark, _build_raw_layout(args)).lines(), args.output
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of feed tables."""
    if args.name not in QUERIES:
        raise ValueError(
            f"unknown query {args.name}; choose from {', '.join(sorted(QUERIES))}"
        )
    _save_or_show(QUERIES[args.name](spark, args.folder), args)


def _save_or_show(result: DataFrame, args: Arguments) -> None:
    if args.save:
        write_layer(result, args.save, mode="create")
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_raw_layout(args: Arguments) -> RawLayout:
    return RawLayout(args.raw, tuple(args.feeds), args.snapshots, args.catalog)


def _build_profile_spec(args: Arguments) -> ProfileSpec:
    return ProfileSpec(args.measure, tuple(args.hours), args.zone, args.source_zone)


def _build_parser() -> argparse.ArgumentParser:
    groups = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    raw, profile, count, prefix, seed, result = groups
    raw.add_argument("raw", help="folder with one subfolder per feed")
    raw.add_argument(
        "--feeds", nargs="+", default=(), help="feeds to read, in order of priority"
    )
    raw.add_argument(
        "--snapshots", default=RawLayout.snapshots, help="a feed's snapshot folder"
    )
    raw.add_argument(
        "--catalog", default=RawLayout.catalog, help="a feed's catalogue file"
    )
    profile.add_argument(
        "--measure", default=DEFAULT_PROFILE.measure, help="column to average"
    )
    profile.add_argument("--hours", nargs="+", type=int, default=DEFAULT_PROFILE.hours)
    profile.add_argument("--zone", default=DEFAULT_PROFILE.zone, help="local time zone")
    profile.add_argument(
        "--source-zone", default=DEFAULT_PROFILE.source_zone, help="of the stamps"
    )
    count.add_argument("-k", type=int, default=CLUSTER_COUNT, help="number of clusters")
    prefix.add_argument(
        "--prefix", default=FEATURE_PREFIX, help="how feature columns start"
    )
    seed.add_argument("--seed", type=int, default=SEED, help="fixes the random choices")
    result.add_argument(
        "--save", metavar="PATH", help="store all rows in this new folder"
    )

    parser = argparse.ArgumentParser(prog="jamprint", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, paths: str, *shared: argparse.ArgumentParser
    ) -> Callable:
        sub = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, parents=shared
        )
        sub.set_defaults(job=job)
        for path in paths.split():
            sub.add_argument(path)
        return sub.add_argument

    run_option = command(_run, "output", raw, profile, count)
    run_option(
        "--rebuild",
        action="store_true",
        help="also redo the stages that are up to date",
    )
    bronze_option = command(_bronze, "bronze", raw, seed)
    bronze_option(
        "--fraction", type=float, default=SAMPLE_FRACTION, help="of rows to check"
    )
    silver_option = command(_silver, "bronze silver")
    silver_option("--year", type=int, help="rebuild only this year")
    command(_gold, "silver gold", profile)
    cluster_option = command(_cluster, "gold clusters", count, seed, prefix)
    cluster_option(
        "--fill", type=float, default=0.0, help="stands in for a missing hour"
    )
    command(_report, "clusters output", prefix)
    command(_append, "bronze refused", raw)
    stream_option = command(_stream, "silver", raw)
    stream_option("--every", help="keep running at this interval, such as '5 minutes'")
    command(_retract, "silver gold", raw, profile)
    command(_backfill, "silver gold", raw)
    compact_option = command(_compact, "silver")
    compact_option(
        "--rows", type=int, default=maintenance.ROWS_PER_FILE, help="per file at most"
    )
    command(_audit, "folder", result)
    sample_option = command(_sample, "folder", result, seed)
    sample_option(
        "--files", type=int, default=SAMPLE_FILE_COUNT, help="how many to open"
    )
    command(_check, "folder", result)
    command(_quarantine, "output", raw)
    command(_query, "name folder", result)
    return parser
