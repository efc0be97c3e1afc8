"""Data quality checks on raw files: hourly coverage and empty, incomplete or duplicate files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from jamprint.frames import exprs, with_columns
from jamprint.functions import clock, paths, text
from jamprint.operators.joins import lookup_join
from jamprint.operators.readings import with_filename_timestamp
from jamprint.schema import SNAPSHOT_COLUMNS
from jamprint.settings import DEFAULT_PROFILE, SAMPLE_FILE_COUNT, SEED
from jamprint.sources.workspace import materialize

_LATE_SECONDS = 3600


def csv_files(listing: DataFrame) -> DataFrame:
    """Return the listed CSV files with the name, district and timestamp parsed from each path."""
    return with_columns(
        with_filename_timestamp(listing.filter(paths.is_csv("file_path"))),
        file_name=paths.file_name("file_path"),
        district=paths.district("file_path"),
        stamp_hour=paths.stamp_hour("datatime"),
        datatime_ts=clock.capture_time("datatime"),
    )


def timestamped_files(listing: DataFrame) -> DataFrame:
    """Return the :func:`csv_files` whose name contains a timestamp, even an invalid one."""
    return csv_files(listing).filter("datatime != ''")


def files_per_hour(listing: DataFrame) -> DataFrame:
    """Count files by filename hour, including the first filename as an example."""
    aggregates = exprs("count(*) AS files", "min(file_name) AS example_file")
    return timestamped_files(listing).groupBy("stamp_hour").agg(*aggregates)


def files_per_hour_zero_filled(listing: DataFrame) -> DataFrame:
    """Return :func:`files_per_hour` with a zero count for each hour of the day with no files."""
    all_hours = listing.sparkSession.range(24, numPartitions=1).selectExpr(
        "int(id) AS stamp_hour"
    )
    return all_hours.join(files_per_hour(listing), "stamp_hour", "full").selectExpr(
        "stamp_hour",
        "coalesce(files, 0) AS files",
        "example_file",
        "files IS NULL AS is_missing",
    )


def with_data_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's row count as ``data_rows``, using 0 for files with no rows."""
    row_counts = lines.groupBy("file_path").agg(F.expr("count(*) AS data_rows"))
    return files.join(row_counts, "file_path", "left").fillna({"data_rows": 0})


def rows_per_hour(file_row_counts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_data_rows` by filename hour."""
    aggregates = exprs(
        "count(*) AS files",
        "sum(data_rows) AS data_rows",
        "count_if(data_rows = 0) AS files_without_rows",
    )
    return (
        file_row_counts.filter("stamp_hour IS NOT NULL")
        .groupBy("stamp_hour")
        .agg(*aggregates)
    )


def sample_files(
    listing: DataFrame, sample_size: int = SAMPLE_FILE_COUNT, seed: int = SEED
) -> DataFrame:
    """Sample CSV files uniformly without replacement, deterministically for a given seed."""
    return (
        csv_files(listing)
        .orderBy(F.expr(f"xxhash64({seed}, file_path)"))
        .limit(sample_size)
    )


def audit_sampled_files(
    listing: DataFrame,
    lines: DataFrame,
    sample_size: int = SAMPLE_FILE_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Return per-file and per-hour row counts for the files selected by :func:`sample_files`."""
    sampled_files = materialize(
        sample_files(listing, sample_size, seed).select("file_path", "stamp_hour")
    )
    sampled_lines = lines.join(broadcast(sampled_files), "file_path", "left_semi")
    return with_hourly_row_counts(with_data_rows(sampled_files, sampled_lines))


def with_hourly_row_counts(sampled_files: DataFrame) -> DataFrame:
    """Add the hourly sum of ``data_rows`` to a small set of files; null without a timestamp."""
    hourly_total = "sum(coalesce(data_rows, 0)) OVER (PARTITION BY stamp_hour)"
    return with_columns(
        sampled_files, hour_rows=f"if(stamp_hour IS NULL, NULL, {hourly_total})"
    )


def lineage(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Count rows and locations per file, including CSVs with no rows and files no longer listed."""
    is_valid = (
        f"id IS NOT NULL AND {text.finite_number(DEFAULT_PROFILE.measure)} IS NOT NULL"
    )
    file_stats = _count_locations_per_file(
        lines, data_rows="count(*)", weighed=f"count_if({is_valid})"
    )
    files = file_stats.join(listing, "file_path", "full").filter(
        f"data_rows IS NOT NULL OR {paths.is_csv('file_path')}"
    )
    return with_filename_timestamp(files).selectExpr(
        "file_path",
        "size_bytes IS NOT NULL AS is_listed",
        "size_bytes",
        "coalesce(data_rows, 0) AS data_rows",
        f"if({clock.capture_time('datatime')} IS NULL, 0, coalesce(weighed, 0)) AS usable_rows",
        "coalesce(locations, 0) AS locations",
    )


def find_capture_gaps(listing: DataFrame) -> DataFrame:
    """Find ranges of missing clock hours between consecutive snapshots of each district."""
    hour_expr = f"{clock.epoch_hour(clock.capture_seconds('datatime'))} AS hour_no"
    covered_hours = (
        csv_files(listing.filter("size_bytes > 0"))
        .selectExpr("district", hour_expr)
        .distinct()
    )
    next_hour_expr = "lead(hour_no) OVER (PARTITION BY district ORDER BY hour_no)"
    return (
        with_columns(covered_hours, following=next_hour_expr)
        .filter("following > hour_no + 1")
        .selectExpr(
            "district",
            f"{clock.hour_start('hour_no + 1')} AS gap_start",
            f"{clock.hour_start('following')} AS gap_end",
            "following - hour_no - 1 AS missing_hours",
        )
    )


def incomplete_snapshots(lines: DataFrame, min_percent: int = 90) -> DataFrame:
    """Find files whose location count is below ``min_percent`` of their district's median."""
    files = materialize(
        with_columns(
            _count_locations_per_file(lines), district=paths.district("file_path")
        )
    )
    # The median's state is one counter per distinct location count, regardless of the file count.
    medians = files.groupBy("district").agg(
        F.expr("median(locations) AS usual_locations")
    )
    return (
        lookup_join(files, medians, ["district"], "inner")
        .filter(f"100 * locations < {min_percent} * usual_locations")
        .select("file_path", "district", "locations", "usual_locations")
    )


def repeated_snapshots(lines: DataFrame) -> DataFrame:
    """Find files that contain exactly the same lines as another file, ignoring order.

    A file's fingerprint is its line count and the sums of two independent 64-bit hashes of its
    lines. Sums support partial aggregation, so no task holds a whole file and no pairwise
    comparison is needed.
    """
    # xxhash64 skips nulls, so prefix each field with a null indicator.
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in SNAPSHOT_COLUMNS)
    hash_sums = {
        f"hash_{seed}": f"sum(xxhash64({seed}, {hash_args})::DECIMAL(19))"
        for seed in (1, 2)
    }
    fingerprint = {"line_count": "count(*)", **hash_sums}
    file_aggregates = exprs(
        *(f"{expr} AS {name}" for name, expr in fingerprint.items())
    )
    files = materialize(lines.groupBy("file_path").agg(*file_aggregates))
    group_aggregates = exprs(
        "min(file_path) AS first_path",
        "count(*) AS group_files",
        "min(datatime) != max(datatime) AS stamps_differ",
    )
    duplicates = (
        with_filename_timestamp(files)
        .groupBy(*fingerprint)
        .agg(*group_aggregates)
        .filter("group_files > 1")
    )
    return lookup_join(files, duplicates, list(fingerprint), "inner").drop(*fingerprint)


def summarize_feed_delays(listing: DataFrame) -> DataFrame:
    """Count total, empty, undated and late files per district and arrival date."""
    files = with_columns(
        csv_files(listing),
        arrival_date="date(arrived_at)",
        delay=clock.seconds_between("datatime_ts", "arrived_at"),
    )
    aggregates = exprs(
        "count(*) AS files",
        "count_if(size_bytes = 0) AS empty_files",
        "count_if(delay IS NULL) AS undated_files",
        f"count_if(delay > {_LATE_SECONDS}) AS late_files",
        "max(delay) AS max_delay_seconds",
    )
    return files.groupBy("district", "arrival_date").agg(*aggregates)


def _count_locations_per_file(lines: DataFrame, **extra_counts: str) -> DataFrame:
    """Compute the exact distinct count of ``locations`` per file, plus any ``extra_counts``.

    An id occurs about once per file, so a plain distinct count would shuffle every line with its
    path. Encoding ids in a bitmap of 64-bit words shuffles one row per word instead.
    """
    bitmap_expr = "bit_or(shiftleft(1L, id & 63)) AS bits"
    bitmap_words = (
        with_columns(lines, id=text.location_id("id"))
        .groupBy(*exprs("file_path", "shiftright(id, 6) AS word"))
        .agg(
            *exprs(
                bitmap_expr,
                *(f"{expr} AS {name}" for name, expr in extra_counts.items()),
            )
        )
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in extra_counts)
    location_count_expr = "coalesce(sum(bit_count(bits)), 0) AS locations"
    return bitmap_words.groupBy("file_path").agg(
        *exprs(location_count_expr, *sum_exprs)
    )
