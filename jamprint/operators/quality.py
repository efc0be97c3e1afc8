"""Data quality checks for readings: nulls, duplicates, conflicts, hourly coverage and validity."""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jamprint.frames import (
    exprs,
    group_by_high_cardinality,
    create_literal_df,
    union_by_name,
    with_columns,
    with_columns_no_pushdown,
)
from jamprint.functions import clock, numeric, text
from jamprint.operators.joins import lookup_join
from jamprint.operators.readings import (
    is_in_hours,
    with_local_time,
    with_filename_timestamp,
)
from jamprint.schema import COLORS, SNAPSHOT_COLUMNS, TRAFFIC_CLASSES
from jamprint.settings import LOCAL_ZONE, PROFILE_HOURS, SAMPLE_FRACTION, SEED
from jamprint.sources.workspace import materialize

log = logging.getLogger(__name__)


def sample_rows(
    table: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each row of a Parquet ``table`` independently with probability ``fraction``.

    Sampling is keyed on a row's position in its file, so unlike ``DataFrame.sample`` it returns
    the same rows regardless of how the scan is partitioned.
    """
    row_key = ("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    return table.filter(
        f"{numeric.uniform(seed, *row_key)} < {numeric.double_literal(fraction)}"
    )


def sample_by_content(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample any DataFrame by row content, so duplicates are kept or dropped together.

    This gives an unbiased estimate of the duplicate rate, whereas :func:`sample_rows` rarely picks
    both rows of a pair. The trade-off is a more variable sample size under heavy duplication.
    """
    uniform_expr = numeric.uniform(seed, *map(text.identifier, df.columns))
    return df.filter(f"{uniform_expr} < {numeric.double_literal(fraction)}")


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    names = map(text.identifier, df.columns)
    return df.agg(*exprs(*(f"count_if({name} IS NULL) AS {name}" for name in names)))


def null_profile(df: DataFrame) -> DataFrame:
    """Compute the null count and percentage for each column in a single pass."""
    counts = df.agg(
        *exprs("count(*) AS total_rows", _null_counts_expr(df.columns, "1L"))
    )
    column_stats = counts.selectExpr("inline(nulls)", "total_rows")
    return with_columns(
        column_stats, null_pct=numeric.percentage("null_rows", "total_rows")
    )


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the exact count and percentage of duplicate rows."""
    agg_exprs = exprs(
        "coalesce(sum(copies), 0) AS total_rows", "count(*) AS distinct_rows"
    )
    return with_columns(
        group_by_high_cardinality(df, *df.columns)
        .agg(expr("count(*) AS copies"))
        .agg(*agg_exprs),
        duplicate_rows="total_rows - distinct_rows",
        duplicate_pct=numeric.percentage("total_rows - distinct_rows", "total_rows"),
    )


def summarize_sample(sample: DataFrame) -> DataFrame:
    """Compute per-column null counts, the sample size and the duplicate count in a single pass."""
    agg_exprs = exprs(
        "coalesce(sum(copies), 0) AS sample_rows",
        "count(*) AS distinct_rows",
        _null_counts_expr(sample.columns, "copies"),
    )
    return (
        _count_copies(sample)
        .agg(*agg_exprs)
        .selectExpr("*", "inline(nulls)")
        .selectExpr(
            "column_name",
            "null_rows",
            f"coalesce({numeric.percentage('null_rows', 'sample_rows')}, 0) AS null_pct",
            "sample_rows",
            "size(filter(nulls, one -> one.null_rows > 0)) AS columns_with_nulls",
            "sample_rows - distinct_rows AS duplicate_rows",
        )
    )


def check_sample(sample: DataFrame) -> DataFrame:
    """Run :func:`summarize_sample` and log any issues as warnings without failing the job."""
    summary = materialize(summarize_sample(sample))
    column_stats = summary.collect()
    sample_size = column_stats[0].sample_rows
    duplicate_count = column_stats[0].duplicate_rows
    if not sample_size:
        log.warning("the quality sample is empty, so nothing was checked")
    for stats in column_stats:
        if stats.null_rows:
            log.warning(
                "%s is null in about %.2f%% of rows", stats.column_name, stats.null_pct
            )
    if duplicate_count:
        log.warning(
            "%d sampled rows (%.2f%%) are repeats",
            duplicate_count,
            100 * duplicate_count / sample_size,
        )
    return summary


def count_rows_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named ``stage``, numbered in order by ``stage_no``."""
    return union_by_name(
        df.selectExpr(
            f"{stage_no} AS stage_no",
            f"{text.literal(name)} AS stage",
            "count(*) AS row_count",
        )
        for stage_no, (name, df) in enumerate(stages.items(), start=1)
    )


def reconcile_row_counts(
    stages: Mapping[str, DataFrame], lossless: Collection[str]
) -> DataFrame:
    """Compare row counts of successive stages and warn if a ``lossless`` stage changes the count."""
    counts = count_rows_by_stage(stages)
    results, previous_count = [], None
    for stage_no, stage, count in sorted(counts.collect()):
        difference = None if previous_count is None else count - previous_count
        mismatch = stage in lossless and bool(difference)
        if mismatch:
            log.warning("%s differs from its input by %+d rows", stage, difference)
        results.append((stage_no, stage, count, difference, mismatch))
        previous_count = count
    schema = "stage_no INT, stage STRING, row_count BIGINT, difference BIGINT, mismatch BOOLEAN"
    return create_literal_df(counts.sparkSession, results, schema)


def hour_coverage(
    readings: DataFrame, hours: Sequence[int] = PROFILE_HOURS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Report reading counts and profile status (kept, dropped or missing) for all 24 local hours."""
    aggregations = {
        "readings": "sum(if(local_date IS NULL, 0, count))",
        "locations": "count(id)",
        "local_days": "count(local_date)",
    }
    # Each task holds one row per location and one per date and hour, never their cross product.
    explode_hours = "explode(filter(sequence(0, 23), hour -> bit_get(hour_bits, hour) = 1)) AS hour_mx"
    hourly_counts = (
        with_columns(with_local_time(readings, zone), hour_bit="shiftleft(1, hour_mx)")
        .groupingSets(
            [["id"], ["local_date", "hour_mx"]], "id", "local_date", "hour_mx"
        )
        .agg(*exprs("count(*) AS count", "bit_or(hour_bit) AS hour_bits"))
        .selectExpr("id", "local_date", "count", explode_hours)
        .groupBy("hour_mx")
        .agg(
            *exprs(
                *(f"{agg_expr} AS {name}" for name, agg_expr in aggregations.items())
            )
        )
    )
    all_hours = readings.sparkSession.range(24, numPartitions=1).selectExpr(
        "int(id) AS hour_mx"
    )
    is_target = is_in_hours(hours)
    return all_hours.join(hourly_counts, "hour_mx", "left").selectExpr(
        "hour_mx",
        *(f"coalesce({name}, 0) AS {name}" for name in aggregations),
        f"{is_target} AS is_target",
        f"if(readings IS NULL, 'missing', if({is_target}, 'kept', 'dropped')) AS status",
    )


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find locations reported with different weights for the same capture time."""
    agg_exprs = exprs(
        "count(*) AS readings",
        "count(DISTINCT file_path) AS files",
        "count(DISTINCT weight) AS distinct_weights",
        "min(weight) AS min_weight",
        "max(weight) AS max_weight",
    )
    keys = ["id", "datatime_ts"]
    # Distinct counts shuffle every file path, so compute them only for keys with conflicts.
    conflict_flags = readings.groupBy(*keys).agg(
        expr("min(weight) < max(weight) AS differs")
    )
    conflicts = lookup_join(
        readings, conflict_flags.filter("differs").select(*keys), keys, "left_semi"
    )
    return conflicts.groupBy(*keys).agg(*agg_exprs)


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Return each raw line unchanged, with its first failed check as ``reason`` (null if valid)."""
    parsed = with_columns_no_pushdown(
        with_filename_timestamp(lines),
        location=text.location_id("id"),
        captured=clock.capture_seconds("datatime"),
        exponential=text.finite_number("exponential_color_weighting"),
        linear=text.finite_number("linear_color_weighting"),
        color=text.parse_category("predominant_color", COLORS),
        traffic_class=text.parse_category("diffuse_logic_traffic", TRAFFIC_CLASSES),
    )
    reason = """
        CASE WHEN location IS NULL THEN 'bad_id'
             WHEN datatime = '' THEN 'no_stamp'
             WHEN captured IS NULL THEN 'bad_stamp'
             WHEN exponential IS NULL OR linear IS NULL THEN 'bad_weight'
             WHEN least(exponential, linear) < 0 OR greatest(exponential, linear) > 1
                 THEN 'weight_range'
             WHEN color IS NULL THEN 'bad_color'
             WHEN traffic_class IS NULL THEN 'bad_class' END AS reason"""
    return parsed.selectExpr("file_path", *SNAPSHOT_COLUMNS, reason)


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(text.identifier, df.columns)).agg(expr("count(*) AS copies"))


def _null_counts_expr(columns: Sequence[str], row_count_expr: str) -> str:
    entries = (
        f"struct({text.literal(name)} AS column_name, "
        f"coalesce(sum(if({text.identifier(name)} IS NULL, {row_count_expr}, 0)), 0) AS null_rows)"
        for name in columns
    )
    return f"array({', '.join(entries)}) AS nulls"
