"""Jobs that validate the raw feed and quarantine invalid records."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jamprint.frames import with_columns
from jamprint.operators import audit, documents, quality
from jamprint.settings import SAMPLE_FILE_COUNT, SEED
from jamprint.sources.layers import report_files, write_layer
from jamprint.sources.listing import list_files, read_documents
from jamprint.sources.workspace import materialize

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The stored ``valid`` records, and the ``quarantined`` records with a rejection ``reason``."""

    valid: DataFrame
    quarantined: DataFrame


def quarantine_lines(lines_df: DataFrame, output_path: str) -> ValidationResult:
    """Write each record unchanged as valid or quarantined. Invalid records never fail the job.

    The partitions ``verdict=valid`` and ``verdict=quarantined`` are written in one pass and
    committed together, so their row counts always add up to the input.
    """
    verdict_expr = "if(reason IS NULL, 'valid', 'quarantined')"
    validated_df = with_columns(
        quality.with_rejection_reason(lines_df), verdict=verdict_expr
    )
    stored_df = write_layer(validated_df, output_path, ["verdict"])
    return ValidationResult(
        valid=stored_df.filter("verdict = 'valid'").drop("verdict", "reason"),
        quarantined=stored_df.filter("verdict = 'quarantined'").drop("verdict"),
    )


def audit_raw_folder(spark: SparkSession, raw_path: str) -> DataFrame:
    """Count the snapshot files under ``raw_path`` by hour of day, using only their filenames."""
    return audit.files_per_hour_zero_filled(list_files(spark, raw_path))


def audit_folder_sample(
    spark: SparkSession, raw_path: str, count: int = SAMPLE_FILE_COUNT, seed: int = SEED
) -> DataFrame:
    """Count the rows in ``count`` random CSV files under ``raw_path``, reading only those files.

    A file is unreadable if it is not valid UTF-8, has no records, or has a record with more fields
    than its header. A warning is logged for each unreadable file.
    """
    sample_df = materialize(
        audit.sample_files(list_files(spark, raw_path), count, seed)
    )
    row_counts_df = materialize(
        documents.count_records(read_documents(sample_df, raw_path))
    )
    for unreadable_file in row_counts_df.filter("data_rows IS NULL").collect():
        log.warning("cannot read %s as CSV", unreadable_file.file_path)
    return audit.with_hourly_row_counts(
        sample_df.join(row_counts_df, "file_path")
    ).selectExpr(
        "file_path",
        "data_rows IS NOT NULL AS is_readable",
        "data_rows",
        "stamp_hour",
        "hour_rows",
    )


def report_empty_files(row_counts_df: DataFrame, report_path: str) -> DataFrame:
    """Write the paths of files with ``data_rows = 0`` to ``report_path``; return all input rows."""
    row_counts_df = materialize(row_counts_df)
    empty_files_df = row_counts_df.filter("data_rows = 0").select("file_path")
    report_files(empty_files_df, "gave no rows", report_path)
    return row_counts_df
