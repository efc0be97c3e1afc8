"""Ingest CSV files with inconsistent headers. Invalid files are skipped and reported."""

from pyspark.sql import DataFrame, SparkSession

from jamprint.operators import audit, documents
from jamprint.sources.layers import report_files
from jamprint.sources.listing import list_files, read_documents


def read_inbox(spark: SparkSession, inbox_path: str) -> DataFrame:
    """Read CSV files under ``inbox_path`` recursively, one row per file with its UTF-8 content."""
    return read_documents(audit.csv_files(list_files(spark, inbox_path)), inbox_path)


def load_snapshot_files(
    files: DataFrame, rejected_path: str, any_order: bool = False
) -> DataFrame:
    """Return the lines of valid snapshot ``files`` and report the rest at ``rejected_path``."""
    result = documents.load_snapshots(files, any_order)
    report_files(result.refused, "were refused as snapshots", rejected_path)
    return result.rows


def load_catalog_files(files: DataFrame, rejected_path: str) -> DataFrame:
    """Return the points of valid catalogue ``files`` and report the rest at ``rejected_path``."""
    result = documents.load_catalogs(files)
    report_files(result.refused, "were refused as catalogues", rejected_path)
    return result.rows
