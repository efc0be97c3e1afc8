"""Readers and fold assignment for a corpus stored as one ``<name>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from jamprint.sources.files import storage_errors


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    with storage_errors(f"read table {name} in {data_dir}"):
        return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows in ``fold``, based on the CRC-32 of ``doc_id`` as a string."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def label_is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return in_fold(0, 5)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col``, aliased to ``label``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~label_is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))
