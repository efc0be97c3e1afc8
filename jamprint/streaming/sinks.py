"""Streaming sinks for exactly-once table writes."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack, suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jamprint.sources.layers import unsorted_writes
from jamprint.sources.versioned import VersionedTable


def append_rows(
    df: DataFrame, path: str, every: str | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append to plain Parquet via Spark's file sink, whose log hides uncommitted batches."""
    writer = (
        _build_stream_writer(df, path, every)
        .format("parquet")
        .option("compression", "snappy")
    )
    with ExitStack() as settings:
        settings.enter_context(unsorted_writes(df.sparkSession, partition_by))
        query = writer.partitionBy(*partition_by).start(path)
        if partition_by:
            # The file sink re-reads the caller's session settings for every batch.
            Thread(
                target=_hold_settings_while_active,
                args=(settings.pop_all(), query),
                daemon=True,
            ).start()
    return query


def start_foreach_batch(
    df: DataFrame,
    path: str,
    every: str | None,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID. A restart may replay a batch."""
    return (
        _build_stream_writer(df, path, every)
        .outputMode("update")
        .foreachBatch(write_batch)
        .start()
    )


def upsert_changes(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    path: str,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a :class:`VersionedTable` after applying ``transform``.

    Each batch contains the updated totals of the changed keys, so replaying it is idempotent.
    Only those rows are written.
    """

    def write_batch(updates_df: DataFrame, _: int) -> None:
        VersionedTable(updates_df.sparkSession, path).upsert(
            transform(updates_df), keys
        )

    return start_foreach_batch(aggregated_df, path, every, write_batch)


def _hold_settings_while_active(settings: ExitStack, query: StreamingQuery) -> None:
    """Keep ``settings`` applied until ``query`` ends. Errors surface when the caller awaits it."""
    with suppress(StreamingQueryException, Py4JError), settings:
        query.awaitTermination()


def _build_stream_writer(
    df: DataFrame, path: str, every: str | None
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
