"""Repartition a whole layer while keeping the shuffle size close to its size on disk.

Spark shuffles row by row, which takes two to three times the bytes of the Parquet files. This
module shuffles rows as compressed columnar blocks, grouped by target partition.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from jamprint.frames import with_columns
from jamprint.functions import numeric

_MAX_BUFFER_BYTES = 32 * 2**20
_ROWS_PER_BATCH = 10_000
_MIN_TIMESTAMP = np.iinfo(np.int64).min
_SAMPLES_PER_TASK = 100


def repartition_by_index(
    df: DataFrame,
    num_partitions: int,
    partitioner: Callable[[pa.Table], np.ndarray],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Repartition ``df`` by the zero-based partition id that ``partitioner`` assigns to each row.

    The columns in ``drop`` are only used by ``partitioner`` and are dropped before the shuffle.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            buffer_bytes = first_batch.nbytes
            while (
                buffer_bytes < _MAX_BUFFER_BYTES
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                buffer_bytes += batch.nbytes
            table = pa.Table.from_batches(buffer).combine_chunks()
            partition_ids = partitioner(table)
            table = table.drop_columns(list(drop))
            sort_indices = np.argsort(partition_ids, kind="stable")
            unique_ids, offsets = np.unique(
                partition_ids[sort_indices], return_index=True
            )
            for partition_id, row_indices in zip(
                unique_ids, np.split(sort_indices, offsets[1:])
            ):
                block = pa.BufferOutputStream()
                pq.write_table(
                    table.take(row_indices),
                    block,
                    compression="zstd",
                    write_statistics=False,
                )
                partition_col = pa.array([partition_id], pa.int32())
                yield pa.record_batch(
                    {"task": partition_col, "block": [block.getvalue().to_pybytes()]}
                )

    def deserialize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(block.as_buffer()))
                yield from parquet_file.iter_batches(_ROWS_PER_BATCH, use_threads=False)

    blocks = df.mapInArrow(serialize_blocks, "task INT, block BINARY")
    return blocks.repartitionById(num_partitions, "task").mapInArrow(
        deserialize_blocks, df.drop(*drop).schema
    )


def repartition_by_time_range(
    df: DataFrame, num_partitions: int, time_col: str, random_expr: str, row_count: int
) -> DataFrame:
    """Range-partition the ``row_count`` rows of ``df`` by ``time_col`` into roughly equal sizes.

    ``random_expr`` must be pseudorandom between 0 and 1, but deterministic across task retries.
    It samples the rows used to estimate the range boundaries, and salts a skewed timestamp
    across all the ranges that share it.
    """
    if num_partitions == 1:
        return df.repartition(1)

    def get_timestamps(table: pa.Table) -> np.ndarray:
        return table[time_col].cast(pa.int64()).fill_null(_MIN_TIMESTAMP).to_numpy()

    salted_df = with_columns(df, _draw=random_expr)
    fraction = numeric.double_literal(_SAMPLES_PER_TASK * num_partitions / row_count)
    sample = get_timestamps(
        salted_df.filter(f"_draw < {fraction}").select(time_col).toArrow()
    )
    sample = np.sort(np.append(sample, _MIN_TIMESTAMP))
    boundaries = sample[np.arange(1, num_partitions) * len(sample) // num_partitions]

    def assign_partitions(table: pa.Table) -> np.ndarray:
        first, last = (
            np.searchsorted(boundaries, get_timestamps(table), side)
            for side in ("left", "right")
        )
        return first + (table["_draw"].to_numpy() * (last - first + 1)).astype(int)

    return repartition_by_index(
        salted_df, num_partitions, assign_partitions, drop=["_draw"]
    )
