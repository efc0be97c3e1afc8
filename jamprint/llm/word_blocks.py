"""Dictionary-encoded document blocks, with corpus-wide counts for each block's keys.

Blocks have a bounded size. They are written once to a bucketed table and never shuffled. Their keys
are aggregated by :mod:`jamprint.llm.counting`, and the totals are cogrouped with the blocks.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from jamprint.llm.arrays import lengths_to_offsets, pack, unpack
from jamprint.llm.counting import (
    MESSAGE_SCHEMA,
    Network,
    build_replies,
    build_messages,
    summarize_messages,
    decode_totals,
)
from jamprint.llm.staging import repartition_by_group, materialize_bucketed
from jamprint.llm.texts import split_words, text_slices

BLOCK_BYTES = 8 * 2**20


class Block(NamedTuple):
    """A batch of whole documents, with words encoded as ``ids`` into 64-bit vocabulary ``hashes``.

    ``rows`` holds the non-text columns, and document ``i`` starts at ``offsets[i]``.
    """

    rows: pa.Table
    ids: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


# Returns a block's keys (64-bit hashes in ascending order) and the count for each key.
KeyCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class WordBlocks(NamedTuple):
    """A materialized ``table`` of about ``count`` blocks, with total document and word counts."""

    table: DataFrame
    count: int
    documents: int
    words: int


def store_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> WordBlocks:
    """Tokenize ``text`` and store whole documents in blocks of about ``block_bytes`` of text."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in text_slices(batch["text"], block_bytes):
                yield _encode_block(batch[span])

    row_schema = documents.drop("text").schema.simpleString()
    schema = (
        f"rows ARRAY<{row_schema}>, lengths ARRAY<BIGINT>, ids BINARY, hashes BINARY"
    )
    blocks_df = documents.mapInArrow(encode_batches, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    num_blocks = (
        documents.selectExpr("sum(octet_length(text))").first()[0] or 0
    ) // block_bytes + 1
    table = materialize_bucketed(blocks_df, "word-blocks", num_blocks, "block")
    agg_exprs = "sum(size(lengths))", "sum(aggregate(lengths, 0L, (sum, n) -> sum + n))"
    return WordBlocks(
        table, num_blocks, *(n or 0 for n in table.selectExpr(*agg_exprs).first())
    )


def map_with_totals(
    blocks: WordBlocks,
    key_counter: KeyCounter,
    transform: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
    network: Network,
) -> DataFrame:
    """Apply ``transform`` to each block and the corpus-wide totals of its ``key_counter`` keys."""

    def transform_block(encoded: pa.Table, replies: pa.Table) -> pa.Table:
        return transform(_decode_block(encoded, 0), decode_totals(replies))

    replies = build_replies(
        _build_block_messages(blocks, key_counter, network), network
    )
    by_block = repartition_by_group(replies, blocks.count, "sender").groupBy("sender")
    return (
        blocks.table.groupBy("block")
        .cogroup(by_block)
        .applyInArrow(transform_block, schema)
    )


def count_keys(
    blocks: WordBlocks, key_counter: KeyCounter, network: Network
) -> tuple[int, int]:
    """Return the number of keys with a positive total and the sum of all totals."""
    return summarize_messages(
        _build_block_messages(blocks, key_counter, network), network
    )


def _build_block_messages(
    blocks: WordBlocks, key_counter: KeyCounter, network: Network
) -> DataFrame:
    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"]):
                yield from build_messages(
                    block_id, *key_counter(_decode_block(batch, row)), network
                ).to_batches()

    return blocks.table.mapInArrow(emit_messages, MESSAGE_SCHEMA)


def _encode_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(documents["text"])
    # Give frequent words the smallest ids, which pack most compactly.
    freq_order = np.argsort(-np.bincount(words.ids))
    vocabulary = words.vocabulary.take(freq_order).cast(pa.large_binary()).to_pylist()
    rows = documents.drop_columns(["text"]).to_struct_array()
    block = {
        "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
        "lengths": [np.diff(words.offsets)],
        "ids": [pack(np.argsort(freq_order)[words.ids])],
        "hashes": [
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), "<u8").tobytes()
        ],
    }
    return pa.record_batch(block)


def _decode_block(encoded: pa.Table | pa.RecordBatch, row: int) -> Block:
    return Block(
        pa.Table.from_struct_array(encoded["rows"][row].values),
        unpack(encoded["ids"][row].as_py()).astype(np.int32),
        lengths_to_offsets(encoded["lengths"][row].values.to_numpy()),
        np.frombuffer(encoded["hashes"][row].as_py(), "<u8"),
    )
