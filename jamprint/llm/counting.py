"""Compute exact corpus-wide totals of hashed keys and return them to each sender of those keys.

Counting n-grams row by row shuffles many times the size of the text and skews on frequent keys.
Instead, each sender pre-aggregates its keys, range-partitions them and emits one compressed message
per range. Each range sums the counts and replies in the same order, so replies can omit the keys.

Ranges have a bounded size, so their number grows with the corpus. To avoid tiny messages, a
sender's fan-out is capped. Beyond the cap, *relays* each aggregate the messages of a few senders
and forward the partial sums to narrower ranges. Three hops are enough for petabytes.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, pmod, xxhash64

from jamprint.llm.arrays import unique_with_inverse, lengths_to_offsets, pack, unpack
from jamprint.llm.staging import repartition_by_group

KEYS_PER_RANGE = 2 * 2**20
FAN_OUT = 1024

MESSAGE_SCHEMA = "sender BIGINT, key_range BIGINT, gaps BINARY, counts BINARY"
_REPLY_SCHEMA = "sender BIGINT, key_range BIGINT, totals BINARY"


class Network(NamedTuple):
    """Routing topology for one ``hop`` of an aggregation into ``final_ranges`` key ranges."""

    final_ranges: int
    fan_out: int
    hop: int = 1

    @classmethod
    def for_keys(cls, keys: int) -> "Network":
        """Create a network sized for an estimated number of ``keys``."""
        return cls(max(1, math.ceil(keys / KEYS_PER_RANGE)), FAN_OUT)

    def ranges(self) -> int:
        return min(self.fan_out**self.hop, self.final_ranges)

    def relays_per_range(self) -> int:
        return math.ceil(self.final_ranges / self.ranges())

    def onward(self) -> "Network":
        return self._replace(hop=self.hop + 1)


class _KeyTotals(NamedTuple):
    """Sorted ``keys`` and their ``totals``, plus each entry's key index and each message's offset."""

    keys: np.ndarray
    totals: np.ndarray
    entries: np.ndarray
    offsets: np.ndarray


def build_messages(
    sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray, network: Network
) -> pa.Table:
    """Build one delta-encoded message per non-empty range. ``keys`` must be in ascending order."""
    range_ids = (
        (keys >> np.uint64(32)) * np.uint64(network.ranges()) >> np.uint64(32)
    ).astype(int)
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    runs = list(map(slice, starts, [*starts[1:], None]))
    deltas = (np.diff(keys[run], prepend=np.uint64(0)) for run in runs)
    columns = {
        "sender": pa.repeat(sender, len(runs)),
        "key_range": range_ids[starts],
        "gaps": pa.array(list(map(pack, deltas)), pa.binary()),
        "counts": pa.array([pack(counts[run]) for run in runs], pa.binary()),
    }
    return pa.table(columns)


def build_replies(messages: DataFrame, network: Network) -> DataFrame:
    """Return the global totals to each message's ``sender``, encoded for :func:`decode_totals`."""

    def reply_with_totals(received: pa.Table) -> pa.Table:
        return _encode_replies(received, _sum_by_key(received))

    def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
        return _encode_replies(
            received, _sum_by_key(received)._replace(totals=decode_totals(replies))
        )

    by_receiver = _group_by_receiver(messages, network)
    if network.relays_per_range() == 1:
        return by_receiver.applyInArrow(reply_with_totals, _REPLY_SCHEMA)
    replies = build_replies(_forward_messages(by_receiver, network), network.onward())
    by_relay = repartition_by_group(replies, network.final_ranges, "sender").groupBy(
        "sender"
    )
    return by_receiver.cogroup(by_relay).applyInArrow(relay_replies, _REPLY_SCHEMA)


def decode_totals(replies: pa.Table) -> np.ndarray:
    """Decode one sender's replies into per-key totals, in the order the keys were sent."""
    parts = [unpack(part.as_py()) for part in replies.sort_by("key_range")["totals"]]
    return np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)


def summarize_messages(messages: DataFrame, network: Network) -> tuple[int, int]:
    """Return the number of keys with a nonzero total and the sum of all totals."""

    def summarize(received: pa.Table) -> pa.Table:
        totals = _sum_by_key(received).totals
        return pa.table({"keys": [np.count_nonzero(totals)], "total": [totals.sum()]})

    by_receiver = _group_by_receiver(messages, network)
    if network.relays_per_range() > 1:
        return summarize_messages(
            _forward_messages(by_receiver, network), network.onward()
        )
    summaries = by_receiver.applyInArrow(summarize, "keys BIGINT, total BIGINT")
    n_keys, total = summaries.selectExpr("sum(keys)", "sum(total)").first()
    return n_keys or 0, total or 0


def _group_by_receiver(messages: DataFrame, network: Network) -> GroupedData:
    n_relays = network.relays_per_range()
    receiver = col("key_range") * n_relays + pmod(xxhash64("sender"), n_relays)
    routed = messages.withColumn("receiver", receiver)
    return repartition_by_group(routed, network.final_ranges, "receiver").groupBy(
        "receiver"
    )


def _forward_messages(by_receiver: GroupedData, network: Network) -> DataFrame:
    def forward_partial_sums(received: pa.Table) -> pa.Table:
        keys, totals, *_ = _sum_by_key(received)
        return build_messages(received["receiver"][0], keys, totals, network.onward())

    return by_receiver.applyInArrow(forward_partial_sums, MESSAGE_SCHEMA)


def _sum_by_key(messages: pa.Table) -> _KeyTotals:
    keys = [unpack(deltas.as_py()).cumsum() for deltas in messages["gaps"]]
    keys, offsets = np.concatenate(keys), lengths_to_offsets(list(map(len, keys)))
    keys, key_idx = unique_with_inverse(keys)
    counts = np.concatenate([unpack(counts.as_py()) for counts in messages["counts"]])
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, key_idx, counts.view(np.int64))
    return _KeyTotals(keys, totals, key_idx, offsets)


def _encode_replies(messages: pa.Table, sums: _KeyTotals) -> pa.Table:
    parts = [
        pack(part) for part in np.split(sums.totals[sums.entries], sums.offsets[1:-1])
    ]
    return messages.select(["sender", "key_range"]).append_column(
        "totals", pa.array(parts)
    )
