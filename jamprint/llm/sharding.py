"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

The lookup table has a prime number of slots. Each shard ranks the slots by its own permutation, and
shards claim their preferred free slot in round-robin order. Slot counts therefore differ by at most
one, and adding or removing a shard moves little more than that shard's rows. Each row's key hashes
to a slot and the table is broadcast, so assignment takes constant time and needs no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, struct, xxhash64

from jamprint.frames import create_literal_df
from jamprint.sources.files import storage_errors

TABLE_SLOTS = 65_537
# Caps the size of the broadcast table, which takes 8 bytes per slot.
MAX_TABLE_SLOTS = 2**22


def build_slot_table(shards: Iterable[int], num_slots: int = TABLE_SLOTS) -> list[int]:
    """Return the shard assigned to each slot. 100 slots per shard keep the imbalance within 1%."""
    shard_ids = sorted(set(shards))
    if num_slots > MAX_TABLE_SLOTS or not _is_prime(num_slots):
        raise ValueError(
            f"slots must be a prime of at most {MAX_TABLE_SLOTS}, got {num_slots}"
        )
    if not 0 < len(shard_ids) <= num_slots:
        raise ValueError(f"there must be 1 to {num_slots} shards, got {len(shard_ids)}")
    preferences = {shard: _slot_permutation(shard, num_slots) for shard in shard_ids}
    owners = [None] * num_slots
    for shard in islice(cycle(shard_ids), num_slots):
        owners[next(slot for slot in preferences[shard] if owners[slot] is None)] = (
            shard
        )
    return owners


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    num_slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add or replace the ``shard`` column by hashing each row's ``key`` to one of ``shards``.

    Rows with the same key, including null, get the same shard regardless of the other rows.
    """
    owners = list(enumerate(build_slot_table(shards, num_slots)))
    lookup_df = create_literal_df(df.sparkSession, owners, "slot BIGINT, shard INT")
    hashed_df = df.select(
        struct("*").alias("row"), pmod(xxhash64(key), num_slots).alias("slot")
    )
    row_with_shard = col("row").withField("shard", col("shard")).alias("row")
    return (
        hashed_df.join(broadcast(lookup_df), "slot")
        .select(row_with_shard)
        .select("row.*")
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[int],
    key: str = "doc_id",
    num_slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Write ``df`` as a new Parquet table partitioned by shard, and read it back.

    A large shard, such as one with a skewed key, is split across multiple write tasks.
    """
    sharded_df = assign_shards(df, shards, key, num_slots).hint("rebalance", "shard")
    with storage_errors(f"write shards to {path}"):
        sharded_df.write.partitionBy("shard").parquet(path, compression="zstd")
        return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(shard: int, num_slots: int) -> Iterator[int]:
    """Return the shard's slot preference order.

    The slot count is prime, so any skip visits every slot exactly once.
    """
    offset, skip = divmod(xxhash.xxh3_128_intdigest(str(shard)), 2**64)
    offset, skip = offset % num_slots, skip % (num_slots - 1) + 1
    return ((offset + rank * skip) % num_slots for rank in range(num_slots))
