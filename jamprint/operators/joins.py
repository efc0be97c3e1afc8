"""Skew-aware joins between a large fact table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from jamprint.frames import (
    estimate_size_bytes,
    exprs,
    with_columns,
    with_columns_no_pushdown,
)
from jamprint.functions.text import identifier
from jamprint.settings import SEED
from jamprint.sources.workspace import materialize

BROADCAST_SETTING = "spark.jamprint.broadcastBytes"
_BROADCAST_BYTES = 128 * 2**20

_HOT_KEYS = 1000
_HOT_KEY_SAMPLE = 0.01
_STREAM_SALTS = 16

# Salted keys are hash-partitioned, so an even distribution needs many salts per partition.
_SALTS_PER_PARTITION = 16

# The Bloom filter is stored as a table of 64-bit words; each key sets a few bits in one word.
_TABLE_BYTES_PER_BLOOM_WORD = 64
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_BITS_PER_KEY = 3


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``lookup`` table with few rows per key.

    The lookup table is broadcast if Spark estimates it to be small. Otherwise it is materialized,
    measured, and broadcast if it fits within ``spark.jamprint.broadcastBytes``. Larger tables use
    a shuffle join with salted hot keys. Every strategy returns the same result as a plain
    ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.
    """
    keys = list(keys)
    if _spark_will_broadcast(lookup):
        # Without the hint, adaptive execution may replace the broadcast with an unsalted shuffle
        # of the facts when they are later grouped by the same keys.
        return facts.join(broadcast(lookup), keys, how)
    lookup = materialize(lookup)
    if _measure_size_bytes(lookup) <= _get_broadcast_threshold(facts):
        return facts.join(broadcast(lookup), keys, how)
    return _salted_join(facts, lookup, keys, how)


def split_by_bloom_filter(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into rows that may match ``lookup`` on ``keys`` and rows that cannot.

    Key matching is null-safe. ``facts`` is not shuffled: keys are checked against a Bloom filter
    capped at ``spark.jamprint.broadcastBytes``. The false positive rate is about 1%, and rises
    once the cap is reached. ``lookup`` is scanned twice.
    """
    max_words = _get_broadcast_threshold(facts) // _TABLE_BYTES_PER_BLOOM_WORD
    num_words = max(1, min(lookup.count() // _BLOOM_KEYS_PER_WORD, max_words))
    fact_types = dict(facts.dtypes)
    cast_keys = ", ".join(
        f"try_cast({identifier(key)} AS {fact_types[key]})" for key in keys
    )
    bit_masks = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bloom_columns = {
        "_word": f"pmod(shiftright(_hash, 32), {num_words})",
        "_bits": " | ".join(bit_masks),
    }
    hashed_facts, hashed_lookup = (
        with_columns(
            with_columns_no_pushdown(df, _hash=f"xxhash64({cast_keys})"),
            **bloom_columns,
        )
        for df in (facts, lookup)
    )
    bloom = materialize(
        hashed_lookup.groupBy("_word").agg(*exprs("bit_or(_bits) AS _set"))
    )
    joined = hashed_facts.join(broadcast(bloom), "_word", "left")
    may_match = expr("(coalesce(_set, 0) & _bits) = _bits")
    return joined.filter(may_match).select(facts.columns), joined.filter(
        ~may_match
    ).select(facts.columns)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))


def _spark_will_broadcast(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _measure_size_bytes(df: DataFrame) -> int:
    size_exprs = [f"{8 * (len(df.columns) + 2)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({identifier(name)}), 0)")
        elif dtype.startswith(("array", "struct", "map")):
            size_exprs.append(f"coalesce(octet_length(to_json({identifier(name)})), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if facts.isStreaming:
        # A stream cannot be sampled in advance, so every key gets the same number of salts.
        # Adaptive execution handles any remaining skew.
        facts, lookup = (
            with_columns(df, _salts=str(_STREAM_SALTS)) for df in (facts, lookup)
        )
    else:
        hot_keys = broadcast(_find_hot_keys(facts, keys))
        facts, lookup = (df.join(hot_keys, keys, "left") for df in (facts, lookup))
    # Unlike a random salt, the partition ID is stable across task retries. Null keys never
    # match, so they can take any salt.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_expr = f"if({has_null_key}, spark_partition_id(), spark_partition_id() % coalesce(_salts, 1))"
    facts = with_columns(facts, _salt=salt_expr).drop("_salts")
    lookup = with_columns(lookup, _salt="explode(sequence(0, coalesce(_salts, 1) - 1))")
    return facts.join(lookup.drop("_salts"), [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent keys, with a ``_salts`` count proportional to their frequency."""
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = facts.select(*keys).sample(fraction=_HOT_KEY_SAMPLE, seed=SEED)
    key_counts = materialize(sample.groupBy(*keys).agg(*exprs("count(*) AS _rows")))
    sample_size = key_counts.agg(*exprs("coalesce(sum(_rows), 1)")).first()[0]
    hot_keys = key_counts.orderBy(desc("_rows"), *keys).limit(_HOT_KEYS)
    salts_expr = f"CAST(ceil(_rows / {sample_size} * {_SALTS_PER_PARTITION * num_partitions}) AS INT) AS _salts"
    return materialize(hot_keys.selectExpr(*keys, salts_expr))
