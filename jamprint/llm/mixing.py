"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for a few epochs. A document's
virtual finish time is the cumulative queue size, including the document, divided by the source's
weight. Sorting by finish time interleaves the sources in proportion to their weights in every
prefix, and the mix is that order truncated at the budget. When a source is exhausted, its share is
redistributed to the others by weight.

Only ids and sizes are sorted, and all cumulative sums are range-partitioned, so even a very large
source is distributed across all tasks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from jamprint.frames import exprs, create_literal_df
from jamprint.llm.staging import materialize
from jamprint.llm.texts import word_count
from jamprint.operators.joins import lookup_join
from jamprint.settings import SEED

MAX_EPOCHS = 3

# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY_EXPR = "struct(source) AS queue"


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, by name with nulls last."""
    sources_df = documents.select("source").distinct()
    ranked_df = running_total(sources_df, [asc_nulls_last("source")], lit(1), "place")
    weight = array(*map(lit, weights))[(col("place") - 1) % len(weights)]
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Build a deterministic plan of how often and where each document appears in the mix.

    A document's size is its word count. Documents with no words, or whose source has no positive
    weight, are never selected. Null is treated as a regular source. Rows with the same id and
    source count as one document, with their sizes summed.

    Args:
        documents: DataFrame with ``doc_id``, ``source`` and ``text`` columns.
        weights: DataFrame with ``source`` and ``weight`` columns.
        budget: Maximum number of words to select. Defaults to the total word count.
        max_epochs: Maximum number of times a document is selected.
        seed: Random seed for the order within each source.

    Returns:
        One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (the
        source's target word count), ``taken`` (words the document contributes), and ``positions``
        (its start offsets in the mix, in words).
    """
    sizes_df = materialize(
        documents.groupBy("doc_id", expr(_SOURCE_KEY_EXPR)).agg(
            F.sum(word_count("text")).alias("size")
        ),
        "sizes",
    )
    random_order = exprs("queue", f"xxhash64(doc_id, {seed})", "doc_id")
    cumulative_df = running_total(sizes_df, random_order, col("size"), "reached")
    source_weights_df = weights.groupBy(expr(_SOURCE_KEY_EXPR)).agg(
        *exprs("double(max(weight)) AS weight")
    )
    queues_df = materialize(
        cumulative_df.groupBy("queue")
        .agg(*exprs("sum(size) AS source_size", "min(reached - size) AS start"))
        .join(
            source_weights_df.filter("weight > 0 AND NOT isnan(weight)"),
            "queue",
            "left",
        ),
        "queues",
    )
    if budget is None:
        budget = queues_df.agg(F.sum("source_size")).first()[0] or 0
    queued_docs_df = lookup_join(cumulative_df, queues_df, ["queue"])

    finish_times_df = (
        queued_docs_df.filter("size > 0 AND weight IS NOT NULL")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("finish", expr("(epoch * source_size + reached - start) / weight"))
        .select("doc_id", "queue", "size", "finish")
    )
    positions_df = (
        running_total(
            finish_times_df, exprs("finish", "queue", "doc_id"), col("size"), "served"
        )
        .filter(col("served") <= budget)
        .groupBy(struct("doc_id", "queue").alias("document"))
        .agg(*exprs("sort_array(collect_list(served - size)) AS positions"))
    )
    words_per_weight = _solve_words_per_weight(queues_df, budget, max_epochs)
    return (
        lookup_join(sizes_df, queues_df, ["queue"])
        .withColumn("document", struct("doc_id", "queue"))
        .join(positions_df, "document", "left")
        .withColumn("positions", expr("coalesce(positions, array())"))
        .selectExpr(
            "doc_id",
            "queue.source",
            "size",
            "source_size",
            f"least(coalesce(weight, 0) * {words_per_weight!r}D, {max_epochs} * source_size) AS target",
            "size * cardinality(positions) AS taken",
            "positions",
        )
    )


def mix_documents(
    documents: DataFrame, plan: DataFrame, position: str | None = None
) -> DataFrame:
    """Repeat each row of ``documents`` as many times as the :func:`plan_mix` plan selects it.

    If ``position`` is set, that column is added or replaced, and sorting by it gives the mix order.
    """
    join_key = "struct(doc_id, source) AS document"
    selected_df = plan.filter("taken > 0").selectExpr(join_key, "positions")
    joined_df = lookup_join(
        documents.selectExpr(join_key, "struct(*) AS row"),
        selected_df,
        ["document"],
        "inner",
    )
    exploded_df = joined_df.withColumn("position", explode("positions"))
    row = col("row").withField(position, col("position")) if position else col("row")
    return exploded_df.select(row.alias("row")).select("row.*")


def running_total(
    df: DataFrame, order: Sequence[Column], value: Column, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` sorted by ``order``, which must have no ties.

    Rows are range-partitioned by ``order``. Only the per-partition sums are collected to the driver.
    """
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    staged_df = materialize(partitioned_df, "ranges")
    partition_sums = sorted(staged_df.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate((total for _, total in partition_sums), initial=0)
    rows = [
        (partition_id, offset)
        for (partition_id, _), offset in zip(partition_sums, offsets)
    ]
    offsets_df = create_literal_df(df.sparkSession, rows, "_range INT, _before BIGINT")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        staged_df.join(broadcast(offsets_df), "_range")
        .withColumn(output_col, col("_before") + F.sum(value).over(window))
        .drop("_range", "_before")
    )


def _solve_words_per_weight(
    queues_df: DataFrame, budget: int, max_epochs: int
) -> float:
    """Solve for the words per unit of weight at which the epoch-capped targets fill the budget."""
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {words_per_weight!r}D >= {max_epochs} * source_size"
        capped_words, uncapped_weight = queues_df.selectExpr(
            f"coalesce(sum({max_epochs} * source_size) FILTER (WHERE {is_capped}), 0)",
            f"sum(weight) FILTER (WHERE NOT {is_capped})",
        ).first()
        if not uncapped_weight or (
            budget - capped_words
        ) / uncapped_weight <= words_per_weight * (1 + 1e-12):
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight
