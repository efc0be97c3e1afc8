"""Fit a classifier on a size-limited, stratified sample of labelled texts."""

import pickle
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from jamprint.frames import exprs, union_by_name, with_columns
from jamprint.sources.workspace import cached

MAX_EXAMPLES = 8_000
MAX_EXAMPLE_BYTES = 16 * 2**20

# Texts larger than this fraction of the sample's byte budget are excluded.
_MAX_TEXT_FRACTION = 1 / 32


class Examples(NamedTuple):
    """Texts, their boolean labels, and sample weights that restore the true class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def subset(self, mask: np.ndarray) -> "Examples":
        return Examples(self.texts.filter(mask), self.labels[mask], self.weights[mask])

    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


def fit_on_sample(
    train: Callable[[Examples], tuple],
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> tuple:
    """Train on at most ``max_examples`` untruncated texts totalling at most ``max_bytes``.

    Each label gets half of both limits. Sampling uses a hash of the id, so it is deterministic
    regardless of partitioning. Labels other than 0 and 1 and labels without a document are ignored.
    Ids are deduplicated, keeping the highest label and the first text in code point order.

    Args:
        train: Runs on an executor and returns the model's fields.
        documents: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``label``.
    """
    labelled = (
        labels.selectExpr("doc_id", "try_cast(label AS INT) AS label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*exprs("max(label) AS label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    with cached(labelled):
        label_counts = dict(labelled.groupBy("label").count().collect())
        sampled_labels = union_by_name(
            labelled.filter(f"label = {label}").orderBy("draw").limit(max_examples // 2)
            for label in (0, 1)
        )
        texts = (
            documents.selectExpr("doc_id", "coalesce(text, '') AS text")
            .join(broadcast(sampled_labels), "doc_id")
            .filter(octet_length("text") <= max_bytes * _MAX_TEXT_FRACTION)
            .groupBy("label", "draw")
            .agg(*exprs("min(text) AS text"))
        )
        cumulative_bytes = (
            "sum(octet_length(text)) OVER (PARTITION BY label ORDER BY draw)"
        )
        sample = with_columns(texts, spent=cumulative_bytes).filter(
            f"spent <= {max_bytes // 2}"
        )

        def fit(rows: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "fields": [
                        pickle.dumps(
                            tuple(train(_build_weighted_examples(rows, label_counts)))
                        )
                    ]
                }
            )

        for fitted in sample.groupBy().applyInArrow(fit, "fields BINARY").collect():
            return pickle.loads(fitted.fields)
    return train(Examples(pa.array([], pa.string()), np.empty(0, bool), np.empty(0)))


def _build_weighted_examples(
    sample: pa.Table, label_counts: dict[int, int]
) -> Examples:
    sample = sample.sort_by("draw")
    labels = sample["label"].to_numpy()
    population_counts = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    weights = population_counts[labels] / np.bincount(labels, minlength=2)[labels]
    return Examples(sample["text"].combine_chunks(), labels == 1, weights)
