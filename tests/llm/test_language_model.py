"""Test the n-gram automaton's scores against the smoothing formula evaluated per token."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from jamprint.frames import create_literal_df
from jamprint.llm import counting, queries
from jamprint.llm.language_model import ORDER, PRIOR, score_documents
from jamprint.llm.tables import read_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_tokenize,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_data_folder, get_executed_plan

END_TOKEN = None


def ngrams_by_token(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = (END_TOKEN, *reference_tokenize(text), END_TOKEN)
    return [
        [tokens[stop - length : stop] for length in range(1, min(order, stop) + 1)]
        for stop in range(2, len(tokens) + 1)
    ]


def assert_scores(scored_df, rows, is_held_out, order, prior):
    training_ngrams = (
        ngrams_by_token(text, order)
        for doc_id, text, *_ in rows
        if not is_held_out(doc_id)
    )
    counts = Counter(
        ngram
        for doc_ngrams in training_ngrams
        for ngrams in doc_ngrams
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    actual = scored_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    texts = {row[0]: row[1] for row in rows}
    for row in actual:
        token_ngrams, base_score, score = (
            ngrams_by_token(texts[row.doc_id], order),
            0,
            0,
        )
        for unigram, *higher_order_ngrams in token_ngrams:
            probability = (counts[unigram] + 1) / (
                sum(unigram_counts) + len(unigram_counts) + 1
            )
            base_score += math.log10(probability)
            for ngram in higher_order_ngrams:
                probability = (counts[ngram] + prior * probability) / (
                    counts[ngram[:-1]] + prior
                )
            score += math.log10(probability)
        num_in_vocab = sum(counts[ngrams[0]] > 0 for ngrams in token_ngrams)
        assert row[1:5] == (
            is_held_out(row.doc_id),
            len(token_ngrams),
            num_in_vocab,
            sum(unigram_counts),
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))


@pytest.mark.parametrize(("order", "fan_out"), [(2, 1000), (3, 3), (5, 8)])
def test_scores_match_formula_regardless_of_fan_out(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(counting, "KEYS_PER_RANGE", 500)
    monkeypatch.setattr(counting, "FAN_OUT", fan_out)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "la " * 700,
        *(generate_text(i * 3, i % 17) for i in range(40)),
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [rows[-1], (None, "one unheard word", None)]
    documents = with_clashing_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))
    scored_df = score_documents(
        documents, expr("doc_id % 4 = 1"), order, 2.0, block_bytes=2000
    )
    assert_scores(
        scored_df, rows, lambda doc_id: doc_id is None or doc_id % 4 == 1, order, 2.0
    )
    plan = get_executed_plan(scored_df)
    assert "Broadcast" not in plan and "Bucketed: true" in plan


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark):
    folder = get_data_folder("sf0.01")
    scores = queries.language_model_scores(spark, folder).toPandas()
    assert len(scores) == read_table(spark, folder, "documents").count()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.9


@pytest.mark.parametrize("texts", [[], [None], ["a b", ""]])
@pytest.mark.parametrize("held_out", [False, True])
def test_handles_empty_or_minimal_training_data(spark, texts, held_out):
    scored_df = score_documents(make_documents_df(spark, texts), lit(held_out))
    assert_scores(scored_df, list(enumerate(texts)), lambda _: held_out, ORDER, PRIOR)
