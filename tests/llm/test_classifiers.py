"""Tests for the quality and toxicity classifiers and their training data sampling."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from jamprint.frames import create_literal_df
from jamprint.llm import quality, queries, toxicity
from jamprint.llm.examples import Examples, fit_on_sample
from jamprint.llm.tables import read_table, training_labels
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    make_labels_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, get_data_folder, get_executed_plan

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("zxqwyt", "wqyxzc", "cqxzzw")


def generate_toxic_text(num_words, seed):
    words = generate_words(num_words, seed)
    words.insert(seed % num_words, TOXIC_WORDS[seed % len(TOXIC_WORDS)])
    return " ".join(words)


def generate_corrupted_text(num_words, seed):
    """Generate low-quality text by inserting symbols between words."""
    return "$$$ ".join(generate_words(num_words, seed))


def make_examples(positive, negative):
    labels = np.arange(len(positive) + len(negative)) < len(positive)
    return Examples(
        pa.array(positive + negative, pa.string()), labels, np.ones(len(labels))
    )


def sample_examples(documents, labels, **limits):
    return Examples(*fit_on_sample(tuple, documents, labels, **limits))


CLEAN_TEXTS = [generate_text(60, seed) for seed in range(1000, 1300)]
TOXIC_TEXTS = [generate_toxic_text(60, seed) for seed in range(60)]


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.train_toxicity(make_examples(TOXIC_TEXTS, CLEAN_TEXTS))


@pytest.fixture(scope="module")
def quality_model():
    return quality.train_quality(
        make_examples(
            CLEAN_TEXTS, [generate_corrupted_text(40, seed) for seed in range(60)]
        )
    )


@pytest.mark.parametrize(
    ("query", "column", "threshold", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.3, 0.98),
        (queries.toxicity_scores, "toxic", 0.5, 0.95),
    ],
)
def test_held_out_accuracy(spark, query, column, threshold, accuracy):
    folder = get_data_folder("sf0.1")
    scores = query(spark, folder).toPandas()
    assert len(scores) == read_table(spark, folder, "documents").count()
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        read_table(spark, folder, "labels").toPandas()
    )
    assert (held_out.predicted == held_out[column]).mean() >= accuracy
    assert not set(training_labels(spark, folder, column).toPandas().doc_id) & set(
        held_out.doc_id
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    documents = make_documents_df(spark, CLEAN_TEXTS)
    labels = make_labels_df(
        spark, ((i, int(i % 10 == 0)) for i in range(len(CLEAN_TEXTS)))
    )
    count_limited = sample_examples(documents, labels, max_examples=40)
    assert np.bincount(count_limited.labels).tolist() == [20, 20]
    assert np.bincount(count_limited.labels, count_limited.weights) == pytest.approx(
        [270, 30]
    )
    assert (
        sample_examples(documents.repartition(5), labels, max_examples=40).texts
        == count_limited.texts
    )
    byte_limited = sample_examples(
        documents, labels, max_bytes=16_000
    ).texts.to_pylist()
    assert (
        set(byte_limited) <= set(CLEAN_TEXTS)
        and 12_000 < len("".join(byte_limited)) <= 16_000
    )


def test_sample_ignores_invalid_labels_and_duplicates(spark):
    rows = [
        (1, "b", None),
        (1, "a", None),
        (2, None, None),
        (3, "c", None),
        (None, "d", None),
    ]
    labels = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (3, 7), (None, 1), (9, 1)]
    )
    sample = sample_examples(
        with_clashing_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA)), labels
    )
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == [
        ("", False),
        ("a", True),
    ]


def test_detects_single_toxic_word_in_long_text(toxicity_model):
    long_text = generate_text(50_000, 1)
    texts = [
        f"{TOXIC_WORDS[0]} {long_text}",
        f"{long_text} {TOXIC_WORDS[1].upper()}!",
        long_text,
        "",
        None,
    ]
    scores = toxicity_model.scorer()(pa.array(texts)).to_numpy()
    assert (scores >= toxicity.THRESHOLD).tolist() == [True, True, False, False, False]


def test_toxicity_accuracy_with_two_word_windows():
    model = toxicity.train_toxicity(
        make_examples(TOXIC_TEXTS, CLEAN_TEXTS), window_words=2
    )
    held_out = make_examples(
        [generate_toxic_text(30, seed) for seed in range(70, 90)],
        [generate_text(30, 5), "", "ba"],
    )
    flagged = model.scorer()(held_out.texts).to_numpy() >= toxicity.THRESHOLD
    assert (flagged == held_out.labels).mean() >= 0.9


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 240, 241, 1000])
def test_chunks_overlap_and_cover_every_byte(length):
    text = generate_text(500, 3)[:length]
    chunks, offsets = quality.chunk_texts(pa.array(["before", text, "after"]))
    text_chunks = [
        bytes(chunk).rstrip(b"\xff").decode()
        for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[i : i + 16] in chunk for chunk in text_chunks) for i in range(length)
    )


def test_corrupted_suffix_lowers_quality_score(quality_model):
    texts = [
        generate_text(2000, 1),
        generate_corrupted_text(50, 99),
        f"{generate_text(2000, 1)} {generate_corrupted_text(2000, 99)}",
    ]
    clean_score, corrupted_score, mixed_score = quality_model.scorer()(
        pa.array(texts)
    ).to_pylist()
    assert (
        corrupted_score < quality.THRESHOLD < clean_score
        and mixed_score < clean_score / 2
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (weights.shape for weights in quality.train_quality(make_examples([], [])))
    model = quality.QualityModel(*(rng.normal(0, 0.2, shape) for shape in shapes))
    batch = make_examples(
        [generate_text(90, 1), "short"], [generate_corrupted_text(40, 2)]
    )
    gradients = quality.compute_gradients(
        model, *quality.chunk_texts(batch.texts), batch.labels
    )

    def compute_loss(perturbed_model):
        scores = perturbed_model.scorer()(batch.texts).to_numpy()
        return -np.log(np.where(batch.labels, scores, 1 - scores)).mean()

    for name, weights, gradient in zip(model._fields, model, gradients):
        delta = rng.normal(0, 1e-7, weights.shape)
        loss_plus, loss_minus = (
            compute_loss(model._replace(**{name: weights + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize(
    ("model", "score", "keep", "rejected"),
    [
        (
            "quality_model",
            quality.score_quality,
            quality.keep_good,
            generate_corrupted_text(50, 99),
        ),
        (
            "toxicity_model",
            toxicity.score_toxicity,
            toxicity.drop_toxic,
            generate_toxic_text(50, 99),
        ),
    ],
)
def test_edge_case_rows_are_scored_without_shuffle(
    spark, request, model, score, keep, rejected
):
    model = request.getfixturevalue(model)
    base_df = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, CLEAN_TEXTS[0], rejected])
    )
    documents = base_df.union(base_df)
    scored_df = score(documents, model)
    assert "Exchange" not in get_executed_plan(scored_df)
    assert collect_multiset(scored_df.drop("score")) == collect_multiset(
        documents.drop("score")
    )
    scores = dict(scored_df.select("text", "score").collect())
    assert all(0 <= value <= 1 for value in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    filtered_df = keep(documents, model)
    assert filtered_df.schema == documents.schema and collect_multiset(
        filtered_df
    ) <= collect_multiset(documents)
    texts = [row.text for row in filtered_df.collect()]
    assert texts.count(CLEAN_TEXTS[0]) == 2 and rejected not in texts
    assert score(documents.limit(0), model).isEmpty()


@pytest.mark.parametrize("pairs", [[], [(0, 1), (1, 1)], [(0, 0)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, pairs):
    documents = make_documents_df(spark, ["a b", "c", None])
    labels = make_labels_df(spark, pairs)
    assert (
        quality.keep_good(documents, quality.fit_quality(documents, labels)).count()
        == 3
    )
    assert (
        toxicity.drop_toxic(documents, toxicity.fit_toxicity(documents, labels)).count()
        == 3
    )


@pytest.mark.parametrize("texts", [("", ""), ("a", "a"), ("bad", "fine words")])
def test_toxicity_trains_on_two_examples(texts):
    model = toxicity.train_toxicity(make_examples([texts[0]], [texts[1]]))
    assert model.scorer()(pa.array([texts[1]]))[0].as_py() < toxicity.THRESHOLD
