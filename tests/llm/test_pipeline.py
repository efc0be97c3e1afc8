"""End-to-end tests of the five pipeline stages on a synthetic corpus with known cases."""

import os
from pathlib import Path

import pytest
import tokenizers

import corpus_pipeline
from jamprint.frames import create_literal_df
from jamprint.llm.queries import TOKENIZER
from jamprint.llm.staging import materialize
from jamprint.llm.tables import read_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_classifiers import generate_toxic_text, generate_corrupted_text

CLEAN = range(200)
TOXIC = range(200, 260)
JUNK = range(260, 320)
COPIES = range(320, 340)


def write_corpus(spark, folder, documents, labels):
    documents_df = with_clashing_columns(
        create_literal_df(spark, documents, DOCUMENT_SCHEMA)
    )
    documents_df.write.parquet(f"{folder}/documents.parquet")
    schema = "doc_id BIGINT, quality INT, toxic INT"
    create_literal_df(spark, labels, schema).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = [
        *(generate_text(60, doc_id) for doc_id in CLEAN),
        *(generate_toxic_text(60, doc_id) for doc_id in TOXIC),
        *(generate_corrupted_text(40, doc_id) for doc_id in JUNK),
        *(generate_text(60 + doc_id % 2, doc_id - COPIES.start) for doc_id in COPIES),
        *EDGE_CASE_TEXTS,
    ]
    documents = [
        (doc_id, text, ("a", "a", "a", "b", None)[doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(COPIES.start)
    ]
    edge_case_documents = [documents[0], (None, None, None)]
    edge_case_labels = [(340, None, None)]
    folder = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark, folder, documents + edge_case_documents, labels + edge_case_labels
    )


def test_each_stage_takes_effect_and_retains_clean_documents(spark, corpus):
    stage_df = documents = read_table(spark, corpus, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.schema == documents.schema
        stage_df = materialize(stage(spark, stage_df, corpus), name)
        results.append(stage_df.collect())
    ids_by_stage = [
        {row.doc_id for row in rows} & set(range(COPIES.stop)) for rows in results
    ]
    assert ids_by_stage[:3] == [{*CLEAN, *JUNK, *COPIES}, {*CLEAN, *COPIES}, {*CLEAN}]

    *_, deduplicated, mixed, encoded = results
    assert [row.doc_id for row in deduplicated].count(0) == 1
    assert set(mixed) <= set(deduplicated) and len(set(mixed)) < len(mixed)
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER))
    )
    expected = [(row.doc_id, reference_tokenizer.encode(row.text).ids) for row in mixed]
    assert sorted((row.doc_id, row.ids) for row in encoded) == sorted(expected)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert (
        result.columns == ["doc_id", "source", "ids", "n_tokens"] and result.isEmpty()
    )
