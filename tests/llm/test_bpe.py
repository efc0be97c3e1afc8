"""Tests comparing speculative BPE encoding with exact merging and the tokenizers library."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from jamprint.errors import StorageError
from jamprint.frames import create_literal_df
from jamprint.llm import queries
from jamprint.llm.arrays import lengths_to_offsets
from jamprint.llm.bpe import (
    Tokenizer,
    decode_ids,
    encode_texts,
    load_tokenizer,
    round_trip,
)
from jamprint.llm.merges import MergeTable
from jamprint.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns
from tests.support import get_data_folder, get_executed_plan

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u2029\u3000\u0301\u0308'.!<|>0189aeTtsSΣİßǅéÅ漢🙂",
    *[
        "'ll",
        "'RE",
        "the",
        "ing",
        "aaaa",
        "  ",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def ours_and_theirs(request):
    name = request.param
    return load_tokenizer(name), tokenizers.Tokenizer.from_str(
        read_tokenizer_definition(name)
    )


def test_encode_and_decode_match_reference_on_edge_cases(spark, ours_and_theirs):
    tokenizer, reference = ours_and_theirs
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)]
    documents = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts])
    )
    decoded_df = decode_ids(encode_texts(documents, tokenizer), tokenizer)
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert decoded_df.count() == documents.count()
    round_trip_by_id = {
        row.doc_id: row[1:] for row in round_trip(documents, tokenizer).collect()
    }
    for row in decoded_df.collect():
        assert round_trip_by_id[row.doc_id] == (
            struct.pack(f"<{len(row.ids)}I", *row.ids),
            row.decoded,
        )
        assert (
            row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        ), row.text
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
    assert decode_ids(encode_texts(documents.limit(0), tokenizer), tokenizer).isEmpty()


@pytest.mark.parametrize("text", [None, "", " ", "a"])
def test_encode_handles_null_blank_and_single_character_batches(ours_and_theirs, text):
    tokenizer, reference = ours_and_theirs
    assert tokenizer.encode(pa.array([text], pa.string())).to_pylist() == [
        reference.encode(text or "").ids
    ]


def test_decode_skips_null_and_unknown_ids(spark, ours_and_theirs):
    tokenizer, reference = ours_and_theirs
    df = create_literal_df(
        spark, [([500, None, -1, 10**12, 60_000, 160],), (None,)], "ids ARRAY<LONG>"
    )
    decoded = [row.decoded for row in decode_ids(df, tokenizer).collect()]
    assert decoded == [reference.decode([500, 160]), ""]


def test_only_incorrect_proposals_fall_back_to_exact_merging(
    ours_and_theirs, monkeypatch
):
    tokenizer, _ = ours_and_theirs
    merge, calls = tokenizer.merges.merge_together, []
    monkeypatch.setattr(
        tokenizer.merges,
        "merge_together",
        lambda *args: calls.append(args) or merge(*args),
    )
    tokenizer.encode(
        pa.array(["the quick brown fox thinkingly onheretionshon erthhati"])
    )
    ((symbols, offsets),) = calls
    mismatches = tokenizer.merges.propose(symbols, offsets) != merge(symbols, offsets)
    assert (
        0 < len(offsets) - 1 <= 3
        and np.logical_or.reduceat(mismatches, offsets[:-1]).all()
    )


@pytest.mark.parametrize("seed", range(30))
def test_speculative_encoding_matches_exact_merging_for_random_merges(seed):
    rng = random.Random(seed)
    vocab, merges = {"a": 0, "b": 1}, []
    while len(merges) < 25:
        left, right = rng.choices(list(vocab), k=2)
        if len(left + right) < 7:
            merges.append(
                (vocab[left], vocab[right], vocab.setdefault(left + right, len(vocab)))
            )
    if seed % 2:
        rng.shuffle(merges)
    table = MergeTable(merges, len(vocab))
    words = [rng.choices([0, 1], k=rng.choice([*range(13), 80])) for _ in range(500)]
    tokens, offsets = table.encode(
        np.array(sum(words, [])), lengths_to_offsets(list(map(len, words)))
    )
    expected = [[token for token in table.merge(word) if token >= 0] for word in words]
    assert [
        word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])
    ] == expected


def test_token_digests_match_reference(spark):
    folder = get_data_folder("sf0.01")
    reference = tokenizers.Tokenizer.from_str(
        read_tokenizer_definition(queries.TOKENIZER)
    )
    expected = []
    for row in read_table(spark, folder, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert sorted(queries.token_digests(spark, folder).collect()) == sorted(expected)


def test_rejects_unsupported_or_missing_tokenizers(tmp_path):
    spec = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    spec["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="words do not end at white space"):
        Tokenizer(json.dumps(spec))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="not supported: dropout"):
        Tokenizer(json.dumps(spec))
    with pytest.raises(StorageError, match="cannot find the tokenizer"):
        load_tokenizer("missing.json", str(tmp_path))
