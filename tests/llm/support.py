"""Helpers for building small synthetic test corpora."""

import random
import re
import string

import duckdb
import pyarrow as pa

from jamprint.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "score label size row block shard ids position weight draw digest slot".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE ",
    "Ünï çödé ΟΔΟΣ İ 漢字 🙂 e\u0301 a\u00a0b \u2003 c\x85d \x1c\x00",
    "x" * 70_000,
    "la " * 30_000,
]

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu an er in on ul".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_tokenize(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def generate_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(count, seed):
    return " ".join(generate_words(count, seed))


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs from 0 and a single source."""
    return create_literal_df(
        spark, [(i, text, "web") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


def make_labels_df(spark, pairs):
    return create_literal_df(spark, list(pairs), "doc_id BIGINT, label INT")


def make_embeddings_df(spark, matrix):
    return create_literal_df(
        spark, [(i, list(row)) for i, row in enumerate(matrix)], EMBEDDING_SCHEMA
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CLASHING_NAMES), "1 AS `a.b`"
    )


def run_sql(sql, **tables):
    """Run ``sql`` in DuckDB over Parquet files or DataFrames and return an Arrow table."""
    connection = duckdb.connect()
    for name, table in tables.items():
        source = (
            connection.read_parquet(table)
            if isinstance(table, str)
            else table.toArrow()
        )
        connection.register(name, source)
    return pa.table(connection.sql(sql))
