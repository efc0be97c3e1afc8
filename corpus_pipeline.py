"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the corpus's Parquet tables. All stages but the last preserve the
input columns. See each operator for its handling of nulls, empty texts, duplicate rows and
empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from jamprint.llm.bpe import encode_texts, load_tokenizer
from jamprint.llm.jaccard import drop_near_duplicates
from jamprint.llm.mixing import assign_round_robin_weights, mix_documents, plan_mix
from jamprint.llm.quality import fit_quality, keep_good
from jamprint.llm.queries import SOURCE_WEIGHTS, TOKENIZER
from jamprint.llm.staging import materialize
from jamprint.llm.tables import read_table, training_labels
from jamprint.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. No-op unless the labels include both classes."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir, "toxic")))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. No-op unless the labels include both classes."""
    return keep_good(docs, fit_quality(docs, training_labels(spark, sf_dir, "quality")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, dropping empty documents."""
    return mix_documents(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``ids`` and ``n_tokens`` per row. Null text yields no ids."""
    encoded_df = encode_texts(docs, load_tokenizer(TOKENIZER))
    return encoded_df.selectExpr(
        "doc_id", "source", "ids", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
