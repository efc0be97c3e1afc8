"""Corpus-level queries, one per operator, each with the signature ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels`` and ``embeddings``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jamprint.llm import bpe, quality, toxicity
from jamprint.llm.exact_search import top_inner_products
from jamprint.llm.jaccard import similarity_classes
from jamprint.llm.language_model import score_documents
from jamprint.llm.mixing import assign_round_robin_weights, plan_mix
from jamprint.llm.neighbors import build_index
from jamprint.llm.sharding import write_shards
from jamprint.llm.tables import in_fold, label_is_held_out, read_table, training_labels
from jamprint.sources.workspace import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = range(64)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the training labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(documents, training_labels(spark, data_dir, "quality"))
    return _select_predictions(
        quality.score_quality(documents, model), quality.THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(
        toxicity.score_toxicity(documents, model), toxicity.THRESHOLD
    )


def quantized_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches for every 20th embedding, excluding itself.

    Components are quantized first, by scaling by 64 and rounding down.
    """
    scaled = "transform(embedding, x -> 64 * double(x))"
    # Unlike floor(), this preserves non-finite components so they can be rejected downstream.
    quantized = (
        f"transform({scaled}, x -> if(rint(x) > x, rint(x) - 1, rint(x))) AS embedding"
    )
    embeddings = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantized
    )
    matches = top_inner_products(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)
    return matches.withColumn("score", col("score").try_cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours of every 100th embedding using a learned index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings, k=10).search(embeddings.filter("vec_id % 100 = 0"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates and its similar-document count."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.round_trip(documents, bpe.load_tokenizer(TOKENIZER)).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and return each stored document's shard and byte size."""
    documents = read_table(spark, data_dir, "documents")
    sharded_df = write_shards(documents, new_scratch_path(spark, "shards"), SHARDS)
    return sharded_df.selectExpr(
        "doc_id", "shard", "coalesce(octet_length(text), 0L) AS n_bytes"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model fit on 6/7 of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
