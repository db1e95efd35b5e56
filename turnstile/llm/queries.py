"""Ready-made runs of the text operators over the ``documents`` table of a data folder.

Each function takes ``(spark, folder)``, reads whole tables and returns one row
for each document with plain columns: ids, counts, scores and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    alignment,
    byte_bpe,
    fingerprints,
    language_model,
    mixing,
    quality_classifier,
    quality_rules,
    shingle_join,
    simhash,
    token_counts,
    training_order,
    vector_codes,
)

CONTEXT_TOKENS = 2048


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def _fold(parts: int) -> Column:
    """A document's part of ``parts``, by a checksum of its id; NULL ids are in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text, and whether they exceed the model's context."""
    counts = token_counts.count_tokens(documents(spark, folder), token_counts.read_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards in training order and list every sequence: its slot, its place and a digest."""
    shards, _ = training_order.write_shards(documents(spark, folder), byte_bpe.read_ranks())
    written = training_order.read_shards(spark, shards)
    return written.select("slot", "shard", "position", "first_doc_id", F.sha2("ids", 256).alias("ids_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every text. A seventh of the documents never serve for learning and show how well it works."""
    scored = language_model.score(documents(spark, folder), _fold(7) != 2)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text as a count and a digest, and a digest of what they decode to."""
    return byte_bpe.round_trip(documents(spark, folder), byte_bpe.read_ranks())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixing.with_copies(documents(spark, folder)).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every text. A third of the documents never serve for learning and show how well it works."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = quality_classifier.train(docs, labels.where(_fold(3) != 1))
    return docs.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), quality_classifier.score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike the fingerprints of each text, of its edited form and of the next document are."""
    return fingerprints.compare_edited(documents(spark, folder))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every text."""
    return simhash.near_duplicates(documents(spark, folder))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure on every text, and their verdict."""
    return quality_rules.judge(documents(spark, folder))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every text, and how common these correspondences are."""
    aligned = alignment.align(documents(spark, folder), *alignment.read_vocabularies())
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups.alias("groups_sha256")
    )


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and group of similar documents of every text."""
    return shingle_join.similar_documents(documents(spark, folder))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of every embedding and what is lost by it, per vector and per label."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    coded, codebooks = vector_codes.compress(vectors, "vec_id", "embedding", "label")
    return coded.withColumns(
        {"code": F.lower(F.hex("code")), "codebooks_sha256": F.lit(vector_codes.digest(codebooks))}
    )
