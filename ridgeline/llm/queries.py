"""Each corpus operator as a job over the tables of a folder: ``(spark, table_dir) -> DataFrame``.

Vocabulary files come from ``vocabulary_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import bpe_count, hashed_words, jaccard_join, mixing, packing, quality_model, quality_rules, repeated_passages, sharding, token_files, topk, toxicity
from ridgeline.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, table_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than a training window."""
    return bpe_count.count_tokens(read_table(spark, table_dir, "documents"), vocabulary_file(WORD_VOCABULARY, vocabulary_dir))


def quality_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weights by label: 2 for good documents, 0.5 for bad ones."""
    good = F.col("quality")
    return read_table(spark, table_dir, "labels").select("doc_id", F.when(good == 1, 2.0).when(good == 0, 0.5).alias("weight"))


def mix_to_targets(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of every document enter a mix with weighted sources."""
    mix = mixing.mix_sources(read_table(spark, table_dir, "documents"), quality_weights(spark, table_dir))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_archive(spark: SparkSession, table_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Write the corpus's token ids to seekable compressed files and describe every document as read back."""
    docs = read_table(spark, table_dir, "documents")
    index = token_files.write_token_files(docs, vocabulary_file(BYTE_VOCABULARY, vocabulary_dir), end_id=0)
    return token_files.read_token_files(index)


def shard_corpus(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shard and slot of every document; shards differ by one document at most."""
    placed = sharding.shard_documents(read_table(spark, table_dir, "documents"), n_shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def join_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with its near-duplicate class, links and group."""
    return jaccard_join.near_duplicates(read_table(spark, table_dir, "documents"))


def pack_corpus(spark: SparkSession, table_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    docs = read_table(spark, table_dir, "documents")
    pieces = packing.pack_documents(docs, vocabulary_file(WORD_VOCABULARY, vocabulary_dir), end_id=1, with_ids=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector among all others."""
    vectors = topk.whole_vectors(read_table(spark, table_dir, "embeddings"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def labels_of(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_dir, "labels").select("doc_id", F.col(name).alias("label"))


def score_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the held-out fifth."""
    docs, held_out = read_table(spark, table_dir, "documents"), hashed_words.in_fold(5, 0)
    model = quality_model.fit_quality(docs, labels_of(spark, table_dir, "quality").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(model, F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_model.THRESHOLD).cast("int"))


def filter_by_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(read_table(spark, table_dir, "documents"))


def score_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out third."""
    docs, held_out = read_table(spark, table_dir, "documents"), hashed_words.in_fold(3, 1)
    model = toxicity.fit_toxicity(docs, labels_of(spark, table_dir, "toxic").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def remove_repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """What stays of every document when all passages of 35 words or more that occur twice are gone."""
    left = repeated_passages.remove_repeats(read_table(spark, table_dir, "documents"), size=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
