"""From raw documents to packed training sequences, in stages that can run and be inspected one by one.

Each stage takes ``(spark, docs, table_dir)`` and returns a table; all but the
last return the documents they keep with their columns unchanged.  ``table_dir``
holds the labels that the classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.llm import jaccard_join, mixing, packing, quality_model, toxicity
from ridgeline.llm.queries import WORD_VOCABULARY, labels_of, quality_weights, vocabulary_file
from ridgeline.llm.tables import written
from ridgeline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Without the documents that the toxicity classifier rejects."""
    model = toxicity.fit_toxicity(docs, labels_of(spark, table_dir, "toxic"))
    return docs.where(toxicity.toxicity_score(model, docs["text"], spark) < toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    model = quality_model.fit_quality(docs, labels_of(spark, table_dir, "quality"))
    return docs.where(quality_model.quality_score(model, docs["text"], spark) >= quality_model.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents repeated or left out until every source meets its target."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, quality_weights(spark, table_dir)))


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The token ids of all documents in training sequences."""
    return packing.pack_documents(docs, vocabulary_file(WORD_VOCABULARY, None), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next one reads it."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, table_dir), f"pipeline {name}".replace(" ", "_"))
    return STAGES[-1][1](spark, docs, table_dir)
