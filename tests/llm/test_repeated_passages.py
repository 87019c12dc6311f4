"""Removal of repeated passages against a plain count of all windows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import repeated_passages
from ridgeline.llm.repeated_passages import remove_repeats


def plain(texts, size):
    """What remains of each text when every repeated window goes, by counting all of them."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = [[tuple(w[i : i + size]) for i in range(len(w) - size + 1)] for w in words]
    counts = Counter(x for found in windows for x in found)
    out = []
    for w, found in zip(words, windows):
        gone = {i + k for i, x in enumerate(found) if counts[x] > 1 for k in range(size)}
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


def corpus(rng, size):
    """Made-up texts with shared passages around the wanted length, copies, loops and odd white space."""
    word = lambda: rng.choice(["a", "of", "naïve", "longer-than-eight-bytes", "x" * 700]) if rng.random() < 0.3 else f"w{rng.randint(0, 400)}"
    some = lambda n: [word() for _ in range(n)]
    shared = [some(size + rng.randint(-3, 2 * size)) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [some(rng.randint(0, 2 * size)) for _ in range(3)]
        if rng.random() < 0.6:
            parts.insert(rng.randint(0, 3), rng.choice(shared))
        gap = rng.choice([" ", "  ", "\n", "\t\x0b", "\r\n", "\x0c "])
        texts.append(gap.join(w for p in parts for w in p))
    texts += texts[:10] + [" ".join(["again"] * 3 * size), " ".join(["a", "b", "c"] * size), *(" ".join(f"{n}.{i // (size + 9)}" for i in range(9 * size)) for n in range(30)), " ".join(some(size)), None, "", " \n "]
    return texts


@pytest.mark.parametrize("size", [35, 6, 1, 40])
def test_removes_what_a_plain_count_removes(spark, size):
    texts = corpus(random.Random(size), size)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(docs, size).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, size)
    assert sum(r[2] for r in found.values()) > 0


def test_repeated_rows_are_copies_of_each_other(spark, odd_docs, no_docs):
    rows = odd_docs.collect()
    found = remove_repeats(odd_docs, 5).collect()
    assert sorted((r.text, r.n_words, r.n_removed) for r in found) == sorted(plain([r.text for r in rows], 5))
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in rows)
    assert remove_repeats(no_docs).count() == 0


def test_a_corpus_without_repeats_stays_whole(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.expr("array_join(transform(sequence(1, 80), x -> concat(id, '.', x)), ' ')").alias("text"))
    assert {(r.n_words, r.n_removed) for r in remove_repeats(docs).collect()} == {(80, 0)}


def test_texts_are_not_shuffled_after_they_are_in_buckets(spark, monkeypatch):
    plans = []
    merged = repeated_passages._merged
    monkeypatch.setattr(repeated_passages, "_merged", lambda df: plans.append(df) or merged(df))
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a b c d e f g h i").alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for df in [*plans[1:], remove_repeats(docs, 8)]:
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "Bucketed: true" in plan and not any("Exchange" in line and "text" in line for line in plan.splitlines())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
