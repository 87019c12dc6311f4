"""Both classifiers on texts made up for the test: held-out accuracy and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from ridgeline.llm import quality_model, toxicity


def _texts(bad, count=1200):
    rng = random.Random(6)
    rows = []
    for i in range(count):
        words = ["the", "of"] + ["".join(rng.choices("abcdefgh", k=6)) for _ in range(40)]
        if i % 3 == 0:
            bad(words, rng)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def _accuracy(scored, flag):
    rows = scored.collect()
    return sum((r.predicted == 1) == (r.label == flag) for r in rows) / len(rows)


def test_toxicity_finds_unseen_forms_of_known_stems(spark, odd_docs, no_docs):
    insert = lambda words, rng: words.insert(rng.randrange(40), "zlurp" + "".join(rng.choices("xyz", k=4)))
    docs = spark.createDataFrame(_texts(insert), "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 900"))
    score = lambda df: toxicity.toxicity_score(model, df["text"], spark)
    held_out = docs.where("doc_id >= 900").withColumn("predicted", (score(docs) >= toxicity.THRESHOLD).cast("int"))
    assert _accuracy(held_out, 1) > 0.97
    assert odd_docs.where(score(odd_docs).between(0, 1)).count() == odd_docs.count()
    assert no_docs.where(score(no_docs) < 1).count() == 0
    assert toxicity.toxicity_score(toxicity.fit_toxicity(no_docs, docs), F.lit("x"), spark) is not None


def test_quality_finds_glued_marks(spark, odd_docs, no_docs):
    def glue(words, rng):
        words[:] = [w + rng.choice(["###", "$$$"]) for w in words]

    docs = spark.createDataFrame([(i, t, 1 - bad) for i, t, bad in _texts(glue)], "doc_id long, text string, label int")
    model = quality_model.fit_quality(docs, docs.where("doc_id < 900"))
    score = lambda df: quality_model.quality_score(model, df["text"], spark)
    held_out = docs.where("doc_id >= 900").withColumn("predicted", (score(docs) >= quality_model.THRESHOLD).cast("int"))
    assert _accuracy(held_out, 1) > 0.97
    assert odd_docs.where(score(odd_docs).between(0, 1)).count() == odd_docs.count()
    unlearned = quality_model.fit_quality(no_docs, docs)
    assert odd_docs.where(quality_model.quality_score(unlearned, odd_docs["text"], spark) == 0.5).count() == odd_docs.count()


def test_word_vectors_sum_the_neighbours_in_all_documents(spark):
    texts = ["a b c a", "", None, "b", "c, b a a d E"]  # made up for the test
    found = quality_model.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    own = quality_model.index_vectors()
    sums = np.zeros_like(own)
    for text in texts:
        words = [quality_model.word_features(w) for w in (text or "").split()]
        for i, word in enumerate(words):
            for near in words[max(0, i - 2) : i] + words[i + 1 : i + 3]:
                sums[word[0]] += own[list(near)].sum(axis=0)
    np.testing.assert_allclose(found, own + sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1), atol=1e-6)
