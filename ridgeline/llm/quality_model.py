"""Quality classifier: random-indexing word vectors pooled per text, then a two-layer network in numpy.

Every word feature has a sparse random index vector.  The vector of a word adds
up its own index vectors and those of the words around it in all documents; tasks
sum these up and merge their sums, whose size depends on the number of buckets
alone.  A text is the mean of its words' vectors, with its norm, its length and how
often a word follows itself; a small network turns that into a probability, and
a temperature makes it honest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ridgeline.llm.hashed_words import WordHasher, labelled_texts

BUCKETS = 1 << 15
DIM = 32
NONZERO = 4
CONTEXT = 2
HIDDEN = 32
INPUTS = DIM + 3
THRESHOLD = 0.3
# Labelled texts that a fit uses at most.
MOST_SAMPLES = 8_000
# The tasks' context sums are first merged in this many places side by side, then in one.
MERGE_PLACES = 16

_LETTERS = re.compile(r"[^\W_]+")


def word_features(word: str) -> tuple[int, int, int]:
    """Buckets of the word's letters, of the marks around them and of its shape."""
    marks = _LETTERS.sub("", word)
    plain = "".join(_LETTERS.findall(word))
    shape = "upper" if len(plain) > 1 and plain.isupper() else "title" if plain[:1].isupper() else "digit" if plain.isdigit() else "lower"
    bucket = lambda kind, s: zlib.crc32(f"{kind}{s}".encode()) % BUCKETS
    return bucket("w", plain.lower()), bucket("m", marks), bucket("s", shape if plain else "none")


def index_vectors(seed: int = 3) -> np.ndarray:
    """A few random signs per bucket, zero elsewhere."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS, DIM), np.float32)
    at = rng.integers(0, DIM, (BUCKETS, NONZERO))
    np.put_along_axis(vectors, at, rng.choice(np.array([-1, 1], np.float32), at.shape), axis=1)
    return vectors


def add_contexts(sums: np.ndarray, own: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> None:
    """Add to every bucket the index vectors (``own``, as bytes) of its words' neighbours within each text.

    ``rows`` and ``lengths`` are those of ``WordHasher.batches``.
    """
    if not len(rows):
        return
    at = np.arange(len(rows)) + np.repeat(np.arange(1, len(lengths) + 1) * CONTEXT, lengths)  # a gap before every text
    signal = np.zeros((at[-1] + 1 + CONTEXT, DIM), np.int8)
    signal[at] = own[rows[:, 0]] + own[rows[:, 1]] + own[rows[:, 2]]
    around = np.zeros_like(signal)  # at most 3 for each neighbour, so bytes suffice
    for o in range(1, CONTEXT + 1):
        around[o:] += signal[:-o]
        around[:-o] += signal[o:]
    words = rows[:, 0].astype(np.uint16)
    order = np.argsort(words, kind="stable")
    starts = np.flatnonzero(np.diff(words[order], prepend=-1))
    sums[words[order[starts]]] += np.add.reduceat(around[at[order]], starts, axis=0, dtype=np.int64)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own = index_vectors().astype(np.int8)
    sums, hasher = np.zeros((BUCKETS, DIM), np.int64), WordHasher(word_features)
    for batch in batches:
        for rows, lengths in hasher.batches(batch.column(0).to_pylist(), most_words=100_000):
            add_contexts(sums, own, rows, lengths)
    yield pa.RecordBatch.from_arrays([pa.array(range(DIM), pa.int32()), pa.array([s.tobytes() for s in sums.T], pa.binary())], ["dim", "sums"])


def _merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for dim, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            merged[dim] = merged.get(dim, 0) + np.frombuffer(sums.as_buffer(), np.int64)
    packed = pa.array([s.tobytes() for s in merged.values()], pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(list(merged), pa.int32()), packed], ["dim", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Index vectors plus the summed index vectors of each bucket's neighbours in all texts, scaled to length 1.

    The sums are whole numbers, so the order in which they are merged changes nothing.
    """
    schema = "dim int, sums binary"
    sums = docs.select(F.coalesce("text", F.lit(""))).mapInArrow(_sum_contexts, schema)
    place = F.spark_partition_id() % MERGE_PLACES
    sums = sums.withColumn("place", place).repartition(DIM, "dim", "place").select("dim", "sums").mapInArrow(_merge_sums, schema)
    context = np.zeros((DIM, BUCKETS), np.int64)
    for row in sums.repartition(DIM, "dim").mapInArrow(_merge_sums, schema).collect():  # one row per dimension
        context[row.dim] = np.frombuffer(row.sums, np.int64)
    context = context.T.astype(np.float32)
    return index_vectors() + context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)


@dataclass
class QualityClassifier:
    """Word vectors, input scaling, both layers and the temperature."""

    vectors: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float = 1.0
    shift: float = 0.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.tanh((pooled - self.middle) / self.spread @ self.first + self.first_bias)
        return hidden @ self.second + self.second_bias

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature + self.shift, -30, 30)))


def pool(vectors: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Mean word vector of each text, its norm, log length and share of words that repeat the one before; else zeros."""
    sums = np.zeros((len(lengths), DIM), np.float32)
    filled = lengths > 0
    if filled.any():
        words = vectors[rows[:, 0]] + vectors[rows[:, 1]] + vectors[rows[:, 2]]
        sums[filled] = np.add.reduceat(words, (np.cumsum(lengths) - lengths)[filled], axis=0)
    words = np.maximum(lengths, 1)
    mean = sums / words[:, None]
    text = np.repeat(np.arange(len(lengths)), lengths)
    again = (rows[1:, 0] == rows[:-1, 0]) & (text[1:] == text[:-1])
    repeats = np.bincount(text[1:][again], minlength=len(lengths)) / words
    return np.column_stack([mean, np.linalg.norm(mean, axis=1), np.log1p(lengths), repeats])


def fit_quality(docs: DataFrame, labels: DataFrame, most_samples: int = MOST_SAMPLES, epochs: int = 60, seed: int = 9) -> QualityClassifier:
    """Learn from a bounded sample of the labelled texts (``labels``: ``doc_id``, ``label`` 1 for good).

    The word vectors come from all of ``docs``, labelled or not; the sample's texts are
    pooled where they lie.  A quarter of the sample sets the temperature; the share of good texts among
    all labelled ones sets the level.  Without texts of both labels nothing can be
    learned and every text scores that share, one half if ``docs`` is empty.  Null texts
    are empty ones; repeated rows count as often as they occur; long texts are read whole.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(word_features)
        for batch in batches:
            pooled = [pool(shared.value, rows, lengths) for rows, lengths in hasher.batches(batch.column(1).to_pylist())]
            packed = pa.array([p.tobytes() for p in np.concatenate(pooled)] if pooled else [], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["label", "pooled"])

    texts, counts = labelled_texts(docs, labels, most_samples)
    sample = sorted(tuple(r) for r in texts.mapInArrow(pool_texts, "label int, pooled binary").collect())
    rng = np.random.default_rng(seed)
    pooled = np.array([np.frombuffer(p) for _, p in sample] or [np.zeros(INPUTS)])
    good = np.array([y for y, _ in sample] or [0], float)
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    model = QualityClassifier(
        vectors, pooled.mean(axis=0), pooled.std(axis=0) + 1e-3, rng.normal(0, 0.2, (INPUTS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0
    )
    in_sample = good.mean()
    if in_sample in (0, 1):
        model.shift = float(np.log(share / (1 - share)))
        return model
    model.second = rng.normal(0, 0.2, HIDDEN)
    order = rng.permutation(len(good))
    kept_back, used = order[::4], np.setdiff1d(order, order[::4])
    values = [model.first, model.first_bias, model.second]
    speed, power = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    steps = 0
    for _ in range(epochs):
        shuffled = rng.permutation(used)
        for at in range(0, len(shuffled), 128):
            some = shuffled[at : at + 128]
            inputs = (pooled[some] - model.middle) / model.spread
            hidden = np.tanh(inputs @ model.first + model.first_bias)
            error = (1 / (1 + np.exp(-(hidden @ model.second + model.second_bias))) - good[some]) / len(some)
            back = error[:, None] * model.second * (1 - hidden**2)
            steps += 1
            for i, change in enumerate((inputs.T @ back + 1e-4 * model.first, back.sum(axis=0), hidden.T @ error + 1e-4 * model.second)):
                speed[i] = 0.9 * speed[i] + 0.1 * change
                power[i] = 0.999 * power[i] + 0.001 * change**2
                values[i] -= 0.005 * (speed[i] / (1 - 0.9**steps)) / (np.sqrt(power[i] / (1 - 0.999**steps)) + 1e-8)
            model.second_bias -= 0.05 * error.sum()
    # The sample is balanced by label; the shift restores the true share of good texts.
    model.shift = float(np.log(share / (1 - share)) - np.log(in_sample / (1 - in_sample)))
    logits, truth = model.logits(pooled[kept_back]), good[kept_back]
    loss = lambda t: np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean()
    model.temperature = float(min(np.geomspace(0.5, 10, 40), key=loss))
    return model


def quality_score(model: QualityClassifier, text: Column, spark) -> Column:
    """The probability that a text is good; a null text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher, model = WordHasher(word_features), shared.value
        for texts in parts:
            found = [model.probabilities(pool(model.vectors, rows, lengths)) for rows, lengths in hasher.batches(texts.tolist())]
            yield pd.Series(np.concatenate(found) if found else np.empty(0))

    return score(F.coalesce(text, F.lit("")))
