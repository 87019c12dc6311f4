"""Toxicity classifier: a small convolutional network over hashed word embeddings, trained in numpy.

A word is embedded as the sum of the vectors of its own hash and of its first
letters, so that unseen forms of a known stem are recognized.  Filters one, two
and three words wide slide over the whole text, each keeps its highest answer,
and a linear layer weighs those.  Scores are then shifted so that one threshold
suits every language, which is told from function words in the text itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ridgeline.llm.hashed_words import WordHasher, labelled_sample

BUCKETS = 1 << 18
DIM = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PUNCTUATION = ".,;:!?\"'()[]{}#*$%&|<>-_/\\~^+=@"
THRESHOLD = 0.7
# Labelled texts that a fit uses at most.
MOST_SAMPLES = 8_000
# A language's own cutoff weighs as much as the common one with this many set-aside texts of its rarer label.
EVEN_TEXTS = 20

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to is that with was for this",
    "de": "der die und das mit nicht ist von ein auf",
    "fr": "le les des et est pour dans une avec qui",
    "es": "el los las del por con para una al y",
}
LANGUAGE_OF = {word: i + 1 for i, words in enumerate(FUNCTION_WORDS.values()) for word in words.split()}


def word_features(word: str) -> tuple[int, int, int, int]:
    """Buckets of the word, of its first four and of its first five letters (0: none), and its language vote."""
    plain = word.strip(PUNCTUATION).lower()
    if not plain:
        return 0, 0, 0, 0
    bucket = lambda kind, s: 1 + zlib.crc32(f"{kind}{s}".encode()) % (BUCKETS - 1)
    stems = [bucket(n, plain[:n]) if len(plain) >= n else 0 for n in (4, 5)]
    return bucket(0, plain), *stems, LANGUAGE_OF.get(plain, 0)


def _padded(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with empty ones after each text, so that no filter spans two texts, and where each text begins."""
    gap = max(WIDTHS)
    starts = np.concatenate([[0], np.cumsum(lengths + gap)])
    out = np.zeros((starts[-1] + gap, rows.shape[1]), np.int32)
    if len(rows):
        out[np.arange(len(rows)) + np.repeat(np.arange(len(lengths)) * gap, lengths)] = rows
    return out, starts[:-1]


@dataclass
class ConvolutionalClassifier:
    """The network's parameters and the logit at which each language (0: unknown) counts as toxic."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: (width, DIM, FILTERS)
    weights: np.ndarray
    bias: float
    cutoffs: np.ndarray

    def _pool(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        words = self.embedding[rows[:, 0]] + self.embedding[rows[:, 1]] + self.embedding[rows[:, 2]]
        size = len(words) - max(WIDTHS)
        answers = [sum(words[o : o + size] @ w[o] for o in range(len(w))) for w in self.filters]
        return np.hstack([np.maximum.reduceat(a, starts, axis=0) for a in answers]), answers, words

    def logits(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The network's answer and the language of each text."""
        padded, starts = _padded(rows, lengths)
        pooled, _, _ = self._pool(padded, starts)
        votes = np.bincount(
            np.repeat(np.arange(len(lengths)), lengths) * (len(FUNCTION_WORDS) + 1) + rows[:, 3],
            minlength=len(lengths) * (len(FUNCTION_WORDS) + 1),
        ).reshape(len(lengths), -1)
        language = np.where(votes[:, 1:].any(axis=1), votes[:, 1:].argmax(axis=1) + 1, 0)
        return np.maximum(pooled, 0) @ self.weights + self.bias, language

    def scores(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Between 0 and 1; ``THRESHOLD`` lies where the text's language has its cutoff."""
        logits, language = self.logits(rows, lengths)
        return 1 / (1 + np.exp(-np.clip(logits - self.cutoffs[language] + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))

    def train(self, batch: list[tuple[int, np.ndarray]], rate: float, memory: dict[str, np.ndarray]) -> None:
        """One step of gradient descent with rates that fall where much has been learned."""
        labels = np.array([y for y, _ in batch], float)
        rows, starts = _padded(np.concatenate([r for _, r in batch]), np.array([len(r) for _, r in batch]))
        pooled, answers, words = self._pool(rows, starts)
        error = (1 / (1 + np.exp(-(np.maximum(pooled, 0) @ self.weights + self.bias))) - labels) / len(batch)
        back = error[:, None] * self.weights * (pooled > 0)
        spans = np.diff(np.append(starts, len(rows) - max(WIDTHS)))

        def step(name: str, value: np.ndarray, change: np.ndarray, at=slice(None)) -> None:
            seen = memory.setdefault(name, np.full(value.shape, 1e-4, np.float32))
            np.add.at(seen, at, change**2)
            np.subtract.at(value, at, rate * change / np.sqrt(seen[at]))

        step("weights", self.weights, error @ np.maximum(pooled, 0))
        self.bias -= rate * error.sum()
        for n, (kernel, answer) in enumerate(zip(self.filters, answers)):
            best = pooled[:, n * FILTERS : (n + 1) * FILTERS]
            at, which = np.nonzero(answer == np.repeat(best, spans, axis=0))
            text = np.searchsorted(starts, at, "right") - 1
            _, first = np.unique(text * FILTERS + which, return_index=True)
            at, which, text = at[first], which[first], text[first]
            given = back[text, n * FILTERS + which].astype(np.float32)
            for o in range(len(kernel)):
                change = np.zeros((FILTERS, DIM), np.float32)
                np.add.at(change, which, words[at + o] * given[:, None])
                to_word = kernel[o][:, which].T * given[:, None]
                step(f"filter{n}/{o}", kernel[o], change.T)
                for feature in range(3):
                    bucket = rows[at + o, feature]
                    used = bucket > 0
                    step("embedding", self.embedding, to_word[used], bucket[used])


def _first_embedding(sample: list[tuple[int, np.ndarray]], rng: np.random.Generator) -> np.ndarray:
    """Small random vectors whose first number says how much likelier a bucket is in toxic texts."""
    seen = np.zeros((2, BUCKETS))
    for label, rows in sample:
        seen[label, np.unique(rows[:, :3])] += 1
    embedding = rng.normal(0, 0.02, (BUCKETS, DIM)).astype(np.float32)
    total = seen.sum(axis=1) + 10
    embedding[:, 0] = np.log((seen[1] + 5) / (seen[0] + 5) * (total[0] / total[1]))
    embedding[seen.sum(axis=0) == 0, 0] = 0
    embedding[0] = 0
    return embedding


def _cutoff(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that parts toxic from clean texts best, a false alarm counting three times a miss."""
    order = np.argsort(logits)
    ordered, labels = logits[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(labels)]) / max(1, labels.sum())
    alarms = np.concatenate([[1], 1 - np.cumsum(~labels) / max(1, (~labels).sum())])
    loss = missed + 3 * alarms
    best = np.flatnonzero(loss <= loss.min() + 1e-9)
    edges = np.concatenate([[ordered[0] - 1], ordered, [ordered[-1] + 1]])
    return float(np.mean([(edges[i] + edges[i + 1]) / 2 for i in (best[0], best[-1])]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_samples: int = MOST_SAMPLES, epochs: int = 4, seed: int = 5) -> ConvolutionalClassifier:
    """Learn from a bounded sample of the labelled texts (``labels``: ``doc_id``, ``label`` 1 for toxic).

    A quarter of the sample is set aside to find the cutoffs.  A language's cutoff
    moves from the common one towards its own with the number of its texts.  Without
    texts of both labels, as in an empty table, nothing can be learned and every text
    scores near 0.  Null texts are empty ones; repeated rows count as often as they
    occur; long texts are read whole.
    """
    sample = labelled_sample(docs, labels, word_features, most_samples)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    kept_back, used = [sample[i] for i in order[::4]], [sample[i] for i in order if i not in set(order[::4].tolist())]
    filters = [rng.normal(0, 0.1, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0] = np.abs(kernel[:, 0]) + 0.3
    model = ConvolutionalClassifier(
        _first_embedding(used, rng), filters, np.full(len(WIDTHS) * FILTERS, 0.1), -2.0, np.zeros(len(FUNCTION_WORDS) + 1)
    )
    if len({y for y, _ in used}) < 2 or len({y for y, _ in kept_back}) < 2:
        model.cutoffs[:] = np.inf
        return model
    memory: dict[str, np.ndarray] = {}
    for _ in range(epochs):
        shuffled = rng.permutation(len(used))
        for at in range(0, len(used), 64):
            model.train([used[i] for i in shuffled[at : at + 64]], 0.02, memory)
    toxic = np.array([y == 1 for y, _ in kept_back])
    found = [model.logits(r, np.array([len(r)])) for _, r in kept_back]
    logits, language = (np.concatenate(x) for x in zip(*found))
    model.cutoffs[:] = common = _cutoff(logits, toxic)
    for i in range(1, len(model.cutoffs)):
        own = language == i
        rarer = min(toxic[own].sum(), (~toxic[own]).sum())
        if rarer:
            model.cutoffs[i] += rarer / (rarer + EVEN_TEXTS) * (_cutoff(logits[own], toxic[own]) - common)
    return model


def toxicity_score(model: ConvolutionalClassifier, text: Column, spark) -> Column:
    """The model's score of a text column, 0 to 1; a null text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher(word_features)
        for texts in parts:
            found = [shared.value.scores(rows, lengths) for rows, lengths in hasher.batches(texts.tolist())]
            yield pd.Series(np.concatenate(found) if found else np.empty(0))

    return score(F.coalesce(text, F.lit("")))
