"""Words of whole texts as rows of hashed feature numbers, and bounded labelled samples of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A worker forgets its remembered words beyond this many, which bounds its memory.
REMEMBERED_WORDS = 500_000

Features = Callable[[str], tuple[int, ...]]


class WordHasher(dict):
    """Turns texts into feature numbers, remembering the words it has met."""

    def __init__(self, features: Features):
        super().__init__()
        self.features = features
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.rows = np.empty((0, len(self.features(""))), np.int32)
        self.fresh: list[tuple[int, ...]] = []  # not in the rows yet

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(self.features(word))
        return number

    def encode(self, text: str) -> np.ndarray:
        """One number per word of the text; ``table()[numbers]`` are the features."""
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def table(self) -> np.ndarray:
        if self.fresh:
            self.rows = np.concatenate([self.rows, np.array(self.fresh, np.int32)])
            self.fresh = []
        return self.rows

    def batches(self, texts: list[str], most_words: int = 400_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Consecutive texts together: the feature rows of their words, and the number of words of each text."""
        group: list[np.ndarray] = []
        size = 0
        for i, text in enumerate(texts):
            group.append(self.encode(text))
            size += len(group[-1])
            if size >= most_words or i == len(texts) - 1:
                yield self.table()[np.concatenate(group)], np.array([len(g) for g in group])
                group, size = [], 0
                if len(self) > REMEMBERED_WORDS:
                    self.forget()


def labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int) -> tuple[DataFrame, dict[int, int]]:
    """``label`` and ``text`` of a bounded sample of labelled documents, half of them of either label if there are enough.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  The sample has at most ``most_rows``
    whole texts, those with the lowest hashes of their ids.  Also returns how many
    documents carry each label.
    """
    known = docs.select(F.col("doc_id").cast("long")).join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    halves = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows // 2) for label in (0, 1)]
    chosen = F.broadcast(halves[0].unionAll(halves[1]).distinct())  # at most most_rows rows
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    return texts.select(F.col("label").cast("int"), "text"), counts


def labelled_sample(docs: DataFrame, labels: DataFrame, features: Features, most_rows: int) -> list[tuple[int, np.ndarray]]:
    """``(label, feature rows)`` of the texts that ``labelled_texts`` chooses."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(features)
        for batch in batches:
            rows = [hasher.encode(t) for t in batch.column(1).to_pylist()]
            table = hasher.table()
            packed = pa.array([table[r].tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["label", "rows"])

    width = len(features(""))
    found = labelled_texts(docs, labels, most_rows)[0].mapInArrow(encode, "label int, rows binary").collect()
    sample = [(r.label, np.frombuffer(r.rows, np.int32).reshape(-1, width)) for r in found]
    return sorted(sample, key=lambda r: (r[0], len(r[1]), r[1][:50].tobytes()))


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold: the checksum of its id, as text, says so."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
