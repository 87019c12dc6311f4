"""Removing passages that occur more than once in a corpus, by level-wise doubling.

A window is a run of consecutive words.  A long window can only repeat if the
shorter ones inside it do, so the search starts with short windows, drops what
is unique, and compares only what is left at twice the length, until the wanted
length is reached or nothing survives.  Longer repeats need no level of their
own: windows of the wanted length cover them.

One short window, an anchor, stands for many long ones: it has the lowest hash of
all inside them, so equal windows choose it alike.  At the wanted length the
words around an anchor are compared first as a whole, which settles whole copies;
windows are compared one by one only where texts part ways.

The texts lie in buckets and are never shuffled again.  A level sends hashes to
be counted, and only windows counted once are reported back, each to the one
text it came from; however often a passage occurs, its copies are merged before
they are shuffled and no task gathers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.tables import bucketed, written
from ridgeline.llm.word_hashes import WHITE_SPACE, Pieces, mixed

# The search starts at the first halving of the wanted length with fewer than twice this many words.
SHORTEST_WINDOW = 8
# Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20

_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_NOTHING = (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2


def lengths_up_to(words: int) -> list[int]:
    """Lengths from 1 to ``words``, each at most twice the one before."""
    lengths = [words]
    while lengths[0] > 1:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def window_hashes(words: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """A hash for each run of ``length`` words: two overlapping runs of about half the length make one."""
    hashes, steps = words, lengths_up_to(length)
    for before, after in zip(steps, steps[1:]):
        step = after - before
        hashes = mixed(hashes[: max(0, len(hashes) - step)] * factor + hashes[step:])
    return hashes


def lowest_of(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each place the one with the lowest hash among it and those after it, ``reach`` in all, and of equal ones the first.

    So equal windows have it in the same place within them, also where they overlap.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys, width = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), 1
    while width < reach:
        step = min(width, reach - width)
        keys = np.minimum(keys[: max(0, len(keys) - step)], keys[step:])
        width += step
    return (keys & low).astype(np.int64)


class _Windows:
    """All windows of ``size`` words in several texts, and which of them may still occur elsewhere.

    ``dead`` has for each text the ranges of windows known to be unique, each as one
    number: the first window in the upper half, the one after the last in the lower.
    """

    def __init__(self, texts: list[bytes], dead: list[np.ndarray], size: int):
        pieces = Pieces(texts, WHITE_SPACE)
        self.words, self.begins = pieces.hashes, pieces.begins
        self.size = size
        text = np.repeat(np.arange(len(texts)), np.diff(self.begins))
        self.starts = np.flatnonzero(text[: max(0, len(text) - size + 1)] == text[size - 1 :])
        offset = np.repeat(self.begins[:-1], [len(d) for d in dead])
        ranges = np.concatenate([np.zeros(0, np.int64), *dead])
        self.alive = ~self._spread((ranges >> 32) + offset, (ranges & 0xFFFFFFFF) + offset)

    def _spread(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which places lie in any of the ranges."""
        places = len(self.words) + 1
        return np.cumsum(np.bincount(first, minlength=places) - np.bincount(end, minlength=places)) > 0

    def covered_words(self) -> np.ndarray:
        """Which words lie in a window that is alive."""
        windows = self.starts[self.alive[self.starts]]
        return self._spread(windows, windows + self.size)[:-1]

    def anchors(self, length: int, with_spans: bool) -> tuple[np.ndarray, ...]:
        """The runs of ``length`` words that stand for windows alive.

        Returns the first and the last window (exclusive) that each stands for, its
        hash and, if asked for, the hash of all words in these windows.
        """
        hashes = window_hashes(self.words, length, _FACTORS[0])
        stands = lowest_of(hashes, self.size - length + 1)[self.starts]
        begin = np.flatnonzero(np.diff(stands, prepend=-1))
        if not len(begin):
            return _NOTHING
        wanted = np.logical_or.reduceat(self.alive[self.starts], begin)
        first = self.starts[begin[wanted]]
        last = self.starts[(np.append(begin[1:], len(stands)) - 1)[wanted]]
        found = hashes[stands[begin[wanted]]]
        spans = np.zeros_like(found)
        if with_spans:  # the first and the last window overlap, so they hold every word between
            whole = window_hashes(self.words, self.size, _FACTORS[1])
            spans = mixed((whole[first] + (last - first).astype(np.uint64)) * _FACTORS[0] + whole[last])
        return first, last + 1, found, spans

    def single(self, ranges: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Every window that is alive in ranges of each text, one by one, in the same form with two hashes of its words."""
        offset = np.repeat(self.begins[:-1], [len(r) for r in ranges])
        ranges = np.concatenate([np.zeros(0, np.int64), *ranges])
        wanted = self._spread((ranges >> 32) + offset, (ranges & 0xFFFFFFFF) + offset) & self.alive
        windows = self.starts[wanted[self.starts]]
        if not len(windows):
            return _NOTHING
        return windows, windows + 1, *(window_hashes(self.words, self.size, f)[windows] for f in _FACTORS)


def _slices(batches: Iterator[pa.RecordBatch], *lists: str) -> Iterator[tuple]:
    """Consecutive rows with some megabytes of text, at least one row each: the rows, their texts and their lists of ranges."""
    for batch in batches:
        texts, begin, size = batch.column("text").to_pylist(), 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= SLICE_BYTES or i == len(texts) - 1:
                rows = batch.slice(begin, i + 1 - begin)
                yield rows, texts[begin : i + 1], *(_arrays(rows.column(name)) for name in lists)
                begin, size = i + 1, 0


def _arrays(lists: pa.ListArray) -> list[np.ndarray]:
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.split(lists.flatten().to_numpy(zero_copy_only=False), ends[:-1])


_FOUND = "hash long, check long, n int, row_key long, range long"


def _found(rows: pa.RecordBatch, begins: np.ndarray, windows: tuple[np.ndarray, ...], n: int) -> pa.RecordBatch:
    """Rows for windows of several texts: hashes, how often they count, the text's key and the range within the text."""
    first, end, hashes, check = windows
    text = np.searchsorted(begins, first, side="right") - 1
    ranges = (first - begins[text]) << 32 | (end - begins[text])
    columns = [hashes.view(np.int64), check.view(np.int64), np.full(len(first), n, np.int32), rows.column("row_key").to_numpy()[text], ranges]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "check", "n", "row_key", "range"])


def _counted(found: DataFrame, *keys: str) -> DataFrame:
    """How often each hash occurs, and the key and range of one occurrence."""
    return found.groupBy(*keys).agg(F.sum("n").alias("n"), F.max_by("range", "row_key").alias("range"), F.max("row_key").alias("row_key"))


def _anchors(rows: DataFrame, size: int, length: int, with_spans: bool) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, dead in _slices(batches, "dead"):
            windows = _Windows(texts, dead, size)
            yield _found(part, windows.begins, windows.anchors(length, with_spans), 1)

    return _counted(rows.mapInArrow(find, _FOUND), "hash", "check")


def _undecided(spans: DataFrame) -> DataFrame:
    """The ranges in which each text's windows must be counted one by one: ``alone`` and ``copied``.

    A span that occurs twice proves all its windows.  One that occurs once may share
    some of them with other spans around the same anchor, so it is counted with one
    copy of each of these.  An anchor with a single span has nothing to count.
    """
    once = F.col("n") == 1
    anchors = spans.withColumn("n", F.lit(1))
    told = spans.select("row_key", F.when(once, F.col("range")).alias("alone"), F.when(~once, F.col("range")).alias("copied"), F.lit(None).cast("long").alias("settled"))
    settled = _counted(anchors, "hash").where("n = 1").select("row_key", F.lit(None).cast("long").alias("alone"), F.lit(None).cast("long").alias("copied"), F.col("range").alias("settled"))
    ranges = told.unionByName(settled).groupBy("row_key").agg(*(F.collect_list(c).alias(c) for c in ("alone", "copied", "settled")))
    return ranges.select("row_key", "alone", F.array_except("copied", "settled").alias("copied"))


def _single_windows(rows: DataFrame, size: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, dead, alone, copied in _slices(batches, "dead", "alone", "copied"):
            windows = _Windows(texts, dead, size)
            yield _found(part, windows.begins, windows.single(alone), 1)
            yield _found(part, windows.begins, windows.single(copied), 2)

    return _counted(rows.mapInArrow(find, _FOUND), "hash", "check")


def _merged(ranges: DataFrame) -> DataFrame:
    """``row_key``, ``dead``, the ranges of each text without overlaps, and ``most``, its largest ``n``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ranges")
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            ranges = lists.flatten().to_numpy(zero_copy_only=False)
            order = np.lexsort((ranges, row))
            row, first, end = row[order], ranges[order] >> 32, ranges[order] & 0xFFFFFFFF
            reached = np.maximum.accumulate((row << 32) + end)  # rows ascend, so no range reaches into the next one
            apart = (row[1:] << 32) + first[1:] > reached[:-1]
            begin = np.flatnonzero(np.append(True, apart | (np.diff(row) > 0))[: len(row)])
            last = np.append(begin, len(row))[1:] - 1
            joined = first[begin] << 32 | reached[last] & 0xFFFFFFFF
            offsets = np.searchsorted(row[begin], np.arange(batch.num_rows + 1)).astype(np.int32)
            dead = pa.ListArray.from_arrays(pa.array(offsets), pa.array(joined))
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), dead, batch.column("most")], ["row_key", "dead", "most"])

    lists = ranges.groupBy("row_key").agg(F.collect_list("range").alias("ranges"), F.max("n").alias("most"))
    return written(lists.mapInArrow(merge, "row_key long, dead array<long>, most long"), "unique_ranges")


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """Every document without the words of windows of ``size`` words that occur more than once in the corpus.

    Occurrences in the same text count, overlapping ones too, and so do repeated
    rows; no copy is spared.  Windows are judged on the texts as given, not on what
    is left of them.  Returns ``doc_id``, ``text`` (the words that stay, joined by one
    space), ``n_words`` (of the text as given) and ``n_removed``; other columns are not
    carried.  Null, empty and short texts have no windows and lose nothing; a null
    text comes back empty; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64(F.col("doc_id").cast("long"), text)
    rows = bucketed(docs.select(key.alias("row_key"), F.col("doc_id").cast("long"), text.cast("binary").alias("text")), "row_key", "passage_texts")
    *shorter, anchor = lengths_up_to(size)[:-1] or [1]
    dead = None

    def with_ranges() -> DataFrame:
        none = F.array().cast("array<long>")
        if dead is None:
            return rows.withColumn("dead", none)
        return rows.join(dead.drop("most"), "row_key", "left").withColumn("dead", F.coalesce("dead", none))

    def without(counted: DataFrame) -> DataFrame:
        """Add the windows that were counted once to those known to be unique."""
        unique = counted.select("row_key", F.when(F.col("n") == 1, F.col("range")).alias("range"), "n")
        return _merged(unique if dead is None else unique.unionByName(dead.select("row_key", F.explode("dead").alias("range"), F.lit(1).alias("n"))))

    for length in [*(n for n in shorter if n >= SHORTEST_WINDOW), anchor]:
        dead = without(_anchors(with_ranges(), size, length, False))
        if not dead.where("most > 1").head(1):
            break  # no candidate survives
    else:
        spans = written(_anchors(with_ranges(), size, anchor, True), "passage_spans")
        dead = without(_single_windows(with_ranges().join(_undecided(spans), "row_key"), size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, dead in _slices(batches, "dead"):
            windows = _Windows(texts, dead, size)
            removed = windows.covered_words()
            kept, counts = [], np.diff(windows.begins)
            lost = np.diff(np.concatenate([[0], np.cumsum(removed)])[windows.begins])
            for text, begin, n, n_lost in zip(texts, windows.begins, counts, lost):
                words = text.split()  # of bytes: the same white space as above
                if n_lost:
                    words = [words[i] for i in np.flatnonzero(~removed[begin : begin + n])]
                kept.append(b" ".join(words))
            columns = [part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(counts, pa.int64()), pa.array(lost, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    left = with_ranges().mapInArrow(cut, "doc_id long, text binary, n_words long, n_removed long")
    return left.withColumn("text", F.col("text").cast("string"))
