"""Token counts of whole texts by byte-pair merging over a heap and a linked list.

Only the number of tokens is wanted, so no identifiers are made: a word starts
as a linked list of byte symbols, a heap hands out the adjacent pair that was
learned first, and every merge makes the word one token shorter.  Words repeat
a lot, so each Python worker remembers the counts of the pieces it has seen.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A worker forgets its remembered counts beyond this many pieces, which bounds its memory.
REMEMBERED_PIECES = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    shifted = {b: chr(256 + i) for i, b in enumerate(others)}
    return [shifted.get(b) or chr(b) for b in range(256)]


class PairMerger:
    """Counts the tokens of single words by the merge list of a byte-level vocabulary file."""

    def __init__(self, merges: list, word_end: str = ""):
        number: dict[str, int] = {}
        known = lambda symbol: number.setdefault(symbol, len(number))
        symbols = byte_symbols()
        self.inner = [known(s) for s in symbols]
        self.last = [known(s + word_end) for s in symbols]
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for pair in merges:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[known(left) << 32 | known(right)] = len(self.merged)
            self.merged.append(known(left + right))

    def count(self, word: str) -> int:
        """Initial symbols less the merges made; an empty word has none."""
        data = word.encode()
        size = len(data)
        if size < 2:
            return size
        symbol = [self.inner[b] for b in data]
        symbol[-1] = self.last[data[-1]]
        # Position i heads a pair with the position after[i]; ranks[i] is when that pair was learned, -1 for never.
        rank_of, merged = self.rank.get, self.merged
        ranks = [rank_of(a << 32 | b, -1) for a, b in zip(symbol, symbol[1:])] + [-1]
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [r * size + i for i, r in enumerate(ranks) if r >= 0]
        heapq.heapify(heap)
        tokens = size
        while heap:
            rank, i = divmod(heapq.heappop(heap), size)
            if ranks[i] != rank:
                continue  # one of the two has been merged meanwhile
            joined = symbol[i] = merged[rank]
            gone = after[i]
            after[i] = following = after[gone]
            ranks[gone] = ranks[i] = -1
            tokens -= 1
            if following < size:
                before[following] = i
                ranks[i] = rank = rank_of(joined << 32 | symbol[following], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank * size + i)
            if (leading := before[i]) >= 0:
                ranks[leading] = rank = rank_of(symbol[leading] << 32 | joined, -1)
                if rank >= 0:
                    heapq.heappush(heap, rank * size + leading)
        return tokens


class _Remembered(dict):
    """A dictionary that works out a missing key's count and keeps it."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, key: str) -> int:
        n = self[key] = self.count(key)
        return n


class TextCounter:
    """Counts the tokens of texts as the vocabulary file's own pipeline splits them.

    It covers files that normalize (NFC, lower case), drop white space, split by
    the pattern they hold and merge bytes within words; another pipeline is an
    error.  Special tokens standing in a text count as one token each.
    """

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = [s for s in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if s["type"] == "Split"]
        if steps != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or splits[0]["behavior"] != "Removed":
            raise ValueError(f"{vocabulary_file}: only lower-casing vocabularies that drop white space are covered")
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        merger = PairMerger(spec["model"]["merges"], spec["model"]["end_of_word_suffix"] or "")
        self.words = _Remembered(merger.count)
        self.pieces = _Remembered(self._count_piece)

    def _count_piece(self, piece: str) -> int:
        tokens = 0
        if self.special and self.special.search(piece):
            tokens = len(self.special.findall(piece))
            return tokens + sum(map(self._count_piece, self.special.split(piece)))
        # Letters are lowered one by one: the capital sigma has no word-final form here.
        plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return sum(map(self.words.__getitem__, self.pattern.findall(plain)))

    def count(self, text: str) -> int:
        """Tokens of a whole text.  No token spans a space, so pieces between spaces are counted apart."""
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
            self.words.clear()
        return sum(map(self.pieces.__getitem__, text.split(" ")))


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    One row comes back for each row given, repeats and null identifiers included;
    a null or empty text has 0 bytes and 0 tokens; other columns are not carried.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TextCounter(vocabulary_file)
        for batch in batches:
            tokens = pa.array([counter.count(t) for t in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counts = rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
