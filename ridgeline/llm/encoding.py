"""Token ids of whole texts by a public tokenizer file, remembering repeated words.

The library spends most of its time on words it has met before.  Neither
byte-level nor word-level vocabularies join characters across a single space
between two words, nor across the step from a Latin letter to a comma or full
stop, nor across a line break.  So a text is cut there and only words new to
this worker go through the library; the ids are the ones it gives for the whole
text.  Many texts are encoded together, so that a word is looked up once for all
of them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from ridgeline.llm.bpe_count import byte_symbols
from ridgeline.llm.word_hashes import Pieces

# A worker forgets its remembered words beyond this many, which bounds its memory.
REMEMBERED_WORDS = 1_200_000
# Texts of about this many characters are encoded together, which takes some 16 bytes of memory for each.
TOGETHER = 2 << 20

# A space next to other white space belongs to a longer run, which must stay in one piece.
_RUN_OF_SPACES = re.compile(r" (?:\s|(?<=\s ))")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:#*$%&]*)")
_BYTE_SYMBOLS = dict(enumerate(byte_symbols()))


class _Learned(dict):
    """Ids of pieces of text, learned when first met."""

    def __init__(self, learn: Callable[[str], bytes]):
        self.learn = learn

    def __missing__(self, piece: str) -> bytes:
        ids = self.learn(piece)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian ids of ``width`` bytes (2 while the vocabulary allows it, else 4)."""

    def __init__(self, vocabulary_file: str):
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        self.words = _Learned(self._learn)  # as they stand after a space
        self.code = "H" if self.width == 2 else "I"
        # A plain Latin word goes straight to the merges if the file turns it into one of these forms.
        forms = (("Ġ", str), ("", str.lower))
        probes = ("Straße", "NATÜRLICH", "déjà", "the")
        self.form = next((f for f in forms if all(self._merge(w, *f) == self._ids(" " + w) for w in probes)), None)
        self.marks = _Learned(self._ids)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _merge(self, word: str, lead: str, case) -> bytes:
        word = case(word)
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return array(self.code, [t.id for t in self.model.tokenize(lead + word)]).tobytes()

    def _learn(self, piece: str) -> bytes:
        if self.form:
            if plain := _LATIN_WORD.fullmatch(piece):
                word, mark = plain.groups()
                return (self.words[word] if mark else self._merge(word, *self.form)) + self.marks[mark]
            # No piece that follows a space begins with a line break, so that form is free for words after one.
            line, _, after = piece.partition("\n")
            if plain := _LATIN_WORD.fullmatch(after):
                if line:
                    return self.words[line] + self.words["\n" + after]
                word, mark = plain.groups()
                return self.marks["\n"] + self._merge(word, "", self.form[1]) + self.marks[mark]
        return self._ids(" " + piece)

    def encode(self, texts: list[str], end_id: int | None = None) -> list[bytes]:
        """The ids of each text as bytes, with ``end_id`` after each when given; an empty text has no other id."""
        end = b"" if end_id is None else end_id.to_bytes(self.width, "little")
        out: list[bytes] = []
        begin = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= TOGETHER or i == len(texts) - 1:
                out += [ids + end for ids in self._together(texts[begin : i + 1])]
                begin, size = i + 1, 0
        return out

    def _together(self, texts: list[str]) -> list[bytes]:
        uneven = [i for i, text in enumerate(texts) if _RUN_OF_SPACES.search(text) or text[:1] == " " or text[-1:] == " "]
        apart = {i: self._one_by_one(texts[i]) for i in uneven}
        pieces = Pieces([b"" if i in apart else text.encode() for i, text in enumerate(texts)], b" ")
        word, different = pd.factorize(pieces.hashes)
        some = np.zeros(len(different), np.int64)
        some[word] = np.arange(len(word))  # any place where the word stands
        ids = [self.words[piece] for piece in pieces.texts(some)]
        # A text's first word has no space before it, so it gets ids of its own.
        full = np.flatnonzero(np.diff(pieces.begins))
        word[pieces.begins[full]] = len(ids) + np.arange(len(full))
        ids += [self._ids(piece) for piece in pieces.texts(pieces.begins[full])]

        known, lengths = np.frombuffer(b"".join(ids), self.dtype), np.array([len(i) for i in ids], np.int64) // self.width
        taken = lengths[word]
        ends = np.concatenate([[0], np.cumsum(taken)])
        found = known[np.repeat((np.cumsum(lengths) - lengths)[word] - ends[:-1], taken) + np.arange(ends[-1])]
        bounds = ends[pieces.begins]
        return [apart.get(i) or found[bounds[i] : bounds[i + 1]].tobytes() for i in range(len(texts))]

    def _one_by_one(self, text: str) -> bytes:
        first, *rest = _BETWEEN_WORDS.split(text)
        return b"".join([self._ids(first), *map(self.words.__getitem__, rest)])


@lru_cache(maxsize=2)
def text_encoder(vocabulary_file: str) -> TextEncoder:
    """This process's encoder for a file; the tasks that a Python worker runs one after another share its memory."""
    return TextEncoder(vocabulary_file)
