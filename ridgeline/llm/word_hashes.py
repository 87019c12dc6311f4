"""Words of many texts at once, as positions in one buffer and 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

# Words longer than this many bytes are hashed one by one.
LONG_WORD = 512
# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LENGTH, _NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Pieces:
    """All runs of bytes between separators, one text after another.

    ``buffer[start : start + length]`` is a piece, ``hashes`` has a number for each,
    and ``begins`` says where each text's pieces begin, and where the last one's end.
    """

    def __init__(self, texts: list[bytes], separators: bytes):
        self.buffer = b" " + b" ".join(texts) + b" " * 8
        data = np.frombuffer(self.buffer, np.uint8)
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        inside = inside[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.length = edges[::2], edges[1::2] - edges[::2]
        self.hashes = self._hashed(len(data))
        self.begins = np.searchsorted(self.start, np.cumsum([1] + [len(t) + 1 for t in texts]))

    def _hashed(self, size: int) -> np.ndarray:
        start, length = self.start, self.length
        eight_from = np.ndarray(size - 7, "<u8", self.buffer, strides=(1,))
        hashes = mixed(length.astype(np.uint64) * _LENGTH ^ eight_from[start] & _LOW_BYTES[np.minimum(length, 8)])
        more, at = np.flatnonzero(length > 8), 8
        while len(more) and at < LONG_WORD:
            part = eight_from[start[more] + at] & _LOW_BYTES[np.minimum(length[more] - at, 8)]
            hashes[more] = mixed(hashes[more] * _NEXT ^ part)
            at += 8
            more = more[length[more] > at]
        for i in more:
            hashes[i] = xxhash.xxh3_64_intdigest(self.buffer[start[i] : start[i] + length[i]])
        return hashes

    def texts(self, which: np.ndarray) -> list[str]:
        """The pieces with these numbers."""
        start = self.start[which]
        return [self.buffer[a:b].decode() for a, b in zip(start.tolist(), (start + self.length[which]).tolist())]
