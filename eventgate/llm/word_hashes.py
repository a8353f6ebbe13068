"""Words of many texts at once as arrays: byte positions, documents and 64-bit hashes.

A word is a run of ASCII letters, digits and characters beyond ASCII; A to Z count as lower case.  Everything
works on UTF-8 bytes, where the bytes of characters beyond ASCII are exactly those from 0x80.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(values: np.ndarray) -> np.ndarray:
    """A 64-bit mix in which every input bit reaches every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Words:
    """Words of a list of texts.  ``first`` has each text's first word and, at its end, the number of words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text(self, begin: int, end: int) -> list[str]:
        return [self.data[a:b].decode() for a, b in zip(self.starts[begin:end].tolist(), self.ends[begin:end].tolist())]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, and the first word of each."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        combined = self.hashes[:count].copy()
        for shift in range(1, size):
            combined = combined * STEP + self.hashes[shift:shift + count]
        left = np.repeat(self.first[1:], np.diff(self.first))  # end of the text that a word belongs to
        at = np.flatnonzero(np.arange(count) + size <= left[:count])
        return scramble(combined[at] + np.uint64(size)), at


def split_words(texts: list[str]) -> Words:
    raw = ("\n".join(texts) + "\n").encode()
    data = LOWER[np.frombuffer(raw, np.uint8)]
    inside = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    ends_of_texts = np.cumsum([len(text.encode()) + 1 for text in texts])
    first = np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])
    if not len(starts):
        return Words(data.tobytes(), starts, ends, first, np.zeros(0, np.uint64))
    # Polynomial in the byte's place within its word, so that a word hashes alike wherever it stands.
    lengths = ends - starts
    at = np.flatnonzero(inside)
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(), STEP))
    sums = np.add.reduceat(BYTE_VALUES[data[at]] * powers[place], np.cumsum(lengths) - lengths)
    return Words(data.tobytes(), starts, ends, first, scramble(sums))
