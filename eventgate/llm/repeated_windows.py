"""Byte windows of a fixed length: cutting texts into pieces that can be compared apart, and finding the windows that
repeat among pieces with a suffix array."""

from __future__ import annotations

import numpy as np

from eventgate.llm.suffix_groups import suffix_array
from eventgate.llm.word_hashes import BYTE_VALUES, STEP, scramble

# A piece is read in cells of eight bytes, counted from its anchor.
CELL = 8
# Low bits of a hash that make room for a place.  Always as many, so that a window has one anchor in whatever batch it is.
PLACE_BITS = 32
STEP_BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The powers of ``base`` from 0, modulo 2^64."""
    factors = np.full(count, base)
    factors[:1] = 1
    return np.cumprod(factors)


class RunHashes:
    """64-bit hashes of any runs of bytes of one array, wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * _powers(STEP, len(data)))])
        self.back = _powers(STEP_BACK, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def rolling(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` bytes."""
        count = max(0, len(self.sums) - length)
        return scramble((self.sums[length:] - self.sums[:count]) * self.back[:count])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    forward = np.minimum.accumulate(padded, axis=1).reshape(-1)
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(backward[:count], forward[width - 1:width - 1 + count])


def cut_pieces(data: np.ndarray, ends: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Cut texts, given as bytes one after another with their ``ends``, into runs of windows.

    A window's anchor is the run of ``gram`` bytes in it with the least hash, the first of equals.  It depends on the
    window alone, so equal windows have equal anchors at one distance.  Successive windows with the anchor at one
    place form a piece: windows ``first`` to ``last``, with the hash of the ``anchor``, its place ``at``, and the hash
    of the whole ``piece``.
    """
    runs_of = RunHashes(data)
    hashes = runs_of.rolling(gram)
    spread = window - gram + 1
    if len(hashes) < spread:
        return {name: np.zeros(0, np.int64) for name in ("first", "last", "at", "anchor", "piece")}
    bits = np.uint64(PLACE_BITS)
    marked = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    at = (_sliding_least(marked, spread) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = text[:len(at)] == text[window - 1:window - 1 + len(at)]
    new = inside & (np.diff(at, prepend=-1) != 0)
    new[1:] |= inside[1:] & ~inside[:-1]
    first = np.flatnonzero(new)
    # A piece ends where the next begins, or before the windows that reach into the next text.
    stop = np.flatnonzero(np.diff(np.append(inside, False).astype(np.int8), prepend=0) == -1)
    last = np.minimum(np.append(first[1:], len(at)), stop[np.searchsorted(stop, first, "right")]) - 1 if len(first) else first
    return {"first": first, "last": last, "at": at[first], "anchor": hashes[at[first]].view(np.int64),
            "piece": runs_of.of(first, last + window).view(np.int64)}


def repeated_windows(pieces: list[bytes], anchors_at: np.ndarray, copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each piece the starts of those of its windows that occur more than once, counting ``copies``.

    The pieces' cells go through one suffix array.  Suffixes that agree on as many cells as lie in every window stand
    next to each other; the bytes that a window has besides them, fewer than two cells, are compared last.
    """
    core = (window - CELL + 1) // CELL  # whole cells inside a window, wherever it starts
    sizes = np.array([len(piece) for piece in pieces])
    phase = anchors_at % CELL
    cells = (sizes - phase) // CELL
    offsets = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces) + bytes(2 * CELL), np.uint8)
    # Place of each cell in the data; every piece ends with a separator below all cells.
    piece = np.repeat(np.arange(len(pieces)), cells + 1)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(cells + 1) - cells - 1, cells + 1)
    separator = within == cells[piece]
    byte = offsets[piece] + phase[piece] + within * CELL
    value = data[np.minimum(byte, len(data) - CELL)[:, None] + np.arange(CELL)].view(np.uint64)[:, 0]
    symbols = np.unique(value, return_inverse=True)[1] + 1
    symbols[separator] = 0
    suffixes = suffix_array(symbols)
    long = within + core <= cells[piece]
    suffixes = suffixes[long[suffixes]]
    if not len(suffixes):
        return [np.zeros(0, np.int64)] * len(pieces)
    same = np.ones(len(suffixes) - 1, bool)
    for shift in range(core):
        same &= symbols[suffixes[1:] + shift] == symbols[suffixes[:-1] + shift]
    alike = np.concatenate([[0], np.cumsum(~same)])
    weight = np.bincount(alike, copies[piece[suffixes]])
    keep = weight[alike] > 1
    suffixes, alike = suffixes[keep], alike[keep]
    rest = window - core * CELL
    own, start_of_core = piece[suffixes], byte[suffixes]
    found_piece, found_start = [], []
    for before in range(CELL):
        start = start_of_core - before
        fits = np.flatnonzero((start >= offsets[own]) & (start + window <= offsets[own] + sizes[own]))
        if not len(fits):
            continue
        start = start[fits]
        places = np.concatenate([np.arange(before), np.arange(window - rest + before, window)])
        edge = np.zeros((len(fits), 2 * CELL), np.uint8)
        edge[:, :rest] = data[start[:, None] + places]
        low, high = edge.view(np.uint64).T
        order = np.lexsort((low, high, alike[fits]))
        different = np.zeros(len(order), bool)
        for column in (low, high, alike[fits]):
            different[1:] |= column[order][1:] != column[order][:-1]
        number = np.cumsum(different)
        again = order[np.bincount(number, copies[own[fits][order]])[number] > 1]
        found_piece.append(own[fits][again])
        found_start.append((start - offsets[own[fits]])[again])
    if not found_piece:
        return [np.zeros(0, np.int64)] * len(pieces)
    found_piece, found_start = np.concatenate(found_piece), np.concatenate(found_start)
    order = np.lexsort((found_start, found_piece))
    return np.split(found_start[order], np.searchsorted(found_piece[order], np.arange(1, len(pieces))))


def runs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers in an ascending array."""
    cuts = np.flatnonzero(np.diff(numbers) > 1)
    return numbers[np.concatenate([[0], cuts + 1])] if len(numbers) else numbers, \
        numbers[np.concatenate([cuts, [len(numbers) - 1]])] if len(numbers) else numbers
