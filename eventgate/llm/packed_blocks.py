"""Patched frame-of-reference blocks for arrays of unsigned 32-bit integers.

A block of 256 values is stored as its minimum and the differences to it, packed at the width that a chosen
percentile of them fits; the few wider ones are stored whole in an exception list.  The byte start of every
block is returned beside the data, so that any block can be read alone.

Layout of a block: minimum (4 bytes), width in bits (1), number of exceptions (2), packed differences
(32 bytes a bit of width), positions of exceptions (1 each), their differences (4 each).  Little-endian.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
HEADER = np.dtype([("minimum", "<u4"), ("width", "u1"), ("exceptions", "<u2")])


def _bytes_at(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _exception_places(exceptions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every exception its block and its rank within the block."""
    block = np.repeat(np.arange(len(exceptions)), exceptions)
    return block, np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)


def pack(values: np.ndarray, percentile: float = 95) -> tuple[bytes, np.ndarray]:
    """The packed bytes of ``values`` and the byte start of each block."""
    count = len(values)
    if not count:
        return b"", np.zeros(0, np.int64)
    blocks = np.pad(values.astype("<u4"), (0, -count % BLOCK), mode="edge").reshape(-1, BLOCK)
    header = np.zeros(len(blocks), HEADER)
    header["minimum"] = blocks.min(axis=1)
    delta = blocks - header["minimum"][:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    width = np.frexp(np.partition(delta, rank, axis=1)[:, rank].astype(float))[1]
    wide = delta >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    header["width"], header["exceptions"] = width, wide.sum(axis=1)
    many = header["exceptions"].astype(np.int64)
    ends = np.cumsum(HEADER.itemsize + BLOCK // 8 * width.astype(np.int64) + 5 * many)
    starts = np.concatenate([[0], ends[:-1]])
    out = np.zeros(ends[-1], np.uint8)
    out[_bytes_at(starts, HEADER.itemsize)] = header.view(np.uint8).reshape(-1, HEADER.itemsize)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(delta[own].view(np.uint8).reshape(-1, 4), axis=1, count=int(w), bitorder="little")
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        out[_bytes_at(starts[own] + HEADER.itemsize, packed.shape[1])] = packed
    block, place = _exception_places(many)
    lists = (starts + HEADER.itemsize + BLOCK // 8 * width)[block]
    out[lists + place] = np.nonzero(wide)[1]
    out[_bytes_at(lists + many[block] + 4 * place, 4)] = delta[wide].view(np.uint8).reshape(-1, 4)
    return out.tobytes(), starts


def unpack(data: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` values of the blocks that begin at ``starts``."""
    if not count:
        return np.zeros(0, "<u4")
    raw = np.frombuffer(data, np.uint8)
    header = raw[_bytes_at(starts, HEADER.itemsize)].reshape(-1).view(HEADER)
    width, many = header["width"].astype(np.int64), header["exceptions"].astype(np.int64)
    delta = np.zeros((len(starts), BLOCK), "<u4")
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        packed = raw[_bytes_at(starts[own] + HEADER.itemsize, BLOCK // 8 * int(w))]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, int(w))
        full = np.packbits(bits, axis=1, bitorder="little")
        delta[own] = np.pad(full, ((0, 0), (0, 4 - full.shape[1]))).view("<u4").reshape(-1, BLOCK)
    block, place = _exception_places(many)
    lists = (starts + HEADER.itemsize + BLOCK // 8 * width)[block]
    wide = raw[_bytes_at(lists + many[block] + 4 * place, 4)].reshape(-1).view("<u4")
    delta[block, raw[lists + place]] = wide
    return (delta + header["minimum"][:, None]).reshape(-1)[:count]
