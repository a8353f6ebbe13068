"""Longest common extensions in an integer sequence, from a difference cover.

Only suffixes at cover positions are sorted.  The cover is chosen so that any two positions reach a pair of sorted
suffixes within a few steps: those steps are compared word by word, and the rest is a range minimum over the common
prefixes of neighbouring sorted suffixes.
"""

from __future__ import annotations

import numpy as np

ROOT = 8
SPAN = ROOT * ROOT  # the cover repeats after this many positions
COVER = np.unique([*range(ROOT), *range(0, SPAN, ROOT)])
# For each difference of two positions a cover position whose partner is in the cover as well.
MEETING = np.array([next(x for x in COVER if (x + difference) % SPAN in COVER) for difference in range(SPAN)])


def common_steps(codes: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int = 1) -> np.ndarray:
    """How many codes agree from each ``a`` and ``b`` on, in steps of 1 or -1, up to ``limit``."""
    length = np.zeros(len(a), np.int64)
    active = np.flatnonzero(limit > 0)
    k = 0
    while len(active):
        active = active[codes[a[active] + k * step] == codes[b[active] + k * step]]
        k += 1
        length[active] = k
        active = active[limit[active] > k]
    return length


class ExtensionIndex:
    """Answers how far the suffixes at two different positions of ``codes`` agree.

    Every part of ``codes`` that extensions must not leave ends with a code that occurs nowhere else.
    """

    def __init__(self, codes: np.ndarray):
        size = len(codes)
        self.codes = np.concatenate([codes, np.full(SPAN, codes.min(initial=0) - 1, codes.dtype)])
        at = np.flatnonzero(np.isin(np.arange(size) % SPAN, COVER))
        self.sample = np.full(size, -1, np.int64)
        self.sample[at] = np.arange(len(at))
        # Rank by the first SPAN codes, then by twice as many, until no two suffixes are equal.
        blocks = np.ascontiguousarray(self.codes[at[:, None] + np.arange(SPAN)]).view(f"V{SPAN * codes.itemsize}").ravel()
        levels = [np.unique(blocks, return_inverse=True)[1].astype(np.int64)]
        while len(at) and levels[-1].max() < len(at) - 1:
            later = at + (SPAN << len(levels) - 1)
            behind = np.where(later < size, levels[-1][self.sample[np.minimum(later, size - 1)]], -1)
            levels.append(np.unique(levels[-1] * (len(at) + 1) + behind + 1, return_inverse=True)[1])
        self.rank = levels[-1]

        order = np.argsort(self.rank)
        a, b = at[order[:-1]], at[order[1:]]
        length = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            rank = levels[level]
            length += np.where(rank[self.sample[a + length]] == rank[self.sample[b + length]], SPAN << level, 0)
        length += common_steps(self.codes, a + length, b + length, np.full(len(a), SPAN))
        # Row k holds the least value of every 2^k neighbours.
        self.least = [length]
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            row, width = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(row[:-width], row[width:]))

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        near = (MEETING[(b - a) % SPAN] - a) % SPAN
        length = common_steps(self.codes, a, b, near)
        far = np.flatnonzero(length == near)
        x, y = (self.rank[self.sample[side[far] + near[far]]] for side in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            row = self.least[k]
            length[far[here]] += np.minimum(row[low[here]], row[high[here] - (1 << k)])
        return length
