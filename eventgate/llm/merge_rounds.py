"""Byte-pair merges of many words at once, in rounds over flat arrays.

In every round each word looks for its best pair of neighbours and merges it, all words at once.  Finished words leave the
arrays, and the rounds end when no pair is left.
"""

from __future__ import annotations

import numpy as np

NO_PAIR = np.int32(2**31 - 1)


class MergePairs:
    """What each pair of symbols merges to (``pairs``: left and right to result), and the ``rank`` of every symbol: the
    least rank merges first, and of equal ones the leftmost."""

    def __init__(self, pairs: dict[tuple[int, int], int], rank: np.ndarray):
        self.size, self.rank = len(rank), rank
        sides = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.keys = sides[:, 0] * self.size + sides[:, 1]
        self.result = np.array([pairs[left, right] for left, right in sides.tolist()], np.int32)
        # Symbols that may merge on before other places of the same rank do: those merge one place at a time.
        self.hasty = np.zeros(self.size, bool)
        for side in sides.T:
            self.hasty[side[rank[self.result] <= rank[side]]] = True

    def made(self, symbols: np.ndarray, last: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the symbols at the places ``at`` make with the next ones, or -1."""
        made = np.full(len(at), -1, np.int32)
        paired = np.flatnonzero(~last[at])
        if len(paired) and len(self.keys):
            left = at[paired]
            keys = symbols[left].astype(np.int64) * self.size + symbols[left + 1]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            made[paired] = np.where(self.keys[place] == keys, self.result[place], -1)
        return made

    def merge(self, symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges until no pair remains.  ``last`` marks the last symbol of each word.  Returns for every symbol left the
        place of its first part, in order, and the symbol."""
        place = np.arange(len(symbols))
        done_at, done = [place[:0]], [symbols[:0]]
        last = last.copy()
        symbols = symbols.copy()
        made = self.made(symbols, last, place)
        while len(symbols):
            ranks = np.where(made < 0, NO_PAIR, self.rank[made])
            first = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
            sizes = np.diff(first, append=len(symbols))
            best = np.minimum.reduceat(ranks, first)
            finished = np.repeat(best == NO_PAIR, sizes)
            done_at.append(place[finished])
            done.append(symbols[finished])
            # Of overlapping places every second one merges, from the left.
            at = np.flatnonzero((ranks == np.repeat(best, sizes)) & ~finished)
            new_run = np.diff(at, prepend=-2) != 1
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            chosen = (np.arange(len(at)) - run_start) % 2 == 0
            # A word with a hasty symbol merges its leftmost place only.
            single = self.hasty[made[at]]
            if single.any():
                word = np.searchsorted(first, at, "right")
                wary = np.zeros(len(first) + 1, bool)
                wary[word[single]] = True
                chosen &= ~wary[word] | (np.diff(word, prepend=0) != 0)
            at = at[chosen]
            symbols[at] = made[at]
            last[at] = last[at + 1]
            keep = ~finished
            keep[at + 1] = False
            # Only a merged symbol and the one before it have a new neighbour.
            changed = np.zeros(len(symbols) + 1, bool)
            changed[at] = True
            changed = changed[:-1][keep]
            changed[:-1] |= changed[1:]
            symbols, last, place, made = symbols[keep], last[keep], place[keep], made[keep]
            changed = np.flatnonzero(changed)
            made[changed] = self.made(symbols, last, changed)
        at = np.concatenate(done_at)
        order = np.argsort(at, kind="stable")
        return at[order], np.concatenate(done)[order]
