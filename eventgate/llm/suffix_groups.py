"""Suffix arrays by linear grouping.

Suffixes are first grouped by their Lyndon prefix.  Groups are taken in descending order; the previous smaller suffix
of a member is the nearest position to its left that no group taken so far holds, and it moves to a new group right
above its own, as its prefix has just grown.  The final order then follows from the groups alone: every placed suffix
places those whose next smaller suffix it is, each at the front of its group.  No group is sorted or renamed.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of non-negative integers, in ascending order."""
    count = len(symbols)
    if not count:
        return np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    cuts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    members = [each.tolist() for each in np.split(order, cuts[1:])]
    group = np.repeat(np.arange(len(cuts)), np.diff(cuts, append=count))[np.argsort(order)].tolist()
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    # Positions that are in no group taken so far, as a linked list with an end mark at -1 (the last element).
    left, right = list(range(-1, count)), [*range(1, count + 1), 0]
    previous = left  # a position's left neighbour stays as it was when the position was taken
    current = len(members) - 1
    while current >= 0:
        own = members[current] = [s for s in members[current] if group[s] == current]
        pointed: dict[int, int] = {}
        for s in own:
            before, after = left[s], right[s]
            left[after], right[before] = before, after
            pointed[before] = pointed.get(before, 0) + 1
        pointed.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for s, times in pointed.items():
            moved.setdefault((-times, group[s]), []).append(s)
        for times, old in sorted(moved) if len(moved) > 1 else moved:
            new, higher = len(members), above[old]
            members.append(moved[times, old])
            for s in members[new]:
                group[s] = new
            below.append(old)
            above.append(higher)
            below[higher], above[old] = new, new
        current = below[current]
    place, start, lowest = [0] * len(members), 0, 0
    while lowest != -1:
        place[lowest] = start
        start += len(members[lowest])
        lowest = above[lowest]
    out, placed = [0] * count, bytearray(count)
    following = count
    for i in range(-1, count):
        s = (following if i < 0 else out[i]) - 1
        while s >= 0 and not placed[s]:
            placed[s] = 1
            at = place[group[s]]
            out[at] = s
            place[group[s]] = at + 1
            s = previous[s]
    return np.array(out)
