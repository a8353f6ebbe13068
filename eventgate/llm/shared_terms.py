"""Scoring many term queries at once, computing what they have in common a single time.

Terms that the same queries hold, equally often, form one group with one sum a document.  A query is then a sequence of
groups, the most widely shared first, and queries that begin alike share the sums of their beginning.  So the sums form
a graph whose inner nodes serve all queries behind them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np


@dataclass
class SharedTerms:
    """``group`` has the group of each term.  Each level adds one group to sums of the level before: its rows are parent
    node, group, times, and ``done`` pairs queries with the node of the level that is their whole sum."""

    group: np.ndarray
    groups: int
    levels: list[np.ndarray]
    done: list[np.ndarray]

    @property
    def width(self) -> int:
        """Most sums held for a document at the same time."""
        return max([self.groups, *(len(level) for level in self.levels)])


def share_terms(query: np.ndarray, term: np.ndarray, times: np.ndarray) -> SharedTerms:
    """Finds the shared sets in rows of query, term and how often the query holds it; terms are numbered from 0."""
    order = np.lexsort([query, term])
    query, term, times = query[order], term[order], times[order]
    ends = np.searchsorted(term, np.arange(term.max(initial=-1) + 2))
    holders: dict[bytes, int] = {}
    group = np.array([holders.setdefault(query[a:b].tobytes() + times[a:b].tobytes(), len(holders))
                      for a, b in zip(ends, ends[1:])], np.int64)
    parts = set(zip(query.tolist(), group[term].tolist(), times.tolist()))
    shared = Counter((number, often) for _, number, often in parts)
    of_query = defaultdict(list)
    for one, number, often in parts:
        of_query[one].append((-shared[number, often], number, often))

    levels: list[dict] = []
    done: list[list] = []
    for one, held in of_query.items():
        node = 0
        for depth, (_, number, often) in enumerate(sorted(held)):
            if depth == len(levels):
                levels.append({})
                done.append([])
            node = levels[depth].setdefault((node, number, often), len(levels[depth]))
        done[depth].append((one, node))
    return SharedTerms(group, len(holders), [np.array(list(level), np.int64) for level in levels],
                       [np.array(each, np.int64).reshape(-1, 2) for each in done])


def combine(shared: SharedTerms, sums: np.ndarray, queries: int) -> np.ndarray:
    """Sums of every query (rows) in every document (columns), from the sums of the groups."""
    out = np.zeros((queries, sums.shape[1]), np.int64)
    before = np.zeros((1, sums.shape[1]), np.int64)
    for level, done in zip(shared.levels, shared.done):
        parent, group, times = level.T
        before = before[parent] + times[:, None] * sums[group]
        out[done[:, 0]] = before[done[:, 1]]
    return out
