"""A bit-sliced index over a block of integer vectors.

Every component is cut to a few bits, and each of these bits becomes a bit map over the block's rows.  Bit maps
are added like binary numbers, so a weighted sum of components comes out as bit maps again, for all rows at once.
The largest sums are found from the most significant bit map down.  What the cut lost is bounded, and rows that
the bound leaves open are scored exactly.
"""

from __future__ import annotations

import numpy as np

COMPONENT_BITS = 6
WEIGHT_BITS = 4


def _count(bits: np.ndarray) -> int:
    return int(np.bitwise_count(bits).sum())


class BitSlices:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        """``ids`` ascending; ``vectors`` has a row of 64-bit integers for each."""
        self.ids, self.vectors = ids, vectors
        count = len(ids)
        self.low = vectors.min(axis=0)
        above = vectors - self.low
        self.shift = max(0, int(above.max()).bit_length() - COMPONENT_BITS)
        cut = above >> self.shift
        self.middle = self.low + ((1 << self.shift) - 1) / 2
        near = self.middle + (cut << self.shift)
        self.largest = float(np.sqrt((near ** 2).sum(axis=1).max()))
        self.lost = float(np.sqrt(((vectors - near) ** 2).sum(axis=1).max()))
        bits = cut.T[:, None, :] >> np.arange(COMPONENT_BITS)[:, None] & 1
        packed = np.packbits(bits.astype(bool), axis=2, bitorder="little")
        packed = np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)
        self.rows = np.packbits(np.arange(packed.shape[2] * 64) < count, bitorder="little").view(np.uint64)
        # One table: the slices of every component, then those of its complement for negative weights.
        self.table = np.concatenate([packed, ~packed & self.rows]).reshape(-1, packed.shape[2])

    def _sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Bit maps, least significant first, of the sum of |weight| times the component or its complement."""
        dimension = len(weights)
        first = (np.arange(dimension) + np.where(weights < 0, dimension, 0)) * COMPONENT_BITS
        size = np.abs(weights)
        columns = [[] for _ in range(COMPONENT_BITS + WEIGHT_BITS - 1)]
        for digit in range(WEIGHT_BITS):
            own = first[size >> digit & 1 == 1]
            for bit in range(COMPONENT_BITS):
                columns[digit + bit].append(own + bit)
        out, carried, place = [], np.zeros((0, self.table.shape[1]), np.uint64), 0
        while place < len(columns) or len(carried):
            here = np.concatenate([self.table[np.concatenate(columns[place])], carried]) if place < len(columns) else carried
            carries = []
            while len(here) > 1:
                triples = len(here) // 3 * 3
                if triples:
                    a, b, c = here[0:triples:3], here[1:triples:3], here[2:triples:3]
                    either = a ^ b
                    carries.append(a & b | c & either)
                    here = np.concatenate([either ^ c, here[triples:]])
                else:
                    carries.append(here[:1] & here[1:])
                    here = here[:1] ^ here[1:]
            out.append(here[0] if len(here) else np.zeros_like(self.rows))
            carried = np.concatenate(carries) if carries else carried[:0]
            place += 1
        return out

    def _top(self, slices: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
        """Rows that surely belong to the ``k`` largest sums, and all that tie with the last of them."""
        sure, open_ = np.zeros_like(rows), rows
        for bits in reversed(slices):
            with_bit = open_ & bits
            found = _count(sure) + _count(with_bit)
            if found >= k:
                open_ = with_bit
            else:
                sure, open_ = sure | with_bit, open_ & ~bits
        return sure | open_

    def _at_least(self, slices: list[np.ndarray], rows: np.ndarray, limit: int) -> np.ndarray:
        if limit <= 0:
            return rows
        if limit >> len(slices):
            return np.zeros_like(rows)
        more, equal = np.zeros_like(rows), rows
        for place in reversed(range(len(slices))):
            if limit >> place & 1:
                equal = equal & slices[place]
            else:
                more, equal = more | equal & slices[place], equal & ~slices[place]
        return more | equal

    def _positions(self, bits: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best rows but ``query_id``; ties go to the smaller id."""
        own = int(np.searchsorted(self.ids, query_id))
        rows = self.rows
        if own < len(self.ids) and self.ids[own] == query_id:
            rows = rows.copy()
            rows[own // 64] &= ~np.uint64(1 << own % 64)
        unit = max(float(np.abs(query).max()) / ((1 << WEIGHT_BITS) - 1), 1e-9)
        weights = np.rint(query / unit).astype(np.int64)
        slices = self._sum(weights)
        first = self._positions(self._top(slices, rows, k))[:4 * k]
        if len(first) >= k:
            # The k-th best exact score among likely rows is a floor; a row below it by more than the loss is out.
            floor = np.sort(self.vectors[first] @ query)[-k]
            loss = self.lost * np.linalg.norm(query) + self.largest * np.linalg.norm(query - weights * unit) + 1
            base = weights @ self.middle - (((1 << COMPONENT_BITS) - 1 << self.shift) * -weights[weights < 0].sum())
            limit = np.ceil(((floor - loss) / unit - base) / (1 << self.shift) - 1e-6)
            rows = self._at_least(slices, rows, int(limit))
        at = self._positions(rows)
        scores = self.vectors[at] @ query
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][best], scores[best]
