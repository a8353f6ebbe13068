"""Walking Arrow batches of texts in slices of bounded size, and per-task caches with a fixed capacity."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task: arrays over it take some 50 bytes per byte.  A longer single text forms a slice of
# its own.
SLICE_BYTES = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``max_bytes`` together, so that memory
    follows bytes, not row counts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.Table]:
    """Join sorted record batches into tables that hold all rows of every value of ``column`` they hold, each of
    about ``max_bytes`` unless one value alone takes more."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            values = part.column(column).to_numpy()
            if size > max_bytes:
                last = waiting[-1].column(column)[-1].as_py()
                cut = int(np.argmax(values != last)) if (values != last).any() else len(values)
                waiting.append(part.slice(0, cut))
                part = part.slice(cut)
                if part.num_rows:
                    yield pa.Table.from_batches(waiting)
                    waiting, size = [], 0
            if part.num_rows:
                waiting.append(part)
                size += part.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


class PieceCache:
    """Remembers the result for each distinct piece of text, computed in bulk, up to a fixed number."""

    def __init__(self, compute: Callable[[list], list], capacity: int = 400_000):
        self.known: dict = {}
        self.compute = compute
        self.capacity = capacity

    def lookup(self, documents: list[list[str]]) -> Callable:
        """A function from piece to result that is complete for the pieces of ``documents``."""
        pieces = set().union(*documents)
        missing = pieces.difference(self.known)
        if len(self.known) + len(missing) > self.capacity:
            # What these documents use again is likely frequent and stays.
            self.known = {piece: self.known[piece] for piece in pieces - missing}
        if missing:
            missing = list(missing)
            self.known.update(zip(missing, self.compute(missing)))
        return self.known.__getitem__
