"""Runs of words that repeat with a fixed period, such as a phrase said over and over.

A run of period q keeps agreeing with itself q words on for at least three periods, so it meets a grid of that width.
Summed over all periods, the grids have about n log n points, and each point needs two extensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.batches import text_slices
from eventgate.llm.common_extension import SPAN, ExtensionIndex, common_steps

SHORTEST = 6  # words of the shortest run
REPEATS = 4  # a run holds its period at least this many times
GRID_POINTS = 1 << 20  # handled at once


def shortest_run(period: np.ndarray) -> np.ndarray:
    return np.maximum(SHORTEST, REPEATS * period)


def grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of every grid point in texts of ``sizes`` words."""
    periods = np.where(sizes >= SHORTEST, sizes // REPEATS, 0)
    ends = np.cumsum(periods)
    start = 0
    total = int(ends[-1]) if len(ends) else 0
    while start < total:
        # A pair of text and period has fewer points than the text has words.
        pairs = np.arange(start, min(total, start + GRID_POINTS))
        text = np.searchsorted(ends, pairs, "right")
        period = pairs - (ends - periods)[text] + 1
        width = shortest_run(period) - period
        points = -(-(sizes[text] - period) // width)
        upto = np.cumsum(points)
        taken = max(1, int(np.searchsorted(upto, GRID_POINTS, "right")))
        text, period, width, points, upto = (each[:taken] for each in (text, period, width, points, upto))
        nth = np.arange(upto[-1]) - np.repeat(upto - points, points)
        yield np.repeat(text, points), nth * np.repeat(width, points), np.repeat(period, points)
        start += taken


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs as rows of text, start, length and period, in that order.

    ``codes`` holds the word numbers of all texts one after another, ``sizes`` the words of each text.
    """
    found, long_texts = search(codes, sizes, None)
    if len(long_texts):
        # These texts agree with themselves over more words than are compared one by one.
        inside = np.isin(np.repeat(np.arange(len(sizes)), sizes), long_texts)
        again = search(codes[inside], sizes[long_texts], ExtensionIndex)[0]
        again[:, 0] = long_texts[again[:, 0]]
        found = np.concatenate([found[~np.isin(found[:, 0], long_texts)], again])
    return found[np.lexsort(found.T[::-1])]


def search(codes: np.ndarray, sizes: np.ndarray, index_type: type | None) -> tuple[np.ndarray, np.ndarray]:
    """Runs found, and the texts that have extensions of ``SPAN`` words or more, which only an index can follow."""
    count = len(sizes)
    text_of = np.repeat(np.arange(count), sizes)
    # Every text ends with a code of its own, and one more stands in front of the first.
    first = np.cumsum(sizes) - sizes + np.arange(count) + 1
    place = np.arange(len(codes)) + text_of + 1
    flat = np.empty(len(codes) + count + 1, np.int32)
    flat[place] = codes
    flat[[0, *(first + sizes)]] = -1 - np.arange(count + 1)
    if index_type:
        # The same texts backwards, so that extensions to the left are extensions as well.
        backwards = flat[::-1].copy()
        backwards[backwards < 0] -= count + 1
        index = index_type(np.concatenate([flat, backwards]))
        mirror = 2 * len(flat) - 1
    rows, long_texts = [np.zeros((0, 4), np.int64)], []
    for text, at, period in grid(sizes):
        a = first[text] + at
        same = np.flatnonzero(flat[a] == flat[a + period])
        text, at, period, a = text[same], at[same], period[same], a[same]
        if index_type:
            right = index.extension(a, a + period)
            left = index.extension(mirror - a - period + 1, mirror - a + 1)
        else:
            limit = np.full(len(a), SPAN)
            right = common_steps(flat, a, a + period, limit)
            left = common_steps(flat, a - 1, a + period - 1, limit, -1)
            long_texts.append(np.unique(text[np.maximum(left, right) == SPAN]))
        length = left + right + period
        rows.append(np.stack([text, at - left, length, period], 1)[length >= shortest_run(period)])
        # A stretch keeps its smallest period.
        rows = [smallest_periods(np.concatenate(rows))]
    return rows[0], np.unique(np.concatenate(long_texts)) if long_texts else np.zeros(0, np.int64)


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.any(np.diff(runs[:, :3], axis=0, prepend=-1), axis=1)]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``runs`` (start, length and period in words, by start and then
    period) and ``collapsed``, the text with the first period of each run only.

    Words are parted by ASCII white space and compared byte by byte; ``collapsed`` joins them by one blank.  A run has at
    least 6 words and 4 periods, keeps its smallest period and cannot be extended.  Null and empty texts have no words
    and collapse to an empty text.  Repeated rows are judged each on its own, an empty table gives no rows, and other
    columns are ignored.
    """
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])

    def find(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "text"):
            words = [(text or b"").split() for text in batch.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.array([len(each) for each in words])
            all_words = [word for each in words for word in each]
            codes = pa.array(all_words, pa.binary()).dictionary_encode().indices.to_numpy()
            found = find_runs(codes, sizes)
            text, start, length, period = found.T
            ends = np.searchsorted(text, np.arange(len(words) + 1))
            for i in np.unique(text).tolist():
                # Words behind the first period of any run go.
                cover = np.zeros(sizes[i] + 1, np.int64)
                here = slice(ends[i], ends[i + 1])
                np.add.at(cover, start[here] + period[here], 1)
                np.add.at(cover, start[here] + length[here], -1)
                words[i] = [word for word, over in zip(words[i], np.cumsum(cover).tolist()) if not over]
            runs = pa.StructArray.from_arrays([pa.array(each) for each in (start, length, period)],
                                              names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                 pa.array([b" ".join(each).decode() for each in words], pa.string())], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(find, schema)
