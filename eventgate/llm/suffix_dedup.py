"""Removing passages that stand more than once in a corpus, to the byte.

Every window of the given length belongs to a piece of text around an anchor that its own bytes choose, so equal windows
meet under one anchor, in whatever document they stand.  A first pass counts anchors; a second takes out only the pieces
whose anchor repeats.  Copies of a piece count as one.  Where an anchor has several different pieces, a suffix array over
them tells which of their windows repeat.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.batches import text_slices, texts_of, whole_groups
from eventgate.llm.hash_filter import hash_filter, passes
from eventgate.llm.repeated_windows import RunHashes, cut_pieces, repeated_windows, runs
from eventgate.llm.word_hashes import scramble
from eventgate.session import materialize

# Bytes of pieces that share a suffix array.
ARRAY_BYTES = 1 << 19
# Different pieces of one anchor that are compared in one task.  Beyond, they are cut into single windows, each of which
# is its own anchor, so that no group grows with the corpus.
MOST_VARIANTS = 4096
WHOLE = -1


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [text.encode() for text in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([len(each) for each in encoded], dtype=np.int64)


def _single_windows(data: np.ndarray, pieces: dict, chosen: np.ndarray, window: int) -> dict:
    """``pieces`` with the chosen ones replaced by their windows, one piece each."""
    first, last = pieces["first"][chosen], pieces["last"][chosen]
    count = last - first + 1
    at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    hashes = RunHashes(data).of(at, at + window)
    single = {"first": at, "last": at, "at": at, "anchor": hashes.view(np.int64),
              "piece": scramble(hashes + np.uint64(1)).view(np.int64)}
    return {name: np.concatenate([values[~chosen], single[name]]) for name, values in pieces.items()}


@F.pandas_udf(T.StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Kept bytes as text, without what is left of characters that were cut in two."""
    return kept.map(lambda data: data.decode(errors="ignore"), na_action="ignore")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 200,
                   most_variants: int = MOST_VARIANTS) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Texts count as UTF-8 bytes.  Every byte goes that stands in a run of ``window`` bytes which also starts anywhere
    else, in the same text or another; runs may overlap, and all are judged on the texts as given.  ``kept`` is what is
    left, as bytes, since a cut may fall inside a character; ``n_spans`` counts the stretches taken out.

    Null texts count as empty.  Texts shorter than ``window`` stay whole.  Repeated rows are copies of each other, so
    they lose every byte if they are long enough.  Null ids are allowed, an empty table gives an empty result, and other
    columns of ``docs`` are ignored.  ``window`` must be at least 32.
    """
    if window < 32:
        raise ValueError("window must be at least 32 bytes")
    spark = docs.sparkSession
    gram = window // 2
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))

    def count(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "text"):
            pieces = cut_pieces(*_joined(texts_of(batch, "text")), window, gram)
            order = np.lexsort((pieces["piece"], pieces["anchor"]))
            anchor, piece = pieces["anchor"][order], pieces["piece"][order]
            new = np.flatnonzero((np.diff(anchor, prepend=0) != 0) | (np.diff(piece, prepend=0) != 0) | (np.arange(len(order)) == 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[new]), pa.array(piece[new]), pa.array(np.diff(new, append=len(order)), pa.int64())],
                names=["anchor", "piece", "n"])

    # One exchange serves both groupings; slices have added up their own copies.
    anchors = materialize(
        texts.select("text").mapInArrow(count, "anchor long, piece long, n long").repartition("anchor")
        .groupBy("anchor", "piece").agg(F.sum("n").alias("n"))
        .groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("n").alias("n"))
        .where("n > 1").select("anchor", "variants"), "anchors")
    filters = spark.sparkContext.broadcast([hash_filter(anchors.where(F.col("variants") > least), "anchor")
                                            for least in (0, 1, most_variants)])

    def take_out(batches):
        import pyarrow as pa

        repeated, varied, crowded = filters.value
        for batch in text_slices(batches, "text"):
            data, ends = _joined(texts_of(batch, "text"))
            pieces = cut_pieces(data, ends, window, gram)
            keep = passes(pieces["anchor"], repeated)
            pieces = {name: values[keep] for name, values in pieces.items()}
            split = passes(pieces["anchor"], crowded)
            with_text = passes(pieces["anchor"], varied) & ~split
            if split.any():
                pieces = _single_windows(data, pieces, split, window)
                with_text = np.concatenate([with_text[~split], np.zeros(len(pieces["at"]) - (~split).sum(), bool)])
            order = np.lexsort((pieces["piece"], pieces["anchor"]))
            pieces = {name: values[order] for name, values in pieces.items()}
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(pieces["anchor"]) != 0) | (np.diff(pieces["piece"]) != 0)
            # The first of equal pieces carries their number and, where it is needed, the text.
            copies = np.zeros(len(order), np.int64)
            copies[new] = np.diff(np.flatnonzero(new), append=len(order))
            raw = data.tobytes()
            content = [raw[a:b + window] if told else None for a, b, told in
                       zip(pieces["first"].tolist(), pieces["last"].tolist(), (new & with_text[order]).tolist())]
            row = np.searchsorted(ends, pieces["first"], "right")
            begin = np.concatenate([[0], ends])[row]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(pieces["first"] - begin, pa.int32()),
                 pa.array(pieces["last"] - begin + window, pa.int32()), pa.array(pieces["anchor"]),
                 pa.array(pieces["piece"]), pa.array(copies), pa.array(pieces["at"] - pieces["first"], pa.int32()),
                 pa.array(content, pa.binary())],
                names=["key", "begin", "end", "anchor", "piece", "copies", "at", "content"])

    places = materialize(texts.select("key", "text").mapInArrow(
        take_out, "key long, begin int, end int, anchor long, piece long, copies long, at int, content binary")
        .withColumn("place", F.monotonically_increasing_id()), "places")
    # However often a piece stands in the corpus, one row with its text is compared.
    distinct = places.where("copies > 0").groupBy("anchor", "piece") \
        .agg(F.sum("copies").alias("copies"), F.min("at").alias("at"), F.min("place").alias("place"))
    told = places.where("content is not null").select("place", "content")

    def compare(batches):
        import pyarrow as pa

        for table in whole_groups(batches, "anchor", ARRAY_BYTES):
            table = table.combine_chunks()
            anchor, piece = table.column("anchor").to_numpy(), table.column("piece").to_numpy()
            new_anchor = np.diff(anchor, prepend=~anchor[0]) != 0
            copies = table.column("copies").to_numpy()
            group = np.cumsum(new_anchor)
            alone = np.bincount(group)[group] == 1
            whole = np.flatnonzero(alone & (copies > 1))
            out = [(anchor[whole], piece[whole], np.zeros(len(whole), np.int64), np.full(len(whole), WHOLE))]
            rows = np.flatnonzero(~alone)
            if len(rows):
                found = repeated_windows(table.column("content").take(pa.array(rows)).to_pylist(),
                                         table.column("at").to_numpy()[rows], copies[rows], window)
                for row, starts in zip(rows.tolist(), found):
                    begins, lasts = runs(starts)
                    out.append((np.full(len(begins), anchor[row]), np.full(len(begins), piece[row]), begins, lasts + window))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*out)],
                                             names=["anchor", "piece", "from", "to"])

    verdicts = distinct.join(told, "place", "left").select("anchor", "piece", "copies", "at", "content") \
        .repartition("anchor").sortWithinPartitions("anchor", "piece") \
        .mapInArrow(compare, "anchor long, piece long, `from` long, `to` long")
    spans = places.select("key", "begin", "end", "anchor", "piece") \
        .join(materialize(verdicts, "repeats"), ["anchor", "piece"]) \
        .select("key", F.struct((F.col("begin") + F.col("from")).cast("int").alias("begin"),
                                F.when(F.col("to") == WHOLE, F.col("end")).otherwise(F.col("begin") + F.col("to"))
                                .cast("int").alias("end")).alias("span")) \
        .groupBy("key").agg(F.collect_set("span").alias("spans"))  # repeated rows share a key and have the same spans

    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])

    def cut(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "text"):
            rows = []
            for text, spans in zip(texts_of(batch, "text"), batch.column("spans")):
                text, kept, at, removed = text.encode(), [], 0, 0
                if spans.is_valid:
                    begins, ends = (spans.values.field(name).to_numpy() for name in ("begin", "end"))
                    order = np.argsort(begins)
                    begins, ends = begins[order], np.maximum.accumulate(ends[order])
                    cuts = np.flatnonzero(begins[1:] > ends[:-1])
                    for begin, end in zip(begins[[0, *(cuts + 1)]].tolist(), ends[[*cuts, len(ends) - 1]].tolist()):
                        kept.append(text[at:begin])
                        at, removed = end, removed + 1
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), removed, kept))
            sizes, gone, spans, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], names=schema.names)

    return texts.join(spans, "key", "left").select("id", "text", "spans").mapInArrow(cut, schema) \
        .withColumnRenamed("id", id_col)
