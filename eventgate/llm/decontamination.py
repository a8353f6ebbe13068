"""Benchmark passages inside documents.

An item's windows are its runs of 13 words.  A window can only occur where its rarest shingle occurs, so each
window is represented by that one shingle: documents look up their shingles in a filter of fixed size, and what
passes joins the windows by hash.  Position and length bound the place where the window would stand, and the
words there are compared one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.functions.frames import broadcast_if_small
from eventgate.llm.batches import text_slices, texts_of
from eventgate.llm.hash_filter import hash_filter, passes
from eventgate.llm.word_hashes import split_words
from eventgate.session import materialize

SHINGLE_WORDS = 3
BROADCAST_WINDOWS = 50_000


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """(words, shingles, items): every distinct window with the hashes of its shingles and the items that hold it."""
    schema = T.StructType([
        T.StructField("item", items.schema[id_col].dataType), T.StructField("words", T.ArrayType(T.StringType())),
        T.StructField("shingles", T.ArrayType(T.LongType()))])

    def windows(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "text", 1 << 18):
            words = split_words(texts_of(batch, "text"))
            ids, item, held, hashed = batch.column("item").to_pylist(), [], [], []
            for i, (begin, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                length = min(window_words, end - begin)
                size = min(SHINGLE_WORDS, length)
                if not length:
                    continue
                own = split_words([" ".join(words.text(begin, end))]).shingles(size)[0].view(np.int64)
                texts = words.text(begin, end)
                for start in range(end - begin - length + 1):
                    item.append(ids[i])
                    held.append(texts[start:start + length])
                    hashed.append(own[start:start + length - size + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, batch.column("item").type), pa.array(held, pa.list_(pa.string())),
                 pa.array(hashed, pa.list_(pa.int64()))], names=schema.names)

    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).mapInArrow(windows, schema)
    return rows.groupBy("words", "shingles").agg(F.collect_set("item").alias("items"))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window_words: int = 13) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``items`` (ids of the items with occurring windows, in no fixed order).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.  Null and empty
    texts have no words, hence no windows and no hits.  Items with a null id take part but are not listed.
    Repeated rows count as documents of their own, an empty benchmark gives no hits, an empty ``docs`` no rows, and
    other columns of both tables are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    windows = materialize(benchmark_windows(items, item_id_col, item_text_col, window_words)
                          .withColumn("window", F.monotonically_increasing_id()), "benchmark-windows")
    sizes = [row["size"] for row in windows.select(
        F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect()]
    placed = windows.select("window", F.posexplode("shingles").alias("offset", "shingle"))
    all_known = spark.sparkContext.broadcast(hash_filter(placed, "shingle"))

    def count(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "text"):
            words = split_words(texts_of(batch, "text"))
            for size in sizes:
                hashes = words.shingles(size)[0]
                found, times = np.unique(hashes[passes(hashes, all_known.value)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())],
                                                 names=["shingle", "n"])

    counts = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    # A window with a shingle that no document holds occurs nowhere; the others keep their rarest shingle.
    rarest = placed.join(counts, "shingle", "left").groupBy("window") \
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest")) \
        .where("rarest.n > 0").select("window", "rarest.shingle", "rarest.offset")
    prefixes = materialize(windows.join(rarest, "window").select("shingle", "offset", "words", "items"),
                           "benchmark-prefixes")
    prefix_known = spark.sparkContext.broadcast(hash_filter(prefixes, "shingle"))
    reach = window_words - 1
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("places", T.ArrayType(T.StructType([
            T.StructField("shingle", T.LongType()), T.StructField("word", T.IntegerType()),
            T.StructField("before", T.IntegerType()), T.StructField("around", T.ArrayType(T.StringType()))])))])

    def look_up(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "text"):
            words = split_words(texts_of(batch, "text"))
            places = [[] for _ in range(batch.num_rows)]
            for size in sizes:
                hashes, at = words.shingles(size)
                keep = passes(hashes, prefix_known.value)
                at = at[keep]
                for shingle, word, doc in zip(hashes[keep].view(np.int64).tolist(), at.tolist(),
                                              (np.searchsorted(words.first, at, "right") - 1).tolist()):
                    begin = max(int(words.first[doc]), word - reach)
                    end = min(int(words.first[doc + 1]), word + window_words)
                    places[doc].append({"shingle": shingle, "word": word - int(words.first[doc]),
                                        "before": word - begin, "around": words.text(begin, end)})
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(words.first), pa.int64()),
                 pa.array(places, pa.list_(pa.struct([
                     ("shingle", pa.int64()), ("word", pa.int32()), ("before", pa.int32()),
                     ("around", pa.list_(pa.string()))])))], names=schema.names)

    looked_up = materialize(texts.mapInArrow(look_up, schema).withColumn("row", F.monotonically_increasing_id()),
                            "benchmark-candidates")
    begin = F.col("before") - F.col("offset")
    occurring = looked_up.select("row", F.inline("places")) \
        .join(broadcast_if_small(prefixes, BROADCAST_WINDOWS), "shingle") \
        .where((begin >= 0) & (begin + F.size("words") <= F.size("around"))) \
        .where(F.slice("around", begin + 1, F.size("words")) == F.col("words")) \
        .select("row", "items", (F.col("word") - F.col("offset")).alias("start"), F.size("words").alias("length"))
    # Words covered by overlapping windows count once: each window adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))),
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen["hit"] + F.greatest(at["end"] - F.greatest(at["start"], seen["end"]), F.lit(0))).alias("hit"),
            F.greatest(seen["end"], at["end"]).alias("end")))["hit"]
    hits = occurring.groupBy("row").agg(covered.alias("n_hit"),
                                        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return looked_up.select("row", "id", "n_words").join(hits, "row", "left") \
        .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("items", F.array().cast(T.ArrayType(items.schema[item_id_col].dataType))).alias("items"))
