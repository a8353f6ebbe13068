"""Texts with nearly the same word runs: a similarity join by MinHash bands.

Texts with the same set of shingles are one item from the start, however many copies there are.  Items that share a
band hash are candidates and are linked to one item of that band, not to each other.  Within the groups that this
gives, all pairs are compared on their full shingle sets, in blocks of bounded size; a task returns one row per item,
not one per pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.batches import text_slices, texts_of
from eventgate.llm.components import connected_components
from eventgate.llm.hash_filter import hash_filter, passes
from eventgate.llm.word_hashes import scramble, split_words
from eventgate.session import materialize

# Items and shingles that one side of a comparison holds, about.
BLOCK_ITEMS = 512
BLOCK_SHINGLES = 2_000_000
BAND_ROWS = 5


def bands_for(similarity: float, recall: float, rows: int = BAND_ROWS) -> int:
    """Bands of ``rows`` hashes needed for two sets of this similarity to share one with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of ``words`` words; a shorter text is one run."""
    split = split_words(texts)
    hashes, at = split.shingles(words)
    cuts = np.searchsorted(at, split.first)
    out = []
    for i, (begin, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if begin == end and split.first[i] < split.first[i + 1]:
            run = split.hashes[split.first[i]:split.first[i + 1]]
            out.append(scramble(np.array([hash(tuple(run.tolist()))], np.int64).view(np.uint64)))
        else:
            out.append(np.unique(hashes[begin:end]))
    return out


def _signatures(texts: DataFrame, words: int, bands: int) -> DataFrame:
    """For each (id, key, text) its set's hash and size, and its band hashes."""
    schema = T.StructType([texts.schema["id"], T.StructField("key", T.LongType()), T.StructField("item", T.LongType()),
                           T.StructField("size", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def sign(batches):
        import pyarrow as pa

        random = np.random.default_rng(0)
        factors = random.integers(0, 1 << 63, (bands * BAND_ROWS, 2), np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(texts_of(batch, "text"), words)
            sizes = np.array([len(each) for each in sets])
            full = np.flatnonzero(sizes)
            items, signs = np.zeros(len(sets), np.int64), np.zeros((len(sets), bands), np.int64)
            if len(full):
                joined = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                items[full] = scramble(np.add.reduceat(scramble(joined), starts)).view(np.int64)
                for band in range(bands):
                    mixed = np.full(len(full), band, np.uint64)
                    for factor, shift in factors[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
                        mixed = scramble(mixed + np.minimum.reduceat(joined * factor + shift, starts))
                    signs[full, band] = mixed.view(np.int64)
            ends = pa.array(np.concatenate([[0], np.cumsum(np.where(sizes, bands, 0))]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(items), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(signs[full].reshape(-1)))], names=schema.names)

    return texts.mapInArrow(sign, schema)


def _similar(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``left`` (rows) and ``right`` (columns) have at least this Jaccard similarity."""
    both = left + right
    sizes = np.array([len(each) for each in both])
    known, column = np.unique(np.concatenate(both), return_inverse=True)
    row = np.repeat(np.arange(len(both)), sizes)
    shared = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = 4096  # shingles looked at together, which bounds the matrices
    cuts = np.searchsorted(column, np.arange(0, len(known) + step, step))
    for part, (begin, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        holds = np.zeros((len(both), step), np.float32)
        holds[row[begin:end], column[begin:end] - part * step] = 1
        shared += holds[:len(left)] @ holds[len(left):].T
    union = sizes[:len(left), None] + sizes[None, len(left):] - shared
    return shared >= similarity * union - 1e-3


def _least_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the least row that it is linked to over any number of steps."""
    root = np.arange(len(links))
    while True:
        near = np.where(links, root, len(links)).min(axis=1)
        new = np.minimum(root, near)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` and ``n_links``.

    Two texts are linked if the sets of their runs of ``shingle_words`` words have a Jaccard similarity of at least
    ``similarity``; A to Z count as lower case, and a text of fewer words is one run.  A pair at exactly that
    similarity is found with probability ``recall`` at least, closer pairs more surely.  ``n_links`` counts the
    linked rows, copies included.  ``class_id`` is the least id among all rows linked over any number of steps, the
    row itself included.

    Null, empty and wordless texts are linked to nothing.  Repeated rows are copies of each other.  Rows without an
    id take part; a class without any id has a null ``class_id``.  An empty table gives an empty result, and other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    signed = materialize(_signatures(texts, shingle_words, bands_for(similarity, recall)), "signatures")
    items = materialize(signed.where("size > 0").groupBy("item").agg(
        F.count("*").alias("copies"), F.min("key").alias("key"), F.min("id").alias("least_id"),
        F.first("size").alias("size"), F.first("bands").alias("bands")), "items")

    # Each item is tied to the least item of every band that it shares.
    banded = items.select("item", F.explode("bands").alias("band"))
    shared = materialize(banded.groupBy("band").agg(F.min("item").alias("hub"), F.count("*").alias("n"))
                         .where("n > 1").select("band", "hub"), "bands")
    ties = banded.join(shared, "band").where("item <> hub").select(F.col("item").alias("a"), F.col("hub").alias("b"))
    grouped = connected_components(ties).select(F.col("node").alias("item"), F.col("root").alias("group"))
    members = materialize(grouped.join(items.select("item", "key", "copies", "size"), "item"), "members")
    blocks = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ITEMS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = materialize(members.join(materialize(blocks, "blocks"), "group")
                          .withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")), "members")

    # Full sets of the members only, one copy each.
    wanted = spark.sparkContext.broadcast(hash_filter(members, "key"))

    def gather(batches):
        import pyarrow as pa

        for batch in batches:
            keep = passes(batch.column("key").to_numpy(), wanted.value)
            for part in text_slices([batch.filter(pa.array(keep))], "text"):
                sets = shingle_sets(texts_of(part, "text"), shingle_words)
                ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.ListArray.from_arrays(ends, values)],
                                                 names=["key", "shingles"])

    sets = texts.select("key", "text").mapInArrow(gather, "key long, shingles array<long>")
    full = members.join(sets, "key").dropDuplicates(["item"])
    units = full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("group", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                "block", "item", "copies", "shingles")

    def compare(table):
        import pyarrow as pa

        table = table.combine_chunks().sort_by("item")
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        item, copies = table.column("item").to_numpy(), table.column("copies").to_numpy()
        sets = [np.asarray(each.values).view(np.uint64) for each in table.column("shingles")]
        block = table.column("block").to_numpy()
        one, two = np.flatnonzero(block == first), np.flatnonzero(block == second)
        links = np.zeros((len(item), len(item)), bool)
        if len(one) and len(two):
            similar = _similar([sets[i] for i in one], [sets[i] for i in two], similarity)
            links[np.ix_(one, two)] = similar
            links[np.ix_(two, one)] |= similar.T
        np.fill_diagonal(links, False)
        linked = links.any(axis=1)
        return pa.table({"item": item[linked], "links": (links @ copies)[linked],
                         "root": item[_least_linked(links)][linked]})

    found = materialize(units.groupBy("group", "first", "second")
                        .applyInArrow(compare, "item long, links long, root long"), "links")
    classes = connected_components(found.select(F.col("item").alias("a"), F.col("root").alias("b"))) \
        .join(items.select(F.col("item").alias("node"), "least_id"), "node")
    least = classes.groupBy("root").agg(F.min("least_id").alias("class_id"))
    classed = materialize(classes.join(materialize(least, "classes"), "root").select(F.col("node").alias("item"), "class_id")
                          .join(found.groupBy("item").agg(F.sum("links").alias("links")), "item"), "classes")
    known = materialize(items.join(classed, "item", "left").select(
        "item", F.when(F.col("links").isNull(), F.col("least_id")).otherwise(F.col("class_id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return signed.select("id", "item", "size").join(known, "item", "left").select(
        F.col("id").alias(id_col), F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
