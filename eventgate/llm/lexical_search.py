"""Ranking all documents for many text queries by weighted terms, with exact integer scores.

Rare terms weigh more, repeats count less and less, and long documents count their terms less.  One pass over the texts
keeps what they hold of the queries' terms; the scores are sums over those, shared between the queries.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.batches import text_slices, texts_of
from eventgate.llm.shared_terms import combine, share_terms
from eventgate.llm.word_hashes import split_words
from eventgate.session import materialize

# Queries that are scored together; beyond that, the documents are read once more for every such block.
BLOCK_QUERIES = 4096
# Sums held at once, as numbers of eight bytes.
SUMS_AT_ONCE = 1 << 21
# Partial rankings of one query are merged in this many parts first.
MERGE_PARTS = 256


def query_terms(items: DataFrame, blocks: int) -> DataFrame:
    """Rows of block, query, term hash and how often the query holds the term."""
    schema = T.StructType([items.schema["item"], T.StructField("term", T.LongType()), T.StructField("times", T.LongType())])

    def split(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "text"):
            words = split_words(texts_of(batch, "text"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(row)), pa.array(words.hashes.view(np.int64)),
                                              pa.array(np.ones(len(row), np.int64))], names=schema.names)

    return items.mapInArrow(split, schema).groupBy("item", "term").agg(F.sum("times").alias("times")) \
        .withColumn("block", F.pmod(F.hash("item"), F.lit(blocks)))


def held_terms(docs: DataFrame, vocabulary) -> DataFrame:
    """For every document with a term its id, number of terms ``n``, and the numbers and frequencies of those in the
    (broadcast, sorted) vocabulary."""
    schema = T.StructType([docs.schema["id"], T.StructField("n", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("times", T.ArrayType(T.IntegerType()))])

    def count(batches):
        import pyarrow as pa

        known = vocabulary.value
        for batch in text_slices(batches, "text"):
            words = split_words(texts_of(batch, "text"))
            place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            of_doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            keys, times = np.unique((of_doc * len(known) + place)[known[place] == words.hashes], return_counts=True)
            cuts = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(words.first), pa.int64()),
                 pa.ListArray.from_arrays(cuts, pa.array(keys % len(known), pa.int32())),
                 pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))], names=schema.names)

    return docs.mapInArrow(count, schema).where("n > 0")


def best_rows(found, top: int):
    """The ``top`` rows of each query in an Arrow table of query, id and score, best first."""
    import pyarrow.compute as pc

    found = found.take(pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("id", "ascending")]))
    query = found.column("query").to_numpy()
    return found.filter(np.arange(len(query)) - np.searchsorted(query, query) < top)


def score_block(held: DataFrame, terms, vocabulary_size: int, top: int) -> DataFrame:
    """Best documents of every task for one block of queries: query number, id and score.  ``terms`` has the numbers of
    the queries and of their terms."""
    spark = held.sparkSession
    totals = held.agg(F.count(F.lit(1)), F.sum("n")).first()
    documents, length = totals[0], totals[1] or 0
    frequency = held.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(vocabulary_size, np.int64)
    weights[frequency.column("term").to_numpy()] = [
        math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1))) for count in frequency.column("count").to_pylist()]
    queries = int(terms.column("query").to_numpy().max()) + 1
    plan = spark.sparkContext.broadcast(
        (share_terms(*(terms.column(name).to_numpy() for name in ("query", "term", "times"))), weights))
    schema = T.StructType([T.StructField("query", T.LongType()), held.schema["id"], T.StructField("score", T.LongType())])

    def score(batches):
        import pyarrow as pa

        shared, weight = plan.value
        step = max(1, SUMS_AT_ONCE // max(shared.width, queries))
        least = np.ones(queries, np.int64)  # what a document must reach to matter
        best = None
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                lists = part.column("terms")
                doc = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                term = lists.flatten().to_numpy()
                times = part.column("times").flatten().to_numpy().astype(np.int64)
                norm = 25 + 75 * part.column("n").to_numpy() * documents // length
                sums = np.zeros((shared.groups, part.num_rows), np.int64)
                np.add.at(sums, (shared.group[term], doc), weight[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc])))
                scores = combine(shared, sums, queries)
                if part.num_rows > top:
                    least = np.maximum(least, np.partition(scores, -top, axis=1)[:, -top])
                query, at = np.nonzero(scores >= least[:, None])
                if not len(query):
                    continue
                found = pa.table({"query": query, "id": part.column("id").take(pa.array(at)), "score": scores[query, at]})
                best = best_rows(found if best is None else pa.concat_tables([best, found]), top)
                number = best.column("query").to_numpy()
                full = np.flatnonzero(np.bincount(number, minlength=queries) == top)
                last = np.searchsorted(number, full, "right") - 1
                least[full] = np.maximum(least[full], best.column("score").to_numpy()[last])
        if best is not None:
            yield from best.to_batches()

    return held.select("id", "n", "terms", "times").mapInArrow(score, schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of every item with a score above 0: item id, ``rank`` from 1, document id and ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case.  Of equal scores the
    smaller document id ranks first.  Null and empty texts have no terms, so such documents are in no ranking and such
    items have none.  Repeated documents rank each on their own.  Repeated items count once, and different texts of one
    item id form one item.  Without documents or items there are no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    blocks = max(1, -(-items.count() // BLOCK_QUERIES))
    all_terms = materialize(query_terms(items, blocks), "query-terms")
    ranked = [spark.createDataFrame([], T.StructType([items.schema["item"], texts.schema["id"], T.StructField("score", T.LongType())]))]
    for block in range(blocks):
        terms = all_terms.where(F.col("block") == block)
        # A block holds a bounded number of queries, and so do its names and terms.
        names = terms.select("item").distinct().withColumn("query", F.row_number().over(Window.orderBy("item")).cast("long") - 1)
        names = materialize(names, "query-names")
        rows = terms.join(names, terms["item"].eqNullSafe(names["item"])).select("query", "term", "times").toArrow()
        if not rows.num_rows:
            continue
        vocabulary = spark.sparkContext.broadcast(np.unique(rows.column("term").to_numpy().view(np.uint64)))
        # Terms are numbered in the order of the vocabulary.
        numbers = np.searchsorted(vocabulary.value, rows.column("term").to_numpy().view(np.uint64))
        rows = rows.set_column(1, "term", [numbers])
        held = materialize(held_terms(texts, vocabulary), "held-terms")
        ranked.append(score_block(held, rows, len(vocabulary.value), top).join(F.broadcast(names), "query").select("item", "id", "score"))
    found = reduce(DataFrame.unionByName, ranked).withColumn("part", F.pmod(F.hash("id"), F.lit(MERGE_PARTS)))
    for keys in (["item", "part"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select(F.col("item").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")
