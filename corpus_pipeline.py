"""Prepares a corpus for training: drops toxic documents, near copies and benchmark leaks, removes repeated passages, and
encodes what is left.

Every stage is a function of (spark, docs, folder); ``docs`` has the columns of the ``documents`` table, and ``folder``
holds the labels and the benchmark.  Each stage's result is written and read again, so that a later stage never
recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.functions.frames import broadcast_if_small
from eventgate.llm import byte_bpe, decontamination, near_duplicates, suffix_dedup, toxicity
from eventgate.llm.queries import PRE_TOKENS, TOXIC_FROM, contaminated, read, tokenizer_path, toxicity_model
from eventgate.session import materialize


def _keyed(docs: DataFrame) -> DataFrame:
    """(key, text): rows are told apart by id and text, so a missing id does no harm."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but for the rows with the given keys."""
    gone = keys.select(F.col("key.doc_id").alias("gone_id"), F.col("key.hash").alias("gone_hash")).distinct()
    return docs.join(broadcast_if_small(gone), docs["doc_id"].eqNullSafe(F.col("gone_id"))
                     & (F.xxhash64(docs["text"]) == F.col("gone_hash")), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier calls toxic; it learns from the labels of the folder."""
    model = toxicity_model(docs, read(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document of least id of every class of near copies, and one of rows that are fully repeated."""
    classes = materialize(near_duplicates.near_duplicates(_keyed(docs), id_col="key"), "near-copies")
    single = _without(docs, classes.where("key <> class_id"))
    again = materialize(classes.groupBy("key").count().where("count > 1"), "repeated-rows")
    if again.isEmpty():
        return single
    rest = _without(single, again)
    return rest.union(single.exceptAll(rest).dropDuplicates(["doc_id", "text"]))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of 200 bytes or more that stand more than once; a character cut in two goes as well."""
    rest = [name for name in docs.columns if name not in ("text", "n_chars")]
    cleaned = suffix_dedup.remove_repeats(docs.select(F.struct(*rest).alias("row"), "text"), id_col="row")
    text = suffix_dedup.whole_characters("kept")
    return cleaned.select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")) \
        .select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in the benchmark."""
    found = decontamination.find_contamination(_keyed(docs), read(spark, folder, "benchmark"), id_col="key")
    return _without(docs, found.where(contaminated()))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document left."""
    encoded = byte_bpe.encode_texts(docs, tokenizer_path("byte_bpe_50k.tiktoken"), PRE_TOKENS)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the token ids of the documents that stay."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
