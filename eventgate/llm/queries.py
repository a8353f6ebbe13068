"""Named jobs of the corpus operators over a folder of Parquet tables, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.functions.frames import broadcast_if_small
from eventgate.llm import (byte_bpe, decontamination, language_mixture, lexical_search, licence_scan, near_duplicates,
                           periodic_runs, piece_bpe, suffix_dedup, token_counts, token_files, toxicity, vector_search)
from eventgate.llm.known_licences import KNOWN_LICENCES, LICENCE_DIGESTS
from eventgate.session import materialize, work_dir
from eventgate.sources import table_path

# Split pattern of the byte-level vocabularies.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Applications whose workers have this package.
SENT: set[str] = set()
# Documents count as toxic from this chance on.
TOXIC_FROM = 0.3


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def send_package(spark: SparkSession) -> None:
    """Sends this package to the Python workers, once per application, unless they find it by themselves."""
    source = Path(__file__).resolve().parents[2]
    paths = [Path(path or ".").resolve() for path in os.environ.get("PYTHONPATH", "").split(os.pathsep) if path]
    application = spark.sparkContext.applicationId
    if source in [Path.cwd(), *paths] or application in SENT:
        return
    archive = Path(tempfile.mkdtemp(prefix="eventgate-package-")) / "eventgate"
    spark.sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", source, "eventgate"))
    SENT.add(application)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder.  Rows go to Python functions in batches of a few megabytes, however long the texts are."""
    send_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return spark.read.parquet(table_path(folder, name))


def held_out(id_col: str = "doc_id"):
    """Every fourth document by a hash of its id is kept out of all training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes the ids again: token count and digests of the ids and the bytes."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read(spark, folder, "documents"), ranks, PRE_TOKENS)
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, flagging those beyond 2,048 tokens."""
    return token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents, each followed by id 1, and reads them back: the place, length and
    checksum of each document's ids."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), path,
                                  end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    known = broadcast_if_small(labels.where("toxic is not null").select("doc_id", "toxic"))
    labelled = docs.where(~held_out()).select("doc_id", "text").join(known, "doc_id").select("text", "toxic")
    return toxicity.fit_toxicity(materialize(labelled, "labelled"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labels of the documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = toxicity_model(docs, read(spark, folder, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document, learned from the documents that are not held out."""
    docs = read(spark, folder, "documents")
    found = language_mixture.detect_languages(docs, language_mixture.fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def contaminated() -> Column:
    """At least a twentieth of the words stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of the benchmark, and from how many items."""
    found = decontamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), contaminated().alias("contaminated"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all embeddings."""
    vectors = read(spark, folder, "embeddings")
    return vector_search.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence text or carry a licence notice."""
    def table(rows: list[tuple[str, str]], column: str) -> DataFrame:
        return spark.range(1).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("name"), F.lit(value).alias(column)) for name, value in rows])))

    return licence_scan.scan_licences(read(spark, folder, "documents"), table(KNOWN_LICENCES, "text"),
                                      known_digests=table(LICENCE_DIGESTS, "digest"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near copies of every document: five-word runs, Jaccard similarity of 0.8 or more."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that stand more than once."""
    return suffix_dedup.remove_repeats(read(spark, folder, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by its terms."""
    return lexical_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def piece_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document with a sentencepiece model and decodes the ids again: token count and digests of the ids
    and the text."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = piece_bpe.encode_pieces(read(spark, folder, "documents"), model)
    return piece_bpe.decode_pieces(encoded, model).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: how many there are, the longest one, and digests of all runs and of the text
    without repeats."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
