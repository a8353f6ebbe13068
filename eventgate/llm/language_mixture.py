"""Languages of a document as a mixture.

Each word's likelihood under every language comes from letter trigrams.  Expectation-maximisation estimates the
share of each language in a document; the languages that a document is said to hold are those whose likelihood
gain outweighs a penalty for each further language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.batches import text_slices, texts_of

BUCKETS = 1 << 16
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """True for the code points that are letters."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def trigrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, the position of each word's first letter among them, and
    each word's text.  Other characters count as one and the same word boundary."""
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters[codes]
    codes = np.where(is_letter, codes, 0)
    at = np.flatnonzero(is_letter)
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77) + codes[at + 1] * np.uint32(0xC2B2AE3D)
    first = np.flatnonzero(~is_letter[at - 1])
    ends = np.cumsum([len(text) + 1 for text in lowered])
    return (mixed ^ mixed >> np.uint32(15)) & np.uint32(BUCKETS - 1), first, np.searchsorted(ends, at[first] - 1, "right")


@dataclass
class LanguageModel:
    """Log-likelihood of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    log_likelihood: np.ndarray


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of every text with a language; tasks add up their own counts before the shuffle.

    The table that reaches the driver has one row per language, whatever the size of the corpus.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")

    def count(batches):
        import pyarrow as pa

        letters, totals = letter_table(), {}
        for batch in text_slices(batches, "text"):
            texts, langs = texts_of(batch, "text"), np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                own = trigrams([texts[i] for i in np.flatnonzero(langs == lang)], letters)[0]
                totals[lang] = totals.get(lang, 0) + np.bincount(own, minlength=BUCKETS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                                              pa.array(counts[used], pa.int64())], names=["lang", "bucket", "n"])

    summed = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket") \
        .agg(F.sum("n").alias("n")).groupBy("lang") \
        .agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts")).collect()
    summed = sorted(summed, key=lambda row: row["lang"])
    counts = np.full((BUCKETS, len(summed)), 0.1)
    for column, row in enumerate(summed):
        counts[row["buckets"], column] += row["counts"]
    return LanguageModel([row["lang"] for row in summed], np.log(counts / counts.sum(axis=0)).astype(np.float32))


def language_shares(words: np.ndarray, doc: np.ndarray, rounds: int = 12, penalty: float = 2.0) -> np.ndarray:
    """Share of each language (columns) in each document (rows), zero for languages outside its chosen set.

    ``words`` holds each word's log-likelihood per language, ``doc`` the row of its document, without gaps and in
    order.
    """
    words = words.astype(float) - words.max(axis=1, keepdims=True)
    likelihood = np.exp(words)
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    sizes = np.diff(starts, append=len(doc))[:, None]
    shares = np.full((len(starts), words.shape[1]), 1 / words.shape[1])
    for _ in range(rounds):
        weight = shares[doc] * likelihood
        shares = np.add.reduceat(weight / weight.sum(axis=1, keepdims=True), starts) / sizes
    # Candidate sets: the best single language, and the k languages of the largest shares for every k above 1.
    order = np.argsort(-shares, axis=1, kind="stable")
    ranked = np.take_along_axis(shares, order, axis=1)
    mass = np.cumsum(ranked[doc] * np.take_along_axis(likelihood, order[doc], axis=1), axis=1)
    fit = np.add.reduceat(np.log(mass + 1e-300), starts) - sizes * np.log(np.cumsum(ranked, axis=1))
    alone = np.add.reduceat(words, starts)
    fit[:, 0] = alone.max(axis=1)
    chosen = np.argmax(fit - penalty * np.log(sizes + 1) * np.arange(words.shape[1]), axis=1)
    ranked[np.arange(words.shape[1]) > chosen[:, None]] = 0
    kept = np.zeros_like(shares)
    np.put_along_axis(kept, order, ranked, axis=1)
    single = chosen == 0
    kept[single] = np.arange(words.shape[1]) == alone[single].argmax(axis=1)[:, None]
    return kept / kept.sum(axis=1, keepdims=True)


def detect_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` (the language of the largest share), ``score`` (that
    share) and ``languages`` (all languages it holds, by name, with their shares).

    A null text, a text without letters, and any text under a model without languages is ``und`` with score 0.
    Null ids and repeated rows are kept, an empty table gives an empty result, and other columns of ``docs`` are
    ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("languages", T.MapType(T.StringType(), T.DoubleType()))])

    def detect(batches):
        import pyarrow as pa

        letters, names = letter_table(), shipped.value.languages
        for batch in text_slices(batches, "text"):
            buckets, first, doc = trigrams(texts_of(batch, "text"), letters)
            found, scores, held = [UNDETERMINED] * batch.num_rows, [0.0] * batch.num_rows, [[]] * batch.num_rows
            if len(first) and names:
                words = np.add.reduceat(shipped.value.log_likelihood[buckets], first)
                rows, doc = np.unique(doc, return_inverse=True)
                for row, shares in zip(rows.tolist(), language_shares(words, doc)):
                    best = int(shares.argmax())
                    found[row], scores[row] = names[best], float(shares[best])
                    held[row] = [(names[i], float(shares[i])) for i in np.flatnonzero(shares)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(held, pa.map_(pa.string(), pa.float64()))], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(detect, schema) \
        .withColumnRenamed("id", id_col)
