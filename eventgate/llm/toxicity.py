"""Toxicity of documents by compression distance.

Two zstandard dictionaries are built from labelled texts: one of the words that set toxic texts apart, one of
ordinary words.  A window is one word, repeated up to a fixed size: a dictionary that holds the word turns it
into a single match, any other word costs more bytes.  A document is judged by the window that the toxic
dictionary shortens most; the chance that such a document is toxic is calibrated on the labelled texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.functions.frames import broadcast_if_small
from eventgate.llm.batches import PieceCache, text_slices, texts_of
from eventgate.session import materialize

WINDOW_BYTES = 24
# Longest window length told apart; documents without words get it too.
LENGTH_LIMIT = 40


def words_of(text: str) -> set[str]:
    import regex

    return set(regex.findall(r"\p{L}+", text.lower()))


def window(word: str) -> bytes:
    """The word with blanks around it, repeated to at least ``WINDOW_BYTES``."""
    unit = f"{word} ".encode()
    return b" " + unit * -(-WINDOW_BYTES // len(unit))


@dataclass
class ToxicityModel:
    """Words behind the two dictionaries, and for each window length the chance of a toxic document."""

    toxic_words: list[str]
    ordinary_words: list[str]
    chances: list[float]

    def shortest(self) -> PieceCache:
        """For each word the length of its window under the toxic dictionary, or ``LENGTH_LIMIT`` if the ordinary
        dictionary shortens it as much."""
        import zstandard

        settings = zstandard.ZstdCompressionParameters.from_level(
            6, strategy=zstandard.STRATEGY_BTLAZY2, write_checksum=False, write_content_size=False,
            write_dict_id=False)

        def compressor(words: list[str]):
            # The library does not look up the last bytes of a dictionary, so no word may stand there.
            content = zstandard.ZstdCompressionDict(b"".join(map(window, words)) + b"\n" * 32,
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress

        toxic, ordinary = compressor(self.toxic_words), compressor(self.ordinary_words)

        def lengths(words: list[str]) -> list[int]:
            out = []
            for word in words:
                data = window(word)
                length = min(len(toxic(data)), LENGTH_LIMIT)
                # Only windows that the toxic dictionary all but swallows need the second opinion.
                out.append(length if length < LENGTH_LIMIT // 2 and length < len(ordinary(data)) else LENGTH_LIMIT)
            return out

        return PieceCache(lengths)


def window_lengths(model: ToxicityModel, text: Column) -> Column:
    """The length of each text's shortest window."""
    shipped = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("int")
    def measure(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = shipped.value.shortest()
        for column in columns:
            shortest = []
            for start in range(0, len(column), 256):
                words = [words_of(text or "") for text in column.iloc[start:start + 256]]
                length = cache.lookup(words)
                shortest += [min(map(length, each), default=LENGTH_LIMIT) for each in words]
            yield pd.Series(shortest, dtype="int32")

    return measure(text)


def _labelled_words(labelled: DataFrame) -> DataFrame:
    """(toxic, group, words) for each labelled text.  Near copies mostly share the word of least hash, so that
    counting groups instead of texts keeps a copied text from making its words look typical."""
    schema = "toxic int, group long, words array<string>"

    def split(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "text"):
            words = [words_of(text) for text in texts_of(batch, "text")]
            groups = [min((zlib.crc32(word.encode()) for word in each), default=0) for each in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(groups, pa.int64()),
                 pa.array([list(each) for each in words], pa.list_(pa.string()))], names=["toxic", "group", "words"])

    return labelled.select("toxic", "text").mapInArrow(split, schema)


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", min_groups: int = 5,
                 min_ratio: int = 50, max_words: int = 4096, max_ordinary: int = 10_000) -> ToxicityModel:
    """Learn a model from all rows of ``labelled`` with a label of 0 or 1.

    A word enters the toxic dictionary if at least ``min_groups`` groups of different toxic texts hold it, however many
    toxic texts there are, and it is ``min_ratio`` times as common there as in ordinary texts.  It must also stand in so many
    groups that, among all words tested, hardly one would stand in toxic texts alone by chance; that number grows
    with the logarithm of the words only.  ``max_words`` bounds each dictionary, the most frequent words first; those of the ordinary one come from about ``max_ordinary`` ordinary texts,
    chosen by hash.  Counting runs on the cluster; only the dictionaries and a table of counts by window length reach the
    driver.  Rows with a null label are left out and null texts have no words.  Repeated rows count once for the
    dictionaries, and as often as they occur for the chances.  Without labelled rows of both kinds, every text later
    scores 0.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")) \
        .where("toxic in (0, 1)")
    texts = materialize(rows.distinct(), "labelled-texts")
    totals = {row["toxic"]: row["n"] for row in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel([], [], [0.0] * (LENGTH_LIMIT + 1))
    suspects = materialize(
        _labelled_words(texts.where("toxic = 1")).select("group", F.explode("words").alias("word"))
        .groupBy("word").agg(F.count_distinct("group").alias("groups"), F.count("*").alias("texts"))
        .where(F.col("groups") >= min_groups), "suspect-words")
    ordinary = texts.where("toxic = 0")
    usual = _labelled_words(ordinary).select(F.explode("words").alias("word")) \
        .join(broadcast_if_small(suspects.select("word")), "word").groupBy("word").agg(F.count("*").alias("usual"))
    least = math.log(10 * suspects.count() + 1) / math.log((totals[0] + totals[1]) / totals[1])
    telling = suspects.join(usual, "word", "left").where(F.col("groups") > least) \
        .where(F.col("texts") * totals[0] > F.coalesce("usual", F.lit(0)) * min_ratio * totals[1])
    share = F.lit(int(min(1.0, max_ordinary / totals[0]) * 1_000_000))
    frequent = _labelled_words(ordinary.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)) \
        .select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    # Most frequent words last: matches near the end of a dictionary are the cheapest.
    toxic_words = [row["word"] for row in telling.orderBy(F.desc("texts"), "word").limit(max_words).collect()][::-1]
    common = [row["word"] for row in frequent.orderBy(F.desc("texts"), "word").limit(max_words).collect()][::-1]
    # Dictionaries of one size: otherwise the larger one's matches cost more.
    model = ToxicityModel(toxic_words, common[-max(len(toxic_words), 1):], [])
    measured = rows.select("toxic", window_lengths(model, F.col("text")).alias("length"))
    seen = {(row["length"], row["toxic"]): row["count"] for row in measured.groupBy("length", "toxic").count().collect()}
    prior = sum(n for (_, toxic), n in seen.items() if toxic) / sum(seen.values())
    best = 0.0
    for length in reversed(range(LENGTH_LIMIT + 1)):  # a shorter window is never less suspicious
        toxic, ordinary = seen.get((length, 1), 0), seen.get((length, 0), 0)
        best = max(best, (toxic + prior) / (toxic + ordinary + 1) if toxic + ordinary else 0.0)
        model.chances.insert(0, best)
    return model


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The chance from 0 to 1 that a whole text is toxic.  Null, empty and wordless texts get the lowest chance."""
    chances = F.array(*[F.lit(float(chance)) for chance in model.chances])
    return F.element_at(chances, window_lengths(model, text) + 1)
