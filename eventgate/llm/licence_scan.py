"""Licence texts and notices in a corpus, by digest of their canonical form.  Built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.functions.frames import broadcast_if_small

# Spellings that mean the same in a licence; the left one becomes the right one, after lower-casing.
SPELLINGS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-infringement", "noninfringement"),
    ("non-commercial", "noncommercial"),
    ("organisation", "organization"),
    ("copyright owner", "copyright holder"),
    ("and/or", "and or"),
    ("&", " and "),
]
# Words that open the text after a copyright statement on the same line.
BODY_STARTS = (r"permission is hereby granted|permission to use,|redistribution and use in|everyone is permitted to copy|"
               r"(?:licen[sc]ed|released|distributed) under|this (?:program|library|software|work|file|source code) |"
               r"boost software license|spdx-license-identifier")
# A statement such as "Copyright (c) 2020 A. Writer. All rights reserved.": a line that starts with it, or from its sign or
# year on anywhere in a line.  It ends with the line or where the licence begins.
COPYRIGHT_STATEMENT = (
    r"(?m)(?:^[^\p{L}\p{N}\n©]*(?:copyright\b(?! (?:holder|owner|notice|licen[sc]e|law))|©|\(c\))"
    r"|\bcopyright[ \t]*(?:©|\(c\)|(?=[0-9]{4}\b))|©|\(c\)(?=[ \t]*[0-9]{4}\b))"
    rf".*?(?=\b(?:{BODY_STARTS})|$)")


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form: lower case, no copyright statements, one spelling, words with single blanks
    between them.  Empty lines are left out."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_STATEMENT, "")
    for variant, usual in SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(usual))
    words = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(words, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  known_digests: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``licence`` (the known licence that its whole text is, or null) and
    ``notices`` (names of the known texts that stand in it as a line of their own, sorted).

    ``known`` has the columns ``name`` and ``text``; ``known_digests`` adds texts by ``name`` and ``digest`` of their
    canonical form.  Two texts are the same if their canonical forms are; of
    several names for one text the first in order counts for ``licence``.  Null and empty texts, and texts of
    copyright statements alone, match nothing, as do known texts of that kind.  Null ids and repeated rows are kept,
    empty tables are allowed, and other columns of both tables are ignored.
    """
    digests = known.select("name", digest(F.array_join(canonical_lines(F.col("text")), " ")).alias("digest")) \
        .where(F.col("digest") != digest(F.lit("")))
    if known_digests is not None:
        digests = digests.union(known_digests.select("name", "digest"))
    digests = digests.distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = F.xxhash64("text").alias("text_hash")
    lines = texts.select("id", key, canonical_lines(F.col("text")).alias("lines"))
    units = lines.select("id", "text_hash", F.explode(F.array_distinct(F.concat(
        F.array(F.struct(digest(F.array_join("lines", " ")).alias("digest"), F.lit(True).alias("whole"))),
        F.transform("lines", lambda line: F.struct(digest(line).alias("digest"), F.lit(False).alias("whole")))))).alias("unit"))
    # Rows are found again by id and text, so repeated rows share one finding.
    found = units.select("id", "text_hash", "unit.*").join(broadcast_if_small(digests), "digest").groupBy("id", "text_hash") \
        .agg(F.min(F.when(F.col("whole"), F.col("name"))).alias("licence"),
             F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("name")))).alias("notices")) \
        .withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})
    return texts.select("id", key) \
        .join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left") \
        .select(F.col("id").alias(id_col), "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
