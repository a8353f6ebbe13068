"""DataFrame-level helpers for plan shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.functions.columns import only_object, parsed_pair
from eventgate.session import materialize

# Largest side table, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000
# The same for a table of hashes (one long a row).
HASH_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs on the (small) side table only.  Beyond the limit the join stays a shuffle join and
    adaptive execution splits skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def repeated_rows(df: DataFrame, column: str) -> DataFrame:
    """The rows whose text in ``column`` occurs more than once, and the few whose text only shares its hash with another.

    Where most texts occur once, this spares an exact comparison most of its rows.  Hashes are counted, so each row costs
    one number in the shuffle.
    """
    hashed = df.withColumn("__hash", F.xxhash64(column))
    repeated = materialize(hashed.groupBy("__hash").agg(F.count("*").alias("__rows")).where("__rows > 1").select("__hash"),
                           "repeated-hashes")
    return hashed.join(broadcast_if_small(repeated, HASH_BROADCAST_ROWS), "__hash", "left_semi").drop("__hash")


def combine_rows(*single_rows: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row, without a join."""
    merged = single_rows[0]
    for other in single_rows[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def compute_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds or replaces columns that later steps may name often but that are computed once a row.

    The optimizer copies the expression of a plain column into every place that names it, filters below it included.
    It copies nothing across a generator, so the columns come out of one that gives one row for each row.
    """
    fields = [part for name, column in columns.items() for part in (F.lit(name), column)]
    return df.select(*[name for name in df.columns if name not in columns], F.inline_outer(F.array(F.named_struct(*fields))))


def with_json_object(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the column ``text`` as a variant where it is exactly one JSON object, else null; each text is parsed once."""
    parsed = compute_once(df, {"__pair": parsed_pair(F.col(text))})
    return compute_once(parsed, {name: only_object(F.col(text), F.col("__pair"))}).drop("__pair")
