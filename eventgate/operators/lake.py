"""Summaries of the lake detail table: counts per type, latest event time, shares and ranks.

Every grouping treats values as exact text (case and spaces matter) and null as a group of its own.
The per-type aggregates are one partial-aggregation shuffle over the detail rows; everything after it
runs on the small table of per-type counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventgate import schemas
from eventgate.functions import lenient_instant, share_tenths

# DuckDB reference SQL over a view named lake_events, one statement per summary below.
SCAN_DETAIL_SQL = """
SELECT event_id, user_id, product_id, event_type, event_time, channel, device_type, page_id
FROM lake_events
"""

EVENT_COUNT_SQL = "SELECT count(*) AS event_count FROM lake_events"

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS event_count FROM lake_events GROUP BY event_type
"""

DETAIL_PROFILE_SQL = """
SELECT count(*) AS event_count, count(DISTINCT event_id) AS distinct_event_id,
       max(event_time) AS latest_event_time
FROM lake_events
"""

EVENT_TYPE_SHARES_SQL = """
WITH c AS (SELECT event_type, count(*) AS event_count FROM lake_events GROUP BY event_type),
     t AS (SELECT sum(event_count) AS total FROM c)
SELECT event_type, event_count, ((2000 * event_count + total) // (2 * total)) / 10.0 AS share_pct
FROM c, t
"""

RANK_EVENT_TYPES_SQL = """
WITH c AS (SELECT event_type, count(*) AS event_count FROM lake_events GROUP BY event_type)
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, event_type ASC NULLS LAST) AS INTEGER) AS rank,
       event_type, event_count
FROM c
"""

TOP_EVENT_TYPE_SQL = """
WITH c AS (SELECT event_type, count(*) AS event_count FROM lake_events GROUP BY event_type),
     t AS (SELECT sum(event_count) AS total FROM c),
     r AS (SELECT event_type, event_count,
                  row_number() OVER (ORDER BY event_count DESC, event_type ASC NULLS LAST) AS rn FROM c)
SELECT event_type, event_count, ((2000 * event_count + total) // (2 * total)) / 10.0 AS share_pct
FROM r, t WHERE rn = 1
"""


def scan_detail(detail: DataFrame) -> DataFrame:
    """The committed detail rows with the declared eight string columns, unchanged."""
    return detail.select(*[F.col(f).cast("string") for f in schemas.EVENT_FIELDS])


def event_count(detail: DataFrame) -> DataFrame:
    return detail.agg(F.count(F.lit(1)).alias("event_count"))


def event_type_counts(detail: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    return detail.groupBy(*by, "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def latest_instant() -> Column:
    """Greatest ISO-8601 instant of event_time; unparseable values do not count toward it."""
    return F.max(lenient_instant(F.col("event_time")))


def latest_event_time(detail: DataFrame) -> DataFrame:
    return detail.agg(F.count(F.lit(1)).alias("event_count"), latest_instant().alias("latest_event_time"))


def detail_profile(detail: DataFrame) -> DataFrame:
    """Rows, distinct non-null ids and the greatest event_time compared as text."""
    return detail.agg(F.count(F.lit(1)).alias("event_count"),
                      F.count_distinct("event_id").alias("distinct_event_id"),
                      F.max("event_time").alias("latest_event_time"))


def _with_totals(counts: DataFrame, by: list[str]) -> DataFrame:
    # The counts table has one row per type, so this window is over a small table.
    return counts.withColumn("__total", F.sum("event_count").over(Window.partitionBy(*by)))


def event_type_shares(detail: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    counts = _with_totals(event_type_counts(detail, by), by)
    return counts.select(*by, "event_type", "event_count",
                         share_tenths(F.col("event_count"), F.col("__total")).alias("share_pct"))


def rank_event_types(detail: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Types by count descending, then name ascending (code point order), null after equal counts."""
    by = list(by or [])
    order = Window.partitionBy(*by).orderBy(F.col("event_count").desc(),
                                            F.col("event_type").asc_nulls_last())
    counts = event_type_counts(detail, by)
    return counts.select(*by, F.row_number().over(order).cast("int").alias("rank"), "event_type",
                         "event_count")


def top_event_type(detail: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    counts = _with_totals(event_type_counts(detail, by), by)
    order = Window.partitionBy(*by).orderBy(F.col("event_count").desc(),
                                            F.col("event_type").asc_nulls_last())
    ranked = counts.withColumn("__rank", F.row_number().over(order)).filter(F.col("__rank") == 1)
    return ranked.select(*by, "event_type", "event_count",
                         share_tenths(F.col("event_count"), F.col("__total")).alias("share_pct"))


def historical_summary(detail: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per event type: (total, event_type, type_count, latest_event_time) from one read.

    Totals and the latest time are derived from the grouped result, so they agree with the per-type
    counts.  Without ``by`` an empty table gives the single row (0, null, null, null).
    """
    by = list(by or [])
    grouped = detail.groupBy(*by, "event_type").agg(F.count(F.lit(1)).alias("type_count"),
                                                   latest_instant().alias("__latest"))
    scope = Window.partitionBy(*by)
    summary = grouped.select(*by, F.sum("type_count").over(scope).cast("long").alias("total"), "event_type",
                             "type_count", F.max("__latest").over(scope).alias("latest_event_time"))
    if by:
        return summary
    empty = grouped.agg(F.coalesce(F.sum("type_count"), F.lit(0)).cast("long").alias("total")) \
        .filter(F.col("total") == 0).select(
            "total", F.lit(None).cast("string").alias("event_type"),
            F.lit(None).cast("long").alias("type_count"),
            F.lit(None).cast("timestamp").alias("latest_event_time"))
    return summary.unionByName(empty)


def audit_summary(summary: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Soundness of a historical summary per group: the single empty row, or one positive total shared
    by all rows, a latest time, non-blank distinct types, non-negative counts that sum to the total."""
    by = list(by or [])
    blank = F.col("event_type").isNull() | F.col("event_type").rlike(r"^\p{javaWhitespace}*\z")
    agg = summary.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min("total").alias("__tmin"), F.max("total").alias("__tmax"),
        F.count_if(F.col("total").isNull()).alias("__tnull"),
        F.count_if(F.col("latest_event_time").isNull()).alias("__no_latest"),
        F.count_if(blank).alias("__blank"),
        F.count_distinct("event_type").alias("__types"),
        F.count_if(F.col("type_count") < 0).alias("__negative"),
        F.count_if(F.col("type_count").isNull()).alias("__null_count"),
        F.sum("type_count").alias("__sum"),
        F.count_if((F.col("total") == 0) & F.col("event_type").isNull() & F.col("type_count").isNull()
                   & F.col("latest_event_time").isNull()).alias("__empty_rows"),
    )
    empty_ok = (F.col("__rows") == 1) & (F.col("__empty_rows") == 1)
    full_ok = ((F.col("__tnull") == 0) & (F.col("__tmin") == F.col("__tmax")) & (F.col("__tmin") > 0)
               & (F.col("__no_latest") == 0) & (F.col("__blank") == 0)
               & (F.col("__types") == F.col("__rows")) & (F.col("__negative") == 0)
               & (F.col("__null_count") == 0) & (F.col("__sum") == F.col("__tmin")))
    return agg.select(*by, F.col("__tmax").alias("total"), (empty_ok | full_ok).alias("ok"))
