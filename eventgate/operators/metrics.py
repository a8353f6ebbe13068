"""Page views and unique visitors, and the keyed serving table they are published to.

PV counts every event, not only views.  UV counts distinct non-null user ids as exact text.  Both are
single aggregations: Spark plans the distinct count as a two-level aggregation, so a very busy user
or channel is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.functions import half_up_tenths

# DuckDB reference SQL over views named lake_events and metric_writes.
PAGE_VIEWS_SQL = "SELECT channel, count(*) AS pv FROM lake_events GROUP BY channel"

UNIQUE_VISITORS_SQL = "SELECT channel, count(DISTINCT user_id) AS uv FROM lake_events GROUP BY channel"

VISITS_PER_USER_SQL = """
WITH g AS (SELECT channel, count(*) AS pv, count(DISTINCT user_id) AS uv FROM lake_events GROUP BY channel)
SELECT channel, pv, uv, ((20 * pv + uv) // (2 * uv)) / 10.0 AS ratio FROM g WHERE uv > 0
"""

UPSERT_METRICS_SQL = """
WITH r AS (
  SELECT channel, metric_name, metric_value, updated_at,
         row_number() OVER (PARTITION BY channel, metric_name
                            ORDER BY batch_id DESC, updated_at DESC, metric_value DESC) AS rn
  FROM metric_writes)
SELECT channel, metric_name, metric_value, updated_at FROM r WHERE rn = 1
"""

METRICS_SNAPSHOT_SQL = f"""
WITH t AS ({UPSERT_METRICS_SQL})
SELECT channel, max(CASE WHEN metric_name = 'pv' THEN metric_value END) AS pv,
       max(CASE WHEN metric_name = 'uv' THEN metric_value END) AS uv, max(updated_at) AS updated_at
FROM t GROUP BY channel
"""

LOOKUP_METRIC_SQL = f"""
WITH t AS ({UPSERT_METRICS_SQL})
SELECT metric_name, metric_value, updated_at FROM t WHERE metric_name = 'pv' AND channel IS NULL
"""


def page_views(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = ["channel"] if by is None else list(by)
    return events.groupBy(*by).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = ["channel"] if by is None else list(by)
    return events.groupBy(*by).agg(F.count_distinct("user_id").alias("uv"))


def pv_uv(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """PV and UV of each group in one aggregation."""
    by = ["channel"] if by is None else list(by)
    return events.groupBy(*by).agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))


def visits_per_user(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """pv / uv to one decimal, halves up, for groups with at least one user."""
    by = ["channel"] if by is None else list(by)
    both = pv_uv(events, by).filter(F.col("uv") > 0)
    return both.select(*by, "pv", "uv", half_up_tenths(F.col("pv"), F.col("uv")).alias("ratio"))


def approx_unique_visitors(events: DataFrame, by: list[str] | None = None, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per group, for when exact visitor state is too large.

    The sketch has a fixed size per group whatever the number of users; rsd 0.005 keeps the error well
    inside 5% for large groups and near exact (linear counting) for small ones.
    """
    by = ["channel"] if by is None else list(by)
    return events.groupBy(*by).agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("uv_estimate"))


def metric_rows(events: DataFrame, as_of) -> DataFrame:
    """Two name/value rows, ('pv', rows) and ('uv', distinct users), stamped with ``as_of``."""
    stamp = as_of if hasattr(as_of, "_jc") else F.lit(as_of).cast("timestamp")
    totals = events.agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))
    rows = totals.unpivot([], ["pv", "uv"], "metric_name", "metric_value")
    return rows.select("metric_name", F.col("metric_value").cast("long").alias("metric_value"),
                       stamp.alias("updated_at"))


def upsert_metrics(writes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The serving table after applying ``writes``: the last write per (channel, metric_name).

    Last means greatest batch_id, then updated_at, then metric_value; a restart that writes a smaller
    total in a later batch wins.  Retried identical writes change nothing.  ``current`` is an optional
    earlier version of the table, treated as written before every new batch.
    """
    cols = ["batch_id", "channel", "metric_name", "metric_value", "updated_at"]
    rows = writes.select(*cols)
    if current is not None:
        rows = current.select(F.lit(None).cast("long").alias("batch_id"), "channel", "metric_name",
                              "metric_value", "updated_at").unionByName(rows)
    order = F.struct(F.coalesce("batch_id", F.lit(-(1 << 62))).alias("b"), F.col("updated_at").alias("u"),
                     F.col("metric_value").alias("v"))
    last = rows.groupBy("channel", "metric_name").agg(F.max(order).alias("__last"))
    return last.select("channel", "metric_name", F.col("__last.v").alias("metric_value"),
                       F.col("__last.u").alias("updated_at"))


def metrics_snapshot(table: DataFrame) -> DataFrame:
    """One (channel, pv, uv, updated_at) row per channel; a missing metric is null, never 0."""
    return table.groupBy("channel").agg(
        F.max(F.when(F.col("metric_name") == "pv", F.col("metric_value"))).alias("pv"),
        F.max(F.when(F.col("metric_name") == "uv", F.col("metric_value"))).alias("uv"),
        F.max("updated_at").alias("updated_at"))


def lookup_metric(table: DataFrame, name: str = "pv", channel: str | None = None) -> DataFrame:
    """Zero or one row: the metric ``name`` of ``channel`` (None is the whole-stream row)."""
    match = (F.col("metric_name") == F.lit(name)) & F.col("channel").eqNullSafe(F.lit(channel))
    return table.filter(match).select("metric_name", "metric_value", "updated_at")


def hourly_pv_uv(clean: DataFrame) -> DataFrame:
    """PV and UV per UTC hour of event time over clean events."""
    hour = F.date_trunc("hour", F.col("event_ts"))
    return clean.groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("pv"),
                                                         F.count_distinct("user_id").alias("uv"))
