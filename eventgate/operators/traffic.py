"""Hourly traffic per channel compared with earlier hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.functions import int_div

HOURS_A_DAY = 24


def traffic_anomalies(clean: DataFrame, factor: float = 2.0, days: int = 7) -> DataFrame:
    """Page views and visitors per channel and hour, beside the hour before, the day before and the usual level.

    The usual level is the mean of the same hour on the ``days`` days before, over days with traffic.  An hour is 'high'
    above ``factor`` times that and 'low' below that part of it.  A silent hour appears where traffic was usual, up to the
    last hour of any channel.

    Each hour with traffic reports itself to the later hours that look back at it, so silent hours need no calendar: they
    are the hours that only receive such reports.
    """
    hour = int_div(F.unix_seconds("event_ts"), 3600)
    hourly = clean.groupBy("channel", hour.alias("hour")).agg(F.count("*").alias("pv"), F.count_distinct("user_id").alias("uv"))
    look_ahead = [0, 1, *(HOURS_A_DAY * day for day in range(1, days + 1))]
    reports = hourly.withColumn("ahead", F.explode(F.array(*map(F.lit, look_ahead))))

    def reported(column: str, when):
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).alias(column)

    def at(hours: int):
        return F.col("ahead") == hours

    seen = reports.groupBy("channel", (F.col("hour") + F.col("ahead")).alias("hour")).agg(
        reported("pv", at(0)), reported("uv", at(0)), reported("pv", at(1)).alias("previous_pv"),
        reported("pv", at(HOURS_A_DAY)).alias("day_ago_pv"),
        F.avg(F.when(F.col("ahead") >= HOURS_A_DAY, F.col("pv"))).alias("baseline_pv"))
    last = hourly.agg(F.max("hour").alias("last"))  # one row
    pv, usual = F.col("pv"), F.col("baseline_pv")
    verdict = F.when(pv > factor * usual, "high").when(pv < usual / factor, "low").when(usual.isNotNull(), "normal")
    return seen.join(F.broadcast(last), F.col("hour") <= F.col("last")).where((pv > 0) | usual.isNotNull()).select(
        "channel", F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), "pv", "uv", "previous_pv", "day_ago_pv",
        "baseline_pv", verdict.alias("verdict"))
