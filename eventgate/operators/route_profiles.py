"""Where dirty, late and popular traffic comes from: summaries over routed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventgate import schemas


def channel_routes(routed: DataFrame) -> DataFrame:
    """Clean, dead-letter and late records per channel and device type, to find the client that sends bad payloads."""
    routes = {"clean": schemas.CLEAN, "dlq": schemas.DLQ, "late": schemas.LATE}
    return routed.groupBy("channel", "device_type").agg(
        *[F.count_if(F.col("route") == route).cast("long").alias(name) for name, route in routes.items()])


def reason_trend(routed: DataFrame) -> DataFrame:
    """Dead letters per reason and hour of arrival, to see when a fault started."""
    return routed.where(F.col("route") == schemas.DLQ) \
        .groupBy(F.date_trunc("hour", "observed_at").alias("window_start"), "reason_code") \
        .agg(F.count("*").alias("dlq_count"))


def late_profile(routed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per log partition the number of late records and how late they are, to tune the watermark delay.  Percentiles
    are off by at most one in ``accuracy`` of the ranks."""
    late = F.when(F.col("route") == schemas.LATE, F.col("lateness_ms"))
    return routed.groupBy("partition").agg(
        F.count(late).alias("late_count"), F.max(late).alias("max_ms"),
        F.percentile_approx(late, 0.5, accuracy).alias("p50_ms"), F.percentile_approx(late, 0.99, accuracy).alias("p99_ms"))


def top_products(routed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most clean records on each UTC day of event time, ties by product id."""
    daily = routed.where(F.col("route") == schemas.CLEAN).groupBy(F.to_date("event_ts").alias("day"), "product_id") \
        .agg(F.count("*").alias("pv"), F.count_distinct("user_id").alias("uv"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("pv"), "product_id"))
    return daily.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "product_id", "pv", "uv")
