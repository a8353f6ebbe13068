"""What users do over time: how far they get towards paying, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventgate.functions import int_div, share_tenths

FUNNEL_STAGES = ("view", "click", "cart", "order", "pay")


def _advance(reached, events):
    """For each stage a user may have reached before ``events`` (in order), the stage after them."""
    return F.aggregate(events, reached, lambda stages, event: F.transform(
        stages, lambda stage: F.when(stage + 1 == event["stage"], event["stage"]).otherwise(stage)))


def conversion_funnel(clean: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Users who reach each stage, per channel from that channel's events and overall (channel null) from all events.

    A user reaches a stage at the first event of its type that is not earlier than the instant of the stage before; equal
    instants count, and other events in between do not matter.  ``step_pct`` is the share of the users of the stage
    before, to one decimal.

    What a minute of events does to a user is a small table from the stage before it to the stage after it.  These tables
    are made minute by minute and then applied in order of time, so a user with a large part of all events is spread
    over as many tasks as there are minutes.  A minute holds distinct instants, so its size has a bound.
    """
    stage = F.coalesce(F.array_position(F.array(*map(F.lit, stages)), F.col("event_type")), F.lit(0)).cast("int")
    events = clean.select(
        F.explode(F.array("channel", F.lit(None).cast("string"))).alias("channel"), "user_id",
        F.date_trunc("minute", "event_ts").alias("minute"),
        F.named_struct(F.lit("at"), "event_ts", F.lit("stage"), stage).alias("event"))
    start = F.array(*[F.lit(i) for i in range(len(stages) + 1)])
    by_minute = events.groupBy("channel", "user_id", "minute").agg(
        _advance(start, F.array_sort(F.collect_set("event"))).alias("after"))
    users = by_minute.groupBy("channel", "user_id").agg(F.aggregate(
        F.array_sort(F.collect_list(F.struct("minute", "after"))), F.lit(0),
        lambda stage, minute: F.get(minute["after"], stage)).alias("reached"))
    reaching = [F.count_if(F.col("reached") >= i) for i in range(1, len(stages) + 1)]
    counts = users.groupBy("channel").agg(F.array(*reaching).alias("users"))
    # Without any event the overall funnel still has its rows.
    nobody = clean.sparkSession.range(1).select(F.lit(None).cast("string").alias("channel"),
                                                F.array_repeat(F.lit(0).cast("long"), len(stages)).alias("users"))
    counts = counts.unionByName(nobody).groupBy("channel").agg(F.max("users").alias("users"))
    before = F.get("users", F.col("pos") - 1)
    return counts.select("channel", "users", F.posexplode("users").alias("pos", "reached")).select(
        "channel", (F.col("pos") + 1).alias("stage"), F.get(F.array(*map(F.lit, stages)), F.col("pos")).alias("event_type"),
        F.col("reached").alias("users"), share_tenths(F.col("reached"), before).alias("step_pct"))


def user_retention(clean: DataFrame) -> DataFrame:
    """Per day on which users had their first event, how many of them have an event on each later day.

    Only a user's distinct days are shuffled and held together, however many events there are.
    """
    users = clean.groupBy("user_id").agg(F.collect_set(F.to_date("event_ts")).alias("days"))
    active = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day")) \
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count("*").alias("active_users"))
    # Everyone is active on day 0, and nobody more often than then.
    cohort = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_users", cohort).select(
        "cohort_day", "day_number", "cohort_users", "active_users",
        share_tenths(F.col("active_users"), F.col("cohort_users")).alias("retained_pct"))


def user_sessions(clean: DataFrame, gap_ms: int = 30 * 60 * 1000, bucket_ms: int = 60 * 60 * 1000) -> DataFrame:
    """Visits of each user: a record less than the gap after the user's record before it belongs to the same visit.

    Records are cut into stretches inside time buckets first, so a user with a large part of all records is spread over
    many tasks.  The few stretches of each bucket are then joined up across the buckets.
    """
    def stretches(start, end, window):
        before = F.lag(end).over(window)
        opens = before.isNull() | (F.unix_micros(start) - F.unix_micros(before) >= F.lit(1000 * gap_ms))
        return F.sum(opens.cast("int")).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    at = F.struct("event_ts", "partition", "offset")
    rows = clean.select("user_id", "page_id", "event_ts", at.alias("at"),
                        int_div(F.unix_micros("event_ts"), 1000 * bucket_ms).alias("bucket"))
    inside = Window.partitionBy("user_id", "bucket").orderBy("at")
    parts = rows.withColumn("part", stretches(F.col("event_ts"), F.col("event_ts"), inside)) \
        .groupBy("user_id", "bucket", "part").agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("events"),
            F.min_by("page_id", "at").alias("entry_page"), F.max_by("page_id", "at").alias("exit_page"))
    across = Window.partitionBy("user_id").orderBy("first")
    return parts.withColumn("session", stretches(F.col("first.event_ts"), F.col("last.event_ts"), across)) \
        .groupBy("user_id", "session").agg(
            F.min("first.event_ts").alias("session_start"), F.max("last.event_ts").alias("session_end"),
            F.sum("events").alias("events"), F.min_by("entry_page", "first").alias("entry_page"),
            F.max_by("exit_page", "last").alias("exit_page")).drop("session")
