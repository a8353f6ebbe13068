"""Summaries of routed records on hand-made rows, and that they add up on a table."""

from __future__ import annotations

import datetime as dt

from eventgate.operators import route_profiles
from eventgate.plans import queries
from eventgate.sources import read_raw_log, table_path

HOUR = dt.datetime(2026, 5, 1, 10)
# (partition, observed_at, route, reason_code, channel, device_type, lateness_ms, event_ts, product_id, user_id)
ROWS = [(0, HOUR, "clean", None, "web", "ios", None, HOUR, "b", "u"),
        (0, HOUR, "clean", None, "web", "ios", None, HOUR, "a", "u"),
        (0, HOUR, "clean", None, "web", "ios", None, HOUR, "c", "u"),
        (0, HOUR, "clean", None, "web", "ios", None, HOUR, "c", "v"),
        (0, HOUR, "late", None, "web", "", 7, HOUR, "a", "u"),
        (1, HOUR + dt.timedelta(minutes=59), "dlq", "MALFORMED_JSON", None, None, None, None, None, None),
        (1, HOUR + dt.timedelta(minutes=60), "dlq", "MALFORMED_JSON", None, None, None, None, None, None)]
SCHEMA = ("partition int, observed_at timestamp, route string, reason_code string, channel string, device_type string, "
          "lateness_ms long, event_ts timestamp, product_id string, user_id string")


def test_profiles(spark):
    routed = spark.createDataFrame(ROWS, SCHEMA)
    assert {tuple(row) for row in route_profiles.channel_routes(routed).collect()} == {
        ("web", "ios", 4, 0, 0), ("web", "", 0, 0, 1), (None, None, 0, 2, 0)}
    assert {tuple(row) for row in route_profiles.reason_trend(routed).collect()} == {
        (HOUR, "MALFORMED_JSON", 1), (HOUR + dt.timedelta(hours=1), "MALFORMED_JSON", 1)}
    assert {tuple(row) for row in route_profiles.late_profile(routed).collect()} == {(0, 1, 7, 7, 7), (1, 0, None, None, None)}
    assert sorted(map(tuple, route_profiles.top_products(routed, k=2).collect())) == [
        (HOUR.date(), 1, "c", 2, 2), (HOUR.date(), 2, "a", 1, 1)]


def test_every_record_counts_once(spark, small_dir):
    sums = queries.channel_routes(spark, small_dir).groupBy().sum("clean", "dlq", "late").first()
    assert sum(sums) == read_raw_log(spark, table_path(small_dir, "raw_log")).count()
    assert queries.reason_trend(spark, small_dir).groupBy().sum("dlq_count").first()[0] == sums[1]
    assert queries.late_profile(spark, small_dir).groupBy().sum("late_count").first()[0] == sums[2]
    assert not queries.top_products(spark, small_dir).isEmpty()
