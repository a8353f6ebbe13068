"""Funnel, retention, hourly anomalies and re-delivery gaps on hand-made rows and against record-at-a-time versions."""

from __future__ import annotations

import datetime as dt
import json
import random

from eventgate.functions.frames import repeated_rows
from eventgate.operators import audit, traffic, user_journeys

T0 = dt.datetime(2026, 5, 1)
CLEAN = "channel string, user_id string, event_type string, event_ts timestamp"


def at(**delta):
    return T0 + dt.timedelta(**delta)


def test_funnel_by_hand(spark):
    rows = [
        ("web", "a", "view", T0), ("web", "a", "click", T0), ("app", "a", "cart", at(minutes=5)),
        # Clicks before the view do not count; the later one does.
        ("web", "b", "click", T0), ("web", "b", "view", at(seconds=1)), ("web", "b", "purchase", at(seconds=2)),
        ("web", "b", "click", at(days=3)), ("web", "b", "pay", at(days=4)), ("web", "c", "view", at(hours=1)),
        ("tv", "d", "purchase", T0),
    ]
    found = user_journeys.conversion_funnel(spark.createDataFrame(rows, CLEAN)).collect()
    users = {}
    for row in sorted(found, key=lambda row: (str(row["channel"]), row["stage"])):
        users.setdefault(row["channel"], []).append((row["users"], row["step_pct"]))
        assert row["event_type"] == user_journeys.FUNNEL_STAGES[row["stage"] - 1]
    assert users == {
        None: [(3, None), (2, 66.7), (1, 50.0), (0, 0.0), (0, None)], "web": [(3, None), (2, 66.7), (0, 0.0), (0, None), (0, None)],
        "app": [(0, None)] * 5, "tv": [(0, None)] * 5}


def test_funnel_of_random_users(spark):
    rng = random.Random(0)
    rows = [(rng.choice(["x", "y"]), rng.choice("aabcdefgh"), rng.choice([*user_journeys.FUNNEL_STAGES, "purchase"]),
             at(seconds=rng.randrange(300))) for _ in range(400)]
    expected = {}
    for channel in ("x", "y", None):
        reached = [0] * 5
        for user in {row[1] for row in rows}:
            since = dt.datetime.min
            for stage, kind in enumerate(user_journeys.FUNNEL_STAGES):
                times = [row[3] for row in rows if row[1:3] == (user, kind) and channel in (None, row[0]) and row[3] >= since]
                if not times:
                    break
                since = min(times)
                reached[stage] += 1
        expected[channel] = reached
    found = user_journeys.conversion_funnel(spark.createDataFrame(rows, CLEAN)).collect()
    assert {(row["channel"], row["stage"]): row["users"] for row in found} == {
        (channel, stage): users for channel, reached in expected.items() for stage, users in enumerate(reached, 1)}


def test_funnel_without_events(spark):
    found = user_journeys.conversion_funnel(spark.createDataFrame([], CLEAN)).collect()
    assert sorted((row["channel"], row["stage"], row["users"]) for row in found) == [(None, stage, 0) for stage in range(1, 6)]


def test_retention(spark):
    rows = [("web", "a", "view", at(hours=23, minutes=59)), ("web", "a", "view", at(hours=24)), ("web", "a", "pay", at(hours=25)),
            ("app", "b", "view", at(days=5)), ("app", "b", "view", at(hours=1)), ("web", "c", "view", at(hours=2)),
            ("web", "d", "view", at(days=1))]
    found = user_journeys.user_retention(spark.createDataFrame(rows, CLEAN)).collect()
    day = T0.date()
    assert sorted(map(tuple, found)) == [(day, 0, 3, 3, 100.0), (day, 1, 3, 1, 33.3), (day, 5, 3, 1, 33.3),
                                         (day + dt.timedelta(1), 0, 1, 1, 100.0)]


def test_anomalies_show_silent_hours(spark):
    rows = [("web", user, "view", at(days=day, minutes=3)) for day in (0, 1) for user in "abcd"]
    rows += [("web", "a", "view", at(days=2, minutes=i)) for i in range(9)] + [("app", "z", "view", at(days=3, hours=1))]
    found = {(row[0], row[1]): tuple(row)[2:] for row in
             traffic.traffic_anomalies(spark.createDataFrame(rows, CLEAN)).collect()}
    assert found == {
        ("web", T0): (4, 4, 0, 0, None, None), ("web", at(days=1)): (4, 4, 0, 4, 4.0, "normal"),
        ("web", at(days=2)): (9, 1, 0, 4, 4.0, "high"), ("web", at(days=3)): (0, 0, 0, 9, 17 / 3, "low"),
        ("app", at(days=3, hours=1)): (1, 1, 0, 0, None, None)}


def test_redelivery_gaps(spark):
    """An id with copies in many buckets, exact time limits, copies that arrive together, and records without an id."""
    rng = random.Random(1)
    times = {"one": [0], "twice": [5, 5], "limit": [0, 86_400_000, 172_799_999],
             "busy": [rng.randrange(10**9) for _ in range(300)]}
    rows = [(0, i, T0 + dt.timedelta(milliseconds=ms), json.dumps({"event_id": name}))
            for i, (name, ms) in enumerate((name, ms) for name, each in times.items() for ms in each)]
    rows += [(1, i, T0, "broken") for i in range(3)]
    raw = spark.createDataFrame(rows, "partition int, offset long, observed_at timestamp, value string")
    for ttl in (86_400_000, 2_000_000, 100_000):
        expected = {}
        for name, each in times.items():
            each = sorted(each)
            gaps = [b - a for a, b in zip(each, each[1:])]
            kinds = [gap for gap in gaps if gap < ttl], [gap for gap in gaps if gap >= ttl]
            if gaps:
                expected[name] = (len(each), *[value for kind in kinds for value in (
                    len(kind), min(kind, default=None), max(kind, default=None))])
        assert {row[0]: tuple(row)[1:] for row in audit.redelivery_gaps(raw, ttl).collect()} == expected
        assert {row[0]: tuple(row)[1:] for row in audit.redelivery_gaps(raw, ttl, store_ids=True).collect()} == expected


def test_ids_delivered_once_are_left_out_before_copies_are_lined_up(spark):
    # Ids made up for the test.
    rows = [("a", 1), ("b", 2), ("a", 3), ("c", 4), (None, 5), ("d", 6), ("d", 6)]
    found = repeated_rows(spark.createDataFrame(rows, "event_id string, at long"), "event_id")
    assert sorted(map(tuple, found.collect())) == [("a", 1), ("a", 3), ("d", 6), ("d", 6)]


def test_sessions(spark):
    """Random visits, some over many hours, records at one instant, and gaps of exactly the limit."""
    rng = random.Random(2)
    rows, clock = [], {"a": 0, "b": 0, "c": 0}
    for i in range(400):
        user = rng.choice("aaab")
        clock[user] += rng.choice([0, 60, 1500, 1799, 1800, 1801, 9000])
        rows.append((user, f"p{i}", at(seconds=clock[user]), rng.randrange(3), i))
    rows.append(("c", "only", T0, 0, 1000))
    expected = []
    for user in clock:
        last = None
        for _, page, time, *_ in sorted((row for row in rows if row[0] == user), key=lambda row: row[2:]):
            if last is None or time - last >= dt.timedelta(minutes=30):
                expected.append([user, time, time, 0, page, page])
            last = expected[-1][2] = time
            expected[-1][3] += 1
            expected[-1][5] = page
    clean = spark.createDataFrame(rows, "user_id string, page_id string, event_ts timestamp, partition int, offset long")
    assert sorted(map(list, user_journeys.user_sessions(clean).collect())) == sorted(expected)
