"""Cleaning the detail table and landing late events, on rows made up for the tests and on tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from eventgate import schemas
from eventgate.operators import corrections
from eventgate.plans import lake_jobs
from eventgate.session import work_dir
from eventgate.sources import read_lake_events, table_path
from eventgate.streaming.quality_stream import read_lake_table

T0 = dt.datetime(2026, 5, 1)


def event(event_id, **fields):
    row = {"event_id": event_id, "user_id": "u", "product_id": "p", "event_type": "view", "event_time": "2026-05-01T10:00:00Z",
           "channel": "web", "device_type": "ios", "page_id": "home"}
    return tuple((row | fields).values())


def test_one_valid_row_of_each_id_stays(spark):
    rows = {
        event("copy"): None, event("early", event_time="2026-05-01T10:00:00+08:00"): None, event("early"): "DUPLICATE_EVENT",
        event("tie", user_id="B"): None, event("tie", user_id="a"): "DUPLICATE_EVENT",
        event("tie", user_id="B", page_id="z"): "DUPLICATE_EVENT", event("half", event_type="View"): "INVALID_EVENT_TYPE",
        event("half", event_time="yesterday", page_id=None): "MISSING_REQUIRED_FIELD", event("half"): None,
        event(None): "MISSING_REQUIRED_FIELD", event("long", page_id="x" * 257): "FIELD_TOO_LONG",
        event("when", event_time="2026-05-01 10:00:00"): "INVALID_EVENT_TIME",
        # Without an arrival time nothing is too far ahead.
        event("ahead", event_time="2099-01-01T00:00:00Z"): None,
    }
    detail = spark.createDataFrame([*rows, *[event("copy")] * 3], schemas.EVENT_SCHEMA).repartition(3)
    found = Counter(map(tuple, corrections.sort_out_detail(detail).collect()))
    assert found == Counter({(*row, reason): 1 for row, reason in rows.items()}) + Counter({(*event("copy"), "DUPLICATE_EVENT"): 3})


def test_cleaning_loses_no_row_and_a_second_run_changes_nothing(spark, small_dir):
    detail = read_lake_events(spark, table_path(small_dir, "lake_events"))
    first = lake_jobs.clean_detail(detail, work_dir(spark, "cleanup-test"))
    clean, aside = spark.read.parquet(first.clean), spark.read.parquet(first.aside)
    assert clean.unionByName(aside.drop("reason_code")).exceptAll(detail).isEmpty()
    assert clean.count() + aside.count() == detail.count()
    assert clean.count() == clean.select("event_id").distinct().count() > 0
    second = lake_jobs.clean_detail(clean, work_dir(spark, "cleanup-test"))
    assert spark.read.parquet(second.aside).isEmpty()
    assert clean.exceptAll(spark.read.parquet(second.clean)).isEmpty()


def late_rows(spark, rows):
    full = [(partition, offset, T0 + dt.timedelta(seconds=second), *event(event_id)) for partition, offset, second, event_id in rows]
    fields = ", ".join(f"{name} string" for name in schemas.EVENT_FIELDS)
    return spark.createDataFrame(full, f"partition int, offset long, observed_at timestamp, {fields}")


def test_late_events_land_once(spark):
    detail = spark.createDataFrame([event("old"), event("old"), event("other")], schemas.EVENT_SCHEMA)
    table = lake_jobs.new_lake_table(spark, work_dir(spark, "backfill-test"), detail)
    late = late_rows(spark, [(0, 1, 5, "old"), (0, 2, 9, "new"), (1, 0, 9, "new"), (1, 1, 8, "new"), (1, 2, 0, "OLD")])
    outcomes = {(0, 1): "already_landed", (0, 2): "repeated", (1, 0): "repeated", (1, 1): "landed", (1, 2): "landed"}
    found = lake_jobs.backfill_late(spark, table, late).collect()
    assert {(row["partition"], row["offset"]): row["outcome"] for row in found} == outcomes
    expected = Counter({event("old"): 2, event("other"): 1, event("new"): 1, event("OLD"): 1})
    assert Counter(map(tuple, read_lake_table(spark, table).collect())) == expected
    again = lake_jobs.backfill_late(spark, table, late)
    assert {row["outcome"] for row in again.collect()} == {"already_landed"}
    assert Counter(map(tuple, read_lake_table(spark, table).collect())) == expected


def test_backfill_covers_every_late_record(spark, small_dir):
    from eventgate.plans import queries

    found = lake_jobs.late_backfill(spark, small_dir)
    late = queries.quality_routes(spark, small_dir).where(F.col("route") == schemas.LATE).select("partition", "offset")
    assert found.select("partition", "offset").exceptAll(late).isEmpty() and found.count() == late.count() > 0
    assert found.where("outcome = 'landed'").count() == found.where("outcome = 'landed'").select("event_id").distinct().count()


def test_dead_letters_land_once_after_the_rules_changed(spark):
    import json

    from eventgate.operators.quality import QualityConfig

    detail = spark.createDataFrame([event("old")], schemas.EVENT_SCHEMA)
    root = work_dir(spark, "dead-letter-test")
    table = lake_jobs.new_lake_table(spark, root, detail)
    letters = [("a", "refund", "INVALID_EVENT_TYPE", None, "repeated"), ("a", "refund", "INVALID_EVENT_TYPE", None, "recovered"),
               ("old", "view", "DUPLICATE_EVENT", None, "already_landed"), ("b", "View", "INVALID_EVENT_TYPE", "INVALID_EVENT_TYPE", "rejected"),
               (None, "refund", "MISSING_REQUIRED_FIELD", "MISSING_REQUIRED_FIELD", "rejected")]
    rows = [(0, i, T0 - dt.timedelta(seconds=i), json.dumps(dict(zip(schemas.EVENT_FIELDS, event(
        name, event_type=kind, event_time="2026-05-01T00:00:00Z")))), reason) for i, (name, kind, reason, *_) in enumerate(letters)]
    table_rows = spark.createDataFrame(rows, "partition int, offset long, observed_at timestamp, value string, reason_code string")
    config = QualityConfig(allowed_types=(*schemas.ALLOWED_EVENT_TYPES, "refund"))
    found = lake_jobs.replay_dead_letters(spark, table, table_rows, f"{root}/rejected", config).collect()
    assert {row["offset"]: tuple(row)[2:] for row in found} == {
        i: (name, old, new, outcome) for i, (name, _, old, new, outcome) in enumerate(letters)}
    assert read_lake_table(spark, table).count() == 2 and spark.read.parquet(f"{root}/rejected").count() == 2
    again = lake_jobs.replay_dead_letters(spark, table, table_rows, f"{root}/rejected", config)
    assert {row["outcome"] for row in again.collect()} == {"already_landed", "rejected"}
    assert read_lake_table(spark, table).count() == 2


def test_duplicates_are_replayed_from_their_fields(spark, tmp_path):
    """Payloads of valid events are not stored; a missing payload stays missing."""
    import json

    def payload(name, kind="view"):
        return json.dumps(dict(zip(schemas.EVENT_FIELDS, event(name, event_type=kind, event_time="2026-05-01T00:00:00Z"))))

    values = [payload('a "quoted" id'), payload('a "quoted" id'), payload("b", "refund"), None]
    rows = [(0, i, T0 + dt.timedelta(seconds=i), value) for i, value in enumerate(values)]
    spark.createDataFrame(rows, schemas.RAW_SCHEMA).write.parquet(f"{tmp_path}/raw_log.parquet")
    spark.createDataFrame([event("old")], schemas.EVENT_SCHEMA).write.parquet(f"{tmp_path}/lake_events.parquet")
    _, routed = lake_jobs.landed_table(spark, str(tmp_path), work_dir(spark, "landed-test"))
    assert {row["offset"] for row in routed.where("value is not null").collect()} == {2}
    assert sorted(map(tuple, lake_jobs.dead_letter_replay(spark, str(tmp_path)).collect())) == [
        (0, 1, 'a "quoted" id', "DUPLICATE_EVENT", None, "already_landed"), (0, 2, "b", "INVALID_EVENT_TYPE", None, "recovered"),
        (0, 3, None, "MALFORMED_JSON", "MALFORMED_JSON", "rejected")]
