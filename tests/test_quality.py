"""Validation, watermark, lateness and dedup: hand-built edge cases and a whole-table comparison with the
record-at-a-time model in sequential_model.py."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import sequential_model as model
from conftest import data_dir
from eventgate import schemas
from eventgate.operators import quality
from eventgate.plans.quality_job import run_quality_job
from eventgate.session import work_dir
from eventgate.sources import read_raw_log, table_path

T0 = dt.datetime(2026, 5, 1, 0, 0, 0)
HOUR = dt.timedelta(hours=1)


def event(eid="ev_1", user="usr_1", etype="view", etime="2026-05-01T00:00:00Z", **extra):
    body = {"event_id": eid, "user_id": user, "product_id": "sku_1", "event_type": etype,
            "event_time": etime, "channel": "web", "device_type": "ios", "page_id": "home"}
    body.update(extra)
    return json.dumps(body, ensure_ascii=False)


def raw_frame(spark, rows):
    """rows: (partition, offset, observed_at, value)."""
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


def routes_by_key(df):
    return {(r.partition, r.offset): r for r in df.collect()}


def model_routes(raw_df):
    recs = [(r.partition, r.offset, r.us, r.value) for r in
            raw_df.select("partition", "offset", F.unix_micros("observed_at").alias("us"), "value").collect()]
    return model.route_all(recs)


def assert_same_as_model(raw_df):
    got = routes_by_key(quality.quality_routes(raw_df))
    want = model_routes(raw_df)
    assert len(got) == len(want)
    for key, w in want.items():
        g = got[key]
        assert (g.route, g.reason_code, g.event_id, g.watermark, g.lateness_ms) == \
            (w["route"], w["reason_code"], w["event_id"], w["watermark"], w["lateness_ms"]), key


# Payloads below are made up for the test; several are deliberately malformed.
ODD_PAYLOADS = [
    event(),
    '{"event_id": "ev_2", "user_id": "usr_1"',                       # cut off
    "[]", "", "null", '"just text"', "{'event_id': 'x'}",
    event(eid="ev_3", user={"id": 1}),                              # object in a field
    event(eid="ev_4", user="\t"),                                    # blank by Java white space
    event(eid="ev_5", user="\u3000"),
    event(eid="ev_6", user="\u00a0"),                               # no-break space is not blank
    event(eid="x" * 257, user=" "),                                  # long id beats blank user
    event(eid="ev_7", page_id="\U0001F600" * 128),                   # 256 UTF-16 units: passes
    event(eid="ev_8", page_id="\U0001F600" * 128 + "a"),             # 257 units: too long
    event(eid="ev_9", etype="View"), event(eid="ev_10", etype=" view"), event(eid="ev_11", etype="refund"),
    event(eid="ev_12", etime="2026-05-01T00:00:00"), event(eid="ev_13", etime="2026-05-01 00:00:00Z"),
    event(eid="ev_14", etime="2026-05-01T08:00:00+0800"), event(eid="ev_15", etime="2026-02-30T00:00:00Z"),
    event(eid="ev_16", etime="1777593600"), event(eid="ev_17", etime="2026-05-01T00:00:00Z "),
    event(eid="ev_18", etime="2026-05-01t00:00z"), event(eid="ev_19", etime="2026-05-01T08:00:00.123456+08:00"),
    event(eid="ev_20", etime="2026-05-01T00:05:00Z"),               # exactly 5 minutes ahead: passes
    event(eid="ev_21", etime="2026-05-01T00:05:00.001Z"),           # 1 ms more: future
    '{"event_id":"ev_22","event_id":"ev_23","user_id":"u","product_id":"p","event_type":"click",'
    '"event_time":"2026-05-01T00:00:00Z","channel":"web","device_type":"ios","page_id":"home"}',
    '  \n {"event_id":"ev_24","user_id":12,"product_id":true,"event_type":"pay",'
    '"event_time":"2026-05-01T00:00:00Z","channel":"Web","device_type":"ios","page_id":"home","extra":{"a":1}}',
    None,
]


def test_validation_reasons_match_model(spark):
    rows = [(0, i, T0, p) for i, p in enumerate(ODD_PAYLOADS)]
    raw = raw_frame(spark, rows)
    got = {r.offset: r.reason_code for r in quality.validate_events(raw).collect()}
    for i, p in enumerate(ODD_PAYLOADS):
        want, _, _ = model.validate(p, int((T0 - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000)
        assert got[i] == want, (i, p)
    assert got[11] == schemas.FIELD_TOO_LONG
    assert got[12] is None and got[13] == schemas.FIELD_TOO_LONG
    assert got[25] is None and got[26] == schemas.FUTURE_EVENT_TIME


def test_parse_keeps_text_and_last_repeated_key(spark):
    rows = [(0, i, T0, p) for i, p in enumerate(ODD_PAYLOADS)]
    parsed = {r.offset: r for r in quality.parse_events(raw_frame(spark, rows)).collect()}
    assert parsed[27].event_id == "ev_23"
    assert parsed[28].user_id == "12" and parsed[28].product_id == "true" and parsed[28].channel == "Web"
    for bad in (1, 2, 3, 4, 5, 6, 7, 29):
        assert parsed[bad].parse_ok is False and parsed[bad].event_id is None


def test_watermark_boundary(spark):
    base = T0 + HOUR
    times = ["2026-05-01T00:00:20Z", "2026-05-01T00:00:10Z", "2026-05-01T00:00:09.999Z",
             "2026-05-01T00:00:30Z"]
    rows = [(0, i, base, event(eid=f"w{i}", etime=t)) for i, t in enumerate(times)]
    rows.append((1, 0, base, event(eid="other", etime="2026-05-01T00:00:00Z")))
    got = routes_by_key(quality.quality_routes(raw_frame(spark, rows)))
    assert got[(0, 0)].route == "clean"                 # first record is never late
    assert got[(0, 1)].route == "clean"                 # exactly 10 s behind: on time
    assert got[(0, 2)].route == "late" and got[(0, 2)].lateness_ms == 0
    assert got[(1, 0)].route == "clean"                 # partitions are independent


def test_dedup_ttl_chain(spark):
    arrivals = [0, 20, 30, 50, 74, 74]
    rows = [(0, i, T0 + h * HOUR, event(eid="same", etime=(T0 + h * HOUR).strftime("%Y-%m-%dT%H:%M:%SZ")))
            for i, h in enumerate(arrivals)]
    got = routes_by_key(quality.quality_routes(raw_frame(spark, rows)))
    routes = [got[(0, i)].route for i in range(len(arrivals))]
    # 0 accepted; 20 duplicate; 30 accepted (30 h after 0); 50 duplicate; 74 is exactly 24 h after 50
    # but 50 was a duplicate, so it is 44 h after 30: accepted; the repeat at 74 is a duplicate.
    assert routes == ["clean", "dlq", "clean", "dlq", "clean", "dlq"]
    assert got[(0, 1)].reason_code == schemas.DUPLICATE_EVENT


def test_dedup_exact_ttl_accepts_again(spark):
    rows = [(0, 0, T0, event(eid="a")), (0, 1, T0 + 24 * HOUR - dt.timedelta(microseconds=1), event(eid="a")),
            (1, 0, T0 + 24 * HOUR, event(eid="a"))]
    got = routes_by_key(quality.quality_routes(raw_frame(spark, rows)))
    assert [got[k].route for k in [(0, 0), (0, 1), (1, 0)]] == ["clean", "dlq", "clean"]


def test_odd_rows_match_model(spark):
    rows = []
    for i, p in enumerate(ODD_PAYLOADS * 3):
        rows.append((i % 3, i, T0 + (i % 7) * 5 * HOUR, p))
    assert_same_as_model(raw_frame(spark, rows))


@pytest.mark.parametrize("folded_arrivals", [quality.FOLDED_ARRIVALS, 2])
def test_whole_table_matches_model(spark, monkeypatch, folded_arrivals):
    """Also when ids with more than two arrivals count as busy."""
    monkeypatch.setattr(quality, "FOLDED_ARRIVALS", folded_arrivals)
    raw = read_raw_log(spark, table_path(data_dir("sf0.001"), "raw_log"))
    assert_same_as_model(raw)


def test_counters_add_up(spark, small_dir):
    raw = read_raw_log(spark, table_path(small_dir, "raw_log"))
    c = quality.quality_counters(quality.route_records(raw)).first()
    assert c.valid_events_total + c.dlq_events_total + c.late_events_total == raw.count()
    assert c.dlq_events_total == c.parse_errors_total + c.validation_errors_total + c.duplicate_events_total


def test_route_has_no_python_udf(spark, small_dir):
    raw = read_raw_log(spark, table_path(small_dir, "raw_log"))
    plan = quality.quality_routes(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_moves_no_payloads(spark):
    """Only ids, times and keys are shuffled to find repeats; the records stay where they are, as do records without one."""
    t0 = dt.datetime(2026, 5, 1)
    rows = [(p, o, t0 + dt.timedelta(seconds=o), f"id{o % 3000}", "text") for p in (0, 1) for o in (0, 1, 1023, 1024, 3000, 3001)]
    records = spark.createDataFrame(rows, "partition int, offset long, observed_at timestamp, event_id string, value string")
    found = quality.dedup_ttl(records)
    accepted = {(r["partition"], r["offset"]) for r in found.where("not duplicate").collect()}
    assert accepted == {(0, 0), (0, 1), (0, 1023), (0, 1024)} and found.count() == 12
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quality.dedup_ttl(records)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning" not in plan


def test_stored_routes_are_compact(spark, small_dir):
    """The job's outputs are compressed well, and only rejected records keep their payloads."""
    outputs = run_quality_job(read_raw_log(spark, table_path(small_dir, "raw_log")), work_dir(spark, "compact-routes"))
    routed = outputs.read(spark, "routed")
    assert all(name.endswith(".zstd.parquet") for name in routed.inputFiles())
    assert routed.where("route <> 'dlq' and value is not null").count() == 0


def test_records_are_dealt_out_evenly_for_parsing(spark):
    """No task parses much more than its share, whatever log partition its records are from."""
    rows = spark.range(160_000).select((F.col("id") % 2).cast("int").alias("partition"), F.expr("id div 2").alias("offset"))
    dealt = quality.spread_by_offset_bucket(rows).groupBy(F.spark_partition_id()).count()
    sizes = [row["count"] for row in dealt.collect()]
    assert sum(sizes) == 160_000 and len(sizes) > 8 and max(sizes) <= 2 * 160_000 / len(sizes)
