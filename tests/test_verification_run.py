"""One verification run of eight records, made up for the test, through the jobs that judge, route and audit raw records."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from eventgate import schemas
from eventgate.operators import audit, lake, metrics
from eventgate.plans import queries

T = dt.datetime(2026, 5, 4, 12, 0, 30)
RUN = "chk0a1b2c3d"
FIELDS = {"product_id": "p", "event_type": "view", "channel": "web", "device_type": "ios", "page_id": "home"}


def event(suffix, user, seconds=0, offset="Z"):
    time = (T + dt.timedelta(seconds=seconds)).isoformat() + offset
    return {"event_id": f"{RUN}-{suffix}", "user_id": user, "event_time": time, **FIELDS}


EVENTS = [event("duplicate", "1"), event("duplicate", "1"), None, event("missing", None), event("invalid-time", "1", offset=""),
          event("future", "1", 600), event("advancer", "2", 30), event("late", "1", -30)]
PAYLOADS = [json.dumps(each) if each else f'{{"event_id":"{RUN}-malformed","user' for each in EVENTS]
REASONS = [None, "DUPLICATE_EVENT", "MALFORMED_JSON", "MISSING_REQUIRED_FIELD", "INVALID_EVENT_TIME", "FUTURE_EVENT_TIME", None, None]
ROUTES = ["clean", "dlq", "dlq", "dlq", "dlq", "dlq", "clean", "late"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("run"))
    rows = [(0, i, T, payload) for i, payload in enumerate(PAYLOADS)]
    spark.createDataFrame(rows, schemas.RAW_SCHEMA).write.parquet(f"{path}/raw_log.parquet")
    # The first request starts at the advancer, the second names a partition twice.
    spark.createDataFrame([(5, 0, 6), (4, 0, 1), (4, 0, 2)], schemas.REPLAY_SCHEMA).write.parquet(f"{path}/replay_starts.parquet")
    return path


def by_offset(df):
    return {row["offset"]: tuple(row)[2:] for row in df.collect()}


def test_single_checks(spark, folder):
    parsed = [i for i in range(8) if i != 2]
    assert by_offset(queries.check_required(spark, folder)) == {i: (i == 3, "user_id" if i == 3 else None) for i in parsed}
    assert by_offset(queries.check_length(spark, folder)) == {i: (False, None) for i in parsed}
    assert by_offset(queries.check_event_type(spark, folder)) == {i: (False,) for i in parsed}
    times = {i: dt.datetime.fromisoformat(EVENTS[i]["event_time"].removesuffix("Z")) for i in parsed if i != 4}
    assert by_offset(queries.check_event_time(spark, folder)) == {i: (i == 4, times.get(i)) for i in parsed}
    ahead = {5: 600_000, 6: 30_000, 7: -30_000}
    assert by_offset(queries.check_future(spark, folder)) == {i: (i == 5, ahead.get(i, 0)) for i in times}


def test_records_and_routes(spark, folder):
    routes = by_offset(queries.quality_routes(spark, folder))
    assert routes == {i: (ROUTES[i], REASONS[i], None if i == 2 else f"{RUN}-{EVENTS[i]['event_id'][12:]}",
                          *((int((T.replace(tzinfo=dt.timezone.utc).timestamp() + 30) * 1000) - 10_001, 49_999) if i == 7 else (None, None)))
                      for i in range(8)}
    encoded = by_offset(queries.encode_events(spark, folder))
    assert {i: json.loads(value) for i, (value,) in encoded.items()} == {i: EVENTS[i] for i in (0, 1, 6, 7)}
    assert all(list(json.loads(value)) == schemas.EVENT_FIELDS and ": " not in value for value, in encoded.values())
    dead = by_offset(queries.dead_letters(spark, folder))
    assert {i: row[0] for i, row in dead.items()} == {i: REASONS[i] for i in range(1, 6)}
    assert {i: row[2] for i, row in dead.items() if i > 1} == {i: PAYLOADS[i] for i in range(2, 6)}
    assert json.loads(dead[1][2]) == EVENTS[1] and {row[3:] for row in dead.values()} == {("2026-05-04T12:00:30Z", "v1")}
    memory = {tuple(row) for row in queries.dedup_memory(spark, folder).collect()}
    assert memory == {(f"{RUN}-duplicate", T), (f"{RUN}-advancer", T)}


def test_audits(spark, folder):
    assert tuple(queries.reconcile_routes(spark, folder).first()) == (8, 2, 5, 1, True)
    found = {row[0]: tuple(row)[1:] for row in queries.reason_counts(spark, folder).collect()}
    assert found == {code: (REASONS.count(code), True, code in REASONS) for code in schemas.REASON_CODES}
    lineage = {row[0].removeprefix(RUN + "-"): tuple(row)[1:] for row in queries.route_lineage(spark, folder).collect()}
    rejected = {"malformed": 2, "missing": 3, "invalid-time": 4, "future": 5}
    assert lineage == {"duplicate": (1, 1, 0, ["DUPLICATE_EVENT"], True, True), "advancer": (1, 0, 0, [], True, True),
                       "late": (0, 0, 1, [], False, True),
                       **{suffix: (0, 1, 0, [REASONS[i]], False, True) for suffix, i in rejected.items()}}
    copies = {row[0].removeprefix(RUN + "-"): tuple(row)[1:] for row in queries.audit_raw_ids(spark, folder).collect()}
    assert copies == {suffix: (2 if suffix == "duplicate" else 1, 1, True) for suffix in lineage}
    assert [tuple(row) for row in queries.verify_runs(spark, folder).collect()] == [(RUN, 8, 2, 5, 1, 1, 1, True)]
    replayed = by_offset(queries.rollback_reprocess(spark, folder))
    assert replayed == {6: ("clean", None, f"{RUN}-advancer"), 7: ("late", None, f"{RUN}-late")}


def test_reconciling_finds_lost_and_doubled_records(spark):
    def keys(*offsets):
        return spark.createDataFrame([(0, i) for i in offsets], "partition int, offset long")

    assert tuple(audit.reconcile_routes(keys(1, 2), keys(1), keys(1), keys()).first()) == (2, 1, 1, 0, False)
    assert tuple(audit.reconcile_routes(keys(1, 2), keys(1), keys(), keys()).first()) == (2, 1, 0, 0, False)


def test_metrics_of_a_run(spark, folder):
    assert [tuple(row) for row in queries.hourly_pv_uv(spark, folder).collect()] == [(dt.datetime(2026, 5, 4, 12), 2, 2)]
    events = spark.createDataFrame([("web", "1"), ("web", "2"), ("web", "1"), ("app", None)], "channel string, user_id string")
    assert sorted(map(tuple, metrics.metric_rows(events, T).collect())) == [("pv", 4, T), ("uv", 2, T)]
    assert {tuple(row) for row in metrics.approx_unique_visitors(events).collect()} == {("web", 2), ("app", 0)}


def test_summary_is_sound_only_with_types_and_a_time(spark):
    def sound(*rows):
        detail = spark.createDataFrame([(kind, time) for kind, time in rows], "event_type string, event_time string")
        return lake.audit_summary(lake.historical_summary(detail)).first()["ok"]

    good = ("view", "2026-05-01T00:00:00Z")
    assert sound(good, ("pay", "yesterday")) and not sound(good, (" ", good[1])) and not sound(("view", "yesterday"))


def test_backlog_counts_by_offset(spark):
    """Gaps of commit markers, places between, before and behind all records, and blocks without records."""
    log = spark.createDataFrame([(p, o) for p in (0, 1) for o in (3, 4, 9, 200_000, 200_001)], "partition int, offset long")
    places = [(0, o) for o in (0, 3, 5, 9, 10, 100_000, 200_001, 900_000)] + [(7, 1)]
    found = audit.rows_before(log, spark.createDataFrame(places, "partition int, offset long"))
    assert {row["offset"]: row["before"] for row in found.where("partition = 0").collect()} == {
        0: 0, 3: 0, 5: 2, 9: 2, 10: 3, 100_000: 3, 200_001: 4, 900_000: 5}
    positions = spark.createDataFrame([("a", "t", 0, 5, 200_003), ("a", "t", 0, 9, 1), ("b", "t", 0, None, 200_003), ("a", "t", 1, 200_002, 200_003),
                                       ("a", "t", 7, None, 4), ("b", "t", 7, 1, 4)], schemas.POSITIONS_SCHEMA)
    assert {tuple(row) for row in audit.consumer_backlog(positions, log).collect()} == {
        ("a", "t", 0, 200_003, 199_998, 3, True, False), ("b", "t", 0, 200_003, 200_000, 5, True, False),
        ("a", "t", 1, 200_003, 1, 0, True, True), ("a", "t", 7, 4, None, 0, False, False), ("b", "t", 7, 4, 3, 0, False, False)}


def test_outputs_are_reconciled_by_blocks_of_offsets(spark):
    def keys(*offsets):
        return spark.createDataFrame([(0, offset) for offset in offsets], "partition int, offset long")

    far = 1 << 40
    raw, none = keys(-3, 0, 1, 32768, 32769, far), keys()
    whole = audit.reconcile_routes(raw, keys(-3, far), keys(0, 32769), keys(1, 32768))
    assert tuple(whole.first()) == (6, 2, 2, 2, True)
    assert not audit.reconcile_routes(raw, keys(-3, 0, 1, 32768, 32769), none, keys(1)).first().ok
    assert not audit.reconcile_routes(keys(1, 1, 2), keys(1, 2), none, keys(2)).first().ok
    # No shuffle moves single offsets.
    assert not re.search(r"hashpartitioning\([^)]*offset#", whole._jdf.queryExecution().toString())
