"""Each summary query against its DuckDB reference SQL, over whole tables: the small scale and the table
copies that hold nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from conftest import data_dir
from eventgate.operators import audit, lake, metrics, replay, sales
from eventgate.plans import queries as q

TABLES = ["orders", "customer", "nation", "region", "raw_log", "lake_events", "consumer_positions", "replay_starts", "metric_writes"]

CASES = {
    "scan_detail": (q.scan_detail, lake.SCAN_DETAIL_SQL),
    "event_count": (q.event_count, lake.EVENT_COUNT_SQL),
    "event_type_counts": (q.event_type_counts, lake.EVENT_TYPE_COUNTS_SQL),
    "detail_profile": (q.detail_profile, lake.DETAIL_PROFILE_SQL),
    "event_type_shares": (q.event_type_shares, lake.EVENT_TYPE_SHARES_SQL),
    "rank_event_types": (q.rank_event_types, lake.RANK_EVENT_TYPES_SQL),
    "top_event_type": (q.top_event_type, lake.TOP_EVENT_TYPE_SQL),
    "page_views": (q.page_views, metrics.PAGE_VIEWS_SQL),
    "unique_visitors": (q.unique_visitors, metrics.UNIQUE_VISITORS_SQL),
    "visits_per_user": (q.visits_per_user, metrics.VISITS_PER_USER_SQL),
    "upsert_metrics": (q.upsert_metrics, metrics.UPSERT_METRICS_SQL),
    "metrics_snapshot": (q.metrics_snapshot, metrics.METRICS_SNAPSHOT_SQL),
    "lookup_metric": (q.lookup_metric, metrics.LOOKUP_METRIC_SQL),
    "raw_replay": (q.raw_replay, replay.RAW_REPLAY_SQL),
    "consumer_backlog": (q.consumer_backlog, audit.CONSUMER_BACKLOG_SQL),
    "audit_landed_ids": (q.audit_landed_ids, audit.AUDIT_LANDED_IDS_SQL),
    "filter_run": (q.filter_run, audit.FILTER_RUN_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duckdb(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    fn, sql = CASES[name]
    base = data_dir(folder)
    got = fn(spark, base)
    want = _duckdb(base, sql)
    assert _bag(got.collect()) == _bag(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_gmv_matches_reference_sql(spark, folder):
    """Sums of prices may differ in their last bits."""
    got = {tuple(row)[:2]: tuple(row)[2:] for row in q.daily_gmv(spark, data_dir(folder)).collect()}
    want = {row[:2]: row[2:] for row in _duckdb(data_dir(folder), sales.DAILY_GMV_SQL)}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key], rel=1e-12) for key in want)


def test_historical_summary_empty_table(spark):
    empty = spark.createDataFrame([], lake.schemas.EVENT_SCHEMA)
    rows = lake.historical_summary(empty).collect()
    assert [tuple(r) for r in rows] == [(0, None, None, None)]
    assert lake.audit_summary(lake.historical_summary(empty)).first().ok is True


def test_historical_summary_totals_agree(spark, small_dir):
    summary = q.historical_summary(spark, small_dir).collect()
    total = {r.total for r in summary}
    assert len(total) == 1 and sum(r.type_count for r in summary) == total.pop()
    assert len({r.latest_event_time for r in summary}) == 1


def test_latest_event_time_skips_unparseable(spark):
    rows = [("a", "u", "p", "view", t, "web", "ios", "x") for t in
            ["2026-05-01T10:00:00+08:00", "2026-05-01T03:00:00", "yesterday", "2026-13-01T00:00:00Z", None,
             "2026-05-01"]]
    df = spark.createDataFrame(rows, lake.schemas.EVENT_SCHEMA)
    r = lake.latest_event_time(df).first()
    assert r.event_count == 6 and r.latest_event_time == dt.datetime(2026, 5, 1, 3, 0, 0)
