"""Streaming jobs give the rows of one batch pass, survive a stop and restart, and replay idempotently."""

from __future__ import annotations

import datetime as dt

import pytest

from eventgate import schemas
from eventgate.session import work_dir
from eventgate.streaming.quality_stream import StreamingQualityJob
from eventgate.streaming.runner import drain, land

KEY = ["partition", "offset"]


def as_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_silent_partition_holds_nothing_back(spark):
    """Partition 1 goes quiet; clean records of partition 0 come out before the log is finished, also when a slice has
    several files."""
    t0 = dt.datetime(2026, 5, 1)
    body = ('{"event_id":"e%d","user_id":"u","product_id":"p","event_type":"view",'
            '"event_time":"2026-05-01T00:00:00Z","channel":"web","device_type":"ios","page_id":"home"}')
    rows = [(0, i, t0 + dt.timedelta(seconds=20 * i), body % i) for i in range(20)] + [(1, 0, t0, body % 99)]
    job = StreamingQualityJob(spark, work_dir(spark, "silent"), partitions=[0, 1], idle_ms=30_000)
    root = work_dir(spark, "silent-landing")
    land(spark.createDataFrame(rows, schemas.RAW_SCHEMA).repartition(3), root)
    drain(spark, root, schemas.RAW_SCHEMA, f"{root}-checkpoint", job.process_batch)
    assert job.store.last_committed() == 0
    assert job.routes().where("route = 'clean'").count() >= 18
    job.finish()
    assert job.routes().where("route = 'clean'").count() == 21


def test_only_state_within_the_time_limit_is_read(spark):
    """Of the ids accepted earlier, those that can no longer block a repeat stay where they are."""
    t0 = dt.datetime(2026, 5, 1)
    body = ('{"event_id":"e%d","user_id":"u","product_id":"p","event_type":"view",'
            '"event_time":"%sZ","channel":"web","device_type":"ios","page_id":"home"}')
    times = [t0 + dt.timedelta(hours=12 * i) for i in range(6)]
    rows = [(0, i, time, body % (i, time.isoformat())) for i, time in enumerate(times)]
    job = StreamingQualityJob(spark, work_dir(spark, "old-state"), idle_ms=0)
    job.process_batch(spark.createDataFrame(rows, schemas.RAW_SCHEMA), 0)
    job.finish()
    arrivals = spark.createDataFrame([(f"e{i}", times[5]) for i in range(6)], "event_id string, observed_at timestamp")
    known = job._accepted(job._spans(job.store.last_committed()), arrivals)
    # Exactly at the time limit an id is accepted again.
    assert sorted(row["event_id"] for row in known.collect()) == ["e4", "e5"]
