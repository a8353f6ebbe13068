"""The quality job between topics: outputs by route, silent partitions, and a live stream on records made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest

from eventgate import schemas
from eventgate.streaming.topics import TopicQualityJob, starting_offsets

T0 = dt.datetime(2026, 5, 1)


def test_topics_must_differ(spark):
    for names in (("a", "a", "b"), ("a", " ", "b"), ("a", None, "b")):
        with pytest.raises(ValueError):
            TopicQualityJob(spark, "unused", dict(zip(("clean", "dlq", "late"), names)))


def test_start_at_committed_offsets(spark):
    positions = spark.createDataFrame([("job", "t", 0, 7, 9), ("job", "t", 1, None, 9), ("other", "t", 2, 1, 9), ("job", "u", 3, 1, 9)],
                                      schemas.POSITIONS_SCHEMA)
    assert json.loads(starting_offsets(positions, "job", "t")) == {"t": {"0": 7, "1": -2}}
    assert starting_offsets(positions, "nobody", "t") == "earliest"
