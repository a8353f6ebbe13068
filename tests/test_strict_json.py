"""Payloads that only begin with a JSON object are refused everywhere; event ids and run tags in odd payloads."""

from __future__ import annotations

import datetime as dt

import pytest

from eventgate import schemas
from eventgate.functions import columns
from eventgate.operators import audit, quality, records


def raw(spark, values):
    rows = [(0, i, dt.datetime(2026, 5, 1), value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


# Made up for the test: objects with something before or after them.
REFUSED = ['{"a":1} Hope this helps!', '{"a":1}\n```', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}],[{"a":2}', "[]", '"x"',
           "null", "", None, '{"a":']


def test_event_id_counts_only_as_text(spark):
    values = ['{"event_id":"e1"}', '{"event_id":5,"event":{"event_id":"e2"}}', '{"event_id":{"a":1}}', '{"event_id": "e4", cut',
              '{"event_id":""}']
    found = {row.offset: row.event_id for row in audit.trace_event_id(raw(spark, values)).collect()}
    assert found == {0: "e1", 1: "e2", 2: None, 3: "e4", 4: None}


def test_run_counts_payloads_cut_after_the_tag(spark):
    frame = raw(spark, ['{"event_id":"chk0000000a-late"}', '{"event_id":"chk0000000a', '{"event_id":"chk0000000b'])
    routed = quality.route_records(frame)
    assert [(row.run_tag, row.raw_count) for row in audit.verify_runs(frame, routed).collect()] == [("chk0000000a", 2)]


def test_numbers_keep_their_text(spark):
    values = ['{"event_id":1.50,"user_id":1e5,"product_id":-0,"event_type":true,"channel":12345678901234567890123,"page_id":7}',
              '{"event_id":"1.50","x":{"user_id":2.50},"user_id": 3.50 ,"product_id":1,"product_id":1.0}']
    found = [tuple(row)[-8:] for row in quality.parse_events(raw(spark, values)).orderBy("offset").collect()]
    assert found == [("1.50", "1e5", "-0", "true", None, "12345678901234567890123", None, "7"),
                     ("1.50", "3.50", "1.0", None, None, None, None, None)]


def test_payloads_are_parsed_once(spark):
    frame = raw(spark, ["{}"])
    plans = [quality.validate_events(frame).where("reason_code is null"), records.encode_events(quality.validate_events(frame)),
             quality.check_future(quality.parse_events(frame)), audit.audit_raw_ids(frame), audit.redelivery_gaps(frame)]
    for plan in plans:
        optimized = plan._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.lower().count("parsejson") == 1


def test_compact_objects_are_told_from_all_others(spark):
    def event(first: str) -> str:
        return f'{{"event_id":{first},' + ",".join(f'"{field}":"x"' for field in schemas.EVENT_FIELDS[1:]) + "}"

    # Made up for the test: compact events, then events that differ from them in one place.
    compact = ['"a"', '""', '"\u00e9\u3000"']
    others = {r'"a\"b"': 'a"b', r'"\u0041"': "A", "1.50": "1.50", "null": None, '"a","event_id":"b"': "b", ' "a"': "a"}
    frame = raw(spark, [event(text) for text in [*compact, *others]] + [event('"a"') + "x", event('"a"')[:-1], event("'a'")])
    texts = columns.json_texts(frame["value"], schemas.EVENT_FIELDS)
    found = frame.where(columns.is_compact_object(frame["value"], texts, schemas.EVENT_FIELDS))
    assert {row.offset for row in found.collect()} == {0, 1, 2}
    parsed = sorted(quality.parse_events(frame).collect(), key=lambda row: row.offset)
    assert [row.parse_ok for row in parsed] == [True] * 9 + [False] * 3
    assert [row.event_id for row in parsed] == ["a", "", "\u00e9\u3000", *others.values(), None, None, None]
