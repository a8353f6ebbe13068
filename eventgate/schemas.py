"""Declared schemas, reason codes and the fixed vocabularies of the event model."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, MapType, StringType,
                               StructField, StructType, TimestampType)

# The eight event fields, in schema order.  Validation precedence follows this order.
EVENT_FIELDS = ["event_id", "user_id", "product_id", "event_type", "event_time",
                "channel", "device_type", "page_id"]

EVENT_SCHEMA = StructType([StructField(name, StringType(), True) for name in EVENT_FIELDS])

RAW_SCHEMA = StructType([
    StructField("partition", IntegerType(), False),
    StructField("offset", LongType(), False),
    StructField("observed_at", TimestampType(), False),
    StructField("value", StringType(), True),
])

POSITIONS_SCHEMA = StructType([
    StructField("consumer", StringType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("current_offset", LongType(), True),
    StructField("log_end_offset", LongType(), True),
])

REPLAY_SCHEMA = StructType([
    StructField("request_id", LongType(), True),
    StructField("partition", IntegerType(), True),
    StructField("start_offset", LongType(), True),
])

METRIC_WRITES_SCHEMA = StructType([
    StructField("batch_id", LongType(), True),
    StructField("metric_name", StringType(), True),
    StructField("channel", StringType(), True),
    StructField("metric_value", LongType(), True),
    StructField("updated_at", TimestampType(), True),
])

METRICS_SCHEMA = StructType([
    StructField("metric_name", StringType(), False),
    StructField("metric_value", LongType(), False),
    StructField("updated_at", TimestampType(), False),
])

MODEL_REPLIES_SCHEMA = StructType([
    StructField("reply_id", LongType(), True),
    StructField("channel", StringType(), True),
    StructField("received_at", TimestampType(), True),
    StructField("analyzer", StringType(), True),
    StructField("body", StringType(), True),
])

DRAFT_NARRATIVES_SCHEMA = StructType([
    StructField("draft_id", LongType(), True),
    StructField("channel", StringType(), True),
    StructField("summary", StringType(), True),
    StructField("insights", ArrayType(StringType()), True),
    StructField("risks", ArrayType(StringType()), True),
    StructField("actions", ArrayType(StringType()), True),
])

DLQ_SCHEMA = StructType([
    StructField("reason_code", StringType(), True),
    StructField("reason_message", StringType(), True),
    StructField("raw_payload", StringType(), True),
    StructField("observed_at", StringType(), True),
    StructField("job_version", StringType(), True),
])

LATE_SCHEMA = StructType([
    StructField("event", EVENT_SCHEMA, True),
    StructField("watermark", LongType(), True),
    StructField("lateness_ms", LongType(), True),
    StructField("observed_at", StringType(), True),
])

EVIDENCE_TYPE_COUNTS = MapType(StringType(), LongType())

# Event types the quality job accepts: exact, case-sensitive and untrimmed.
ALLOWED_EVENT_TYPES = ("view", "click", "cart", "purchase", "order", "pay")

# Longest accepted field, in UTF-16 code units.
MAX_FIELD_LENGTH = 256

# Dead-letter reason codes, in validation precedence, then the dedup reason.
MALFORMED_JSON = "MALFORMED_JSON"
MISSING_REQUIRED_FIELD = "MISSING_REQUIRED_FIELD"
FIELD_TOO_LONG = "FIELD_TOO_LONG"
INVALID_EVENT_TYPE = "INVALID_EVENT_TYPE"
INVALID_EVENT_TIME = "INVALID_EVENT_TIME"
FUTURE_EVENT_TIME = "FUTURE_EVENT_TIME"
DUPLICATE_EVENT = "DUPLICATE_EVENT"

REASON_CODES = (MALFORMED_JSON, MISSING_REQUIRED_FIELD, FIELD_TOO_LONG, INVALID_EVENT_TYPE,
                INVALID_EVENT_TIME, FUTURE_EVENT_TIME, DUPLICATE_EVENT)

VALIDATION_REASONS = (MISSING_REQUIRED_FIELD, FIELD_TOO_LONG, INVALID_EVENT_TYPE,
                      INVALID_EVENT_TIME, FUTURE_EVENT_TIME)

# One fixed message per reason code (our own wording).
REASON_MESSAGES = {
    MALFORMED_JSON: "payload is not a JSON object with text fields",
    MISSING_REQUIRED_FIELD: "a required field is missing, null or blank",
    FIELD_TOO_LONG: "a field is longer than the allowed length",
    INVALID_EVENT_TYPE: "event_type is not an accepted event type",
    INVALID_EVENT_TIME: "event_time is not an ISO-8601 date-time with an offset",
    FUTURE_EVENT_TIME: "event_time is too far ahead of the arrival time",
    DUPLICATE_EVENT: "event_id was already accepted within the dedup window",
}

# Routes of the quality job.
CLEAN, DLQ, LATE = "clean", "dlq", "late"
