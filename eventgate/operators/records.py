"""Output records of the quality job: clean events as compact JSON, dead letters and late records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate import schemas

FIELDS = schemas.EVENT_FIELDS


def iso_utc(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text, with 0, 3 or 6 fraction digits as needed (as Java's Instant)."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = (F.when(micros == 0, F.lit(""))
            .when(F.pmod(micros, F.lit(1000)) == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("long").cast("string"), 3, "0")))
            .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("Z"))


def encoded_event() -> Column:
    """Compact JSON of the eight fields in schema order, every field written (nulls as null)."""
    return F.to_json(F.struct(*[F.col(f) for f in FIELDS]), {"ignoreNullFields": "false"})


def encode_events(validated: DataFrame) -> DataFrame:
    """One (partition, offset, value) row per accepted record, value the compact JSON event."""
    return validated.filter(F.col("reason_code").isNull()).select("partition", "offset",
                                                                  encoded_event().alias("value"))


def clean_records(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == schemas.CLEAN).select("partition", "offset",
                                                                 encoded_event().alias("value"))


def reason_message() -> Column:
    lookup = F.create_map(*[F.lit(x) for pair in schemas.REASON_MESSAGES.items() for x in pair])
    return lookup[F.col("reason_code")]


def dead_letters(routed: DataFrame, job_version: str = "v1") -> DataFrame:
    """Dead letters: the original payload for validation rejects, the re-encoded event for duplicates."""
    dlq = routed.filter(F.col("route") == schemas.DLQ)
    payload = F.when(F.col("reason_code") == schemas.DUPLICATE_EVENT, encoded_event()).otherwise(F.col("value"))
    return dlq.select("partition", "offset", "reason_code", reason_message().alias("reason_message"),
                      payload.alias("raw_payload"), iso_utc(F.col("observed_at")).alias("observed_at"),
                      F.lit(job_version).alias("job_version"))


def late_records(routed: DataFrame) -> DataFrame:
    late = routed.filter(F.col("route") == schemas.LATE)
    return late.select("partition", "offset", F.struct(*[F.col(f) for f in FIELDS]).alias("event"),
                       "watermark", "lateness_ms", iso_utc(F.col("observed_at")).alias("observed_at"))


def topic_records(routed: DataFrame, topics: dict[str, str], job_version: str = "v1") -> DataFrame:
    """Keyless broker records of the three outputs: the record each comes from, its ``topic`` and one JSON object as
    ``value``.  ``topics`` names the topic of each route."""
    def to_topic(rows: DataFrame, route: str, value: Column) -> DataFrame:
        return rows.select("partition", "offset", F.lit(topics[route]).alias("topic"), value.alias("value"))

    def json(*fields: str) -> Column:
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

    dead = json("reason_code", "reason_message", "raw_payload", "observed_at", "job_version")
    return to_topic(clean_records(routed), schemas.CLEAN, F.col("value")) \
        .unionByName(to_topic(dead_letters(routed, job_version), schemas.DLQ, dead)) \
        .unionByName(to_topic(late_records(routed), schemas.LATE, json("event", "watermark", "lateness_ms", "observed_at")))
