"""The quality job: parse raw payloads, validate them, split off late events, remove duplicates within a
time limit, and route every record to exactly one of clean, dead-letter and late.

All steps are DataFrame transformations on built-in expressions.  The only shuffles are:

* the watermark, keyed by (log partition, offset bucket), so that one busy log partition is spread
  over many tasks instead of one running window;
* the dedup, keyed by event id with partial aggregation, plus an exact chain for the rare ids whose
  arrivals span more than the time limit (see :func:`dedup_ttl`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate import schemas
from eventgate.functions import epoch_ms, int_div, is_blank, strict_instant, utf16_length
from eventgate.functions.columns import is_compact_object, json_texts, number_as_written
from eventgate.functions.frames import broadcast_if_small, compute_once, repeated_rows, with_json_object
from eventgate.session import apply_semantics, materialize

FIELDS = schemas.EVENT_FIELDS
KEY = ["partition", "offset"]
# Offset bucket of a record, when the caller has already distributed the records by it.
BUCKET = "__offset_bucket"
# Largest table of per-bucket watermark prefixes that is broadcast (three longs a row, so about 50 MB).
PREFIX_BROADCAST_ROWS = 2_000_000
# Records that one task parses: no fewer when the log is short, no more when it is long.
TASK_ROWS = (1 << 12, 1 << 20)
# Arrivals of one id that are decided in a row; ids with more are spread over many tasks.
FOLDED_ARRIVALS = 10_000
# Offsets in one block of :func:`mark_records`; a block's list has no more entries.
LISTED_BLOCK = 1024


@dataclass(frozen=True)
class QualityConfig:
    """Thresholds of the quality job; the defaults are the production settings."""

    max_length: int = schemas.MAX_FIELD_LENGTH
    allowed_types: tuple = schemas.ALLOWED_EVENT_TYPES
    future_slack_ms: int = 5 * 60 * 1000
    watermark_delay_ms: int = 10_000
    dedup_ttl_ms: int = 24 * 60 * 60 * 1000
    job_version: str = "v1"
    # Offsets per watermark bucket, the unit of parallelism inside one log partition; None chooses
    # it from the input size (see :func:`choose_offset_bucket`).
    offset_bucket: int | None = None
    # Width of the time buckets used to find the next arrival of a long-lived id.
    dedup_bucket_ms: int = 60 * 60 * 1000


DEFAULT_CONFIG = QualityConfig()


# --------------------------------------------------------------------------- parsing


def _is_container(parsed: Column, field: str) -> Column:
    """True when a field of a parsed object holds an object or array; ``field`` also names the column with its text."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))
    return F.coalesce(F.substring(field, 1, 1).isin("{", "[") & (kind != "STRING"), F.lit(False))


def parse_events(raw: DataFrame) -> DataFrame:
    """Decode each payload into the eight event fields as text plus ``parse_ok``.

    ``parse_ok`` is false for anything but one strict JSON object whose eight fields are scalars or
    null (cut-off JSON, empty text, ``null``, arrays, bare strings, single quotes, NaN, a field that
    holds an object or array); then all eight fields are null.  Repeated keys keep the last value,
    keys are case-sensitive, unknown keys are ignored, numbers and booleans become their JSON text.
    All other input columns are kept.
    """
    apply_semantics(raw.sparkSession)
    # Most producers write compact objects of texts.  Reading these takes a fraction of the time of a variant, and all steps
    # from here to the last one are null for them.
    staged = compute_once(raw, {"__texts": json_texts(F.col("value"), FIELDS)})
    compact = is_compact_object(F.col("value"), F.col("__texts"), FIELDS)
    staged = compute_once(staged, {"__plain": F.when(compact, F.col("__texts"))}).drop("__texts")
    staged = with_json_object(staged.withColumn("__text", F.when(F.col("__plain").isNull(), F.col("value"))), "__text", "__json")
    text, parsed, plain = F.col("__text"), F.col("__json"), F.col("__plain")
    staged = compute_once(staged, {f: F.try_variant_get(parsed, f"$.{f}", "string") for f in FIELDS})
    ok = parsed.isNotNull() & ~reduce(Column.__or__, [_is_container(parsed, f) for f in FIELDS])
    staged = compute_once(staged, {"parse_ok": plain.isNotNull() | ok})
    written = F.struct(*[number_as_written(text, parsed, f, F.col(f)).alias(f) for f in FIELDS])
    staged = compute_once(staged, {"__event": F.coalesce(plain, F.when(F.col("parse_ok"), written))})
    return staged.select(*[name for name in raw.columns if name not in (*FIELDS, "parse_ok")], "parse_ok", "__event.*")


# --------------------------------------------------------------------------- single checks


def missing_field(fields=FIELDS) -> Column:
    """The first field (in schema order) that is null or white space only, else null."""
    return F.coalesce(*[F.when(is_blank(F.col(f)), F.lit(f)) for f in fields])


def long_field(max_length: int = schemas.MAX_FIELD_LENGTH, fields=FIELDS) -> Column:
    """The first field (in schema order) longer than ``max_length`` UTF-16 units, else null."""
    return F.coalesce(*[F.when(utf16_length(F.col(f)) > max_length, F.lit(f)) for f in fields])


def bad_event_type(allowed=schemas.ALLOWED_EVENT_TYPES) -> Column:
    """True unless event_type is exactly one of the allowed values (null fails)."""
    return F.coalesce(~F.col("event_type").isin(list(allowed)), F.lit(True))


def check_required(parsed: DataFrame) -> DataFrame:
    ok = parsed.filter("parse_ok")
    return ok.select(*KEY, missing_field().alias("missing_field")).select(
        *KEY, F.col("missing_field").isNotNull().alias("failed"), "missing_field")


def check_length(parsed: DataFrame, max_length: int = schemas.MAX_FIELD_LENGTH) -> DataFrame:
    ok = parsed.filter("parse_ok")
    return ok.select(*KEY, long_field(max_length).alias("long_field")).select(
        *KEY, F.col("long_field").isNotNull().alias("failed"), "long_field")


def check_event_type(parsed: DataFrame, allowed=schemas.ALLOWED_EVENT_TYPES) -> DataFrame:
    return parsed.filter("parse_ok").select(*KEY, bad_event_type(allowed).alias("failed"))


def check_event_time(parsed: DataFrame) -> DataFrame:
    timed = compute_once(parsed.filter("parse_ok"), {"event_ts": strict_instant(F.col("event_time"))})
    return timed.select(*KEY, F.col("event_ts").isNull().alias("failed"), "event_ts")


def check_future(parsed: DataFrame, slack_ms: int = DEFAULT_CONFIG.future_slack_ms) -> DataFrame:
    timed = compute_once(parsed.filter("parse_ok"), {"event_ts": strict_instant(F.col("event_time"))})
    timed = timed.filter(F.col("event_ts").isNotNull())
    delta_us = F.unix_micros("event_ts") - F.unix_micros("observed_at")
    return timed.select(*KEY, (delta_us > F.lit(slack_ms * 1000)).alias("failed"),
                        int_div(delta_us, 1000).alias("ahead_ms"))


# --------------------------------------------------------------------------- validation


def first_failure(instant: Column, config: QualityConfig = DEFAULT_CONFIG) -> Column:
    """The first reason why the eight fields of a row are no valid event, else null; ``instant`` is the parsed time."""
    chain = F.when(F.lit(False), F.lit(""))
    for f in FIELDS:
        chain = chain.when(is_blank(F.col(f)), F.lit(schemas.MISSING_REQUIRED_FIELD))
        # A text has no more UTF-16 units than bytes, and those need no counting.
        too_long = (F.octet_length(f) > config.max_length) & (utf16_length(F.col(f)) > config.max_length)
        chain = chain.when(too_long, F.lit(schemas.FIELD_TOO_LONG))
    return chain.when(bad_event_type(config.allowed_types), F.lit(schemas.INVALID_EVENT_TYPE)) \
        .when(instant.isNull(), F.lit(schemas.INVALID_EVENT_TIME))


def validate_events(raw: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every raw record with its first failure reason (null when valid) and, for valid ones, ``event_ts``.

    Precedence: MALFORMED_JSON; then per field in schema order MISSING_REQUIRED_FIELD before
    FIELD_TOO_LONG (so a long event_id beats a blank user_id); then INVALID_EVENT_TYPE,
    INVALID_EVENT_TIME and FUTURE_EVENT_TIME.  Keeps the raw columns and the parsed fields.
    """
    parsed = compute_once(parse_events(raw), {"event_ts": strict_instant(F.col("event_time"))})
    future = (F.unix_micros("event_ts") - F.unix_micros("observed_at")) > F.lit(config.future_slack_ms * 1000)
    reason = F.when(~F.col("parse_ok"), F.lit(schemas.MALFORMED_JSON)).otherwise(
        F.coalesce(first_failure(F.col("event_ts"), config), F.when(future, F.lit(schemas.FUTURE_EVENT_TIME))))
    checked = compute_once(parsed, {"reason_code": reason})
    return checked.withColumn("event_ts", F.when(F.col("reason_code").isNull(), F.col("event_ts")))


# --------------------------------------------------------------------------- watermark and lateness


def assign_watermark(rows: DataFrame, delay_ms: int = DEFAULT_CONFIG.watermark_delay_ms,
                     offset_bucket: int | None = DEFAULT_CONFIG.offset_bucket,
                     carry: DataFrame | None = None, valid: Column | None = None) -> DataFrame:
    """Per log partition, in offset order: watermark = max(event_ms of earlier valid records) - delay - 1.

    ``rows`` holds records with ``partition``, ``offset`` and ``event_ts``; ``valid`` marks the records
    that move the watermark (default: all with an ``event_ts``).  Every row gets ``event_ms`` (valid rows
    only) and the ``watermark`` it sees on arrival.  ``carry`` is an optional (partition, max_event_ms)
    table from earlier input (a stream's state); with no carry the first record of each partition
    gets a null watermark.

    A single running window per partition would put a whole log partition in one task.  Instead the
    offsets are cut into buckets: the running maximum is taken inside each bucket (one shuffle by
    (partition, bucket), none if the caller distributed the rows that way), and the rows are written
    once.  Each bucket's maximum is then read from the stored rows and prefix-scanned over the small
    table of buckets, which is joined back (broadcast below a checked size), so the records are parsed
    and shuffled once however many outputs read them.
    """
    valid = F.col("event_ts").isNotNull() if valid is None else valid
    if BUCKET in rows.columns:
        bucket_col = F.col(BUCKET)
    else:
        bucket_col = int_div(F.col("offset"), offset_bucket or choose_offset_bucket(rows))
    rows = rows.withColumns({"event_ms": F.when(valid, epoch_ms(F.col("event_ts"))), "__bucket": bucket_col})
    inside = Window.partitionBy("partition", "__bucket").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = materialize(rows.withColumn("__inside", F.max("event_ms").over(inside)), "watermark-stage")
    per_bucket = rows.groupBy("partition", "__bucket").agg(F.max("event_ms").alias("__bucket_max"))
    before = Window.partitionBy("partition").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select("partition", "__bucket", F.max("__bucket_max").over(before).alias("__prior"))
    if carry is not None:
        seed = carry.select("partition", F.col("max_event_ms").alias("__carry"))
        prior = prior.join(seed, "partition", "left").select(
            "partition", "__bucket", F.greatest("__prior", "__carry").alias("__prior"))
    rows = rows.join(broadcast_if_small(prior, PREFIX_BROADCAST_ROWS), ["partition", "__bucket"], "left")
    seen = F.greatest(F.col("__inside"), F.col("__prior"))
    rows = rows.withColumn("watermark", F.when(valid, (seen - F.lit(delay_ms + 1)).cast("long")))
    return rows.drop("__bucket", "__inside", "__prior", BUCKET)


def choose_offset_bucket(raw: DataFrame, smallest: int = 1 << 12, largest: int = 1 << 20) -> int:
    """A power-of-two bucket width giving about 16 buckets per task slot, within [smallest, largest].

    Small inputs get narrow buckets, so that every core parses an equal share of the records; large inputs get wide ones,
    so that the table of per-bucket prefixes stays small enough to broadcast (at most a few hundred
    thousand buckets however large the log).  Counting a Parquet scan reads only file metadata.
    """
    rows = raw.count()
    slots = max(1, raw.sparkSession.sparkContext.defaultParallelism)
    want = max(1, rows // (16 * slots))
    width = smallest
    while width < want and width < largest:
        width <<= 1
    return width


def spread_by_offset_bucket(raw: DataFrame, offset_bucket: int | None = None) -> DataFrame:
    """Distributes raw records by ranges of (log partition, offset bucket), of about equal size, before they are parsed.

    The watermark window needs exactly this distribution, so the plan has a single exchange, it moves
    the compact raw payloads rather than parsed rows, and parsing runs in about four tasks per task slot
    instead of one task per input file split.  Their number is fixed, as parsing costs more than the size
    of the payloads tells when small partitions are merged.
    """
    offset_bucket = offset_bucket or choose_offset_bucket(raw)
    with_bucket = raw.withColumn(BUCKET, int_div(F.col("offset"), offset_bucket))
    rows, (fewest, most) = raw.count(), TASK_ROWS
    tasks = max(1, min(4 * raw.sparkSession.sparkContext.defaultParallelism, rows // fewest), rows // most)
    return with_bucket.repartitionByRange(tasks, "partition", BUCKET)


def late_flags(df: DataFrame) -> DataFrame:
    """Adds ``late`` and ``lateness_ms`` from ``watermark`` and ``event_ms``: late when event_ms <= watermark."""
    late = F.coalesce(F.col("event_ms") <= F.col("watermark"), F.lit(False))
    return df.withColumns({"late": late,
                           "lateness_ms": F.when(late, F.col("watermark") - F.col("event_ms"))})


# --------------------------------------------------------------------------- dedup


def _ordered_key() -> Column:
    return F.struct(F.col("__t").alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o"))


def _next_arrival(rows: DataFrame, ttl_us: int, bucket_us: int) -> DataFrame:
    """For each arrival, the first later arrival of the same id at or after its time + TTL.

    An as-of search without a per-id window: arrivals and probes are grouped by (id, time bucket), so a
    busy id is spread over its buckets.  A probe that finds nothing in its own bucket takes the first
    arrival of the next non-empty bucket, from a table with one row per (id, bucket).
    """
    arrivals = rows.select("event_id", "__t", "partition", "offset").withColumn("__k", _ordered_key())
    arrivals = arrivals.withColumn("__b", int_div(F.col("__t"), bucket_us))
    probes = arrivals.select("event_id", F.col("__k").alias("__src"),
                             (F.col("__t") + F.lit(ttl_us)).alias("__x"))
    probes = probes.withColumn("__b", int_div(F.col("__x"), bucket_us))

    null_key = F.lit(None).cast(arrivals.schema["__k"].dataType)
    both = arrivals.select("event_id", "__b", F.col("__t").alias("__at"), F.col("__k").alias("__cand"),
                           F.lit(None).cast(probes.schema["__src"].dataType).alias("__src"),
                           F.lit(0).alias("__kind")).unionByName(
        probes.select("event_id", "__b", F.col("__x").alias("__at"), null_key.alias("__cand"), "__src",
                      F.lit(1).alias("__kind")))
    # Descending time with arrivals before probes at the same instant: the running minimum at a probe
    # is the earliest arrival at or after the probe time within the bucket.
    down = Window.partitionBy("event_id", "__b").orderBy(F.col("__at").desc(), F.col("__kind").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("__within", F.min("__cand").over(down)).filter(F.col("__kind") == 1)
    found = found.select("event_id", "__b", "__src", "__within")

    firsts = arrivals.groupBy("event_id", "__b").agg(F.min("__k").alias("__first"))
    asked = found.filter(F.col("__within").isNull()).select("event_id", "__b").distinct()
    ladder = firsts.select("event_id", "__b", "__first", F.lit(1).alias("__kind")).unionByName(
        asked.select("event_id", "__b", null_key.alias("__first"), F.lit(0).alias("__kind")))
    later = Window.partitionBy("event_id").orderBy(F.col("__b").desc(), F.col("__kind").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fallback = ladder.withColumn("__later", F.min("__first").over(later)).filter(F.col("__kind") == 0)
    fallback = fallback.select("event_id", "__b", "__later")

    joined = found.join(fallback, ["event_id", "__b"], "left")
    nxt = F.coalesce("__within", "__later")
    return joined.select(F.col("__src.p").alias("partition"), F.col("__src.o").alias("offset"),
                         nxt.getField("p").alias("__np"), nxt.getField("o").alias("__no"))


def _chain_accepted(long_rows: DataFrame, ttl_us: int, bucket_us: int, max_len: int) -> DataFrame:
    """Exact accepted set for ids whose arrivals span at least the TTL.

    The accepted arrivals of an id are its first arrival followed by repeated "next arrival at or after
    time + TTL" jumps.  That path is found by pointer doubling: jump tables for 1, 2, 4, ... steps are
    built by self-joins keyed by record (so a busy id is spread evenly), then the path is expanded
    from each head with the largest jumps first.  Each level is written once, which keeps the lineage
    flat and computes every level a single time.
    """
    nxt = _next_arrival(long_rows, ttl_us, bucket_us)
    levels = 0
    while (1 << (levels + 1)) < max_len:
        levels += 1
    jumps = [materialize(nxt.select("partition", "offset", "__np", "__no"), "dedup-jump")]
    for _ in range(levels):
        cur = jumps[-1]
        step = cur.alias("a").join(cur.alias("b"), (F.col("a.__np") == F.col("b.partition"))
                                   & (F.col("a.__no") == F.col("b.offset")), "left")
        step = step.select(F.col("a.partition").alias("partition"), F.col("a.offset").alias("offset"),
                           F.col("b.__np").alias("__np"), F.col("b.__no").alias("__no"))
        jumps.append(materialize(step, "dedup-jump"))
    path = long_rows.filter(F.col("__is_head")).select("partition", "offset")
    for jump in reversed(jumps):
        moved = path.join(jump, ["partition", "offset"]).filter(F.col("__np").isNotNull()).select(
            F.col("__np").alias("partition"), F.col("__no").alias("offset"))
        path = materialize(path.unionByName(moved), "dedup-path")
    return path


def _fold_accepted(long_rows: DataFrame, ttl_us: int) -> DataFrame:
    """Accepted set for ids with a bounded number of arrivals: one walk over each id's arrivals in order."""
    arrivals = F.array_sort(F.collect_list(_ordered_key()))
    none = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("t", T.LongType()), T.StructField("p", T.IntegerType()), T.StructField("o", T.LongType())])))

    def accept(accepted, arrival):
        repeat = arrival["t"] - F.try_element_at(accepted, F.lit(-1))["t"] < F.lit(ttl_us)
        return F.when(repeat, accepted).otherwise(F.concat(accepted, F.array(arrival)))

    walked = long_rows.groupBy("event_id").agg(F.aggregate(arrivals, none, accept).alias("accepted"))
    return walked.select(F.inline("accepted")).select(F.col("p").alias("partition"), F.col("o").alias("offset"))


def dedup_ttl(on_time: DataFrame, ttl_ms: int = DEFAULT_CONFIG.dedup_ttl_ms,
              carry: DataFrame | None = None,
              bucket_ms: int = DEFAULT_CONFIG.dedup_bucket_ms) -> DataFrame:
    """The input rows plus ``duplicate``: whether :func:`find_duplicates` lists the record."""
    return mark_records(on_time, find_duplicates(on_time, ttl_ms, carry, bucket_ms), "duplicate")


def find_duplicates(on_time: DataFrame, ttl_ms: int = DEFAULT_CONFIG.dedup_ttl_ms,
                    carry: DataFrame | None = None,
                    bucket_ms: int = DEFAULT_CONFIG.dedup_bucket_ms) -> DataFrame:
    """Finds repeats of an event id that arrive within ``ttl_ms`` of its last *accepted* arrival.

    Arrival order is (observed_at, partition, offset).  A record is accepted when no earlier accepted
    record of the same id lies less than the TTL before it; duplicates do not extend the window, and
    at exactly the TTL the id is accepted again.  ``carry`` is an optional table of (event_id,
    accepted_at, partition, offset) holding the last accepted arrival per id from earlier input.

    Most ids arrive once and are done after their hashes are counted.  Of the others, only ids, times and record keys are
    shuffled.  Most of them arrive within one TTL of their first arrival, which is then the only accepted one.  The few ids that outlive
    the TTL are walked through in order, or, with more than ``FOLDED_ARRIVALS`` arrivals, go through
    :func:`_chain_accepted`.
    Returns the (partition, offset) of every repeat.
    """
    ttl_us = ttl_ms * 1000
    arrivals = on_time.select("event_id", F.unix_micros("observed_at").alias("__t"), "partition", "offset",
                              F.lit(False).alias("__virtual"))
    if carry is not None:
        arrivals = arrivals.unionByName(carry.select("event_id", F.unix_micros("accepted_at").alias("__t"), "partition",
                                                     "offset", F.lit(True).alias("__virtual")))
    arrivals = materialize(repeated_rows(arrivals, "event_id"), "repeated-arrivals")
    # One row per repeated id: its first arrival and its last arrival time (partial aggregation, so a hot id
    # is combined before the shuffle).  Written once: it is read by the join and by the chain check.
    span = arrivals.groupBy("event_id").agg(F.min(_ordered_key()).alias("__head"), F.max("__t").alias("__last"),
                                            F.count("*").alias("__arrivals")).where("__arrivals > 1")
    span = span.withColumn("__long", (F.col("__last") - F.col("__head.t")) >= F.lit(ttl_us))
    span = materialize(span, "dedup-span")
    marked = arrivals.join(broadcast_if_small(span), "event_id")
    marked = materialize(marked.withColumn("__is_head", _ordered_key() == F.col("__head")), "dedup-repeated")

    is_busy = F.col("__arrivals") > FOLDED_ARRIVALS
    steps = int_div(F.col("__last") - F.col("__head.t"), ttl_us) + 1
    outliving, longest_busy = span.filter("__long").agg(F.count("*"), F.max(F.when(is_busy, steps))).first()
    key = ["partition", "offset"]
    duplicates = marked.filter("not __long and not __is_head and not __virtual").select(*key)
    if outliving:
        long_rows = marked.filter("__long").select("event_id", "__t", *key, "__is_head", "__arrivals")
        accepted = _fold_accepted(long_rows.filter(~is_busy), ttl_us)
        if longest_busy is not None:
            busy_rows = materialize(long_rows.filter(is_busy), "dedup-long")
            accepted = accepted.unionByName(_chain_accepted(busy_rows, ttl_us, bucket_ms * 1000, int(longest_busy)))
        accepted = materialize(accepted, "dedup-accepted")
        duplicates = duplicates.unionByName(marked.filter("__long and not __virtual").select(*key)
                                            .join(broadcast_if_small(accepted), key, "left_anti"))
    return duplicates


def mark_records(rows: DataFrame, listed: DataFrame, name: str) -> DataFrame:
    """Adds the column ``name``: whether ``listed`` holds the row's (partition, offset).

    The listed offsets travel as one list per block of offsets, small enough to reach every task for some hundred million
    records, so the rows themselves stay where they are.  Beyond that the join shuffles by block.
    """
    block, place = int_div(F.col("offset"), LISTED_BLOCK), F.pmod("offset", F.lit(LISTED_BLOCK)).cast("int")
    lists = materialize(listed.groupBy("partition", block.alias("__block")).agg(F.collect_set(place).alias("__places")),
                        "listed-records")
    return rows.withColumn("__block", block).join(broadcast_if_small(lists), ["partition", "__block"], "left") \
        .withColumn(name, F.coalesce(F.array_contains("__places", place), F.lit(False))).drop("__block", "__places")


# --------------------------------------------------------------------------- routing


def stamp_records(raw: DataFrame, config: QualityConfig = DEFAULT_CONFIG,
                  watermark_carry: DataFrame | None = None, payloads: bool = True) -> DataFrame:
    """Validation, watermark and late flags of every raw record (the stored watermark stage).

    Without ``payloads`` a valid record has a null ``value``: its eight fields say all that the outputs need.
    """
    width = config.offset_bucket or choose_offset_bucket(raw)
    checked = validate_events(spread_by_offset_bucket(raw, width), config)
    if not payloads:
        checked = checked.withColumn("value", F.when(F.col("reason_code").isNotNull(), F.col("value")))
    return late_flags(assign_watermark(checked, config.watermark_delay_ms, width, watermark_carry,
                                       valid=F.col("reason_code").isNull()))


# Columns of a routed record, before the route itself.
ROUTED_BASE = ["partition", "offset", "observed_at", "value", "parse_ok", *FIELDS, "reason_code", "event_ts",
               "event_ms", "watermark", "lateness_ms"]


def split_routes(stamped: DataFrame, config: QualityConfig = DEFAULT_CONFIG,
                 dedup_carry: DataFrame | None = None, held: DataFrame | None = None,
                 hold_from=None) -> tuple[DataFrame, DataFrame | None]:
    """Routes stamped records; returns (routed, still_held).

    ``held`` are on-time records of earlier input whose dedup decision was not final yet; they are
    decided again together with the new on-time records.  With ``hold_from`` (a timestamp) on-time
    records that arrived at or after it are not routed but returned as ``still_held``: a record of
    another log partition that is read later may still precede them in arrival order.  Rejected and
    late records never wait.
    """
    records = stamped.select(*ROUTED_BASE, "late")
    if held is not None:
        records = records.unionByName(held.select(*ROUTED_BASE).withColumn("late", F.lit(False)))
    is_valid, is_late = F.col("reason_code").isNull(), F.col("late")
    in_time = is_valid & ~is_late
    on_time = records.filter(in_time).drop("late")
    duplicates = find_duplicates(on_time, config.dedup_ttl_ms, dedup_carry, config.dedup_bucket_ms)
    still_held = None
    if hold_from is not None:
        cut = F.lit(hold_from).cast("timestamp")
        records = records.filter(~in_time | (F.col("observed_at") < cut))
        still_held = on_time.filter(F.col("observed_at") >= cut)
    repeated = in_time & F.col("duplicate")
    # One pass over the records, whatever their route.
    routed = mark_records(records, duplicates, "duplicate").withColumns({
        "route": F.when(~is_valid | repeated, schemas.DLQ).when(is_late, schemas.LATE).otherwise(schemas.CLEAN),
        "reason_code": F.when(repeated, schemas.DUPLICATE_EVENT).otherwise(F.col("reason_code")),
        "event_ms": F.when(is_valid, F.col("event_ms")),
        "watermark": F.when(is_valid & is_late, F.col("watermark")),
        "lateness_ms": F.when(is_valid & is_late, F.col("lateness_ms")),
    })
    return routed.select(*ROUTED_BASE, "route"), still_held


def route_records(raw: DataFrame, config: QualityConfig = DEFAULT_CONFIG,
                  watermark_carry: DataFrame | None = None,
                  dedup_carry: DataFrame | None = None, payloads: bool = True) -> DataFrame:
    """Routes every raw record to exactly one of 'clean', 'dlq' and 'late'.

    Validation first (rejects never move the watermark), then lateness (late rows keep no dedup state),
    then dedup.  Output: one row per raw record with the raw columns, the parsed fields, ``event_ts``,
    ``event_ms``, ``route``, ``reason_code``, ``watermark`` and ``lateness_ms`` (set for late rows only).
    Without ``payloads`` only records that fail validation keep their ``value``.

    Parsing and the watermark (one shuffle over all records) run once; their result is written to the
    shared checkpoint folder, so the rejected, late and on-time branches and the dedup read stored
    rows instead of parsing every payload again.  The dedup adds one shuffle of ids and record keys.
    """
    routed, _ = split_routes(stamp_records(raw, config, watermark_carry, payloads), config, dedup_carry)
    return routed


ROUTE_COLUMNS = ["partition", "offset", "route", "reason_code", "event_id", "watermark", "lateness_ms"]


def quality_routes(raw: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per raw record: route, reason_code, event_id and, for late rows, watermark and lateness."""
    return route_records(raw, config).select(*ROUTE_COLUMNS)


def quality_counters(routed: DataFrame) -> DataFrame:
    """The six counters of a run.  dlq = parse errors + validation errors + duplicates; late is separate."""
    rc = F.col("reason_code")
    validation = rc.isin(list(schemas.VALIDATION_REASONS))
    return routed.agg(
        F.count_if(F.col("route") == schemas.CLEAN).cast("long").alias("valid_events_total"),
        F.count_if(F.col("route") == schemas.DLQ).cast("long").alias("dlq_events_total"),
        F.count_if(F.col("route") == schemas.LATE).cast("long").alias("late_events_total"),
        F.count_if(rc == schemas.DUPLICATE_EVENT).cast("long").alias("duplicate_events_total"),
        F.count_if(rc == schemas.MALFORMED_JSON).cast("long").alias("parse_errors_total"),
        F.count_if(validation).cast("long").alias("validation_errors_total"),
    )


def dedup_memory(routed: DataFrame, ttl_ms: int = DEFAULT_CONFIG.dedup_ttl_ms, end=None) -> DataFrame:
    """The dedup state a restart needs: per id, the last accepted arrival if it is still inside the TTL
    at ``end`` (a timestamp; default: the greatest observed_at of the input)."""
    if end is None:
        end = routed.agg(F.max("observed_at")).first()[0]
    clean = routed.filter(F.col("route") == schemas.CLEAN)
    order = F.struct("observed_at", "partition", "offset")
    last = clean.groupBy("event_id").agg(F.max(order).alias("s"))
    if end is None:
        return last.limit(0).select("event_id", F.col("s.observed_at").alias("accepted_at"),
                                    F.col("s.partition").alias("partition"), F.col("s.offset").alias("offset"))
    horizon = F.unix_micros(F.lit(end).cast("timestamp")) - F.lit(ttl_ms * 1000)
    kept = last.filter(F.unix_micros(F.col("s.observed_at")) > horizon)
    return kept.select("event_id", F.col("s.observed_at").alias("accepted_at"),
                       F.col("s.partition").alias("partition"), F.col("s.offset").alias("offset"))
