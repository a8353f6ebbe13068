"""Reconciliation of the quality job's outputs with each other and with the raw log.

Each audit is computed over whole tables and returns measured values plus an ``ok`` flag, instead of
asserting on one small run.  Per-record checks are grouped by the record key or by event id; per-run
checks are grouped by the run tag.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventgate import schemas
from eventgate.functions import int_div
from eventgate.functions.frames import broadcast_if_small, combine_rows, compute_once, repeated_rows, with_json_object
from eventgate.operators.quality import DEFAULT_CONFIG
from eventgate.session import materialize

# Verification runs tag their event ids as chk + 8 lower-case hex digits + '-' + suffix.
RUN_TAG = r"(chk[0-9a-f]{8})-"
# Suffixes of a run's ids that must land in the lake, and those that must not.
INCLUDED_SUFFIXES = ("duplicate", "advancer")
EXCLUDED_SUFFIXES = ("malformed", "missing", "invalid-time", "future", "late")
# Route counts of a complete run: clean, dlq, late, parse errors, duplicates.
RUN_EXPECTATION = (2, 5, 1, 1, 1)

# DuckDB reference SQL over views named raw_log, lake_events and consumer_positions.
CONSUMER_BACKLOG_SQL = """
WITH ranked AS (
  SELECT consumer, topic, partition, current_offset, log_end_offset,
         row_number() OVER (PARTITION BY consumer, topic, partition
                            ORDER BY current_offset ASC NULLS FIRST) AS rn
  FROM consumer_positions),
p AS (SELECT * FROM ranked WHERE rn = 1),
f AS (SELECT partition, min("offset") AS first_offset FROM raw_log GROUP BY partition)
SELECT p.consumer, p.topic, p.partition, p.log_end_offset AS end_offset,
       CASE WHEN p.current_offset IS NOT NULL THEN p.log_end_offset - p.current_offset
            ELSE p.log_end_offset - f.first_offset END AS offset_lag,
       (SELECT count(*) FROM raw_log r WHERE r.partition = p.partition
          AND (p.current_offset IS NULL OR r."offset" >= p.current_offset)) AS unread_rows,
       f.first_offset IS NOT NULL AS in_log,
       f.first_offset IS NOT NULL AND (SELECT count(*) FROM raw_log r WHERE r.partition = p.partition
          AND (p.current_offset IS NULL OR r."offset" >= p.current_offset)) = 0 AS ok
FROM p LEFT JOIN f ON p.partition = f.partition
"""

AUDIT_LANDED_IDS_SQL = """
WITH t AS (
  SELECT regexp_extract(event_id, '^(chk[0-9a-f]{8})-(.*)$', 1) AS run_tag,
         regexp_extract(event_id, '^(chk[0-9a-f]{8})-(.*)$', 2) AS suffix, event_id, user_id
  FROM lake_events),
a AS (
  SELECT run_tag,
         count(*) FILTER (WHERE suffix IN ('duplicate', 'advancer')) AS included_rows,
         count(DISTINCT CASE WHEN suffix IN ('duplicate', 'advancer') THEN event_id END) AS included_ids,
         count(DISTINCT CASE WHEN suffix IN ('duplicate', 'advancer') THEN user_id END) AS included_users,
         count(*) FILTER (WHERE suffix IN ('malformed', 'missing', 'invalid-time', 'future', 'late'))
           AS excluded_rows,
         count(*) FILTER (WHERE suffix = 'duplicate') AS resent_rows
  FROM t WHERE run_tag <> '' GROUP BY run_tag)
SELECT *, included_ids = 2 AND excluded_rows = 0 AND resent_rows = 1 AS ok FROM a
"""

# Records of the smallest run tag in the log (the default tag of the named query).
FILTER_RUN_SQL = """
WITH tag AS (
  SELECT coalesce(min(t), '') AS t FROM (
    SELECT regexp_extract(value, '(chk[0-9a-f]{8})-', 1) AS t FROM raw_log) WHERE t <> '')
SELECT partition, "offset" FROM raw_log, tag WHERE contains(value, tag.t)
"""


def trace_event_id(raw: DataFrame) -> DataFrame:
    """Adds the event id of any record, even broken JSON: top-level event_id, else event.event_id, else the first
    "event_id" : "..." text in the payload; only strings count, and empty results are null."""
    def string_at(path: str) -> Column:
        found = F.try_variant_get(F.col("__json"), path, "variant")
        return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))

    scanned = F.regexp_extract(F.col("value"), r'"event_id"\s*:\s*"([^"]*)"', 1)
    found = [F.nullif(text, F.lit("")) for text in (string_at("$.event_id"), string_at("$.event.event_id"), scanned)]
    return compute_once(with_json_object(raw, "value", "__json"), {"event_id": F.coalesce(*found)}).drop("__json")


def filter_run(raw: DataFrame, tag: str) -> DataFrame:
    """Records whose payload contains ``tag`` (case-sensitive, also in broken JSON)."""
    return raw.filter(F.col("value").contains(F.lit(tag)))


def reconcile_routes(raw: DataFrame, clean: DataFrame, dlq: DataFrame, late: DataFrame) -> DataFrame:
    """raw = clean + dlq + late, and every raw (partition, offset) is in exactly one output.

    Offsets are compared as bitmaps of whole blocks, which are combined before they are shuffled.  A bitmap with fewer bits
    than records hides a repeat.
    """
    sources = {"raw": raw, schemas.CLEAN: clean, schemas.DLQ: dlq, schemas.LATE: late}
    tagged = reduce(DataFrame.unionByName, [
        rows.select("partition", "offset", F.lit(name).alias("__src")) for name, rows in sources.items()])
    place, is_raw = F.coalesce(F.bitmap_bit_position("offset"), F.lit(0)), F.col("__src") == "raw"
    names = [("raw", "raw"), (schemas.CLEAN, "clean"), (schemas.DLQ, "dlq"), (schemas.LATE, "late")]
    blocks = tagged.groupBy("partition", F.bitmap_bucket_number("offset").alias("__block")).agg(
        *[F.count_if(F.col("__src") == source).alias(name) for source, name in names],
        F.bitmap_construct_agg(F.when(is_raw, place)).alias("__in"),
        F.bitmap_construct_agg(F.when(~is_raw, place)).alias("__out"))
    routed = F.col("clean") + F.col("dlq") + F.col("late")
    whole = (F.col("__in") == F.col("__out")) & (F.bitmap_count("__in") == F.col("raw")) & (F.bitmap_count("__out") == routed)
    totals = blocks.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for _, name in names],
                        F.count_if(~whole).alias("__broken"))
    return totals.select("raw", "clean", "dlq", "late", ((F.col("raw") == routed) & (F.col("__broken") == 0)).alias("ok"))


def reason_counts(dlq: DataFrame, expected=schemas.REASON_CODES) -> DataFrame:
    """Dead letters per reason code, with expected codes that are absent (count 0) and unknown codes."""
    spark = dlq.sparkSession
    want = spark.createDataFrame([(c,) for c in expected], "reason_code string") \
        .withColumn("expected", F.lit(True))
    counts = dlq.groupBy("reason_code").agg(F.count(F.lit(1)).alias("dlq_count"))
    joined = counts.join(F.broadcast(want), counts["reason_code"].eqNullSafe(want["reason_code"]), "full")
    code = F.coalesce(counts["reason_code"], want["reason_code"])
    n = F.coalesce(F.col("dlq_count"), F.lit(0)).cast("long")
    exp = F.coalesce(F.col("expected"), F.lit(False))
    return joined.select(code.alias("reason_code"), n.alias("dlq_count"), exp.alias("expected"),
                         (exp & (n > 0)).alias("ok"))


def route_lineage(routed: DataFrame) -> DataFrame:
    """Per traced event id of routed records (with their payloads): records per route, distinct dead-letter reasons, clean
    exactly once, and late nowhere else.  Records without an id form one row with a null id."""
    agg = trace_event_id(routed).groupBy("event_id").agg(
        F.count_if(F.col("route") == schemas.CLEAN).cast("long").alias("clean_count"),
        F.count_if(F.col("route") == schemas.DLQ).cast("long").alias("dlq_count"),
        F.count_if(F.col("route") == schemas.LATE).cast("long").alias("late_count"),
        F.array_sort(F.collect_set(F.when(F.col("route") == schemas.DLQ, F.col("reason_code")))).alias("reasons"))
    return agg.withColumns({
        "clean_once": F.col("clean_count") == 1,
        "late_alone": (F.col("late_count") == 0) | ((F.col("clean_count") + F.col("dlq_count")) == 0)})


def audit_raw_ids(raw: DataFrame) -> DataFrame:
    """Per traced id: copies delivered and distinct payloads (byte for byte)."""
    ids = trace_event_id(raw)
    agg = ids.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"),
                                      F.count_distinct(F.encode(F.col("value"), "UTF-8")).alias("distinct_payloads"))
    return agg.withColumn("identical", F.col("distinct_payloads") == 1)


def redelivery_gaps(raw: DataFrame, ttl_ms: int = DEFAULT_CONFIG.dedup_ttl_ms, bucket_ms: int = 60 * 60 * 1000,
                    store_ids: bool = False) -> DataFrame:
    """Per event id delivered more than once, the times between neighbouring copies, split into gaps below the dedup time
    limit and gaps of that length or more.

    Copies are lined up inside time buckets, so an id with a large part of all records is spread over many tasks.  The
    gap from one bucket to the next is found between the buckets' last and first copies.

    With ``store_ids``, for large logs, the traced ids are written first, and those delivered once are left out before any
    copies are lined up.
    """
    traced = trace_event_id(raw).where("event_id is not null").select("event_id", F.unix_micros("observed_at").alias("at"))
    if store_ids:
        traced = repeated_rows(materialize(traced, "traced-ids"), "event_id")
    copies = traced.withColumn("bucket", int_div(F.col("at"), 1000 * bucket_ms))
    inside = Window.partitionBy("event_id", "bucket").orderBy("at")
    gap, within = F.col("gap"), F.col("gap") < F.lit(1000 * ttl_ms)
    kinds = {"within": within, "beyond": ~within}
    per_bucket = copies.withColumn("gap", F.col("at") - F.lag("at").over(inside)).groupBy("event_id", "bucket").agg(
        F.count("*").alias("copies"), F.min("at").alias("first"), F.max("at").alias("last"),
        *[column for name, kind in kinds.items() for column in (
            F.count_if(kind).alias(f"{name}_count"), F.min(F.when(kind, gap)).alias(f"{name}_min"),
            F.max(F.when(kind, gap)).alias(f"{name}_max"))])
    between = Window.partitionBy("event_id").orderBy("bucket")
    joined = per_bucket.withColumn("gap", F.col("first") - F.lag("last").over(between))

    def total(name, kind):
        own = F.when(kind, gap)
        return [F.sum(F.col(f"{name}_count") + F.coalesce(kind, F.lit(False)).cast("int"))
                .alias(f"{name}_count"),
                int_div(F.min(F.least(f"{name}_min", own)), 1000).alias(f"{name}_min_ms"),
                int_div(F.max(F.greatest(f"{name}_max", own)), 1000).alias(f"{name}_max_ms")]

    return joined.groupBy("event_id").agg(F.sum("copies").alias("copies"),
                                          *[column for name, kind in kinds.items() for column in total(name, kind)]) \
        .where("copies > 1")


def audit_landed_ids(detail: DataFrame) -> DataFrame:
    """Per verification run found in the lake: included ids landed once each, excluded ids never."""
    parts = detail.select(F.regexp_extract("event_id", r"^(chk[0-9a-f]{8})-(.*)$", 1).alias("run_tag"),
                          F.regexp_extract("event_id", r"^(chk[0-9a-f]{8})-(.*)$", 2).alias("suffix"),
                          "event_id", "user_id").filter(F.col("run_tag") != "")
    inc = F.col("suffix").isin(list(INCLUDED_SUFFIXES))
    agg = parts.groupBy("run_tag").agg(
        F.count_if(inc).cast("long").alias("included_rows"),
        F.count_distinct(F.when(inc, F.col("event_id"))).alias("included_ids"),
        F.count_distinct(F.when(inc, F.col("user_id"))).alias("included_users"),
        F.count_if(F.col("suffix").isin(list(EXCLUDED_SUFFIXES))).cast("long").alias("excluded_rows"),
        F.count_if(F.col("suffix") == "duplicate").cast("long").alias("resent_rows"))
    return agg.withColumn("ok", (F.col("included_ids") == 2) & (F.col("excluded_rows") == 0)
                          & (F.col("resent_rows") == 1))


def audit_growth(baseline: DataFrame, after: DataFrame, run: DataFrame) -> DataFrame:
    """Growth of rows, distinct ids and distinct users equals what the run adds; overshoot fails."""
    def tagged(col):
        return (baseline.select(F.col(col).alias("__v"), F.lit("b").alias("__src"))
                .unionByName(after.select(F.col(col).alias("__v"), F.lit("a").alias("__src")))
                .unionByName(run.select(F.col(col).alias("__v"), F.lit("r").alias("__src"))))

    def distinct_growth(col, prefix):
        per_value = tagged(col).filter(F.col("__v").isNotNull()).groupBy("__v").agg(
            F.max(F.col("__src") == "b").alias("in_b"), F.max(F.col("__src") == "a").alias("in_a"),
            F.max(F.col("__src") == "r").alias("in_r"))
        return per_value.agg(
            (F.count_if("in_a") - F.count_if("in_b")).alias(f"{prefix}_added"),
            F.count_if(F.col("in_r") & ~F.col("in_b")).alias(f"expected_{prefix}"))

    rows = tagged("event_id").agg(
        (F.count_if(F.col("__src") == "a") - F.count_if(F.col("__src") == "b")).alias("rows_added"),
        F.count_if(F.col("__src") == "r").alias("expected_rows"))
    out = combine_rows(rows, distinct_growth("event_id", "ids"), distinct_growth("user_id", "users"))
    out = out.select(*[F.col(c).cast("long").alias(c) for c in
                       ["rows_added", "ids_added", "users_added", "expected_rows", "expected_ids",
                        "expected_users"]])
    return out.withColumn("ok", (F.col("rows_added") == F.col("expected_rows"))
                          & (F.col("ids_added") == F.col("expected_ids"))
                          & (F.col("users_added") == F.col("expected_users")))


def rows_before(log: DataFrame, places: DataFrame, block: int = 1 << 16) -> DataFrame:
    """For each (partition, offset) of ``places`` the number of log records before it, as ``before``.

    Records are counted by blocks of offsets.  Only in blocks that hold a place are they lined up with the places, so
    each record is looked at twice at most, however many places there are.
    """
    marks = log.select("partition", "offset", F.lit(1).alias("rows")) \
        .unionByName(places.select("partition", "offset", F.lit(0).alias("rows"))) \
        .withColumn("block", int_div(F.col("offset"), block))
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = marks.groupBy("partition", "block").agg(F.sum("rows").alias("rows")) \
        .select("partition", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("in_blocks_before"))
    cut = broadcast_if_small(places.select("partition", int_div(F.col("offset"), block).alias("block")).distinct())
    inside = Window.partitionBy("partition", "block").orderBy("offset", "rows").rowsBetween(Window.unboundedPreceding, 0)
    placed = marks.join(cut, ["partition", "block"], "left_semi").withColumn("in_block", F.sum("rows").over(inside)) \
        .where("rows = 0")
    return placed.join(blocks, ["partition", "block"]).select(
        "partition", "offset", (F.col("in_blocks_before") + F.col("in_block")).alias("before"))


def consumer_backlog(positions: DataFrame, raw: DataFrame) -> DataFrame:
    """Per (consumer, topic, partition): end offset, offset lag, unread data records, and whether the log
    holds the partition.  Lag and unread rows differ because commit markers take offsets."""
    # For repeated rows keep the smallest current_offset, nulls first.
    first = F.min(F.struct(F.col("current_offset").isNotNull().alias("has"), F.col("current_offset").alias("offset"),
                           F.col("log_end_offset").alias("end_offset")))
    consumers = positions.groupBy("consumer", "topic", "partition").agg(first.alias("p")) \
        .select("consumer", "topic", "partition", "p.offset", "p.end_offset")
    read = rows_before(raw, consumers.select("partition", "offset").where("offset is not null").distinct())
    log = raw.groupBy("partition").agg(F.min("offset").alias("first_offset"), F.count("*").alias("rows"))
    start = F.coalesce("offset", "first_offset")
    unread = F.coalesce(F.col("rows") - F.coalesce("before", F.lit(0)), F.lit(0))
    in_log = F.col("rows").isNotNull()
    return consumers.join(log, "partition", "left").join(read, ["partition", "offset"], "left").select(
        "consumer", "topic", "partition", "end_offset", (F.col("end_offset") - start).alias("offset_lag"),
        unread.alias("unread_rows"), in_log.alias("in_log"), (in_log & (unread == 0)).alias("ok"))


def verify_runs(raw: DataFrame, routed: DataFrame) -> DataFrame:
    """Per verification run tag found in the raw log: route counts against the eight-record expectation.  ``routed`` are
    the log's routed records with their payloads, so only the few tagged ones are shuffled."""
    def found(pattern: str):
        return F.explode(F.array_distinct(F.regexp_extract_all(F.col("value"), F.lit(pattern), 1))).alias("run_tag")

    # A run is known by its tag and a dash; a payload cut off right after the tag belongs to it as well.
    tagged = routed.select("route", "reason_code", found(RUN_TAG.removesuffix("-"))) \
        .join(raw.select(found(RUN_TAG)).distinct(), "run_tag", "left_semi")
    agg = tagged.groupBy("run_tag").agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(F.col("route") == schemas.CLEAN).cast("long").alias("clean"),
        F.count_if(F.col("route") == schemas.DLQ).cast("long").alias("dlq"),
        F.count_if(F.col("route") == schemas.LATE).cast("long").alias("late"),
        F.count_if(F.col("reason_code") == schemas.MALFORMED_JSON).cast("long").alias("parse_errors"),
        F.count_if(F.col("reason_code") == schemas.DUPLICATE_EVENT).cast("long").alias("duplicates"))
    c, d, la, pe, du = RUN_EXPECTATION
    ok = ((F.col("raw_count") == F.col("clean") + F.col("dlq") + F.col("late"))
          & (F.col("clean") == c) & (F.col("dlq") == d) & (F.col("late") == la)
          & (F.col("parse_errors") == pe) & (F.col("duplicates") == du))
    return agg.withColumn("ok", ok)
