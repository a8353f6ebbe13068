"""Named queries over a folder of Parquet tables (raw_log, lake_events, consumer_positions, replay_starts,
metric_writes, model_replies, draft_narratives).  Each takes ``(spark, base)`` and returns a DataFrame;
jobs that write outputs write them under a fresh folder of the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import schemas
from eventgate.operators import (audit, lake, metrics, quality, records, replay, route_profiles, sales,
                                 traffic, user_journeys)
from eventgate.plans.quality_job import run_quality_job
from eventgate.session import work_dir
from eventgate.sources import (read_consumer_positions, read_lake_events, read_metric_writes, read_raw_log,
                               read_replay_starts, read_table, table_path)

KEY = ["partition", "offset"]


def _raw(spark, base):
    return read_raw_log(spark, table_path(base, "raw_log"))


def _lake(spark, base):
    return read_lake_events(spark, table_path(base, "lake_events"))


def _writes(spark, base):
    return read_metric_writes(spark, table_path(base, "metric_writes"))


# ----------------------------------------------------------------------------- validation


def parse_events(spark: SparkSession, base: str) -> DataFrame:
    return quality.parse_events(_raw(spark, base)).select(*KEY, "parse_ok", *schemas.EVENT_FIELDS)


def check_required(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_required(quality.parse_events(_raw(spark, base)))


def check_length(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_length(quality.parse_events(_raw(spark, base)))


def check_event_type(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_event_type(quality.parse_events(_raw(spark, base)))


def check_event_time(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_event_time(quality.parse_events(_raw(spark, base)))


def check_future(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_future(quality.parse_events(_raw(spark, base)))


def validate_events(spark: SparkSession, base: str) -> DataFrame:
    return quality.validate_events(_raw(spark, base)).select(*KEY, "reason_code", "event_ts")


def encode_events(spark: SparkSession, base: str) -> DataFrame:
    return records.encode_events(quality.validate_events(_raw(spark, base)))


def trace_event_id(spark: SparkSession, base: str) -> DataFrame:
    return audit.trace_event_id(_raw(spark, base)).select(*KEY, "event_id")


# ----------------------------------------------------------------------------- routing


def _routed(spark, base):
    return quality.route_records(_raw(spark, base))


def quality_routes(spark: SparkSession, base: str) -> DataFrame:
    """Runs the batch quality job (three outputs and counters written) and returns its routes."""
    outputs = run_quality_job(_raw(spark, base), work_dir(spark, "quality"))
    return outputs.read(spark, "routed").select(*quality.ROUTE_COLUMNS)


def quality_counters(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_counters(_routed(spark, base))


def dead_letters(spark: SparkSession, base: str) -> DataFrame:
    return records.dead_letters(_routed(spark, base))


def _spread_and_validate(spark, base):
    return quality.validate_events(quality.spread_by_offset_bucket(_raw(spark, base)))


def assign_watermark(spark: SparkSession, base: str) -> DataFrame:
    checked = _spread_and_validate(spark, base)
    stamped = quality.assign_watermark(checked, valid=F.col("reason_code").isNull())
    return stamped.filter(F.col("reason_code").isNull()).select(*KEY, "event_ms", "watermark")


def route_late(spark: SparkSession, base: str) -> DataFrame:
    checked = _spread_and_validate(spark, base)
    stamped = quality.late_flags(quality.assign_watermark(checked, valid=F.col("reason_code").isNull()))
    return stamped.filter(F.col("reason_code").isNull()).select(*KEY, "late", "lateness_ms")


def dedup_ttl(spark: SparkSession, base: str) -> DataFrame:
    routed = _routed(spark, base)
    on_time = routed.filter((F.col("route") == schemas.CLEAN) | (F.col("reason_code") == schemas.DUPLICATE_EVENT))
    return on_time.select(*KEY, "event_id", (F.col("route") != schemas.CLEAN).alias("duplicate"))


def dedup_memory(spark: SparkSession, base: str) -> DataFrame:
    return quality.dedup_memory(_routed(spark, base)).select("event_id", "accepted_at")


# ----------------------------------------------------------------------------- audits


def reconcile_routes(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    out = run_quality_job(raw, work_dir(spark, "quality"))
    return audit.reconcile_routes(raw, out.read(spark, "clean"), out.read(spark, "dlq"), out.read(spark, "late"))


def reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return audit.reason_counts(records.dead_letters(_routed(spark, base)))


def route_lineage(spark: SparkSession, base: str) -> DataFrame:
    return audit.route_lineage(_routed(spark, base))


def audit_raw_ids(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_raw_ids(_raw(spark, base))


def redelivery_gaps(spark: SparkSession, base: str) -> DataFrame:
    return audit.redelivery_gaps(_raw(spark, base), store_ids=True)


def audit_landed_ids(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_landed_ids(_lake(spark, base))


def verify_runs(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return audit.verify_runs(raw, quality.route_records(raw))


def first_run_tag(raw: DataFrame) -> str:
    """The smallest verification-run tag present in the log ('' when there is none)."""
    tag = raw.select(F.regexp_extract("value", audit.RUN_TAG, 1).alias("t")).filter(F.col("t") != "") \
        .agg(F.min("t")).first()[0]
    return tag or ""


def filter_run(spark: SparkSession, base: str, tag: str | None = None) -> DataFrame:
    raw = _raw(spark, base)
    tag = first_run_tag(raw) if tag is None else tag
    return audit.filter_run(raw, tag).select(*KEY)


def consumer_backlog(spark: SparkSession, base: str) -> DataFrame:
    positions = read_consumer_positions(spark, table_path(base, "consumer_positions"))
    return audit.consumer_backlog(positions, _raw(spark, base))


def raw_replay(spark: SparkSession, base: str) -> DataFrame:
    starts = read_replay_starts(spark, table_path(base, "replay_starts"))
    return replay.raw_replay(_raw(spark, base), starts)


def rollback_reprocess(spark: SparkSession, base: str, request_id=None) -> DataFrame:
    """Reprocesses one replay request (default: the smallest accepted request id) with fresh quality
    state, writes its clean, dead-letter and late outputs, and returns the replayed records' routes.
    A request that names a partition twice is refused and yields nothing."""
    starts = read_replay_starts(spark, table_path(base, "replay_starts"))
    if request_id is None:
        request_id = replay.accepted_requests(starts).agg(F.min("request_id")).first()[0]
    replayed = replay.replay_from(_raw(spark, base), starts, request_id).select(
        "partition", "offset", "observed_at", "value")
    outputs = run_quality_job(replayed, work_dir(spark, "rollback"))
    return outputs.read(spark, "routed").select(*KEY, "route", "reason_code", "event_id")


# ----------------------------------------------------------------------------- metrics


def upsert_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.upsert_metrics(_writes(spark, base))


def metrics_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_snapshot(metrics.upsert_metrics(_writes(spark, base)))


def lookup_metric(spark: SparkSession, base: str, name: str = "pv", channel: str | None = None) -> DataFrame:
    return metrics.lookup_metric(metrics.upsert_metrics(_writes(spark, base)), name, channel)


def latest_lake_instant(detail: DataFrame):
    return detail.agg(lake.latest_instant()).first()[0]


def metric_rows(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """PV and UV of the lake table, stamped with ``as_of`` (default: the lake's latest event instant)."""
    detail = _lake(spark, base)
    as_of = latest_lake_instant(detail) if as_of is None else as_of
    return metrics.metric_rows(detail, as_of)


def page_views(spark: SparkSession, base: str) -> DataFrame:
    return metrics.page_views(_lake(spark, base))


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return metrics.unique_visitors(_lake(spark, base))


def visits_per_user(spark: SparkSession, base: str) -> DataFrame:
    return metrics.visits_per_user(_lake(spark, base))


def approx_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return metrics.approx_unique_visitors(_lake(spark, base))


def _clean(spark, base):
    return _routed(spark, base).filter(F.col("route") == schemas.CLEAN)


def hourly_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    return metrics.hourly_pv_uv(_clean(spark, base))


def traffic_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return traffic.traffic_anomalies(_clean(spark, base))


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    return user_journeys.conversion_funnel(_clean(spark, base))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return user_journeys.user_sessions(_clean(spark, base))


def daily_gmv(spark: SparkSession, base: str) -> DataFrame:
    return sales.daily_gmv(*[read_table(spark, table_path(base, name)) for name in ("orders", "customer", "nation", "region")])


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    return user_journeys.user_retention(_clean(spark, base))


# ----------------------------------------------------------------------------- lake


def scan_detail(spark: SparkSession, base: str) -> DataFrame:
    return lake.scan_detail(_lake(spark, base))


def event_count(spark: SparkSession, base: str) -> DataFrame:
    return lake.event_count(_lake(spark, base))


def event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return lake.event_type_counts(_lake(spark, base))


def latest_event_time(spark: SparkSession, base: str) -> DataFrame:
    return lake.latest_event_time(_lake(spark, base))


def detail_profile(spark: SparkSession, base: str) -> DataFrame:
    return lake.detail_profile(_lake(spark, base))


def event_type_shares(spark: SparkSession, base: str) -> DataFrame:
    return lake.event_type_shares(_lake(spark, base))


def rank_event_types(spark: SparkSession, base: str) -> DataFrame:
    return lake.rank_event_types(_lake(spark, base))


def top_event_type(spark: SparkSession, base: str) -> DataFrame:
    return lake.top_event_type(_lake(spark, base))


def historical_summary(spark: SparkSession, base: str) -> DataFrame:
    return lake.historical_summary(_lake(spark, base))


def audit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Soundness of the per-channel summaries (non-null channels) and of the global one (null channel)."""
    detail = _lake(spark, base)
    per_channel = lake.audit_summary(
        lake.historical_summary(detail.filter(F.col("channel").isNotNull()), ["channel"]), ["channel"])
    overall = lake.audit_summary(lake.historical_summary(detail)).select(
        F.lit(None).cast("string").alias("channel"), "total", "ok")
    return per_channel.unionByName(overall)


def channel_routes(spark: SparkSession, base: str) -> DataFrame:
    return route_profiles.channel_routes(_routed(spark, base))


def reason_trend(spark: SparkSession, base: str) -> DataFrame:
    return route_profiles.reason_trend(_routed(spark, base))


def late_profile(spark: SparkSession, base: str) -> DataFrame:
    return route_profiles.late_profile(_routed(spark, base))


def top_products(spark: SparkSession, base: str) -> DataFrame:
    return route_profiles.top_products(_routed(spark, base))
