"""Replays of the raw log from requested per-partition start offsets, and reprocessing a replay with
fresh quality state (the data side of a rollback)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.functions.frames import broadcast_if_small
from eventgate.operators.quality import DEFAULT_CONFIG, QualityConfig, route_records

# DuckDB reference SQL over views named raw_log and replay_starts.
RAW_REPLAY_SQL = """
WITH ok AS (
  SELECT request_id FROM replay_starts GROUP BY request_id
  HAVING count(*) = count(DISTINCT partition))
SELECT s.request_id, r.partition, r."offset"
FROM replay_starts s JOIN ok USING (request_id)
JOIN raw_log r ON r.partition = s.partition AND r."offset" >= s.start_offset
"""


def accepted_requests(starts: DataFrame) -> DataFrame:
    """Replay requests that name each partition at most once; a repeated partition refuses the request."""
    checked = starts.groupBy("request_id").agg(F.count(F.lit(1)).alias("__n"),
                                               F.count_distinct("partition").alias("__parts"),
                                               F.count_if(F.col("partition").isNull()).alias("__null_parts"))
    ok = checked.filter((F.col("__n") == F.col("__parts")) & (F.col("__null_parts") == 0)).select("request_id")
    return starts.join(ok, "request_id", "left_semi")


def replay_from(raw: DataFrame, starts: DataFrame, request_id=None) -> DataFrame:
    """Raw records at or after each accepted request's start offset, one row per (request, record).

    Partitions a request does not list yield nothing.  The start table is small (requests x partitions)
    and is broadcast when its size allows, so the log is not shuffled by its few partition numbers.
    """
    plan = accepted_requests(starts)
    if request_id is not None:
        plan = plan.filter(F.col("request_id") == F.lit(request_id))
    plan = broadcast_if_small(plan.select("request_id", "partition", "start_offset"))
    joined = raw.join(plan, (raw["partition"] == plan["partition"]) & (raw["offset"] >= plan["start_offset"]))
    return joined.select("request_id", raw["partition"], "offset", "observed_at", "value")


def raw_replay(raw: DataFrame, starts: DataFrame) -> DataFrame:
    return replay_from(raw, starts).select("request_id", "partition", "offset")


def rollback_reprocess(raw: DataFrame, starts: DataFrame, request_id,
                       config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Routes the records of one replay request as if the log held only them: watermark and dedup memory
    start empty.  A refused or unknown request gives no rows."""
    replayed = replay_from(raw, starts, request_id).select("partition", "offset", "observed_at", "value")
    return route_records(replayed, config)
