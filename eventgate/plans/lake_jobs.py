"""Jobs that change the lake detail table, over a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import schemas
from eventgate.operators import corrections
from eventgate.operators.quality import QualityConfig, route_records, validate_events
from eventgate.operators.records import encoded_event
from eventgate.session import materialize, temporary_tables, work_dir
from eventgate.sources import read_lake_events, read_raw_log, table_path
from eventgate.streaming.quality_stream import append_to_lake, ensure_lake_table, read_lake_table


@dataclass(frozen=True)
class CleanedDetail:
    """Folders of the cleaned table and of the rows set aside, with reasons."""

    clean: str
    aside: str


def clean_detail(detail: DataFrame, root: str) -> CleanedDetail:
    """Writes each valid event of the detail table once, and all other rows with the reason why they went."""
    out = CleanedDetail(f"{root}/clean", f"{root}/aside")
    with temporary_tables(detail.sparkSession):
        sorted_out = materialize(corrections.sort_out_detail(detail), "sorted-detail")
        sorted_out.where("reason_code is null").drop("reason_code").write.mode("overwrite").parquet(out.clean)
        sorted_out.where("reason_code is not null").write.mode("overwrite").parquet(out.aside)
    return out


def lake_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """The detail table after cleaning; the rows set aside are written beside it."""
    detail = read_lake_events(spark, table_path(base, "lake_events"))
    return spark.read.schema(schemas.EVENT_SCHEMA).parquet(clean_detail(detail, work_dir(spark, "lake-cleanup")).clean)


def new_lake_table(spark: SparkSession, root: str, detail: DataFrame) -> str:
    """A lake table of its own under ``root`` that starts with the rows of ``detail``."""
    name = ensure_lake_table(spark, "eventgate_lake", f"detail_{uuid4().hex[:12]}", f"{root}/table")
    append_to_lake(spark, name, detail, "baseline")
    return name


def backfill_late(spark: SparkSession, table: str, late: DataFrame) -> DataFrame:
    """Appends late events to a lake table unless it holds their ids, and returns every late record with its outcome.

    Outcomes are stored before the table changes.  A second run finds all ids in the table and appends nothing.
    """
    outcomes = materialize(corrections.landing_outcomes(late, read_lake_table(spark, table)), "late-outcomes")
    append_to_lake(spark, table, outcomes.where("outcome = 'landed'"), f"late-{uuid4().hex[:12]}")
    return outcomes.select("partition", "offset", "event_id", "outcome")


def landed_table(spark: SparkSession, base: str, root: str) -> tuple[str, DataFrame]:
    """A lake table with the detail rows and the clean events of the raw log, and all routed records.  Only records that failed
    validation keep their payloads."""
    routed = materialize(route_records(read_raw_log(spark, table_path(base, "raw_log")), payloads=False), "routed-records")
    table = new_lake_table(spark, root, read_lake_events(spark, table_path(base, "lake_events")))
    append_to_lake(spark, table, routed.where(F.col("route") == schemas.CLEAN), "clean")
    return table, routed


def late_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Lands the late events of the raw log in a lake table that holds the detail rows and the clean events."""
    table, routed = landed_table(spark, base, work_dir(spark, "late-backfill"))
    return backfill_late(spark, table, routed.where(F.col("route") == schemas.LATE))


def replay_dead_letters(spark: SparkSession, table: str, letters: DataFrame, rejected: str, config: QualityConfig) -> DataFrame:
    """Validates dead letters under the rules of ``config`` and appends those that pass now to a lake table, unless it holds
    their ids.  Letters that still fail are written to the folder ``rejected``.  Returns every letter with its outcome.

    Lateness is not tested again.  A second run finds all ids in the table and appends nothing.
    """
    old = letters.select("partition", "offset", "observed_at", "value", F.col("reason_code").alias("old_reason"))
    judged = materialize(validate_events(old, config), "replayed-letters")
    judged.where("reason_code is not null").drop("event_ts", "parse_ok").write.mode("overwrite").parquet(rejected)
    passing = judged.where("reason_code is null")
    outcomes = materialize(corrections.landing_outcomes(passing, read_lake_table(spark, table), "recovered"), "replay-outcomes")
    append_to_lake(spark, table, outcomes.where("outcome = 'recovered'"), f"recovered-{uuid4().hex[:12]}")
    failed = judged.where("reason_code is not null").withColumn("outcome", F.lit("rejected"))
    return outcomes.unionByName(failed).select(
        "partition", "offset", "event_id", "old_reason", F.col("reason_code").alias("new_reason"), "outcome")


def dead_letter_replay(spark: SparkSession, base: str, allowed_types=(*schemas.ALLOWED_EVENT_TYPES, "refund")) -> DataFrame:
    """Replays the dead letters of the raw log after more event types were allowed."""
    root = work_dir(spark, "dead-letter-replay")
    table, routed = landed_table(spark, base, root)
    # A duplicate is a valid event, which its dead letter holds encoded anew.
    payload = F.when(F.col("reason_code") == schemas.DUPLICATE_EVENT, encoded_event()).otherwise(F.col("value"))
    letters = routed.where(F.col("route") == schemas.DLQ).withColumn("value", payload)
    return replay_dead_letters(spark, table, letters, f"{root}/rejected",
                               QualityConfig(allowed_types=tuple(allowed_types)))
