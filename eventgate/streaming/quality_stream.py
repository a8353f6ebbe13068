"""The quality job as a Structured Streaming query.

``readStream`` delivers raw records in micro-batches; ``foreachBatch`` runs the batch operators of
:mod:`eventgate.operators.quality` on each batch, seeded with three state tables from earlier batches:

* ``watermark``: per log partition, the greatest valid event time and the latest arrival time;
* ``dedup``: the accepted arrivals of each batch, read back while they can still block a repeat;
* ``held``: on-time records whose dedup decision is not final yet.

Log partitions are read at their own pace, so a record read later (of another partition) may have
arrived earlier than records already read.  A dedup decision is final only for records that arrived
before the earliest of the partitions' latest arrivals; later on-time records are held as state and
decided with the next batch, or by :meth:`StreamingQualityJob.finish` when the log is complete.  So
the batch split and any stop and restart give exactly the rows of one pass over the whole log.

The batch's routes, its three outputs and the new state are written under ``batch_id=N`` and then
committed; PV/UV totals and the distinct-user set are kept the same way when metrics are enabled.
A replayed batch reads the state committed before it and overwrites its own folders.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from eventgate import schemas
from eventgate.functions.frames import BROADCAST_ROW_LIMIT
from eventgate.operators.quality import (DEFAULT_CONFIG, QualityConfig, quality_counters, split_routes,
                                         stamp_records)
from eventgate.operators.records import clean_records, dead_letters, late_records
from eventgate.session import TABLE_CODEC, apply_semantics, materialize, temporary_tables
from eventgate.streaming.state import VersionedStore, list_versions

WATERMARK_STATE = StructType([StructField("partition", IntegerType()), StructField("max_event_ms", LongType()),
                              StructField("last_observed", TimestampType()), StructField("last_read", DoubleType())])
# Batches whose accepted arrivals still matter, with their latest one.
DEDUP_SPANS = StructType([StructField("version", LongType()), StructField("newest", TimestampType())])
DEDUP_STATE = StructType([StructField("event_id", StringType()), StructField("accepted_at", TimestampType()),
                          StructField("partition", IntegerType()), StructField("offset", LongType())])
# Holds every on-time record when used as the cut: no arrival precedes it.
EARLIEST = dt.datetime(1, 1, 1)

USERS_STATE = StructType([StructField("user_id", StringType())])
HELD_STATE = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType()),
     StructField("observed_at", TimestampType()), StructField("value", StringType()),
     StructField("parse_ok", BooleanType())]
    + [StructField(f, StringType()) for f in schemas.EVENT_FIELDS]
    + [StructField("reason_code", StringType()), StructField("event_ts", TimestampType()),
       StructField("event_ms", LongType()), StructField("watermark", LongType()),
       StructField("lateness_ms", LongType())])


class StreamingQualityJob:
    """foreachBatch body of the streaming quality job; state and outputs live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, config: QualityConfig = DEFAULT_CONFIG,
                 publish_metrics: bool = False, lake_table: str | None = None, partitions=None,
                 idle_ms: int | None = None, silent_s: float | None = None, clock: Callable[[], float] = time.time,
                 publish: Callable[[DataFrame, int], None] | None = None):
        self.spark = spark
        # A partition that has delivered nothing for so many seconds of processing holds back no other.
        self.silent_s = silent_s
        self.clock = clock
        # Called with the routed records and the number of every batch before it is committed.
        self.publish = publish
        # A partition this far behind the newest arrival counts as silent and holds back no other.  Only for logs
        # whose partitions are delivered together; None waits for every partition.
        self.idle_ms = idle_ms
        # The log's partitions, as the broker's metadata lists them.  Until each has been read, a
        # partition not yet seen may still deliver earlier records, so no on-time record is final.
        self.partitions = None if partitions is None else set(partitions)
        self.store = VersionedStore(spark, root)
        self.config = config
        self.publish_metrics = publish_metrics
        self.lake_table = lake_table

    # -- state ------------------------------------------------------------------------------
    def previous_state(self, batch_id: int):
        """The last committed batch before this one, and the watermark and held records that it left."""
        prev = self.store.last_committed(below=batch_id)
        return (prev, self.store.read_version("state_watermark", prev, WATERMARK_STATE),
                self.store.read_version("state_held", prev, HELD_STATE))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: route what is final, hold what a later record may still precede."""
        with temporary_tables(self.spark):
            self._process(batch, batch_id)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        apply_semantics(batch.sparkSession)
        now = self.clock()
        prev, wm, held = self.previous_state(batch_id)
        stamped = stamp_records(batch, self.config, watermark_carry=wm, payloads=False)

        # Watermark state: greatest valid event time, latest arrival and last delivery per log partition.
        last = {"max_event_ms": F.max("max_event_ms"), "last_observed": F.max("last_observed"), "last_read": F.max("last_read")}
        seen = stamped.groupBy("partition").agg(F.max("event_ms").alias("max_event_ms"),
                                                F.max("observed_at").alias("last_observed")) \
            .withColumn("last_read", F.lit(now))
        if wm is None and self.partitions:
            # Partitions that have not delivered yet are waited for from now on.
            wm = self.spark.createDataFrame([(p, None, None, now) for p in self.partitions], WATERMARK_STATE)
        if wm is not None:
            seen = seen.unionByName(wm).groupBy("partition").agg(*[value.alias(name) for name, value in last.items()])
        read = self.store.write("state_watermark", batch_id, seen).collect()  # one row a log partition
        # Later records of a partition arrive no earlier than its latest arrival, so every record that
        # arrived before the earliest of those latest arrivals has its final dedup decision.
        arrivals = [row["last_observed"] or EARLIEST for row in read]
        newest = max(arrivals, default=EARLIEST)
        heard = [arrival for row, arrival in zip(read, arrivals)
                 if self.silent_s is None or row["last_read"] > now - self.silent_s]
        # When all partitions are silent, nothing precedes what has arrived.
        hold_from = min(heard, default=newest + dt.timedelta(microseconds=1))
        if self.idle_ms is not None and newest > EARLIEST:
            hold_from = max(hold_from, newest - dt.timedelta(milliseconds=self.idle_ms))
        self._route_and_commit(stamped, batch_id, prev, held, hold_from=hold_from, horizon=hold_from)

    def finish(self) -> None:
        """Decides every held record, once the log is complete, as one more committed batch."""
        last = self.store.last_committed()
        if last is None:
            return
        batch_id = last + 1
        prev, wm, held = self.previous_state(batch_id)
        self.store.write("state_watermark", batch_id, wm)
        horizon = wm.agg(F.min("last_observed")).first()[0]
        empty = held.limit(0).withColumn("late", F.lit(False))
        with temporary_tables(self.spark):
            self._route_and_commit(empty, batch_id, prev, held, hold_from=None, horizon=horizon or EARLIEST)

    def _spans(self, version: int | None) -> list:
        """Batches with accepted arrivals that may still block a repeat (one row a batch within the time limit)."""
        return [] if version is None else self.store.read_version("state_dedup_spans", version, DEDUP_SPANS).collect()

    def _accepted(self, spans: list, arrivals: DataFrame) -> DataFrame | None:
        """Last accepted arrival of each id in the given batches, where it may block one of ``arrivals``."""
        if not spans:
            return None
        count, first = arrivals.agg(F.count("*"), F.min(F.unix_micros("observed_at"))).first()
        if not count:
            return None
        stored = self.spark.read.schema(DEDUP_STATE).parquet(*[self.store.path("state_dedup", row["version"]) for row in spans])
        # What lies a whole time limit before the first of the arrivals blocks none of them.
        stored = stored.where(F.col("accepted_at") > F.timestamp_micros(F.lit(first - 1000 * self.config.dedup_ttl_ms)))
        if count <= BROADCAST_ROW_LIMIT:
            # A small batch looks only at the state of its own ids.
            stored = stored.join(F.broadcast(arrivals.select("event_id")), "event_id", "left_semi")
        last = F.max(F.struct("accepted_at", "partition", "offset"))
        last_ones = stored.groupBy("event_id").agg(last.alias("s"))
        return materialize(last_ones.select("event_id", "s.accepted_at", "s.partition", "s.offset"), "known-ids")

    def _route_and_commit(self, stamped: DataFrame, batch_id: int, prev, held, hold_from, horizon) -> None:
        spans = self._spans(prev)
        arrivals = stamped.where("reason_code is null and not late").select("event_id", "observed_at")
        if held is not None:
            arrivals = arrivals.unionByName(held.select("event_id", "observed_at"))
        accepted = self._accepted(spans, arrivals)
        routed, still_held = split_routes(stamped, self.config, accepted, held, hold_from)
        stored = self.store.write("routed", batch_id, routed)
        self.store.write("clean", batch_id, clean_records(stored))
        self.store.write("dlq", batch_id, dead_letters(stored, self.config.job_version))
        self.store.write("late", batch_id, late_records(stored))
        self.store.write("counters", batch_id, quality_counters(stored))
        if self.publish:
            self.publish(stored, batch_id)
        if still_held is None:
            still_held = self.spark.createDataFrame([], HELD_STATE)
        self.store.write("state_held", batch_id, still_held)

        # A batch adds its own accepted arrivals; those of earlier batches stay where they are until the time limit is over.
        added = self.store.write("state_dedup", batch_id, stored.filter(F.col("route") == schemas.CLEAN).select(
            "event_id", F.col("observed_at").alias("accepted_at"), "partition", "offset"))
        newest = added.agg(F.max("accepted_at")).first()[0]
        live = [(row["version"], row["newest"]) for row in spans] + [(batch_id, newest)] * (newest is not None)
        if horizon > EARLIEST:
            cutoff = horizon - dt.timedelta(milliseconds=self.config.dedup_ttl_ms)
            live = [(version, last) for version, last in live if last > cutoff]
        self.store.write("state_dedup_spans", batch_id, self.spark.createDataFrame(live, DEDUP_SPANS))

        if self.publish_metrics:
            self._publish_metrics(stored, batch_id, prev)
        if self.lake_table:
            append_to_lake(self.spark, self.lake_table, stored.filter(F.col("route") == schemas.CLEAN),
                           f"b{batch_id}")
        self.store.commit(batch_id)

    def _publish_metrics(self, stored: DataFrame, batch_id: int, prev: int | None) -> None:
        """Cumulative PV and exact UV over clean records; both rows stamped with one write time."""
        clean = stored.filter(F.col("route") == schemas.CLEAN)
        users = clean.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
        if prev is not None:
            known = self.store.read_all("users", USERS_STATE, upto=prev)
            users = users.join(known, "user_id", "left_anti")
        new_users = self.store.write("users", batch_id, users)
        added = clean.agg(F.count(F.lit(1)).alias("pv")).first()[0] or 0
        added_uv = new_users.count()
        before = {"pv": 0, "uv": 0}
        if prev is not None:
            for r in self.store.read_version("metrics", prev, schemas.METRICS_SCHEMA).collect():
                before[r["metric_name"]] = r["metric_value"]
        stamp = dt.datetime.now(dt.timezone.utc)
        rows = [("pv", before["pv"] + added, stamp), ("uv", before["uv"] + added_uv, stamp)]
        self.store.write("metrics", batch_id, self.spark.createDataFrame(rows, schemas.METRICS_SCHEMA))

    # -- results ------------------------------------------------------------------------------
    def routes(self) -> DataFrame:
        """Routed records of all committed batches."""
        versions = list_versions(self.spark, self.store.path("_commits"))
        return self.spark.read.parquet(*[self.store.path("routed", v) for v in versions])

    def metrics_table(self) -> DataFrame:
        last = self.store.last_committed()
        if last is None:
            return self.spark.createDataFrame([], schemas.METRICS_SCHEMA)
        return self.store.read_version("metrics", last, schemas.METRICS_SCHEMA)


def append_to_lake(spark: SparkSession, table: str, clean: DataFrame, segment: str) -> None:
    """Appends clean events to the lake table as one segment; re-running a segment replaces it."""
    rows = clean.select(*schemas.EVENT_FIELDS).withColumn("segment", F.lit(segment))
    rows.write.insertInto(table, overwrite=True)


def ensure_lake_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Creates the database and the detail table if absent; returns the qualified table name.

    The table holds the eight event columns as text plus a ``segment`` partition, one per appended
    micro-batch or load, so an append can be replayed by overwriting its own segment only.
    """
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    cols = ", ".join(f"{f} STRING" for f in schemas.EVENT_FIELDS)
    name = f"{database}.{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, segment STRING) USING parquet "
              f"OPTIONS (compression '{TABLE_CODEC}') PARTITIONED BY (segment) LOCATION '{location}'")
    return name


def read_lake_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).select(*schemas.EVENT_FIELDS)
