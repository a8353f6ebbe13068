"""Running micro-batch jobs over files that arrive in a landing folder.

A file stream source picks up new files on each trigger.  ``land`` writes one slice of a table as new
files: it writes to a private folder first and then moves the finished files into the landing folder,
so the source never sees a half-written file.  ``drain`` runs the stream until everything landed so
far is processed (``availableNow``), restarting from the same checkpoint each time, which is how a
scheduled streaming job resumes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventgate.session import TABLE_CODEC, apply_semantics


def land(df: DataFrame, landing: str) -> int:
    """Writes ``df`` as new Parquet files into ``landing``; returns the number of files moved in."""
    spark = df.sparkSession
    staging = f"{landing.rstrip('/')}-staging/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging, compression=TABLE_CODEC)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staging)
    dst = jvm.org.apache.hadoop.fs.Path(landing)
    fs = src.getFileSystem(conf)
    fs.mkdirs(dst)
    moved = 0
    for status in fs.listStatus(src):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            target = jvm.org.apache.hadoop.fs.Path(dst, f"{uuid.uuid4().hex[:8]}-{name}")
            fs.rename(status.getPath(), target)
            moved += 1
    return moved


def drain(spark: SparkSession, landing: str, schema, checkpoint: str, on_batch):
    """Processes all landed files with ``on_batch(batch_df, batch_id)`` and stops.

    What has landed since the last call is one micro-batch, however many files it has: files come in no order of
    offsets, so a batch of some of them could hold later records than the next.
    """
    apply_semantics(spark)
    stream = spark.readStream.schema(schema).parquet(landing)
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def arrival_slices(raw: DataFrame, pieces: int) -> list[DataFrame]:
    """Cuts a raw log into ``pieces`` consecutive slices of arrival time (observed_at), so that delivering
    them one after another keeps every log partition in arrival order.  Equal arrival times stay in one
    slice.  All records are delivered."""
    from pyspark.sql import functions as F

    bounds = raw.agg(F.min(F.unix_micros("observed_at")), F.max(F.unix_micros("observed_at"))).first()
    if bounds[0] is None:
        return []
    lo, hi = bounds
    width = max(1, (hi - lo) // pieces + 1)
    # Compared as timestamps, so that a scan skips the parts of a file that lie outside a slice.
    bounds = [F.timestamp_micros(F.lit(lo + i * width)) for i in range(pieces + 1)]
    return [raw.filter((F.col("observed_at") >= start) & (F.col("observed_at") < end)) for start, end in zip(bounds, bounds[1:])]
