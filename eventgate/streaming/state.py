"""Versioned state and outputs for micro-batch jobs.

Each micro-batch writes its outputs and its new state under ``.../batch_id=N`` (overwriting only that
folder) and then a commit marker.  A batch reads the newest *committed* state below its own id, so a
batch replayed after a failure recomputes the same rows and overwrites its own folders: replay adds
nothing and changes nothing.  Paths go through the Hadoop file system API, so they work on any store
Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate.session import TABLE_CODEC


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids that have a ``batch_id=N`` entry under ``folder``."""
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id="):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


class VersionedStore:
    """Outputs and state of one micro-batch job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def last_committed(self, below: int | None = None) -> int | None:
        versions = list_versions(self.spark, self.path("_commits"))
        if below is not None:
            versions = [v for v in versions if v < below]
        return versions[-1] if versions else None

    def write(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name, batch_id), compression=TABLE_CODEC)
        return self.spark.read.parquet(self.path(name, batch_id))

    def read_version(self, name: str, batch_id: int | None, schema) -> DataFrame | None:
        if batch_id is None:
            return None
        return self.spark.read.schema(schema).parquet(self.path(name, batch_id))

    def commit(self, batch_id: int) -> None:
        self.spark.range(1).write.mode("overwrite").parquet(self.path("_commits", batch_id))

    def read_all(self, name: str, schema, upto: int | None = None) -> DataFrame:
        """Union of a per-batch output over committed batches (optionally up to ``upto``)."""
        versions = list_versions(self.spark, self.path("_commits"))
        if upto is not None:
            versions = [v for v in versions if v <= upto]
        paths = [self.path(name, v) for v in versions]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
