"""Session settings that the operators rely on for exact semantics."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# SQL settings that change results, not only speed.  Every reader applies them.
SEMANTIC_CONF = {
    # Event times without an offset and printed instants are UTC.
    "spark.sql.session.timeZone": "UTC",
    # A repeated JSON key keeps its last value instead of voiding the whole payload.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only shape the physical plan.
PERFORMANCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Codec of stored stages, state and outputs.
TABLE_CODEC = "zstd"

# Paths written by materialize() inside a temporary_tables() block.
_TEMPORARY: ContextVar[list | None] = ContextVar("temporary", default=None)


def apply_semantics(spark: SparkSession) -> SparkSession:
    for key, value in SEMANTIC_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "eventgate",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the semantic and performance settings applied and the web UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in {**SEMANTIC_CONF, **PERFORMANCE_CONF}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return apply_semantics(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster it must be configured (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
    a machine-local folder would be lost with its executor.  Only a local-mode session falls back to a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    path = tempfile.mkdtemp(prefix="eventgate-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs and state, under the shared checkpoint folder."""
    root = spark.conf.get("eventgate.work.dir", None) or checkpoint_root(spark)
    root = root.rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession):
    """Deletes the tables that :func:`materialize` writes inside the block when it ends.  For jobs that have written their
    results by then."""
    paths: list[str] = []
    token = _TEMPORARY.set(paths)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, name: str):
    """Writes ``df`` once as Parquet under a new folder of the shared checkpoint folder and returns the
    table read back.  Later plans that use it several times read the stored rows instead of
    recomputing the lineage, and the lineage is cut (a reliable checkpoint that computes only once)."""
    path = work_dir(df.sparkSession, name)
    made = _TEMPORARY.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path, compression=TABLE_CODEC)
    return df.sparkSession.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a file: scheme so that Python-side helpers can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path
