"""Batch readers.  Every table is read with its declared schema, never an inferred one, so that a
column mismatch fails at the scan instead of changing results downstream.  Projections and filters
applied by callers are pushed into the Parquet scan by Catalyst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate import schemas
from eventgate.session import apply_semantics


def table_path(base: str, name: str) -> str:
    """The location of a named table under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    apply_semantics(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw broker records: (partition, offset, observed_at, value)."""
    return read_table(spark, path, schemas.RAW_SCHEMA)


def read_lake_events(spark: SparkSession, path: str) -> DataFrame:
    """The lake detail table: eight string columns, read as is (no trimming, no dedup)."""
    return read_table(spark, path, schemas.EVENT_SCHEMA)


def read_consumer_positions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.POSITIONS_SCHEMA)


def read_replay_starts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.REPLAY_SCHEMA)


def read_metric_writes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.METRIC_WRITES_SCHEMA)


def read_model_replies(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.MODEL_REPLIES_SCHEMA)


def read_draft_narratives(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.DRAFT_NARRATIVES_SCHEMA)
