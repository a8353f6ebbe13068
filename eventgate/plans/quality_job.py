"""The batch quality job: route a raw log and write clean, dead-letter and late outputs plus counters.

The routed records are written once (they are also the audit trail of the run; the payloads of valid records stay in the
raw log); the three outputs
and the counters are then derived from that table, reading only the columns each needs.  Every output
is overwritten as a whole, so re-running the job is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventgate.operators.quality import DEFAULT_CONFIG, QualityConfig, quality_counters, route_records
from eventgate.operators.records import clean_records, dead_letters, late_records
from eventgate.session import TABLE_CODEC, temporary_tables


@dataclass(frozen=True)
class QualityOutputs:
    routed: str
    clean: str
    dlq: str
    late: str
    counters: str

    @classmethod
    def under(cls, root: str) -> "QualityOutputs":
        root = root.rstrip("/")
        return cls(f"{root}/routed", f"{root}/clean", f"{root}/dlq", f"{root}/late", f"{root}/counters")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(getattr(self, name))


def write_outputs(routed: DataFrame, outputs: QualityOutputs, job_version: str = "v1") -> None:
    """Writes a routed table's three outputs and counters from the stored routed records."""
    spark = routed.sparkSession
    routed.write.mode("overwrite").parquet(outputs.routed, compression=TABLE_CODEC)
    stored = spark.read.parquet(outputs.routed)
    clean_records(stored).write.mode("overwrite").parquet(outputs.clean, compression=TABLE_CODEC)
    dead_letters(stored, job_version).write.mode("overwrite").parquet(outputs.dlq, compression=TABLE_CODEC)
    late_records(stored).write.mode("overwrite").parquet(outputs.late, compression=TABLE_CODEC)
    quality_counters(stored).write.mode("overwrite").parquet(outputs.counters, compression=TABLE_CODEC)


def run_quality_job(raw: DataFrame, root: str, config: QualityConfig = DEFAULT_CONFIG) -> QualityOutputs:
    outputs = QualityOutputs.under(root)
    with temporary_tables(raw.sparkSession):
        write_outputs(route_records(raw, config, payloads=False), outputs, config.job_version)
    return outputs
