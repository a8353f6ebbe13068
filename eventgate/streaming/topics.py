"""The quality job between broker topics: records with binary values in, three topics of keyless JSON records out.

The job takes any stream with a broker source's columns, so it runs on a Kafka source as on files of such records.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from eventgate import schemas
from eventgate.operators.quality import DEFAULT_CONFIG, QualityConfig
from eventgate.operators.records import topic_records
from eventgate.streaming.quality_stream import StreamingQualityJob
from eventgate.streaming.state import VersionedStore

# What Spark's Kafka source delivers.
BROKER_SCHEMA = StructType([
    StructField("key", BinaryType()), StructField("value", BinaryType()), StructField("topic", StringType()),
    StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("timestamp", TimestampType())])
PUBLISHED_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("topic", StringType()),
    StructField("value", StringType())])
TOPICS = {schemas.CLEAN: "clean", schemas.DLQ: "dlq", schemas.LATE: "late"}
EARLIEST_OFFSET = -2  # how Kafka's source calls the start of a partition
SILENT_S = 30.0


def starting_offsets(positions: DataFrame, consumer: str, topic: str) -> str:
    """The ``startingOffsets`` option of a Kafka source: where ``consumer`` committed, else the earliest offset."""
    mine = positions.where((F.col("consumer") == consumer) & (F.col("topic") == topic)) \
        .groupBy("partition").agg(F.min("current_offset").alias("offset")).collect()  # one row a partition
    offsets = {str(row["partition"]): EARLIEST_OFFSET if row["offset"] is None else row["offset"] for row in mine}
    return json.dumps({topic: offsets}) if offsets else "earliest"


def log_records(records: DataFrame) -> DataFrame:
    """Broker records as rows of the raw log."""
    return records.where("partition is not null").select(
        "partition", "offset", F.col("timestamp").alias("observed_at"), F.col("value").cast("string").alias("value"))


def with_heartbeat(records: DataFrame) -> DataFrame:
    """The stream with an empty record every second, so that batches keep coming, and held records come out, when no
    partition delivers anything."""
    beat = records.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    return records.unionByName(beat.select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in BROKER_SCHEMA]))


class TopicQualityJob:
    """Routes a topic's records to three topics.  A partition that stays silent for ``silent_s`` seconds holds back no
    other partition's records.

    ``send`` takes the records of a batch (topic, value) to the broker and may see a batch again after a failure.  The
    records are also kept under ``root``, each once.
    """

    def __init__(self, spark: SparkSession, root: str, topics: dict[str, str] = TOPICS, config: QualityConfig = DEFAULT_CONFIG,
                 partitions=None, silent_s: float = SILENT_S, send=None, **options):
        names = [topics.get(route) or "" for route in TOPICS]
        if len(set(names)) < len(names) or not all(name.strip() for name in names):
            raise ValueError(f"three different topics with names are needed, not {names}")
        self.topics, self.send, self.config = topics, send, config
        self.job = StreamingQualityJob(spark, root, config, partitions=partitions, silent_s=silent_s, publish=self._publish,
                                       **options)
        self.store: VersionedStore = self.job.store

    def _publish(self, routed: DataFrame, batch_id: int) -> None:
        records = self.store.write("published", batch_id, topic_records(routed, self.topics, self.config.job_version))
        if self.send:
            self.send(records.select("topic", "value"))

    def process_batch(self, records: DataFrame, batch_id: int) -> None:
        self.job.process_batch(log_records(records), batch_id)

    def start(self, records: DataFrame, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
        """Runs on a stream of broker records until the returned query is stopped."""
        return with_heartbeat(records).writeStream.foreachBatch(self.process_batch) \
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start()

    def finish(self) -> None:
        self.job.finish()

    def published(self) -> DataFrame:
        """All records of committed batches, each named by the partition and offset of the record it comes from."""
        return self.store.read_all("published", PUBLISHED_SCHEMA)


def kafka_sender(servers: str):
    """Sends records to the topics they name; needs Spark's Kafka connector."""
    return lambda records: records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
