"""The message topic as Spark's Kafka source shapes it.

Records have the columns ``key, value, topic, partition, offset, timestamp,
timestampType``.  The topic is read from its earliest offset; a cap on the
records per micro-batch keeps batches bounded.  Where no broker is
reachable (tests, replays of exported topics) the same columns are read
from a Parquet folder, one file per trigger at most ``max_files`` files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vatio.config import prepare_session
from vatio.schema import TOPIC_SCHEMA

DEFAULT_BROKER = "localhost:9092"
TOPIC_COLUMNS = TOPIC_SCHEMA.fieldNames()


@dataclass(frozen=True)
class TopicSource:
    """Where the records come from: a Kafka topic (``brokers`` and
    ``topic``) or, when ``path`` is set, a Parquet folder of records."""

    topic: str = "meter-readings"
    brokers: str = DEFAULT_BROKER
    path: str | None = None
    max_records_per_batch: int | None = None
    max_files_per_batch: int | None = None
    # Spark partitions to split each batch's offset ranges into (Kafka's
    # own splitting, no shuffle): a topic with few partitions still uses
    # every core for validation.
    min_partitions: int | None = None

    def _kafka_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
        }
        if self.max_records_per_batch:
            opts["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole topic, earliest to latest, as a batch DataFrame."""
        prepare_session(spark)
        if self.path is not None:
            return spark.read.schema(TOPIC_SCHEMA).parquet(self.path).select(*TOPIC_COLUMNS)
        opts = dict(self._kafka_options(), endingOffsets="latest")
        opts.pop("maxOffsetsPerTrigger", None)
        return spark.read.format("kafka").options(**opts).load().select(*TOPIC_COLUMNS)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream from the earliest offset."""
        prepare_session(spark)
        if self.path is not None:
            reader = spark.readStream.schema(TOPIC_SCHEMA)
            if self.max_files_per_batch:
                reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_batch))
            return reader.parquet(self.path).select(*TOPIC_COLUMNS)
        return spark.readStream.format("kafka").options(**self._kafka_options()).load().select(*TOPIC_COLUMNS)
