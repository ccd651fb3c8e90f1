"""Kafka source and sink. Requires the ``spark-sql-kafka-0-10`` package on the cluster."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pairgate.functions.sql_text import literal
from pairgate.options import SyncOptions

MAX_MESSAGE_BYTES = 50_000_000

# A record ID packs topic, partition and offset into one positive long.
_OFFSET_BITS = 48
_PARTITION_BITS = 14


@dataclass(frozen=True)
class Kafka:
    """A Kafka cluster used as a job's source and sink.

    Attributes:
        brokers: The bootstrap servers.
        starting_offsets: The connector's ``startingOffsets``, used when there is no checkpoint.
        max_records: The maximum number of records per micro-batch.
        connector: The data source format, which must accept the Kafka connector's options.
    """

    brokers: Sequence[str]
    starting_offsets: str = "earliest"
    max_records: int | None = None
    connector: str = "kafka"

    def stream(self, spark: SparkSession, options: SyncOptions) -> DataFrame:
        """Read both topics as one stream, using all cores even if they have few partitions."""
        kafka_options = self.reader_options(
            options, spark.sparkContext.defaultParallelism
        )
        kafka_df = (
            spark.readStream.format(self.connector).options(**kafka_options).load()
        )
        return to_records(kafka_df, options)

    def publish(
        self, messages: DataFrame, topic: str, run_id: str, batch_no: int
    ) -> None:
        """Publish messages without a key. Retrying a batch publishes them again."""
        writer = messages.selectExpr("record_value AS value").write.format(
            self.connector
        )
        writer.options(**self.writer_options(topic)).mode("append").save()

    def reader_options(self, options: SyncOptions, tasks: int) -> dict[str, str]:
        kafka_options = {
            "kafka.bootstrap.servers": ",".join(self.brokers),
            "kafka.group.id": options.consumer_group,
            "kafka.max.partition.fetch.bytes": str(MAX_MESSAGE_BYTES),
            "subscribe": ",".join(options.topics),
            "startingOffsets": self.starting_offsets,
            "minPartitions": str(tasks),
        }
        if self.max_records is not None:
            kafka_options["maxOffsetsPerTrigger"] = str(self.max_records)
        return kafka_options

    def writer_options(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": ",".join(self.brokers),
            "kafka.acks": "all",
            "kafka.max.request.size": str(MAX_MESSAGE_BYTES),
            "kafka.buffer.memory": str(2 * MAX_MESSAGE_BYTES),
            "topic": topic,
        }


def to_records(kafka_df: DataFrame, options: SyncOptions) -> DataFrame:
    """Convert Kafka connector rows to the record schema.

    ``received_at`` is the micro-batch timestamp, which Spark preserves across retries. Within a
    batch, record IDs sort by topic, partition and offset. Unlike sorting by event time, this
    preserves the order within each partition.
    """
    topic_index = f"IF(topic = {literal(options.topic_one)}, 0L, 1L)"
    packed_id = f"shiftleft(shiftleft({topic_index}, {_PARTITION_BITS}) + partition, {_OFFSET_BITS}) + offset"
    in_range = f"partition < {1 << _PARTITION_BITS} AND offset < {1 << _OFFSET_BITS}"
    return kafka_df.selectExpr(
        f"IF({in_range}, {packed_id}, raise_error('partition or offset is too large')) AS record_id",
        "topic",
        "CAST(partition AS BIGINT) AS partition_no",
        "offset AS record_offset",
        "timestamp AS event_ts",
        "current_timestamp() AS received_at",
        "key AS record_key",
        "value AS record_value",
    )
