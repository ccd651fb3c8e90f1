"""Parquet-backed topics for running without a broker."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pairgate.sources.batch_tables import AppendTable
from pairgate.sources.storage import child_path
from pairgate.sources.tables import RECORD_SCHEMA

# Extends the record schema, so one job's joined topic can be another's input. The extra columns
# track lineage to the buffered record; record_id identifies the record that triggered the message.
MESSAGE_SCHEMA = (
    f"{RECORD_SCHEMA}, sync_key STRING, is_notice BOOLEAN, carried_topic STRING, "
    "carried_record_id BIGINT, carried_event_ms BIGINT, carried_received_at TIMESTAMP"
)


class Sink(Protocol):
    def publish(
        self, messages: DataFrame, topic: str, run_id: str, batch_no: int
    ) -> None:
        """Publish one batch of a run's messages to ``topic`` with at-least-once delivery."""


class TopicFolderSink:
    """A sink with one folder per topic. Batch writes are idempotent, so delivery is exactly once.

    Output is separated by ``writer`` name and then by run ID. Several jobs can therefore publish
    to the same topic, and a run with a new state folder appends to the output of earlier runs
    instead of overwriting it.
    """

    def __init__(self, spark: SparkSession, folder: str, writer: str = "sync") -> None:
        self.spark = spark
        self.folder = folder
        self.writer = writer

    def publish(
        self, messages: DataFrame, topic: str, run_id: str, batch_no: int
    ) -> None:
        path = child_path(self._path(topic), f"run_id={run_id}")
        AppendTable(self.spark, path, MESSAGE_SCHEMA).append(messages, batch_no)

    def read(self, topic: str) -> DataFrame:
        """Read this writer's messages on ``topic``, including ``run_id`` and ``batch_no``."""
        return AppendTable(
            self.spark, self._path(topic), f"{MESSAGE_SCHEMA}, run_id STRING"
        ).read()

    def _path(self, topic: str) -> str:
        return child_path(self.folder, topic, f"from_{self.writer}")
