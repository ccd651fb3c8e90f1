"""Helpers for consuming the job's output topics, which have at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, when

from pairgate.operators.published import (
    ERROR,
    MESSAGE_ID_COLUMNS,
    PUBLISH_ORDER,
    parse_keyed_messages,
)
from pairgate.options import SyncOptions
from pairgate.sources.batch_tables import AppendTable, UpsertTable
from pairgate.sources.storage import child_path, materialize, short_lived
from pairgate.streaming.runner import AVAILABLE_NOW, Schedule, run_stream


def upsert_stream_to_table(
    aggregates: DataFrame,
    keys: Sequence[str],
    folder: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table, and return its contents."""
    schema = aggregates.schema.toNullable().toDDL()
    table = UpsertTable(
        aggregates.sparkSession, child_path(folder, "table"), schema, keys
    )

    def upsert_batch(updates: DataFrame, batch_no: int) -> None:
        with short_lived(updates.sparkSession):
            table.upsert(updates, batch_no)

    run_stream(aggregates, upsert_batch, child_path(folder, "checkpoint"), schedule)
    return table.read().drop("batch_no")


def aggregate_open_delays(published: DataFrame, options: SyncOptions) -> DataFrame:
    """Aggregate delay notices by key, flagging keys without a joined message as open."""
    is_notice = col("topic") == options.delay_target
    notice_ms = when(is_notice, col("published_ms"))
    last_notice = F.max(when(is_notice, struct(*PUBLISH_ORDER, "error")))
    return (
        parse_keyed_messages(published, options.targets, [ERROR])
        .selectExpr(
            *PUBLISH_ORDER, "sync_key", "published_ms", f"{ERROR.text} AS error"
        )
        .dropDuplicates(list(MESSAGE_ID_COLUMNS))
        .groupBy("sync_key")
        .agg(
            count_if(is_notice).alias("notices"),
            F.min(notice_ms).alias("first_notice_ms"),
            F.max(notice_ms).alias("last_notice_ms"),
            last_notice["error"].alias("last_error"),
            F.min(when(~is_notice, col("published_ms"))).alias("joined_ms"),
        )
        .filter("notices > 0")
        .withColumn("is_open", col("joined_ms").isNull())
    )


class FirstPerKeyTable:
    """A table deduplicated to the first message per key. Batches must arrive in publish order.

    Seen keys are stored in a separate table and never expire; each batch looks up only its own.
    ``dropDuplicates`` would keep an arbitrary message from a batch rather than the first.
    """

    _HEADER = (
        "sync_key STRING, published_at TIMESTAMP, topic STRING, partition_no BIGINT, "
        "record_offset BIGINT"
    )

    def __init__(self, spark: SparkSession, path: str, payload_schema: str) -> None:
        """``payload_schema`` is the DDL for columns other than the key and message metadata."""
        self.table = AppendTable(spark, path, f"{self._HEADER}, {payload_schema}")
        self._seen = UpsertTable(spark, f"{path}_keys", "sync_key STRING", ["sync_key"])

    def project(self, messages: DataFrame) -> DataFrame:
        """Select only the table's columns, so that micro-batches contain no unused data."""
        return messages.select(*self.table.columns)

    def append(self, messages: DataFrame, batch_no: int) -> None:
        first_message = min_by(struct(*messages.columns), struct(*PUBLISH_ORDER))
        with short_lived(messages.sparkSession):
            first_per_key = materialize(
                messages.groupBy("sync_key").agg(first_message.alias("first"))
            )
            seen_keys = self._seen.read(
                batch_no, among=first_per_key.select("sync_key")
            )
            self.table.append(
                first_per_key.join(seen_keys, "sync_key", "anti").select("first.*"),
                batch_no,
            )
            new_keys = self.table.batch(batch_no).select("sync_key")
            self._seen.upsert(new_keys, batch_no, new_keys.count())
