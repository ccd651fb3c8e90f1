"""Audits of data excluded from the join: dropped records, replaced records and unmatched keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pairgate.functions.keys import other_topic
from pairgate.operators.balance import salted_join
from pairgate.operators.decode import HEADER_COLUMNS
from pairgate.operators.pairing import (
    DROPPED,
    REPLACED,
    with_decisions,
    has_decision,
    aggregate_key_states,
    get_joined_pairs,
)
from pairgate.options import SyncOptions
from pairgate.sources.storage import materialize

# Compare payloads by SHA-256 digest to avoid shuffling them.
_DIGEST = "unhex(sha2(record_value, 256)) AS digest"


def dropped_records(records: DataFrame) -> DataFrame:
    """Compare each record that arrived after its key's join with the joined record from its topic."""
    headers = records.selectExpr(
        *HEADER_COLUMNS, "struct(partition_no, record_offset) AS place", _DIGEST
    )
    decisions = materialize(with_decisions(headers))
    dropped = decisions.filter(has_decision(DROPPED)).select(*headers.columns)
    return (
        salted_join(dropped, get_joined_pairs(decisions), "sync_key")
        .withColumn("used", expr("IF(first.topic = topic, first, second)"))
        .selectExpr(
            "record_id",
            "sync_key",
            "topic",
            "used.record_id AS used_record_id",
            "digest <=> used.digest AS same_value",
            "place = used.place AS redelivered",
            "event_ms - second.event_ms AS after_ms",
        )
    )


def find_replacements(records: DataFrame) -> DataFrame:
    """Return each record that replaced a buffered record, with a comparison of the two."""
    return (
        with_decisions(records.selectExpr(*HEADER_COLUMNS, _DIGEST))
        .filter(has_decision(REPLACED))
        .selectExpr(
            "record_id",
            "sync_key",
            "topic",
            "previous.record_id AS replaced_record_id",
            "event_ms - previous.event_ms AS event_gap_ms",
            "digest <=> previous.digest AS same_value",
        )
    )


def waiting_keys(records: DataFrame, options: SyncOptions) -> DataFrame:
    """Return keys seen on only one topic; ``overdue`` means the watermark reached their first alarm."""
    states = materialize(
        aggregate_key_states(
            records,
            F.min("event_ms").alias("oldest_event_ms"),
            F.max("event_ms").alias("newest_event_ms"),
        )
    )
    watermark = states.agg(F.max("newest_event_ms") - options.watermark_lag_ms).scalar()
    return states.filter("NOT join_done").select(
        "sync_key",
        col("stored.topic").alias("present_topic"),
        other_topic("stored.topic", options.topics).alias("missing_topic"),
        "records",
        col("stored.record_id").alias("stored_record_id"),
        "oldest_event_ms",
        (col("oldest_event_ms") + options.window_ms <= watermark).alias("overdue"),
    )
