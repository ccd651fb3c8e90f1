"""Ingestion reports: decoded and rejected records, offsets and consumer lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from pairgate.functions.json_text import minify_json
from pairgate.operators import offsets
from pairgate.operators.balance import ensure_parallelism
from pairgate.operators.decode import (
    REJECTED_SCHEMA,
    decode,
    get_rejected_records,
    filter_topics,
    triage_records,
)
from pairgate.plans.releases import (
    RELEASE_SYNC_OPTIONS,
    read_topic_records,
    read_release_records,
)
from pairgate.sources.batch_tables import AppendTable
from pairgate.sources.storage import child_path, resolve_output_folder
from pairgate.sources.tables import read_table, stream_table
from pairgate.streaming.consumers import upsert_stream_to_table
from pairgate.streaming.metrics import aggregate_intake_counts


def envelope_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both topics' valid records with partition, offset, event time, JSON key and value."""
    return read_release_records(spark, sf_dir).select(
        "record_id",
        "topic",
        "partition_no",
        "record_offset",
        "event_ms",
        minify_json("record_key").alias("key_json"),
        minify_json("record_value").alias("value_json"),
    )


def rejected_records(
    spark: SparkSession, sf_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine records that would fail the job and return them with the rejection reason.

    If ``strict`` is set, the first such record fails the query instead.
    """
    folder = resolve_output_folder(spark, output, "rejected")
    quarantine = AppendTable(spark, child_path(folder, "quarantine"), REJECTED_SCHEMA)
    records = ensure_parallelism(read_topic_records(spark, sf_dir))
    quarantine.append(
        get_rejected_records(
            triage_records(records, RELEASE_SYNC_OPTIONS.key_paths, not strict)
        ),
        batch_no=0,
    )
    return quarantine.read().select(
        "record_id",
        "topic",
        "partition_no",
        "record_offset",
        "reason",
        octet_length("record_value").cast("bigint").alias("value_bytes"),
    )


def poison_record_blockage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where each partition would stall without quarantine, and the resulting backlog."""
    return offsets.summarize_poison_records(
        decode(
            filter_topics(
                ensure_parallelism(read_topic_records(spark, sf_dir)),
                RELEASE_SYNC_OPTIONS.topics,
            )
        )
    )


def intake_counts_stream(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all topics into daily counts of accepted, malformed and unexpected-topic records."""
    counts = aggregate_intake_counts(
        stream_table(spark, sf_dir, "topic_records"), RELEASE_SYNC_OPTIONS.topics
    )
    return upsert_stream_to_table(
        counts, ["topic", "received_on"], resolve_output_folder(spark, output, "intake")
    )


def offset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each partition's captured records for offset gaps and redeliveries before a replay."""
    return offsets.audit_offsets(read_topic_records(spark, sf_dir))


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the offset lag and time lag for each consumer group and partition."""
    commits = read_table(spark, sf_dir, "offset_commits")
    return offsets.consumer_lag(read_topic_records(spark, sf_dir), commits)
