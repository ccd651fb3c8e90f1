"""Reports for inspecting and tuning watermarks, alarms and delay notices on the release topics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairgate.functions.keys import other_topic
from pairgate.functions.times import MINUTE_MS
from pairgate.operators import alarms, watermarks
from pairgate.operators.decode import filter_topics
from pairgate.operators.publish import build_delay_messages, with_carried_value
from pairgate.options import SyncOptions
from pairgate.plans.releases import (
    RELEASE_SYNC_OPTIONS,
    read_topic_records,
    read_release_records,
)
from pairgate.sources.storage import materialize

CANDIDATE_WINDOWS_S = (180, 900, 3600, 14400, 86400)
CANDIDATE_BOUNDS_S = (0, 60, 900, 3600, 21600, 86400)


def watermark_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each record that advances the two topics' watermark, with the size of the advance."""
    return watermarks.steps(
        read_release_records(spark, sf_dir), RELEASE_SYNC_OPTIONS.watermark_lag_ms
    )


def idle_partition_watermarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the watermark per minute, ignoring partitions that were idle during that minute."""
    minute_watermarks = watermarks.compute_slowest_partition_watermarks(
        read_release_records(spark, sf_dir),
        RELEASE_SYNC_OPTIONS.watermark_lag_ms,
        MINUTE_MS,
    )
    return minute_watermarks.withColumnRenamed("period_ms", "minute_ms")


def alarm_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each alarm as fired, cancelled by the join, stale after the join, or pending."""
    return alarms.classify_alarms(
        read_release_records(spark, sf_dir), RELEASE_SYNC_OPTIONS
    )


def delay_envelope_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each delay notice as JSON, including the value in state when the alarm fired."""
    records = filter_topics(
        read_topic_records(spark, sf_dir), RELEASE_SYNC_OPTIONS.topics
    )
    notices = with_carried_value(
        materialize(_compute_notices(spark, sf_dir, RELEASE_SYNC_OPTIONS)), records
    )
    return build_delay_messages(notices, RELEASE_SYNC_OPTIONS).selectExpr(
        "sync_key",
        "unix_millis(event_ts) AS alarm_ms",
        "record_id AS trigger_record_id",
        "CAST(record_value AS STRING) AS message",
    )


def delay_latest_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute delay notices under ``latest_only``, which cancels a replaced record's alarm."""
    options = replace(RELEASE_SYNC_OPTIONS, delay_policy="latest_only")
    return _compute_notices(spark, sf_dir, options).select(
        "carried.record_id",
        "sync_key",
        "alarm_ms",
        other_topic("carried.topic", options.topics).alias("missing_topic"),
        col("record_id").alias("trigger_record_id"),
    )


def joined_after_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find releases that joined after being reported as delayed."""
    return alarms.find_recovered_keys(
        read_release_records(spark, sf_dir), RELEASE_SYNC_OPTIONS
    )


def window_time_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare alarm windows on recorded traffic by notice count, false alarms and missed keys."""
    records = read_release_records(spark, sf_dir)
    return alarms.compare_windows(
        records, CANDIDATE_WINDOWS_S, RELEASE_SYNC_OPTIONS.watermark_lag_ms
    )


def out_of_orderness_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count late records for each candidate out-of-orderness bound (the default is one hour)."""
    return watermarks.count_late_records_by_bound(
        read_release_records(spark, sf_dir), CANDIDATE_BOUNDS_S
    )


def _compute_notices(
    spark: SparkSession, sf_dir: str, options: SyncOptions
) -> DataFrame:
    return alarms.extract_notices(
        alarms.build_timeline(read_release_records(spark, sf_dir), options), options
    )
