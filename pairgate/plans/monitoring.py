"""Job monitoring: event logs, backlog and traffic metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, min_by, struct

from pairgate.functions.log_lines import format_event_line, parse_event_lines
from pairgate.functions.times import MINUTE_MS
from pairgate.operators import alarms, events, traffic
from pairgate.operators.decode import ARRIVAL_COLUMNS
from pairgate.operators.failures import parse_failure_entries
from pairgate.operators.pairing import aggregate_key_states
from pairgate.plans.releases import (
    META,
    RELEASE_SYNC_OPTIONS,
    REPO,
    read_release_records,
)
from pairgate.sources.storage import child_path, materialize, resolve_output_folder
from pairgate.sources.tables import read_table, stream_table
from pairgate.streaming.consumers import upsert_stream_to_table
from pairgate.streaming.metrics import aggregate_log_metrics

HOT_KEYS_LIMIT = 20
MIN_OUTAGE_MS = 30 * MINUTE_MS


def event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the job's event log: every incoming record, drop, replacement, join and delay."""
    return _build_event_log(spark, sf_dir).drop("logged_ms")


def event_log_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the event log as the text lines that existing log shippers and dashboards parse."""
    line = format_event_line(thread=RELEASE_SYNC_OPTIONS.state_name, logger="pairgate")
    return _build_event_log(spark, sf_dir).select(
        "record_id", "logged_ms", line.alias("line_text")
    )


def event_log_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize events per day, with wait times for joined, replaced and delayed records."""
    return events.daily_summary(_build_event_log(spark, sf_dir))


def backlog_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of releases waiting for each topic and the state size, per hour."""
    backlog = traffic.compute_hourly_backlog(
        read_release_records(spark, sf_dir), (REPO, META)
    )
    return backlog.withColumnsRenamed(
        {"waiting_on_one": "waiting_for_meta", "waiting_on_two": "waiting_for_repo"}
    )


def group_sync_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up release counts and join completion rates per artifact, per group and overall."""
    first_key_fields = min_by("key_fields", struct(*ARRIVAL_COLUMNS)).alias("fields")
    releases = aggregate_key_states(
        read_release_records(spark, sf_dir), first_key_fields
    ).selectExpr(
        "fields[0] AS group_id", "fields[1] AS artifact_id", "join_done", "stored.topic"
    )
    return (
        releases.rollup("group_id", "artifact_id")
        .agg(
            expr(
                "decode(grouping_id(), 0, 'artifact', 1, 'group', 'all') AS rollup_level"
            ),
            count("*").alias("releases"),
            count_if("join_done").alias("joined"),
            count_if(col("topic") == REPO).alias("waiting_for_meta"),
            count_if(col("topic") == META).alias("waiting_for_repo"),
        )
        .fillna("", ["group_id", "artifact_id"])
        .selectExpr(
            "rollup_level",
            "* EXCEPT (rollup_level)",
            "joined / releases AS joined_share",
        )
    )


def hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 keys by load, with how much of their traffic is discarded."""
    return traffic.find_hot_keys(
        read_release_records(spark, sf_dir), RELEASE_SYNC_OPTIONS.topics, HOT_KEYS_LIMIT
    )


def topic_silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect plugin outages from event-time gaps, with the other topic's traffic in each gap."""
    return traffic.find_event_time_gaps(
        read_release_records(spark, sf_dir), RELEASE_SYNC_OPTIONS.topics, MIN_OUTAGE_MS
    )


def log_events_parse(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the job's text logs into a typed, deduplicated event table."""
    path = child_path(resolve_output_folder(spark, output, "log"), "log_events")
    parsed_events = parse_event_lines(
        read_table(spark, sf_dir, "job_log_lines")
    ).distinct()
    parsed_events.write.parquet(path)
    return spark.read.schema(parsed_events.schema).parquet(path)


def log_metrics_stream(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the log stream into hourly dashboard metrics for events, errors and wait times."""
    metrics = aggregate_log_metrics(stream_table(spark, sf_dir, "job_log_lines"))
    return upsert_stream_to_table(
        metrics,
        ["hour_ms", "event", "topic"],
        resolve_output_folder(spark, output, "log"),
    )


def log_failure_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract logged errors, client warnings and exceptions to surface streaming job failures."""
    return parse_failure_entries(read_table(spark, sf_dir, "job_log_lines"))


def _build_event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    timeline = materialize(
        alarms.build_timeline(read_release_records(spark, sf_dir), RELEASE_SYNC_OPTIONS)
    )
    delays = events.delay_events(alarms.extract_notices(timeline, RELEASE_SYNC_OPTIONS))
    return events.record_events(alarms.extract_decisions(timeline)).unionByName(delays)
