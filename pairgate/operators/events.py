"""Build the job's event log table: one row per record received and per action taken on a record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count_distinct, lit

from pairgate.functions.log_lines import (
    ALREADY_JOINED_ERROR,
    BOTH,
    DELAY,
    DUPLICATE,
    INCOMING,
    JOIN,
    NO_DURATION,
    NONE,
    OVERRIDE,
    REJECTED_ERROR,
)
from pairgate.functions.times import floor_div, utc_day
from pairgate.operators.pairing import DROPPED, JOINED, REPLACED
from pairgate.operators.percentiles import summarize_distribution
from pairgate.sources.storage import materialize

EVENT_SCHEMA = (
    "event STRING, record_id BIGINT, sync_key STRING, alarm_ms BIGINT, topic STRING, "
    "event_ms BIGINT, duration_ms BIGINT, error STRING, logged_ms BIGINT"
)

NO_ALARM = -1


def record_events(decisions: DataFrame) -> DataFrame:
    """Emit an INCOMING event per record, plus an outcome event unless it was only stored."""
    outcome = (
        f"decode(decision, '{DROPPED}', '{DUPLICATE}', '{REPLACED}', '{OVERRIDE}', "
        f"'{JOINED}', '{JOIN}')"
    )
    return (
        _with_processing_time(decisions, "previous")
        .selectExpr("*", f"explode(array('{INCOMING}', {outcome})) AS event")
        .filter("event IS NOT NULL")
        .selectExpr(
            "event",
            "record_id",
            "sync_key",
            f"{NO_ALARM}L AS alarm_ms",
            f"IF(event = '{JOIN}', '{BOTH}', topic) AS topic",
            "event_ms",
            f"IF(event IN ('{OVERRIDE}', '{JOIN}'), waited_ms, {NO_DURATION}) AS duration_ms",
            f"IF(event = '{DUPLICATE}', '{ALREADY_JOINED_ERROR}', '{NONE}') AS error",
            "logged_ms",
        )
    )


def delay_events(notifications: DataFrame) -> DataFrame:
    """Emit a DELAY event per notification, with the topic and event time of its attached record."""
    return _with_processing_time(notifications, "carried").selectExpr(
        f"'{DELAY}' AS event",
        "record_id",
        "sync_key",
        "alarm_ms",
        "carried.topic",
        "carried.event_ms",
        "waited_ms AS duration_ms",
        f"'{NONE}' AS error",
        "logged_ms",
    )


def stale_events(alarms: DataFrame) -> DataFrame:
    """Emit a DELAY event without a topic for each alarm that fired with no pending record."""
    return alarms.withColumn("logged_ms", floor_div("received_us", 1000)).selectExpr(
        f"'{DELAY}' AS event",
        "record_id",
        "sync_key",
        "alarm_ms",
        f"'{NONE}' AS topic",
        "0L AS event_ms",
        f"{NO_DURATION}L AS duration_ms",
        f"'{NONE}' AS error",
        "logged_ms",
    )


def rejection_events(rejected: DataFrame) -> DataFrame:
    """Emit a keyless INCOMING error event for each well-formed record from an unexpected topic."""
    return rejected.filter("reason = 'unexpected_topic'").selectExpr(
        f"'{INCOMING}' AS event",
        "record_id",
        f"'{NONE}' AS sync_key",
        f"{NO_ALARM}L AS alarm_ms",
        "topic",
        "unix_millis(event_ts) AS event_ms",
        f"{NO_DURATION}L AS duration_ms",
        f"'{REJECTED_ERROR}' AS error",
        "unix_millis(received_at) AS logged_ms",
    )


def daily_summary(events: DataFrame) -> DataFrame:
    """Aggregate counts and wait times by UTC event date, event type and topic."""
    group_cols = ["event_day", "event", "topic"]
    events_with_day = events.withColumn("event_day", utc_day("event_ms"))
    events = materialize(events_with_day.select(*group_cols, "sync_key", "duration_ms"))
    key_counts = events.groupBy(*group_cols).agg(
        count_distinct("sync_key").alias("distinct_keys")
    )
    has_duration = f"event NOT IN ('{INCOMING}', '{DUPLICATE}')"
    return (
        summarize_distribution(events, group_cols, "duration_ms", [50, 95])
        .join(key_counts, group_cols)
        .selectExpr(
            *group_cols,
            "size AS events",
            "distinct_keys",
            f"IF({has_duration}, mean, NULL) AS mean_ms",
            f"IF({has_duration}, p50, NULL) AS p50_ms",
            f"IF({has_duration}, p95, NULL) AS p95_ms",
            f"IF({has_duration}, maximum, NULL) AS max_ms",
        )
    )


def _with_processing_time(df: DataFrame, pending_col: str) -> DataFrame:
    """Add processing time and, if known, the time since the record in ``pending_col`` arrived."""
    processing_ms = floor_div("received_us", 1000)
    wait_ms = coalesce(
        processing_ms - floor_div(f"{pending_col}.received_us", 1000), lit(NO_DURATION)
    )
    return df.withColumns({"logged_ms": processing_ms, "waited_ms": wait_ms})
