"""Portable job state, with one row per key, for restoring in another run.

Within a job, state is split into two tables so that a key's alarms need not fit in one row:
``keys`` holds the joined flag or the buffered record, and ``alarms`` has one row per key and time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array

from pairgate.functions.json_text import minify_json
from pairgate.functions.times import floor_div
from pairgate.operators.balance import salted_join
from pairgate.options import SyncOptions

KEYS_SCHEMA = (
    "sync_key STRING, join_done BOOLEAN, topic STRING, event_ms BIGINT, received_us BIGINT, "
    "record_id BIGINT, value STRING"
)
ALARMS_SCHEMA = "sync_key STRING, alarm_ms BIGINT"


def from_saved_state(
    saved_state: DataFrame, options: SyncOptions
) -> tuple[DataFrame, DataFrame]:
    """Split saved state into keys and alarms, ignoring pending rows from neither input topic."""
    pending = saved_state.filter(
        ~col("join_done") & col("stored_topic").isin(*options.topics)
    )
    records = pending.withColumn("value", minify_json("stored_value")).selectExpr(
        "sync_key",
        "join_done",
        "stored_topic AS topic",
        "unix_millis(stored_event_ts) AS event_ms",
        "try_multiply(try_cast(state_timestamp AS BIGINT), 1000) AS received_us",
        "CAST(NULL AS BIGINT) AS record_id",
        "value",
    )
    joined_keys = saved_state.filter("join_done").select("sync_key", "join_done")
    alarms = pending.selectExpr(
        "sync_key", "explode(array_compact(alarm_times)) AS alarm_ms"
    )
    keys = records.unionByName(joined_keys, allowMissingColumns=True)
    return keys, alarms.filter(lit(options.enable_delay))


def with_alarm_lists(keys: DataFrame, alarms: DataFrame) -> DataFrame:
    """Add a sorted array of pending ``alarms`` to each key that has not joined yet.

    Each array holds distinct millisecond timestamps after the watermark, so its length is bounded
    by the window plus the watermark lag, regardless of how many records the key has received.
    """
    pending_keys = keys.filter("NOT join_done").select("sync_key")
    alarms = salted_join(alarms, pending_keys, "sync_key", "left_semi")
    alarm_times = sort_array(collect_set("alarm_ms")).alias("alarms")
    return keys.join(
        alarms.groupBy("sync_key").agg(alarm_times).hint("merge"), "sync_key", "left"
    )


def to_saved_state(keys: DataFrame) -> DataFrame:
    """Convert keys with their alarm lists to the saved state schema."""
    return keys.select(
        "sync_key",
        "join_done",
        col("topic").alias("stored_topic"),
        col("value").alias("stored_value"),
        expr("IF(join_done, NULL, timestamp_millis(event_ms)) AS stored_event_ts"),
        floor_div("received_us", 1000).cast("string").alias("state_timestamp"),
        expr("IF(join_done, NULL, alarms) AS alarm_times"),
    )
