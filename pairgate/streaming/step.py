"""DataFrame transformations for one batch of the incremental join.

Each key's state is modelled as a record that arrived before the batch, and each alarm as a marker
row at the position where it comes due. This lets micro-batches reuse the full-table join operator,
including the skew handling that spreads a hot key across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from pairgate.operators.alarms import FIRED_CONDITION, schedule_alarms
from pairgate.operators.balance import salted_join
from pairgate.operators.decode import ARRIVAL_COLUMNS, HEADER_COLUMNS
from pairgate.operators.pairing import (
    DROPPED,
    JOINED,
    REPLACED,
    STORED,
    record_struct,
    with_decisions,
    has_decision,
)
from pairgate.options import SyncOptions
from pairgate.sources.storage import materialize
from pairgate.streaming.clock import WatermarkClock

_ARRIVAL_SQL = f"struct({', '.join(ARRIVAL_COLUMNS)})"
_NULL_ALARM_SQL = "CAST(NULL AS STRUCT<alarm_ms LONG, set_by STRUCT<received_us LONG, record_id LONG>>)"


def get_due_alarms(
    arrivals_df: DataFrame,
    stored: DataFrame,
    before: WatermarkClock,
    after: WatermarkClock,
    options: SyncOptions,
) -> DataFrame:
    """Return the new and ``stored`` alarms due in this batch, each with its triggering record.

    With the ``newest`` watermark rule, or when arrivals have a ``slowest_ms`` column, the watermark
    advances per record, so results are independent of batch boundaries. With ``previous_batch`` and
    during idle periods it advances once, after the last record received.
    """
    watermark_col = "event_ms" if options.watermark_rule == "newest" else "slowest_ms"
    if watermark_col in arrivals_df.columns:
        scheduled_df = schedule_alarms(
            arrivals_df, options, stored, before.watermark_ms, watermark_col
        )
        return materialize(scheduled_df.filter("record_id IS NOT NULL"))
    new_alarms_df = arrivals_df.selectExpr(
        "sync_key",
        f"event_ms + {options.window_ms} AS alarm_ms",
        f"{_ARRIVAL_SQL} AS set_by",
    )
    due_df = new_alarms_df.filter(col("alarm_ms") <= after.watermark_ms).unionByName(
        stored, True
    )
    return due_df.selectExpr(
        "sync_key",
        "struct(alarm_ms, set_by) AS alarm",
        f"{after.now.received_us}L AS received_us",
        f"{after.now.record_id}L AS record_id",
    )


def build_history(
    arrivals_df: DataFrame, state_df: DataFrame, alarms_df: DataFrame | None
) -> DataFrame:
    """Compute join decisions for a batch's records and alarms, ordered after the existing state."""
    common_cols = [*HEADER_COLUMNS, f"{_NULL_ALARM_SQL} AS alarm"]
    combined_df = arrivals_df.selectExpr(
        *common_cols, "true AS is_new", "false AS join_done"
    ).union(state_df.selectExpr(*common_cols, "false AS is_new", "join_done"))
    if alarms_df is not None:
        markers_df = alarms_df.selectExpr("*", "true AS is_new", "false AS join_done")
        combined_df = combined_df.unionByName(markers_df, allowMissingColumns=True)
    return with_decisions(
        combined_df,
        order=["is_new", *ARRIVAL_COLUMNS, "alarm"],
        closes_key="join_done",
        stored=True,
    )


def get_new_decisions(history: DataFrame) -> DataFrame:
    return history.filter("is_new AND alarm IS NULL")


def outcomes(history: DataFrame) -> DataFrame:
    """Return one row per changed key: a joined pair, or the pending record with a null ``second``."""
    is_joined = has_decision(JOINED)
    current = record_struct(history)
    is_pending = expr(f"is_last AND NOT decision <=> '{DROPPED}'")
    first = when(is_joined | col("alarm").isNotNull(), col("previous")).otherwise(
        current
    )
    return (
        history.filter(is_joined | is_pending)
        .select(
            "sync_key", first.alias("first"), when(is_joined, current).alias("second")
        )
        .filter("first.is_new OR second IS NOT NULL")
    )


def get_state_updates(outcomes_df: DataFrame) -> DataFrame:
    """Return the state rows to upsert.

    A joined key keeps only its ``join_done`` flag and the event time of the pair's first record.
    """
    return outcomes_df.selectExpr(
        "sync_key",
        "second IS NOT NULL AS join_done",
        "IF(join_done, NULL, first.topic) AS topic",
        "first.event_ms",
        *(f"IF(join_done, NULL, first.{name}) AS {name}" for name in ARRIVAL_COLUMNS),
        "IF(join_done, NULL, first_value) AS value",
    )


def get_pending_alarms(
    history: DataFrame, clock: WatermarkClock, options: SyncOptions
) -> DataFrame:
    """Return the alarms set in this batch that are not yet due when it ends."""
    stored_df = get_new_decisions(history).filter(has_decision(STORED, REPLACED))
    alarms_df = stored_df.selectExpr(
        "sync_key", f"event_ms + {options.window_ms} AS alarm_ms"
    ).distinct()
    if clock.watermark_ms is None:
        return alarms_df
    return alarms_df.filter(col("alarm_ms") > clock.watermark_ms)


def notices(history: DataFrame, options: SyncOptions) -> DataFrame:
    """Return the due alarms of unmatched keys, with the record pending at that time as ``carried``.

    Cancellation is lazy: cancelled alarms are not deleted, but produce no notice when they come due.
    """
    fired_df = history.filter(FIRED_CONDITION).filter("previous IS NOT NULL")
    if options.delay_policy == "latest_only":
        fired_df = fired_df.filter(
            f"""IF(previous.is_new, previous.record_id = alarm.set_by.record_id,
                alarm.alarm_ms = previous.event_ms + {options.window_ms})"""
        )
    notices_df = fired_df.selectExpr(
        "sync_key", "alarm.alarm_ms", *ARRIVAL_COLUMNS, "previous AS carried"
    )
    return notices_df.distinct()


def stale_alarms(history: DataFrame, options: SyncOptions) -> DataFrame:
    """Return the deduplicated alarms of replaced records that come due after their key has joined."""
    joined_df = history.filter(has_decision(JOINED) | col("join_done")).selectExpr(
        "sync_key",
        f"IF(is_new, {_ARRIVAL_SQL}, NULL) AS joined_by",
        f"IF(is_new, previous.event_ms, event_ms) + {options.window_ms} AS cancelled_ms",
    )
    late_alarms_df = history.filter(col("alarm").isNotNull() & has_decision(DROPPED))
    return (
        salted_join(
            late_alarms_df.select("sync_key", "alarm.*", *ARRIVAL_COLUMNS),
            joined_df,
            "sync_key",
        )
        .filter(
            "(set_by IS NULL OR set_by < joined_by) AND NOT alarm_ms <=> cancelled_ms"
        )
        .select("sync_key", "alarm_ms", *ARRIVAL_COLUMNS)
        .distinct()
    )
