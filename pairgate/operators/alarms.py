"""Alarms and delay notices over bounded records, with the watermark advancing after every record.

A record that leaves its key unmatched sets an alarm one window after its event time. The alarm is
due after the first record, its own or a later one, whose watermark reaches the alarm time, and it
emits a notice if the key is still unmatched. No timers are needed: one scan in event-time order
finds when each alarm is due, and inserting it there among its key's records gives the key's state
at that point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    struct,
)

from pairgate.operators.balance import hot_keys, salted_join
from pairgate.operators.decode import ARRIVAL_COLUMNS, HEADER_COLUMNS
from pairgate.operators.ordered import running_min, with_running_aggregates
from pairgate.operators.pairing import (
    JOINED,
    REPLACED,
    STORED,
    with_decisions,
    has_decision,
    get_joined_pairs,
)
from pairgate.operators.watermarks import with_high_water_mark
from pairgate.options import SyncOptions
from pairgate.sources.storage import materialize

FIRED_CONDITION = "alarm IS NOT NULL AND record_id IS NOT NULL AND decision IS NULL"


def build_timeline(
    records: DataFrame, options: SyncOptions, stored: bool = False
) -> DataFrame:
    """Return all records with their decisions, interleaved with alarms at the point they are due.

    Alarm rows have a non-null ``alarm`` struct holding ``alarm_ms`` and the ``set_by`` record.
    Their arrival columns are those of the triggering record, or null if the input ends before they
    are due. An alarm is generated for every record; those that would never have been set sort after
    their key's join. Use ``extract_decisions`` and ``extract_notices`` to separate the row types.
    """
    records = records.select(*HEADER_COLUMNS)
    records = records if stored else materialize(records)
    merged = records.unionByName(materialize(schedule_alarms(records, options)), True)
    return with_decisions(merged, order=[*ARRIVAL_COLUMNS, "alarm"], stored=True).drop(
        "is_last"
    )


def extract_decisions(timeline: DataFrame) -> DataFrame:
    return timeline.filter("alarm IS NULL")


def extract_notices(timeline: DataFrame, options: SyncOptions) -> DataFrame:
    """Return one delay notice per key, ``alarm_ms`` and triggering record.

    ``carried`` is the record buffered for the key when the alarm fires.
    """
    fired = timeline.filter(FIRED_CONDITION if options.enable_delay else "false")
    if options.delay_policy == "latest_only":
        fired = fired.filter("previous.record_id = alarm.set_by.record_id")
    notices = fired.selectExpr(
        "sync_key", "alarm.alarm_ms", *ARRIVAL_COLUMNS, "previous AS carried"
    )
    return notices.distinct()


def classify_alarms(records: DataFrame, options: SyncOptions) -> DataFrame:
    """Classify every alarm that was set as fired, cancelled, stale or pending.

    A join cancels only the alarm time of the record it uses. Alarms set by replaced records remain
    scheduled, and are stale if they come due after the join.
    """
    return _alarms_with_pairs(records, options).selectExpr(
        "set_by.record_id",
        "sync_key",
        "alarm_ms",
        f"""CASE WHEN fired THEN 'fired'
                 WHEN alarm_ms = first.event_ms + {options.window_ms} THEN 'cancelled'
                 WHEN due_after IS NOT NULL THEN 'stale'
                 ELSE 'pending'
            END AS outcome""",
        "IF(outcome = 'cancelled', second.record_id, due_after) AS decided_by",
    )


def find_recovered_keys(records: DataFrame, options: SyncOptions) -> DataFrame:
    """Return the keys that were reported as delayed but eventually joined."""
    return (
        _alarms_with_pairs(records, options)
        .filter("fired AND second IS NOT NULL")
        .groupBy(
            "sync_key",
            col("second.topic").alias("missing_topic"),
            col("second.record_id").alias("completing_record_id"),
            col("second.event_ms").alias("completed_ms"),
        )
        .agg(
            count_distinct("alarm_ms", "due_after").alias("notices"),
            F.min("alarm_ms").alias("first_alarm_ms"),
        )
        .selectExpr(
            "sync_key",
            "missing_topic",
            "notices",
            "first_alarm_ms",
            "completing_record_id",
            "completed_ms - first_alarm_ms AS recovered_after_ms",
        )
    )


def compare_windows(
    records: DataFrame, windows_s: Sequence[int], lag_ms: int
) -> DataFrame:
    """Count notices, false alarms and unreported unmatched keys for each window size.

    The counts do not require scheduling alarms. A record that is overdue on arrival emits its own
    notice. The key's other records with that event time share one notice, provided the watermark
    reaches their alarm time before the join.
    """
    decisions = materialize(
        with_decisions(with_high_water_mark(records.select(*HEADER_COLUMNS)))
    )
    joins = decisions.filter(has_decision(JOINED)).selectExpr(
        "sync_key", "high_ms AS joined_high_ms"
    )
    buffered = decisions.filter(has_decision(STORED, REPLACED)).select(
        "sync_key", "event_ms", "high_ms"
    )
    thresholds_ms = [window * 1000 + lag_ms for window in windows_s]
    overdue_exprs = (
        f"count_if(greatest(high_ms - event_ms, 0) >= {threshold})"
        for threshold in thresholds_ms
    )
    per_event_time = buffered.groupBy("sync_key", "event_ms").agg(
        count("*").alias("records"),
        expr(f"array({', '.join(overdue_exprs)}) AS overdue"),
    )

    last_high_ms = coalesce("joined_high_ms", decisions.agg(F.max("event_ms")).scalar())
    notice_exprs = (
        f"sum(overdue[{i}] + IF(overdue[{i}] < records AND passed_ms >= {threshold}, 1, 0))"
        for i, threshold in enumerate(thresholds_ms)
    )
    per_key = (
        salted_join(
            per_event_time, joins, "sync_key", "left", hot_keys(buffered, "sync_key")
        )
        .withColumn("passed_ms", last_high_ms - col("event_ms"))
        .groupBy("sync_key", expr("joined_high_ms IS NOT NULL AS joined"))
        .agg(expr(f"array({', '.join(notice_exprs)}) AS notices"))
    )
    totals = (
        expr(f"""struct(
                {window} AS window_s,
                coalesce(sum(notices[{i}]), 0) AS notices,
                count_if(notices[{i}] > 0) AS noticed_keys,
                count_if(notices[{i}] > 0 AND joined) AS recovered_keys,
                count_if(notices[{i}] = 0 AND NOT joined) AS unnoticed_keys)""")
        for i, window in enumerate(windows_s)
    )
    return per_key.agg(array(*totals).alias("windows")).select(inline("windows"))


def _alarms_with_pairs(records: DataFrame, options: SyncOptions) -> DataFrame:
    """Return each alarm that was set, with its key's pair and whether it ``fired`` before the join."""
    records = materialize(records.select(*HEADER_COLUMNS))
    alarms = schedule_alarms(records, options)
    pairs = get_joined_pairs(with_decisions(records, stored=True))
    join_arrival = struct(*(f"second.{name}" for name in ARRIVAL_COLUMNS))

    def is_before_join(arrival: Column) -> Column:
        return col("second").isNull() | (arrival < join_arrival)

    fired = col("record_id").isNotNull() & is_before_join(struct(*ARRIVAL_COLUMNS))
    return (
        salted_join(alarms, pairs, "sync_key", "left", hot_keys(records, "sync_key"))
        .filter(is_before_join(col("alarm.set_by")))
        .withColumns({"due_after": col("record_id"), "fired": fired})
        .select("sync_key", "alarm.*", "due_after", "fired", "first", "second")
    )


def schedule_alarms(
    records: DataFrame,
    options: SyncOptions,
    pending_alarms: DataFrame | None = None,
    watermark_ms: int | None = None,
    watermark_col: str = "event_ms",
) -> DataFrame:
    """Return each record's alarm with the arrival columns of the record that triggers it.

    ``records`` must be materialized. In descending event-time order, an alarm comes after all the
    watermarks that reach it, so a running minimum finds the first of them to arrive. When resuming
    from a previous batch, ``watermark_ms`` is the initial watermark, and that batch's
    ``pending_alarms`` are scheduled too, with a null ``set_by``. The watermark lags the running
    maximum of ``watermark_col``.
    """
    arrival = f"struct({', '.join(ARRIVAL_COLUMNS)})"
    watermark = f"{watermark_col} - {options.watermark_lag_ms}"
    if watermark_ms is not None:
        watermark = f"greatest({watermark}, {watermark_ms}L)"
    events = records.selectExpr(
        "*", "explode(array(false, true)) AS is_alarm"
    ).selectExpr(
        f"{arrival} AS arrival",
        "is_alarm",
        "IF(is_alarm, sync_key, NULL) AS sync_key",
        f"-IF(is_alarm, event_ms + {options.window_ms}, {watermark}) AS back_ms",
        "record_id AS tie",
    )
    if pending_alarms is not None:
        pending_events = pending_alarms.selectExpr(
            "true AS is_alarm",
            "sync_key",
            "-alarm_ms AS back_ms",
            "xxhash64(sync_key) AS tie",
        )
        events = events.unionByName(pending_events, allowMissingColumns=True)
    with_triggers = with_running_aggregates(
        events,
        [],
        ["back_ms", "is_alarm", "tie"],
        stored=True,
        reached_by=running_min(expr("IF(is_alarm, NULL, arrival)")),
    )
    return (
        with_triggers.filter("is_alarm")
        .selectExpr(
            "sync_key",
            "struct(-back_ms AS alarm_ms, arrival AS set_by) AS alarm",
            "IF(reached_by IS NULL, NULL, greatest(reached_by, arrival)) AS due",
        )
        .select("sync_key", "alarm", "due.*")
    )
