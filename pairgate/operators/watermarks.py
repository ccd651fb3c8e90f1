"""Event-time watermark progression and late-record detection for batch data.

``lag_ms`` is the watermark delay: how far the watermark trails the maximum event time seen.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, greatest, inline

from pairgate.functions.times import floor_div, round_down
from pairgate.operators.decode import ARRIVAL_COLUMNS, HEADER_COLUMNS
from pairgate.operators.ordered import (
    running_max,
    with_row_number,
    with_running_aggregates,
)
from pairgate.operators.pairing import with_decisions


def with_high_water_mark(records: DataFrame) -> DataFrame:
    """Add ``high_ms``, the maximum event time of all earlier arrivals (null for the first)."""
    return with_running_aggregates(
        records, [], ARRIVAL_COLUMNS, high_ms=running_max("event_ms")
    )


def steps(records: DataFrame, lag_ms: int) -> DataFrame:
    """Return the records that advance the watermark, numbered in arrival order."""
    high_water_df = with_high_water_mark(
        records.select("topic", "event_ms", *ARRIVAL_COLUMNS)
    )
    advancing_df = high_water_df.filter("high_ms IS NULL OR event_ms > high_ms")
    return with_row_number(advancing_df, ["event_ms"], "step_no").selectExpr(
        "record_id",
        "topic",
        "step_no",
        f"event_ms - {lag_ms} AS watermark_ms",
        "event_ms - high_ms AS advance_ms",
    )


def find_late_records(records: DataFrame, lag_ms: int) -> DataFrame:
    """Return the records that arrived at or behind the watermark, with their join outcomes."""
    high_water_df = with_high_water_mark(records.select(*HEADER_COLUMNS))
    lateness_df = high_water_df.selectExpr(
        *HEADER_COLUMNS, f"high_ms - {lag_ms} - event_ms AS behind_ms"
    )
    return (
        with_decisions(lateness_df)
        .filter("behind_ms >= 0")
        .selectExpr(
            "record_id", "sync_key", "topic", "behind_ms", "decision AS outcome"
        )
    )


def count_late_records_by_bound(
    records: DataFrame, bounds_s: Sequence[int]
) -> DataFrame:
    """Count the records per topic that would be late under each out-of-orderness bound."""
    high_water_df = with_high_water_mark(
        records.select("topic", "event_ms", *ARRIVAL_COLUMNS)
    )
    lags = high_water_df.selectExpr(
        "topic", "greatest(high_ms - event_ms, 0L) AS lag_ms"
    )
    late_count_exprs = (
        expr(
            f"struct({bound} AS bound_s, count_if(lag_ms > {bound * 1000}) AS late_records)"
        )
        for bound in bounds_s
    )
    return (
        lags.groupBy("topic")
        .agg(
            count("*").alias("records"),
            F.max("lag_ms").alias("max_lag_ms"),
            array(*late_count_exprs).alias("bounds"),
        )
        .select("*", inline("bounds"))
        .selectExpr(
            "topic",
            "bound_s",
            "records",
            "late_records",
            "late_records / records AS late_share",
            "max_lag_ms",
        )
    )


def compute_slowest_partition_watermarks(
    records: DataFrame, lag_ms: int, period_ms: int
) -> DataFrame:
    """Compute the watermark for each arrival period from its slowest active partition.

    ``lead_ms`` is how far the fastest partition, idle or not, is ahead of that watermark.
    """
    period = round_down(floor_div("received_us", 1000), period_ms).alias("period_ms")
    partition_progress = records.groupBy("topic", "partition_no", period).agg(
        (F.max("event_ms") - lag_ms).alias("reached_ms")
    )
    partitions = with_running_aggregates(
        partition_progress,
        ["topic", "partition_no"],
        ["period_ms"],
        earlier_ms=running_max("reached_ms"),
    )
    partition_watermark = greatest("earlier_ms", "reached_ms")
    period_stats = partitions.groupBy("period_ms").agg(
        count("*").alias("active_partitions"),
        F.min(partition_watermark).alias("slowest_ms"),
        F.max(partition_watermark).alias("fastest_ms"),
    )
    running_stats = with_running_aggregates(
        period_stats,
        [],
        ["period_ms"],
        slowest_before=running_max("slowest_ms"),
        fastest_before=running_max("fastest_ms"),
    )
    watermark = greatest("slowest_before", "slowest_ms")
    return running_stats.select(
        "period_ms",
        "active_partitions",
        "slowest_ms",
        watermark.alias("watermark_ms"),
        (greatest("fastest_before", "fastest_ms") - watermark).alias("lead_ms"),
    )
