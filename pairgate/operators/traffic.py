"""Job load metrics over time and by key: backlog, hot keys and idle topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    struct,
)

from pairgate.functions.keys import other_topic
from pairgate.functions.sql_text import literal
from pairgate.functions.times import HOUR_MS, floor_div, round_down
from pairgate.operators.decode import ARRIVAL_COLUMNS, HEADER_COLUMNS
from pairgate.operators.ordered import (
    as_of_join,
    running_max,
    with_running_aggregates,
    total,
)
from pairgate.operators.pairing import (
    DROPPED,
    JOINED,
    STORED,
    with_decisions,
    join_completion_arrival,
)
from pairgate.sources.storage import materialize

VALUE_BYTES = "CAST(coalesce(octet_length(record_value), 0) AS BIGINT)"


def compute_hourly_backlog(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Count the keys opened and joined in each arrival hour, along with the end-of-hour state.

    Each record changes the state by a known delta. Deltas are summed per hour and then accumulated
    across hours, which avoids exploding a key into one row for every hour it is pending.
    """
    decisions = with_decisions(
        records.selectExpr(*HEADER_COLUMNS, f"{VALUE_BYTES} AS bytes")
    )
    is_opened = f"decision = '{STORED}'"
    is_joined = f"decision = '{JOINED}'"
    topic_one, topic_two = map(literal, topics)
    deltas = {
        "waiting_on_one": f"count_if({is_opened} AND topic = {topic_one}) "
        f"- count_if({is_joined} AND topic = {topic_two})",
        "waiting_on_two": f"count_if({is_opened} AND topic = {topic_two}) "
        f"- count_if({is_joined} AND topic = {topic_one})",
        "done_keys": f"count_if({is_joined})",
        "stored_bytes": f"sum(IF({is_joined}, 0, bytes) - coalesce(previous.bytes, 0)) "
        f"FILTER (WHERE decision != '{DROPPED}')",
    }
    hour = round_down(floor_div("received_us", 1000), HOUR_MS).alias("hour_ms")
    active_hours = materialize(
        decisions.groupBy(hour).agg(
            expr(f"count_if({is_opened}) AS opened"),
            expr(f"count_if({is_joined}) AS joined"),
            *(expr(delta).alias(name) for name, delta in deltas.items()),
        )
    )
    all_hours = active_hours.selectExpr(
        f"explode(sequence(min(hour_ms), max(hour_ms), {HOUR_MS})) AS hour_ms"
    )
    hourly = all_hours.join(active_hours, "hour_ms", "left").fillna(0)
    cumulative = with_running_aggregates(
        hourly, [], ["hour_ms"], **{f"{name}_before": total(name) for name in deltas}
    )
    return cumulative.selectExpr(
        "hour_ms",
        "opened",
        "joined",
        *(f"{name}_before + {name} AS {name}" for name in deltas),
    )


def find_hot_keys(records: DataFrame, topics: Sequence[str], top_n: int) -> DataFrame:
    """Return the ``top_n`` keys by record count, breaking ties by ascending key.

    A plain aggregation finds these keys and when they joined. The second pass covers only them.
    """
    records = materialize(
        records.selectExpr(*HEADER_COLUMNS, f"{VALUE_BYTES} AS bytes")
    )
    arrival = struct(*ARRIVAL_COLUMNS)
    rank_order = [desc("records"), asc("sync_key")]
    top_keys = materialize(
        records.groupBy("sync_key")
        .agg(
            count("*").alias("records"),
            join_completion_arrival(topics).alias("joined_by"),
        )
        .orderBy(*rank_order)
        .limit(top_n)
        .withColumn("rank_no", row_number().over(Window.orderBy(*rank_order)))
    )
    return (
        records.join(broadcast(top_keys), "sync_key")
        .groupBy("sync_key", "rank_no", "records")
        .agg(
            (col("records") / records.count()).alias("record_share"),
            F.sum("bytes").alias("value_bytes"),
            count_if(arrival > col("joined_by")).alias("dropped"),
        )
    )


def find_event_time_gaps(
    records: DataFrame, topics: Sequence[str], threshold_ms: int
) -> DataFrame:
    """Find each topic's event-time gaps, with the other topic's record and key counts during each.

    Only gaps longer than ``threshold_ms`` are reported. Such a gap cannot fit inside a period of
    that length, so only the first and last event times of each period are compared.
    """
    records = materialize(records.select("sync_key", "topic", "event_ms"))
    periods = records.groupBy(
        "topic", floor_div("event_ms", threshold_ms).alias("period")
    ).agg(F.min("event_ms").alias("until_ms"), F.max("event_ms").alias("last_ms"))
    gaps = materialize(
        with_running_aggregates(
            periods, ["topic"], ["period"], from_ms=running_max("last_ms")
        )
        .filter(f"until_ms - from_ms > {threshold_ms}")
        .selectExpr(
            "topic", "from_ms + 1 AS event_ms", "struct(from_ms, until_ms) AS gap"
        )
    )
    other_records = records.withColumn("topic", other_topic("topic", topics))
    records_in_gaps = as_of_join(
        other_records, gaps, ["topic"], ["event_ms"], "gap"
    ).filter("event_ms < gap.until_ms")
    return (
        records_in_gaps.unionByName(gaps, allowMissingColumns=True)
        .select("topic", "gap.*", "sync_key")
        .groupBy("topic", "from_ms", "until_ms")
        .agg(
            count("sync_key").alias("other_records"),
            count_distinct("sync_key").alias("other_keys"),
        )
    )
