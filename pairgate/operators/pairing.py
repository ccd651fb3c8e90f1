"""First-pair join: each key joins once, when the first record from its second side arrives.

Until then the key buffers its latest record; after the join, further records are dropped. A
record's outcome therefore depends only on the previous record and on whether both sides have
already arrived, which one ordered scan provides. Only the pair to be published is ever built.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, struct, when

from pairgate.operators.decode import ARRIVAL_COLUMNS
from pairgate.operators.ordered import (
    running_max,
    latest,
    running_min,
    with_running_aggregates,
)

STORED, REPLACED, JOINED, DROPPED = DECISIONS = (
    "stored",
    "replaced",
    "joined",
    "dropped",
)


def has_decision(*decisions: str) -> Column:
    """Return a predicate matching ``with_decisions`` rows that have one of the given decisions."""
    return col("decision").isin(*decisions)


def with_decisions(
    records: DataFrame,
    key: str = "sync_key",
    side: str = "topic",
    order: Sequence[str] = ARRIVAL_COLUMNS,
    closes_key: str = "false",
    stored: bool = False,
) -> DataFrame:
    """Add each record's ``decision``, its key's ``previous`` record, and an ``is_last`` flag.

    ``side`` must have at most two distinct values. A row with a null side is a read-only probe: it
    leaves the state unchanged and gets the buffered record in ``previous``, or the decision
    ``dropped`` if the key has already joined. A row matching the SQL condition ``closes_key``
    represents an earlier join. ``order`` and ``stored`` are passed to ``with_running_aggregates``.
    """
    record = when(col(side).isNotNull(), record_struct(records, key))
    aggregated = with_running_aggregates(
        records,
        [key],
        order,
        stored,
        last_flag="is_last",
        previous=latest(record),
        _least_side=running_min(side),
        _greatest_side=running_max(side),
        _closed=running_max(expr(closes_key)),
    )
    return aggregated.selectExpr(
        "* EXCEPT (_least_side, _greatest_side, _closed)",
        f"""CASE WHEN _closed OR _least_side != _greatest_side THEN '{DROPPED}'
                 WHEN `{side}` = _least_side THEN '{REPLACED}'
                 WHEN `{side}` != _least_side THEN '{JOINED}'
                 WHEN `{side}` IS NOT NULL THEN '{STORED}'
            END AS decision""",
    )


def record_struct(records: DataFrame, key: str = "sync_key") -> Column:
    """Return the current row's record as a struct with the same schema as ``previous``."""
    excluded_cols = (key, "previous", "is_last", "decision")
    return struct(*(name for name in records.columns if name not in excluded_cols))


def get_joined_pairs(decisions: DataFrame, key: str = "sync_key") -> DataFrame:
    """Return one row per joined key, with its ``first`` (buffered) and ``second`` records."""
    return decisions.filter(has_decision(JOINED)).select(
        key,
        col("previous").alias("first"),
        record_struct(decisions, key).alias("second"),
    )


def join_first_pairs(
    records: DataFrame,
    key: str = "sync_key",
    side: str = "topic",
    order: Sequence[str] = ARRIVAL_COLUMNS,
) -> DataFrame:
    """Join any two-sided table, nesting its non-key columns in ``first`` and ``second``."""
    return get_joined_pairs(with_decisions(records, key, side, order), key)


def get_record_for_topic(topic: str) -> Column:
    """Return the record of a pair that came from ``topic``."""
    return when(col("first.topic") == topic, col("first")).otherwise(col("second"))


def aggregate_key_states(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each key's final state with a plain aggregation, since row order does not matter.

    Returns ``join_done``, the ``records`` count, the header of the ``stored`` record (null once
    joined) and any ``extra_aggs``.
    """
    states = records.groupBy("sync_key").agg(
        (F.min("topic") != F.max("topic")).alias("join_done"),
        count("*").alias("records"),
        F.max(struct(*ARRIVAL_COLUMNS, "topic", "event_ms")).alias("stored"),
        *extra_aggs,
    )
    return states.withColumn("stored", expr("IF(join_done, NULL, stored)"))


def join_completion_arrival(topics: Sequence[str]) -> Column:
    """Return an aggregate for the arrival that completes a key's join; null if a side is missing."""
    arrival_one, arrival_two = (
        F.min(when(col("topic") == topic, struct(*ARRIVAL_COLUMNS))) for topic in topics
    )
    return when(
        arrival_one.isNotNull() & arrival_two.isNotNull(),
        greatest(arrival_one, arrival_two),
    )


def join_pairs_by_offset(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Join a broker dump in topic, partition and offset order.

    The whole first topic precedes the second, so each key pairs its last record from the first
    topic with its first record from the second. Redelivered records are deduplicated, keeping the
    lowest ``record_id``.
    """
    deduplicated = (
        records.groupBy("topic", "partition_no", "record_offset")
        .agg(F.min(struct("record_id", "sync_key")).alias("record"))
        .select("topic", "partition_no", "record_offset", "record.*")
    )
    position = struct("partition_no", "record_offset", "record_id")
    first_position, second_position = (
        when(col("topic") == topic, position) for topic in topics
    )
    return (
        deduplicated.groupBy("sync_key")
        .agg(
            F.max(first_position)["record_id"].alias("first_record_id"),
            F.min(second_position)["record_id"].alias("second_record_id"),
            (count(first_position) - 1).alias("replaced"),
            (count(second_position) - 1).alias("dropped"),
        )
        .filter("replaced >= 0 AND dropped >= 0")
    )
