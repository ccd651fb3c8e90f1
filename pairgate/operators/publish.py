"""Build output topic messages from joined pairs and delay notices.

The join runs on headers only. Payloads are fetched here in a single scan that filters out unneeded
ones before any shuffle, and are only then minified to compact JSON.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    expr,
    first,
    lit,
    pmod,
    xxhash64,
)

from pairgate.functions.json_text import minify_json
from pairgate.functions.keys import other_topic
from pairgate.functions.messages import build_delay_message, build_joined_message
from pairgate.operators.balance import hot_keys, salted_join
from pairgate.operators.lookup import MAX_BUCKETS, assign_buckets
from pairgate.options import SyncOptions
from pairgate.sources.storage import materialize

# Target range for the number of payloads per task. These values do not affect results.
MIN_PAYLOADS_PER_BUCKET = 4_096
MAX_LOT_PAYLOADS = 32_768

# Returns the ``sync_key`` and minified ``value`` of the records buffered for the given keys.
StoredValueLookup = Callable[[DataFrame], DataFrame]


def with_pair_values(
    pairs: DataFrame, records: DataFrame, state_lookup: StoredValueLookup | None = None
) -> DataFrame:
    """Add ``first_value`` and ``second_value``; null for a tombstone or a missing ``second``.

    If given, ``state_lookup`` supplies the value of any first record whose ``is_new`` is false.

    Pairs are bucketed by key hash (the ``lot`` column), and each payload is shuffled once, directly
    to its bucket. The bucket count scales with the number of pairs to keep per-task load steady.
    """
    numbered = pairs.selectExpr(
        "monotonically_increasing_id() AS pair_no", "struct(*) AS pair"
    )
    is_from_state = "false" if state_lookup is None else "NOT pair.first.is_new"
    pair_sides = (
        materialize(numbered)
        .selectExpr("*", "explode(sequence(0, INT(pair.second IS NOT NULL))) AS place")
        .selectExpr(
            "*",
            f"IF(place = 0 AND {is_from_state}, pair.sync_key, NULL) AS held_key",
            f"""CASE WHEN place = 1 THEN pair.second.record_id
                     WHEN {is_from_state} THEN NULL ELSE pair.first.record_id END AS record_id""",
        )
    )
    payload_count = pair_sides.count()
    bucket_count = _compute_bucket_count(
        payload_count, pairs.sparkSession.sparkContext.defaultParallelism
    )
    pair_sides = pair_sides.withColumn(
        "lot", _hash_bucket("pair.sync_key", bucket_count)
    )
    payloads = _payloads(
        pair_sides.select("record_id", "lot").dropna(), payload_count, records
    )
    combined = pair_sides.withColumn("pair", expr("IF(place = 0, pair, NULL)"))
    combined = combined.unionByName(payloads, allowMissingColumns=True)
    if state_lookup is None:
        combined = combined.withColumn("value", lit(None).cast("string"))
    else:
        values = state_lookup(pair_sides.selectExpr("held_key AS sync_key").dropna())
        values = values.select(
            col("sync_key").alias("held_key"),
            "value",
            _hash_bucket("sync_key", bucket_count),
        )
        combined = combined.unionByName(values, allowMissingColumns=True)

    # Payload rows have a null pair_no, so they sort before the pair sides that reference them.
    payload_window = Window.partitionBy("record_id", "held_key", "lot").orderBy(
        "pair_no"
    )
    running_window = payload_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = (
        combined.repartitionById(bucket_count, "lot")
        .withColumn("value", coalesce("value", minify_json("record_value")))
        .withColumn("value", first("value").over(running_window))
        .filter("pair_no IS NOT NULL")
    )
    pair_values = filled.groupBy("pair_no", "lot").agg(
        any_value("pair", True).alias("pair"),
        expr("max(IF(place = 1, NULL, value)) AS first_value"),
        expr("max(IF(place = 1, value, NULL)) AS second_value"),
    )
    return pair_values.select("pair.*", "first_value", "second_value")


def with_carried_value(notices: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``carried_value`` to materialized notices. Any number may reference the same record."""
    return _join_carried_values(
        notices, with_pair_values(_carried_records_as_pairs(notices), records)
    )


def attach_payloads(
    pairs: DataFrame,
    notices: DataFrame | None,
    records: DataFrame,
    state_lookup: StoredValueLookup | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Attach payloads to pairs and notices in one scan of ``records``, materialized for reuse.

    Notices get their payload in their key's bucket. If a record has too many notices for one task,
    a salted join is used instead.
    """
    if notices is None:
        return materialize(with_pair_values(pairs, records, state_lookup)), None
    skewed_keys = hot_keys(notices, "carried")
    notice_pairs = notices.selectExpr(
        "sync_key", "carried AS first", "struct(*) AS notice"
    )
    flagged = pairs.withColumn("is_pair", lit(True))
    combined = flagged.unionByName(
        _carried_records_as_pairs(notices) if skewed_keys else notice_pairs, True
    )
    enriched = materialize(with_pair_values(combined, records, state_lookup))
    pairs = enriched.filter("is_pair").drop("notice")
    carried = enriched.filter("is_pair IS NULL")
    if skewed_keys:
        return pairs, _join_carried_values(notices, carried)
    return pairs, carried.selectExpr("notice.*", "first_value AS carried_value")


def build_joined_messages(pairs: DataFrame, options: SyncOptions) -> DataFrame:
    """Build messages from pairs with payloads, using the second record's position and time."""
    rows = pairs.selectExpr("*", "second.*", "first AS carried", "false AS is_notice")
    message = build_joined_message(
        "sync_key", "first.topic", "first_value", "topic", "second_value"
    )
    return _to_output_records(rows, options.joined_target, message)


def build_delay_messages(notices: DataFrame, options: SyncOptions) -> DataFrame:
    """Build messages from notices with payloads, using the alarm time and the trigger's position."""
    rows = notices.selectExpr("*", "alarm_ms AS event_ms", "true AS is_notice")
    missing_topic = other_topic("carried.topic", options.topics)
    message = build_delay_message(
        "sync_key", missing_topic, "carried.topic", "carried_value"
    )
    return _to_output_records(rows, options.delay_target, message)


def route(
    pairs: DataFrame, notices: DataFrame | None, options: SyncOptions
) -> dict[str, DataFrame]:
    """Return the messages for each target topic. The joined and delay targets may be the same."""
    joined = build_joined_messages(pairs, options)
    if notices is None:
        return {options.joined_target: joined}
    delayed = build_delay_messages(notices, options)
    if options.delay_target == options.joined_target:
        return {options.joined_target: joined.unionByName(delayed)}
    return {options.joined_target: joined, options.delay_target: delayed}


def _compute_bucket_count(payload_count: int, parallelism: int) -> int:
    """Return a power-of-two bucket count, to align with tables bucketed by the same key."""
    buckets_for_parallelism = min(
        payload_count // MIN_PAYLOADS_PER_BUCKET, 2 * parallelism
    )
    min_buckets = max(
        math.ceil(payload_count / MAX_LOT_PAYLOADS), buckets_for_parallelism, 1
    )
    return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)


def _hash_bucket(key: str, bucket_count: int) -> Column:
    return pmod(xxhash64(key), lit(bucket_count)).cast("int").alias("lot")


def _payloads(wanted: DataFrame, at_most: int, records: DataFrame) -> DataFrame:
    """Return ``record_value`` and ``lot`` for each requested ID, plus a few false positives."""
    return assign_buckets(records.select("record_id", "record_value"), wanted, at_most)


def _carried_records_as_pairs(notices: DataFrame) -> DataFrame:
    """Return each distinct record referenced by the notices as a pair with a null ``second``."""
    carried = notices.selectExpr("sync_key", "carried AS first").distinct()
    return carried.withColumn(
        "second", lit(None).cast(carried.schema["first"].dataType)
    )


def _join_carried_values(notices: DataFrame, carried: DataFrame) -> DataFrame:
    values = carried.selectExpr(
        "struct(sync_key, first) AS holder", "first_value AS carried_value"
    )
    keyed_notices = notices.selectExpr(
        "*", "struct(sync_key, carried AS first) AS holder"
    )
    return salted_join(keyed_notices, values, "holder").drop("holder")


def _to_output_records(rows: DataFrame, topic: str, message: Column) -> DataFrame:
    """Project to the input record schema, plus the join key and the buffered record's header."""
    return rows.withColumns({"target": lit(topic), "message": message}).selectExpr(
        "record_id",
        "target AS topic",
        "0L AS partition_no",
        "record_id AS record_offset",
        "timestamp_millis(event_ms) AS event_ts",
        "timestamp_micros(received_us) AS received_at",
        "CAST(NULL AS BINARY) AS record_key",
        "CAST(message AS BINARY) AS record_value",
        "sync_key",
        "is_notice",
        "carried.topic AS carried_topic",
        "carried.record_id AS carried_record_id",
        "carried.event_ms AS carried_event_ms",
        "timestamp_micros(carried.received_us) AS carried_received_at",
    )
