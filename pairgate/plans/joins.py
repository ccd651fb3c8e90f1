"""The first-pair join of the release topics, its variants, and audits of excluded records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, monotonically_increasing_id, when

from pairgate.functions.documents import Document
from pairgate.functions.keys import SEPARATOR
from pairgate.functions.times import floor_div
from pairgate.operators import audits, watermarks
from pairgate.operators.decode import filter_topics
from pairgate.operators.expiry import expiring_pairs
from pairgate.operators.pairing import (
    DROPPED,
    JOINED,
    REPLACED,
    STORED,
    with_decisions,
    has_decision,
    join_first_pairs,
    join_pairs_by_offset,
)
from pairgate.operators.publish import build_joined_messages, with_pair_values
from pairgate.plans.releases import (
    META,
    RELEASE_SYNC_OPTIONS,
    REPO,
    read_topic_records,
    read_release_pairs,
    read_release_records,
)
from pairgate.sources.tables import read_table

STATE_TTL_S = 24 * 3600


def first_pair_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return at most one pair per release, regardless of topic arrival order or wait time."""
    return read_release_pairs(spark, sf_dir).selectExpr(
        "sync_key",
        "first.topic AS first_topic",
        "first.record_id AS first_record_id",
        "second.topic AS second_topic",
        "second.record_id AS second_record_id",
        "second.event_ms - first.event_ms AS wait_ms",
    )


def first_pair_join_by_offset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join in topic, partition and offset order, for broker dumps that lack arrival times."""
    pairs = join_pairs_by_offset(read_release_records(spark, sf_dir), (REPO, META))
    return pairs.toDF(
        "sync_key", "repo_record_id", "meta_record_id", "replaced", "dropped"
    )


def first_pair_join_expiring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join with a one-day state TTL, which bounds state size and lets an expired key join again."""
    return expiring_pairs(read_release_records(spark, sf_dir), STATE_TTL_S)


def joined_envelope_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each joined release as the JSON message consumed by downstream plugins."""
    records = filter_topics(
        read_topic_records(spark, sf_dir), RELEASE_SYNC_OPTIONS.topics
    )
    pairs = with_pair_values(read_release_pairs(spark, sf_dir), records)
    return build_joined_messages(pairs, RELEASE_SYNC_OPTIONS).selectExpr(
        "sync_key", "topic AS target_topic", "CAST(record_value AS STRING) AS message"
    )


def dropped_after_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List records dropped after their release joined, and whether they contained new data."""
    return audits.dropped_records(read_release_records(spark, sf_dir))


def override_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each replacement of an unmatched record by a later arrival from the same topic."""
    return audits.find_replacements(read_release_records(spark, sf_dir))


def unmatched_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List releases unmatched at the end of the input, with the missing topic and stored record."""
    return audits.waiting_keys(
        read_release_records(spark, sf_dir), RELEASE_SYNC_OPTIONS
    )


def late_records_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the join outcome of each late record; records are never dropped for being late."""
    return watermarks.find_late_records(
        read_release_records(spark, sf_dir), RELEASE_SYNC_OPTIONS.watermark_lag_ms
    )


def click_purchase_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair the first purchase per user and item with the last click before it, or vice versa."""
    events = read_table(spark, sf_dir, "events").filter(
        "event_type IN ('click', 'purchase') AND ts IS NOT NULL"
    )
    props = Document("props")
    user_sql = "coalesce(CAST(user_id AS STRING), '')"
    item_field = props.at("k")
    keyed_events = props.parse(events, [item_field]).selectExpr(
        f"concat({user_sql}, '{SEPARATOR}', {item_field.text}) AS sync_key",
        "event_type",
        "event_id",
        "unix_micros(ts) AS at_us",
        "monotonically_increasing_id() AS copy_no",
    )
    order_columns = ["at_us", "event_id", "event_type", "copy_no"]
    return join_first_pairs(
        keyed_events, side="event_type", order=order_columns
    ).selectExpr(
        "sync_key",
        "first.event_type AS first_type",
        "first.event_id AS first_event_id",
        "second.event_id AS second_event_id",
        "second.at_us - first.at_us AS wait_us",
    )


def order_line_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the first-pair join to orders and line items, and summarize the outcomes per order."""
    orders = read_table(spark, sf_dir, "orders").selectExpr(
        "o_orderkey AS order_key",
        "false AS is_line",
        "unix_micros(o_orderdate) AS at_us",
    )
    line_items = read_table(spark, sf_dir, "lineitem").selectExpr(
        "l_orderkey AS order_key", "true AS is_line", "unix_micros(l_shipdate) AS at_us"
    )
    records = orders.unionByName(line_items).filter("at_us IS NOT NULL")
    records = records.withColumn("copy_no", monotonically_increasing_id())
    side = expr("IF(is_line, 'line', 'order')")
    wait_s = floor_div(expr("at_us - previous.at_us"), 1_000_000)
    return (
        with_decisions(
            records,
            key="order_key",
            side="is_line",
            order=["at_us", "is_line", "copy_no"],
        )
        .groupBy("order_key")
        .agg(
            F.max(when(has_decision(STORED), col("is_line"))).alias("is_line"),
            F.max(when(has_decision(JOINED), wait_s)).alias("wait_s"),
            count_if(has_decision(REPLACED)).alias("replaced"),
            count_if(has_decision(DROPPED)).alias("dropped"),
        )
        .select(
            "order_key",
            side.alias("first_side"),
            col("wait_s").isNotNull().alias("joined"),
            "wait_s",
            "replaced",
            "dropped",
        )
    )
