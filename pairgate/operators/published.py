"""Parse the job's output topics and reconcile them with its state and log.

Delivery is at-least-once, so rows may be duplicated and messages may reappear under new offsets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from pairgate.functions.json_text import minify_json, extract_top_level_field
from pairgate.functions.json_values import JsonAccessor
from pairgate.functions.keys import VALUE, build_key
from pairgate.functions.log_lines import DELAY, NONE
from pairgate.functions.messages import MISSING_INFORMATION
from pairgate.functions.sql_text import columns, literal, with_column_no_pushdown
from pairgate.operators.decode import filter_topics
from pairgate.options import SyncOptions

MESSAGE_ID_COLUMNS = ("topic", "partition_no", "record_offset")
PUBLISH_ORDER = ("published_at", *MESSAGE_ID_COLUMNS)

KEY = VALUE.field("key")
ERROR = VALUE.field("error")


def parse_messages(
    published: DataFrame, topics: Sequence[str], fields: Sequence[JsonAccessor] = ()
) -> DataFrame:
    """Parse messages from the given topics. ``sync_key`` is null unless ``key`` is a string."""
    return VALUE.parse(filter_topics(published, topics), [KEY, *fields]).select(
        "*", *columns(sync_key=KEY.string, published_ms="unix_millis(published_at)")
    )


def parse_keyed_messages(
    published: DataFrame, topics: Sequence[str], fields: Sequence[JsonAccessor] = ()
) -> DataFrame:
    return parse_messages(published, topics, fields).filter("sync_key IS NOT NULL")


def find_invalid_messages(published: DataFrame, options: SyncOptions) -> DataFrame:
    """Return the messages that violate the output format, each with its first ``problem``."""
    invalid = validate_messages(published, options).filter("problem IS NOT NULL")
    return invalid.select(*MESSAGE_ID_COLUMNS, "problem", "sync_key").distinct()


def validate_messages(published: DataFrame, options: SyncOptions) -> DataFrame:
    """Return output topic rows with their ``sync_key``, message type and ``problem``, if any."""
    side_one, side_two = sides = [VALUE.field(topic) for topic in options.topics]
    key_mismatch = " OR ".join(
        f"{side.exists} AND {build_key(map(side.at, paths))} != sync_key"
        for side, paths in zip(sides, options.key_paths.values())
    )
    messages = parse_messages(published, options.targets, [ERROR, *sides]).select(
        "*",
        *columns(
            is_object=rf"NOT {VALUE.is_malformed} AND {VALUE.root.source} RLIKE r'^\s*\{{'",
            is_notice=f"topic = {literal(options.delay_target)}",
            has_one=side_one.exists,
            has_two=side_two.exists,
        ),
    )
    missing_topic = (
        f"IF(has_one, {literal(options.topic_two)}, {literal(options.topic_one)})"
    )
    expected_error = f"concat({literal(MISSING_INFORMATION)}, {missing_topic})"
    problem = f"""CASE
        WHEN sync_key IS NULL THEN IF(is_object, 'no_key', 'unreadable')
        WHEN IF(is_notice, has_one = has_two, NOT (has_one AND has_two)) THEN 'wrong_sides'
        WHEN is_notice AND NOT {ERROR.string} <=> {expected_error} THEN 'wrong_error'
        WHEN {key_mismatch} THEN 'key_mismatch' END"""
    return with_column_no_pushdown(messages, "problem", expr(problem))


def rebuild_state_from_messages(
    validated: DataFrame, options: SyncOptions
) -> DataFrame:
    """Rebuild each key's state from valid messages, with the source message's partition and offset.

    The source is the key's first joined message or, if there is none, its last delay notice, which
    contains the buffered record.
    """
    joined_message = when(~col("is_notice"), struct(*PUBLISH_ORDER))
    notice = when(col("is_notice"), struct(*PUBLISH_ORDER, "has_one", "record_value"))
    topic_one, topic_two = map(literal, options.topics)
    states = (
        validated.filter("problem IS NULL")
        .groupBy("sync_key")
        .agg(F.min(joined_message).alias("joined"), F.max(notice).alias("noticed"))
        .withColumn("noticed", expr("IF(joined IS NULL, noticed, NULL)"))
        .withColumn("message", minify_json("noticed.record_value"))
        .withColumn(
            "stored_topic",
            expr(f"decode(noticed.has_one, true, {topic_one}, false, {topic_two})"),
        )
        .withColumn("value", expr(extract_top_level_field("message", "stored_topic")))
    )
    return states.selectExpr(
        "sync_key",
        "joined IS NOT NULL AS join_done",
        "stored_topic",
        "nullif(value, 'null') AS stored_value",
        *(
            f"coalesce(joined.{name}, noticed.{name}) AS {name}"
            for name in MESSAGE_ID_COLUMNS[1:]
        ),
    )


def reconcile_state(
    published: DataFrame, saved_state: DataFrame, options: SyncOptions
) -> DataFrame:
    """Return keys whose saved state disagrees with the joined topic, or whose messages conflict."""
    message_counts = (
        parse_keyed_messages(published, [options.joined_target])
        .selectExpr(
            *MESSAGE_ID_COLUMNS, "sync_key", "sha2(record_value, 256) AS digest"
        )
        .distinct()
        .groupBy("sync_key")
        .agg(count("*").alias("messages"), count_distinct("digest").alias("versions"))
    )
    return (
        message_counts.join(
            saved_state.select("sync_key", "join_done"), "sync_key", "full"
        )
        .fillna(0, ["messages", "versions"])
        .withColumn(
            "state", expr("decode(join_done, true, 'done', false, 'waiting', 'absent')")
        )
        .selectExpr(
            "sync_key",
            """CASE WHEN state = 'done' AND messages = 0 THEN 'never_published'
                    WHEN state != 'done' AND messages > 0 THEN 'not_marked_done'
                    WHEN versions > 1 THEN 'conflicting'
               END AS problem""",
            "state",
            "messages",
            "versions",
        )
        .filter("problem IS NOT NULL")
    )


def find_lost_notices(
    events: DataFrame, published: DataFrame, options: SyncOptions
) -> DataFrame:
    """Return the keys with more alarms in the parsed log than notices on the delay topic."""
    alarm_counts = (
        events.filter(f"event = '{DELAY}' AND topic != '{NONE}'")
        .select("log_file", "line_no", "sync_key", "logged_ms")
        .distinct()
        .groupBy("sync_key")
        .agg(count("*").alias("logged"), F.max("logged_ms").alias("last_logged_ms"))
    )
    is_notice = col("topic") == options.delay_target
    notice_counts = (
        parse_keyed_messages(published, options.targets)
        .select(*MESSAGE_ID_COLUMNS, "sync_key", "published_ms")
        .distinct()
        .groupBy("sync_key")
        .agg(
            count_if(is_notice).alias("published"),
            F.max(when(~is_notice, col("published_ms"))).alias("last_joined_ms"),
        )
    )
    return (
        alarm_counts.join(notice_counts, "sync_key", "left")
        .fillna(0, ["published"])
        .filter("logged > published")
        .selectExpr(
            "sync_key",
            "logged",
            "published",
            "logged - published AS lost",
            "last_logged_ms",
            "(last_joined_ms >= last_logged_ms) <=> true AS joined_since",
        )
    )
