"""Decode raw records: parse the payload, quarantine invalid records and build the join key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)

from pairgate.functions.json_text import is_json
from pairgate.functions.json_values import JsonAccessor
from pairgate.functions.keys import SEPARATOR, VALUE, KeyPaths, key_fields
from pairgate.functions.sql_text import literal
from pairgate.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA

REJECTED_SCHEMA = f"{RECORD_SCHEMA}, reason STRING"

ARRIVAL_COLUMNS = ("received_us", "record_id")

# Metadata columns required by the join. Payloads are excluded and looked up later by record_id.
HEADER_COLUMNS = ("sync_key", "topic", "event_ms", *ARRIVAL_COLUMNS)

# Maps each topic to the message fields that a query reads downstream.
Parts = Mapping[str, Sequence[JsonAccessor]]


def filter_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    return records.filter(col("topic").isin(*topics))


def decode(
    records: DataFrame,
    parts: Sequence[JsonAccessor] = (),
    topic_parts: Parts | None = None,
) -> DataFrame:
    """Validate batch or streaming records and parse the requested parts of each ``VALUE``.

    Adds ``event_ms``, ``received_us`` and ``reason``, which is null for a well-formed record and
    otherwise malformed_key or malformed_value. Null keys and values count as well-formed.
    """
    parts_by_condition = {
        f"topic = {literal(topic)}": accessors
        for topic, accessors in (topic_parts or {}).items()
    }
    return VALUE.parse(records, parts, parts_by_condition).selectExpr(
        "*",
        "unix_millis(event_ts) AS event_ms",
        "unix_micros(received_at) AS received_us",
        f"""CASE WHEN record_key IS NOT NULL AND NOT {is_json("record_key")} THEN 'malformed_key'
                 WHEN {VALUE.is_malformed} THEN 'malformed_value'
            END AS reason""",
    )


def decode_and_validate(
    records: DataFrame,
    key_paths: KeyPaths,
    topic_parts: Parts | None = None,
    quarantine: bool = True,
) -> DataFrame:
    """Decode a job's input records and add their ``key_fields`` and ``sync_key``.

    Well-formed records from other topics get the reason unexpected_topic. If ``quarantine`` is
    false, any invalid record fails the query with an error that identifies the record.
    """
    topics = list(key_paths)
    reason = coalesce("reason", when(~col("topic").isin(topics), "unexpected_topic"))
    if not quarantine:
        error_message = format_string(
            "%s: record %d (topic %s, partition %d, offset %d); expected JSON from %s",
            reason,
            *("record_id", "topic", "partition_no", "record_offset"),
            lit(" or ".join(topics)),
        )
        reason = when(reason.isNotNull(), raise_error(error_message).cast("string"))
    required_parts = {
        topic: [*map(VALUE.at, paths), *(topic_parts or {}).get(topic, ())]
        for topic, paths in key_paths.items()
    }
    return (
        decode(records, topic_parts=required_parts)
        .withColumns({"reason": reason, "key_fields": key_fields(key_paths)})
        .withColumn("sync_key", concat_ws(SEPARATOR, "key_fields"))
    )


def keyed(
    records: DataFrame, key_paths: KeyPaths, topic_parts: Parts | None = None
) -> DataFrame:
    """Return the valid records from the topics in ``key_paths``, each with its ``sync_key``."""
    return decode_and_validate(
        filter_topics(records, list(key_paths)), key_paths, topic_parts
    ).filter("reason IS NULL")


def triage_records(
    records: DataFrame, key_paths: KeyPaths, quarantine: bool
) -> DataFrame:
    """Validate a job's input in one pass, keeping all headers and the bytes of rejected records."""
    rejected_record = when(col("reason").isNotNull(), struct(*RECORD_COLUMNS, "reason"))
    validated = decode_and_validate(records, key_paths, quarantine=quarantine)
    return validated.select(
        *HEADER_COLUMNS,
        "partition_no",
        "record_offset",
        rejected_record.alias("rejected"),
    )


def get_accepted_records(triaged: DataFrame) -> DataFrame:
    return triaged.filter("rejected IS NULL").drop("rejected")


def get_rejected_records(triaged: DataFrame) -> DataFrame:
    """Return the rejected records with their raw bytes and rejection ``reason``."""
    return triaged.filter("rejected IS NOT NULL").select("rejected.*")
