"""Builders for the two JSON messages the job publishes. Payloads pass through as minified JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, to_json

# Error message prefix for delay notices, followed by the name of the missing topic.
MISSING_INFORMATION = "Missing information from "


def missing_error(missing_topic: Column) -> Column:
    return concat(lit(MISSING_INFORMATION), missing_topic)


def build_joined_message(
    key: str, first_topic: str, first_value: str, second_topic: str, second_value: str
) -> Column:
    """Build ``{"key":...,"<first topic>":...,"<second topic>":...}`` from the named columns."""
    return concat(
        lit('{"key":'),
        _json_quote(key),
        *_payload_field(first_topic, first_value),
        *_payload_field(second_topic, second_value),
        lit("}"),
    )


def build_delay_message(
    key: str, missing_topic: Column, present_topic: str, value: str
) -> Column:
    """``{"key":…,"error":"Missing information from <absent topic>","<present topic>":…}``."""
    return concat(
        lit('{"key":'),
        _json_quote(key),
        lit(',"error":'),
        _json_quote(missing_error(missing_topic)),
        *_payload_field(present_topic, value),
        lit("}"),
    )


def _payload_field(topic: str, value: str) -> list[Column]:
    """Return the parts of a JSON field named after a topic. A tombstone becomes JSON null."""
    return [lit(","), _json_quote(topic), lit(":"), coalesce(value, lit("null"))]


def _json_quote(text: Column | str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return to_json(text.cast("variant"))
