"""Build join keys from the values at each topic's configured JSON paths."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pairgate.functions.documents import Document
from pairgate.functions.json_values import JsonAccessor
from pairgate.functions.sql_text import literal

# Fields are concatenated without escaping, so ("a:b", "c") and ("a", "b:c") produce the same key.
SEPARATOR = ":"

# The record's JSON payload.
VALUE = Document("record_value")

KeyPaths = Mapping[str, Sequence[str]]


def build_key(fields: Iterable[JsonAccessor]) -> str:
    """Return SQL that concatenates the fields into a join key."""
    return f"concat_ws('{SEPARATOR}', {_field_texts_sql(fields)})"


def key_fields(key_paths: KeyPaths) -> Column:
    """Return a decoded record's join key fields as an array of strings."""
    return dispatch_by_topic(
        {
            topic: f"array({_field_texts_sql(map(VALUE.at, paths))})"
            for topic, paths in key_paths.items()
        }
    )


def dispatch_by_topic(expressions: Mapping[str, str]) -> Column:
    """Evaluate only the SQL expression that matches each record's topic."""
    when_clauses = " ".join(
        f"WHEN {literal(topic)} THEN {sql}" for topic, sql in expressions.items()
    )
    return expr(f"CASE topic {when_clauses} END")


def other_topic(topic_column: str, topics: Sequence[str]) -> Column:
    """Return whichever of the two topics is not the value of ``topic_column``."""
    topic_one, topic_two = topics
    return expr(
        f"IF({topic_column} = {literal(topic_one)}, {literal(topic_two)}, {literal(topic_one)})"
    )


def _field_texts_sql(fields: Iterable[JsonAccessor]) -> str:
    return ", ".join(field.text for field in fields)
