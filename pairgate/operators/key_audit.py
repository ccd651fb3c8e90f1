"""Diagnose unmatched and incorrectly matched join keys. All operators take keyed records."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    struct,
    translate,
    when,
)

from pairgate.functions.json_values import split_path
from pairgate.functions.keys import SEPARATOR, VALUE, KeyPaths, dispatch_by_topic
from pairgate.functions.sql_text import let, literal
from pairgate.operators.balance import find_high_fanout_keys, salted_join
from pairgate.operators.decode import HEADER_COLUMNS
from pairgate.operators.pairing import (
    JOINED,
    with_decisions,
    has_decision,
    aggregate_key_states,
)
from pairgate.sources.storage import materialize

_WHITE_SPACE = " \t\r\n"


def field_quality(records: DataFrame, key_paths: KeyPaths) -> DataFrame:
    """Count records, distinct keys and unmatched keys per topic, key field and finding."""
    findings = dispatch_by_topic(
        {
            topic: f"array({', '.join(map(_classify_key_field, paths))})"
            for topic, paths in key_paths.items()
        }
    )
    # The list collected per key is bounded by the number of distinct findings, not of records.
    findings_by_key = (
        records.groupBy("sync_key", "topic", findings.alias("findings"))
        .count()
        .groupBy("sync_key")
        .agg(
            (F.min("topic") == F.max("topic")).alias("unjoined"),
            collect_list(struct("topic", "findings", "count")).alias("seen"),
        )
    )
    return (
        findings_by_key.select("sync_key", "unjoined", inline("seen"))
        .select("*", inline("findings"))
        .groupBy("sync_key", "unjoined", "topic", "field_name", "finding")
        .agg(F.sum("count").alias("records"))
        .groupBy("topic", "field_name", "finding")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("distinct_keys"),
            count_if("unjoined").alias("unjoined_keys"),
        )
    )


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Find keys built from several distinct field lists, and flag joined pairs that mix two.

    The topics must have the same number of key fields. Two lists can then collide only if a field
    contains the separator, in which case every record with that key has such a field.
    """
    ambiguous = records.filter(array_join("key_fields", "").contains(SEPARATOR))
    decisions = with_decisions(ambiguous.select(*HEADER_COLUMNS, "key_fields"))
    is_mixed_pair = when(
        has_decision(JOINED), expr("key_fields != previous.key_fields")
    )
    return (
        decisions.groupBy("sync_key", "key_fields")
        .agg(count("*").alias("records"), F.max(is_mixed_pair).alias("mixed_pair"))
        .groupBy("sync_key")
        .agg(
            count("*").alias("field_lists"),
            F.sum("records").alias("records"),
            F.max("mixed_pair").alias("mixed_pair"),
        )
        .filter("field_lists > 1")
    )


def find_near_matches(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Find unmatched keys across topics that differ only in whitespace, Unicode form or case.

    The pairs come from a salted equi-join of distinct keys on their normalized text.
    """
    unmatched_keys = (
        aggregate_key_states(records)
        .filter("NOT join_done")
        .select("sync_key", "stored.topic")
    )
    normalized_keys = materialize(
        unmatched_keys.withColumn("bare", translate("sync_key", _WHITE_SPACE, ""))
        .withColumn("forms", _normalize_unicode("bare"))
        .selectExpr(
            "topic",
            "forms.lowered",
            "struct(sync_key, bare, forms.composed) AS spelling",
        )
    )
    left, right = (
        normalized_keys.filter(col("topic") == topic).selectExpr(
            "lowered", f"spelling AS {side}"
        )
        for topic, side in zip(topics, ("one", "two"))
    )
    return salted_join(
        left, right, "lowered", hot=find_high_fanout_keys(left, right, "lowered")
    ).selectExpr(
        "one.sync_key AS key_one",
        "two.sync_key AS key_two",
        """CASE WHEN one.bare = two.bare THEN 'white_space'
                WHEN one.composed = two.composed THEN 'unicode_form'
                ELSE 'letter_case'
           END AS cause""",
    )


def _classify_key_field(path: str) -> str:
    field = VALUE.at(path)
    finding = f"""CASE
        WHEN text IS NULL THEN CASE
            WHEN NOT {field.exists} THEN 'missing'
            WHEN {field.is_null} THEN 'json_null'
            WHEN {field.is_object} OR {field.size} >= 0 THEN 'container'
            ELSE 'not_string' END
        WHEN text = '' THEN 'empty'
        WHEN text != btrim(text, {literal(_WHITE_SPACE)}) THEN 'padded'
        WHEN contains(text, ':') THEN 'has_colon'
        WHEN length(text) < octet_length(text) THEN 'non_ascii'
        ELSE 'ok' END"""
    field_name = literal(split_path(path)[-1])
    return f"struct({field_name} AS field_name, {let('text', field.string, finding)} AS finding)"


def _normalize_unicode(text_col: str) -> Column:
    """Return the text's NFC and lowercase NFC forms. Spark has no built-in normalization."""

    @arrow_udf("composed STRING, lowered STRING")
    def normalize(texts: pa.Array) -> pa.Array:
        normalized = [unicodedata.normalize("NFC", text) for text in texts.to_pylist()]
        lowercased = [text.lower() for text in normalized]
        arrays = [pa.array(normalized, pa.string()), pa.array(lowercased, pa.string())]
        return pa.StructArray.from_arrays(arrays, ["composed", "lowered"])

    return normalize(text_col)
