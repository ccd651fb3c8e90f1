"""Detect license statements using an ordered table of regular expressions.

Each text is tokenized into lowercase words. A signature is evaluated only if all its keywords are
present, so most texts skip signature matching entirely. When detections overlap, those contained in
another are suppressed; among the rest, the earlier signature takes priority. All processing uses
Spark built-in functions, row by row, without a shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from pairgate.llm.frames import let, pack_row, prefix_scan, text_or_empty, unpack_row
from pairgate.llm.license_signatures import SIGNATURES, Signature

_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_RULE = "struct<rule:int,label:string,confidence:double,keywords:array<string>,regex:string>"
_DETECTION_FIELDS = ("start", "end", "rule", "label", "confidence")


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    text: Column | str = "text",
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``score``, replacing them if they exist.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Each detection
    contains ``start`` and exclusive ``end`` word offsets, ``rule`` (the signature index), that
    signature's ``label`` and ``confidence``, and a ``suppressed`` flag. ``licenses`` holds the
    sorted distinct labels of unsuppressed detections, and ``score`` is their maximum confidence,
    or 0 if there are none.

    Each row is scanned in full and independently, including duplicates. Null text has no words,
    and an empty input returns an empty DataFrame.
    """
    keywords = lit(sorted({word for sig in signatures for word in sig.keywords}))
    # Replace the Kelvin sign, the only non-ASCII character that lowercases to an ASCII letter.
    lowered = lower(replace(text_or_empty(text), lit("\N{KELVIN SIGN}"), lit("\ufffd")))
    words, present = col("words"), col("present")
    detections = let(_match_signatures(words, present, signatures), _flag_overlaps)
    unsuppressed = F.filter("detections", lambda det: ~det.suppressed)
    scanned_df = (
        docs.select(
            pack_row(docs), array_remove(split(lowered, _SEPARATOR), "").alias("words")
        )
        .withColumn("present", array_intersect(words, keywords))
        .withColumn(
            "detections", when(size(present) > 0, detections).otherwise(array())
        )
        .withColumn("n_words", size(words).cast("long"))
        .withColumn("licenses", sort_array(array_distinct(unsuppressed.label)))
        .withColumn("score", coalesce(array_max(unsuppressed.confidence), lit(0.0)))
    )
    return unpack_row(scanned_df, ["n_words", "detections", "licenses", "score"])


def _match_signatures(
    words: Column, present: Column, signatures: Sequence[Signature]
) -> Column:
    """Return matches for the signatures whose keywords are all present.

    Matches are sorted by start, descending length and rule. Patterns run over words tagged with
    their indices, as in `` mit:7 license:8``, so offsets can be parsed from the matched text.
    """

    def append_index(word: Column, idx: Column) -> Column:
        return concat(lit(" "), word, lit(":"), idx.cast("string"))

    def parse_match(rule: Column, match: Column) -> Column:
        start = regexp_extract(match, r":(\d+)", 1).cast("long")
        end = substring_index(match, ":", -1).cast("long") + 1
        return struct(
            start.alias("start"),
            (start - end).alias("shortness"),
            *(rule[name].alias(name) for name in ("rule", "label", "confidence")),
            end.alias("end"),
        )

    def match_rule(text: Column, rule: Column) -> Column:
        return transform(
            regexp_extract_all(text, rule.regex, 0), lambda m: parse_match(rule, m)
        )

    def match_rules(rules: Column) -> Column:
        text = when(size(rules) > 0, array_join(transform(words, append_index), ""))
        return let(
            text, lambda text: flatten(transform(rules, lambda r: match_rule(text, r)))
        )

    def has_all_keywords(rule: Column) -> Column:
        return forall(rule.keywords, lambda keyword: array_contains(present, keyword))

    return sort_array(
        let(F.filter(_rule_table(signatures), has_all_keywords), match_rules)
    )


def _rule_table(signatures: Sequence[Signature]) -> Column:
    def to_indexed_regex(pattern: str) -> str:
        return (
            " (?:"
            + pattern.replace(" ", r"(?::\d++ )").replace(r"\w", "[^:]")
            + r"):\d++"
        )

    rules = [
        {"rule": idx, "regex": to_indexed_regex(sig.pattern), **sig._asdict()}
        for idx, sig in enumerate(signatures)
    ]
    return from_json(lit(json.dumps(rules)), f"array<{_RULE}>")


def _flag_overlaps(found: Column) -> Column:
    """Flag detections as suppressed if contained in another or overlapping an earlier rule's match.

    ``found`` must be sorted by start, descending length and rule.
    """

    def with_flag(det: Column, suppressed: Column) -> Column:
        fields = (det[name].alias(name) for name in _DETECTION_FIELDS)
        return struct(*fields, suppressed.alias("suppressed"))

    def flag_by_priority(candidates: Column) -> Column:
        def overlaps_earlier_rule(det: Column, idx: Column) -> Column:
            # Starts and ends are strictly increasing, so fewer than `span` detections on either
            # side can overlap this one.
            span = (det.end - det.start).cast("int")
            nearby = F.slice(candidates, greatest(idx + 1 - span, lit(1)), 2 * span)
            return exists(
                nearby,
                lambda d: (d.rule < det.rule)
                & (d.start < det.end)
                & (det.start < d.end),
            )

        return transform(
            candidates, lambda d, i: with_flag(d, overlaps_earlier_rule(d, i))
        )

    def flag_by_containment(running_max_end: Column) -> Column:
        def is_nested(det: Column, idx: Column) -> Column:
            return det.end <= zeroifnull(get(running_max_end, idx - 1))

        nested = transform(
            F.filter(found, is_nested), lambda d: with_flag(d, lit(True))
        )
        return concat(
            nested,
            let(F.filter(found, lambda d, i: ~is_nested(d, i)), flag_by_priority),
        )

    return sort_array(let(prefix_scan(found.end, greatest), flag_by_containment))
