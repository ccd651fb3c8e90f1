"""Partial JSON parsing: validate each document in full, but materialize only selected paths.

A job may need just three short fields from a multi-megabyte message. Skipping the rest is several
times faster than building the full parse tree.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import secrets
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pairgate.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    MAX_TREE_DEPTH,
    sanitize_json,
    from_json,
    is_json,
    is_utf8,
)
from pairgate.functions.json_values import (
    JsonAccessor,
    PathSegments,
    get_variant_path,
    is_array_index,
    is_plain_name,
    split_path,
)
from pairgate.functions.sql_text import let, with_column_no_pushdown

# Maps each field to parse to its nested shape. None means the value is materialized in full.
Shape = dict[str, "Shape"] | None

# Sentinel field: no dotted path can address its name, and no message can predict its random value.
_GUARD = "text.end"
_PASSWORD = secrets.randbits(62) | 1 << 62


@dataclass(frozen=True)
class Document:
    """A string or binary JSON column. Select subtrees, ``parse`` them, then read their values.

    For example::

        props = Document("props")
        item = props.at("item")
        props.parse(events, [item]).selectExpr(item.at("price").long)
    """

    column: str

    def at(self, path: str) -> JsonAccessor:
        """Return an accessor for a dotted path."""
        return self._part(split_path(path))

    def field(self, name: str) -> JsonAccessor:
        """Return an accessor for a top-level field, whose name may contain dots."""
        return self._part((name,))

    @property
    def root(self) -> JsonAccessor:
        return self._part(())

    @property
    def is_malformed(self) -> str:
        """SQL predicate: not null and not a single strict UTF-8 JSON value. Requires ``parse``."""
        return f"({self.column} IS NOT NULL AND {self._parsed} IS NULL)"

    def parse(
        self,
        df: DataFrame,
        parts: Sequence[JsonAccessor] = (),
        conditional_parts: Mapping[str, Sequence[JsonAccessor]] | None = None,
    ) -> DataFrame:
        """Parse ``parts`` for every row, and ``conditional_parts`` where their SQL conditions hold.

        The conditions must be mutually exclusive. If partial parsing fails, because a document is
        malformed or a path traverses a non-object, it falls back to a full parse. Valid JSON that
        exceeds Spark's parser limits is read from a sanitized copy.

        For duplicate field names, the last value is used. Spark only supports this through a
        session config, which this method enables.
        """
        df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        cases = dict(conditional_parts or {})
        cases[f"({_any_of(cases)}) IS NOT TRUE"] = ()
        anchors_by_case = {
            case: {part.anchor for part in (*parts, *case_parts)}
            for case, case_parts in cases.items()
        }
        anchors = sorted(set().union(*anchors_by_case.values()))

        partial_parses = [
            _parse_partial(f"_skim_{index}", self._text, case, case_anchors)
            for index, (case, case_anchors) in enumerate(anchors_by_case.items())
            if _build_shape(case_anchors) is not None
        ]
        needs_full_parse = (
            f"({_any_of(attempt.succeeded for attempt in partial_parses)}) IS NOT TRUE"
        )
        full_parse = _parse_whole("_whole", self._text, needs_full_parse, anchors)
        attempts_df = df.selectExpr(
            "*", *(attempt.column for attempt in partial_parses)
        )
        attempts_df = attempts_df.selectExpr("*", full_parse.column)

        when_clauses = " ".join(
            attempt.outcome(anchors) for attempt in (*partial_parses, full_parse)
        )
        parsed = expr(
            f"CASE WHEN NOT {is_utf8(self._text)} THEN NULL {when_clauses} "
            f"WHEN {is_json(self.column)} THEN {_parse_sanitized(self._text, anchors)} END"
        )
        return with_column_no_pushdown(attempts_df, self._parsed, parsed).select(
            *df.columns, self._parsed
        )

    @property
    def _text(self) -> str:
        return f"CAST({self.column} AS STRING)"

    @property
    def _parsed(self) -> str:
        return f"{self.column}_parts"

    def _part(self, segments: PathSegments) -> JsonAccessor:
        anchor = tuple(
            itertools.takewhile(lambda segment: not is_array_index(segment), segments)
        )
        source = f"coalesce({self._parsed}.stand_in, {self._text})"
        return JsonAccessor(
            source,
            anchor,
            f"{self._parsed}.{_anchor_field_name(anchor)}",
            segments[len(anchor) :],
        )


class _ParseAttempt(NamedTuple):
    """SQL for one parsing strategy: its output column, success predicate and extracted subtrees."""

    column: str
    succeeded: str
    parts: Mapping[PathSegments, str]

    def outcome(self, anchors: Sequence[PathSegments]) -> str:
        return f"WHEN {self.succeeded} THEN {_build_parts_struct(self.parts, anchors)}"


def _build_parts_struct(
    parts: Mapping[PathSegments, str],
    anchors: Sequence[PathSegments],
    sanitized: str = "NULL",
) -> str:
    fields = "".join(
        f", '{_anchor_field_name(anchor)}', {parts.get(anchor, 'NULL')}"
        for anchor in anchors
    )
    return f"named_struct('stand_in', {sanitized}{fields})"


def _parse_partial(
    alias: str, text: str, condition: str, anchors: Collection[PathSegments]
) -> _ParseAttempt:
    """Parse only the fields along the paths in ``anchors``.

    Spark's parser ignores trailing content after the first value. To detect it, append a sentinel
    field that the parser only reaches if the document's first brace is closed by its last.
    """
    suffix_length = rf"CASE WHEN endswith({text}, '}}') THEN 1 WHEN endswith({text}, '}}\n') THEN 2 END"
    prefix = (
        f"substring(CAST({text} AS BINARY), 1, octet_length({text}) - {suffix_length})"
    )
    with_sentinel = f"""concat(CAST({prefix} AS STRING), ',"{_GUARD}":{_PASSWORD}}}')"""
    shape = _build_shape(anchors)
    fields = ",".join(
        [
            *_schema_fields(shape),
            f"`{_GUARD}`:bigint",
            f"`{CORRUPT_RECORD_COLUMN}`:string",
        ]
    )
    return _ParseAttempt(
        column=f"IF({condition}, {from_json(with_sentinel, f'struct<{fields}>')}, NULL) AS {alias}",
        succeeded=f"{alias}.`{_GUARD}` = {_PASSWORD} AND {alias}.`{CORRUPT_RECORD_COLUMN}` IS NULL",
        parts={anchor: _extract_path(alias, shape, anchor) for anchor in anchors},
    )


def _parse_whole(
    alias: str, text: str, condition: str, anchors: Collection[PathSegments]
) -> _ParseAttempt:
    """Parse ``[text, sentinel]``. The sentinel is at index 1 only if the text is a single value."""
    wrapped = f"concat('[', {text}, ',{_PASSWORD}]')"
    items = from_json(wrapped, "array<variant>", MAX_TREE_DEPTH + 1)
    return _ParseAttempt(
        column=f"IF({condition}, {items}, NULL) AS {alias}",
        succeeded=f"try_cast(get({alias}, 1) AS BIGINT) = {_PASSWORD}",
        parts={
            anchor: get_variant_path(f"get({alias}, 0)", anchor) for anchor in anchors
        },
    )


def _parse_sanitized(text: str, anchors: Sequence[PathSegments]) -> str:
    items = from_json(
        "concat('[', stand_in, ']')", "array<variant>", MAX_TREE_DEPTH + 1
    )
    parts = {anchor: get_variant_path("tree", anchor) for anchor in anchors}
    parts_struct = f"transform({items}, tree -> {_build_parts_struct(parts, anchors, 'stand_in')})[0]"
    return let("stand_in", sanitize_json(text), parts_struct)


def _build_shape(anchors: Collection[PathSegments]) -> Shape:
    """Build the field tree. Parse a value in full if its names need escaping or collide by case."""
    names = sorted({anchor[0] for anchor in anchors if anchor})
    if () in anchors or len(
        {name.lower() for name in names if is_plain_name(name)}
    ) < len(names):
        return None
    return {
        name: _build_shape([anchor[1:] for anchor in anchors if anchor[0] == name])
        for name in names
    }


def _schema_fields(shape: Mapping[str, Shape]) -> list[str]:
    def to_sql_type(field_shape: Shape) -> str:
        return (
            "variant"
            if field_shape is None
            else f"struct<{','.join(_schema_fields(field_shape))}>"
        )

    return [
        f"`{name}`:{to_sql_type(field_shape)}" for name, field_shape in shape.items()
    ]


def _extract_path(value: str, shape: Shape, segments: PathSegments) -> str:
    if shape is None:
        return get_variant_path(value, segments)
    return _extract_path(f"{value}.`{segments[0]}`", shape[segments[0]], segments[1:])


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(["false", *conditions])


def _anchor_field_name(anchor: PathSegments) -> str:
    """Return a field name that is unique to the anchor path and readable in a query plan."""
    leaf_name = re.sub(r"\W", "_", "".join(anchor[-1:]), flags=re.ASCII)
    return f"at_{leaf_name}_{hashlib.sha256(repr(anchor).encode()).hexdigest()[:8]}"
