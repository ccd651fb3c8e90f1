"""Read values from untyped JSON without type coercion.

Accessors return SQL strings instead of Columns. A declared layout needs thousands of small
expressions, which can be sent to the JVM in a single call as SQL. Strings can also be nested in the
lambdas of higher-order array functions.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pairgate.functions.json_text import MAX_TREE_DEPTH, from_json, format_double
from pairgate.functions.sql_text import let, literal

# The raw segments of a path.
PathSegments = tuple[str, ...]

# A path with each segment resolved to a field name or an array index.
ResolvedPath = tuple[str | int, ...]

_PLAIN_NAME = re.compile(r"[\w.-]+", re.ASCII)
_ARRAY_INDEX = re.compile(r"[0-9]{1,9}")


def split_path(path: str) -> PathSegments:
    """Split a dotted path. Trailing dots are ignored."""
    segments = tuple(path.rstrip(".").split("."))
    if len(segments) >= MAX_TREE_DEPTH:
        raise ValueError(f"a path must have fewer than {MAX_TREE_DEPTH} steps")
    return segments


def is_array_index(segment: str) -> bool:
    """Return whether a path segment can be an array index as well as a field name."""
    return _ARRAY_INDEX.fullmatch(segment) is not None


def is_plain_name(name: str) -> bool:
    """Return whether a field name can be quoted in SQL without escaping."""
    return _PLAIN_NAME.fullmatch(name) is not None


@dataclass(frozen=True)
class JsonAccessor:
    """Builds SQL expressions that read the value at a path in a JSON document.

    Attributes:
        source: SQL for the raw JSON text. It is only reparsed for floating-point numbers and very
            large integers, whose original representation a VARIANT does not preserve.
        anchor: Path from the document root to the parsed subtree.
        tree: SQL for that subtree, as a VARIANT.
        steps: Path from that subtree to the target value.
        depth: Number of SQL lambdas enclosing the expressions.
    """

    source: str
    anchor: PathSegments
    tree: str
    steps: PathSegments = ()
    depth: int = 0

    def at(self, path: str) -> JsonAccessor:
        """Return an accessor for a relative dotted path."""
        return replace(self, steps=self.steps + split_path(path))

    def field(self, name: str) -> JsonAccessor:
        """Return an accessor for a child field, whose name may contain dots."""
        return replace(self, steps=(*self.steps, name))

    @property
    def path(self) -> str:
        return ".".join(self.anchor + self.steps)

    @property
    def exists(self) -> str:
        return f"({self.cast('variant')} IS NOT NULL)"

    @property
    def is_null(self) -> str:
        return f"is_variant_null({self.cast('variant')})"

    @property
    def is_object(self) -> str:
        return f"({self.cast('struct<>')} IS NOT NULL)"

    @property
    def size(self) -> str:
        """SQL for the array length; null for non-arrays."""
        return f"array_size({self.cast('array<struct<>>')})"

    @property
    def string(self) -> str:
        return self.scalar("STRING")

    @property
    def long(self) -> str:
        return self.scalar("BIGINT")

    def scalar(self, sql_type: str) -> str:
        return strict_cast(self.cast("variant"), sql_type)

    def cast(self, sql_type: str) -> str:
        """Return SQL that casts the value using Spark's lenient rules; null if the cast fails."""
        return _coalesce(
            get_variant_path(self.tree, path, sql_type) for path in self._routes()
        )

    @property
    def kind(self) -> str:
        """SQL for the JSON type: object, array, string, number, boolean, null or missing."""
        return (
            f"CASE WHEN {self.is_object} THEN 'object' WHEN {self.size} >= 0 THEN 'array' "
            f"ELSE decode({self._type}, 'STRING', 'string', NULL, 'missing', "
            "'BOOLEAN', 'boolean', 'VOID', 'null', 'number') END"
        )

    @property
    def text(self) -> str:
        """SQL for the string representation used in join keys; never null.

        Strings yield their content, integers their digits, and other numbers are formatted as
        doubles. JSON null yields ``'null'``; objects, arrays and missing values yield ``''``.
        """
        number_text = (
            f"""IF(contains(n, 'E'), {format_double("DOUBLE(n)")}, btrim(n, '"'))"""
        )
        return (
            f"CASE WHEN {self._type} IN ('STRING', 'BIGINT', 'BOOLEAN') THEN {self.cast('string')} "
            f"WHEN {self._type} RLIKE '^(DECIMAL|DOUBLE)' THEN {let('n', self._spelling, number_text)} "
            f"WHEN {self.is_null} THEN 'null' ELSE '' END"
        )

    def each(self, func: Callable[[JsonAccessor], str]) -> str:
        """Return SQL that maps ``func`` over the elements of an array; null for non-arrays."""
        element = f"element_{self.depth}"
        index = f"place_{self.depth}"
        source = f"get({from_json(self._spelling, 'array<string>')}, {index})"
        body = func(JsonAccessor(source, (), element, depth=self.depth + 1))
        return (
            f"transform({self.cast('array<variant>')}, ({element}, {index}) -> {body})"
        )

    @property
    def _type(self) -> str:
        return f"schema_of_variant({self.cast('variant')})"

    @property
    def _spelling(self) -> str:
        return _coalesce(
            _extract_from_text(self.source, self.anchor + path)
            for path in self._routes()
        )

    def _routes(self) -> Iterable[ResolvedPath]:
        """Expand numeric segments as both index and name. At most one path matches per document."""
        candidates = (
            (int(segment), segment) if is_array_index(segment) else (segment,)
            for segment in self.steps
        )
        return itertools.product(*candidates)


def has_type(value: str, sql_type: str) -> str:
    return f"(schema_of_variant({value}) <=> '{sql_type}')"


def strict_cast(value: str, sql_type: str) -> str:
    """Return SQL that reads a VARIANT as STRING, BIGINT or BOOLEAN; null on any type mismatch."""
    return f"IF({has_type(value, sql_type)}, {get_variant_path(value, (), sql_type)}, NULL)"


def get_variant_path(
    variant: str, segments: ResolvedPath, sql_type: str = "variant"
) -> str:
    """Return SQL for the value at a path in a VARIANT; null if it is missing or cannot be cast."""
    path = "$"
    for segment in segments:
        if isinstance(segment, int):
            path += f"[{segment}]"
        elif is_plain_name(segment):
            path += f'["{segment}"]'
        else:
            fields = f"try_variant_get({variant}, '{path}', 'map<string,variant>')"
            variant = f"try_element_at({fields}, {literal(segment)})"
            path = "$"
    if path == "$" and sql_type == "variant":
        return variant
    return f"try_variant_get({variant}, '{path}', '{sql_type}')"


def _coalesce(expressions: Iterable[str]) -> str:
    first, *rest = expressions
    return f"coalesce({', '.join([first, *rest])})" if rest else first


def _extract_from_text(text: str, path: ResolvedPath) -> str:
    for are_indexes, segments in itertools.groupby(
        path, lambda segment: isinstance(segment, int)
    ):
        if are_indexes:
            for index in segments:
                text = f"get({from_json(text, 'array<string>')}, {index})"
        else:
            names = [name.replace("`", "``") for name in segments]
            parsed = from_json(text, _nested_struct_type(names))
            text = (
                f"CAST({parsed} AS {_nested_struct_type(['next'] * len(names))})"
                + ".next" * len(names)
            )
    return text


def _nested_struct_type(names: Sequence[str]) -> str:
    return "".join(f"struct<`{name}`:" for name in names) + "string" + ">" * len(names)
