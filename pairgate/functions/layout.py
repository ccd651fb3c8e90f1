"""Read and validate messages against a declared schema, called a layout.

A layout is a dict of field layouts for an object, a single-element list for an array, or one of the
scalar types below. ``from_json`` would coerce a number to a declared string and cannot report what
failed. Instead, the parsed message is cast once to the layout's structs and arrays, leaving scalars
as VARIANTs so that their types can still be checked.
"""

from pairgate.functions.json_values import JsonAccessor, strict_cast, has_type
from pairgate.functions.sql_text import literal

STRING = "STRING"
LONG = "BIGINT"
BOOLEAN = "BOOLEAN"

Layout = dict[str, "Layout"] | list["Layout"] | str


def cast_to_layout(node: JsonAccessor, layout: Layout, elements: bool = True) -> str:
    """Return SQL that casts to ``layout``. With ``elements=False``, arrays keep only their size."""

    def to_sql_type(node_layout: Layout) -> str:
        if isinstance(node_layout, dict):
            fields = ",".join(
                f"`{name}`:{to_sql_type(field_layout)}"
                for name, field_layout in node_layout.items()
            )
            return f"struct<{fields}>"
        if isinstance(node_layout, list):
            return f"array<{to_sql_type(node_layout[0] if elements else {})}>"
        return "variant"

    return node.cast(to_sql_type(layout))


def cast_scalars(expr: str, layout: Layout) -> str:
    """Return SQL that casts the scalars in a ``cast_to_layout`` result, nulling only mismatches."""
    if isinstance(layout, dict):
        fields = (
            f"{cast_scalars(f'{expr}.`{name}`', field_layout)} AS `{name}`"
            for name, field_layout in layout.items()
        )
        return f"IF({expr} IS NULL, NULL, struct({', '.join(fields)}))"
    if isinstance(layout, list):
        return f"transform({expr}, element -> {cast_scalars('element', layout[0])})"
    return strict_cast(expr, layout)


def find_violations(
    expr: str, document: JsonAccessor, layout: dict[str, Layout]
) -> str:
    """Return SQL for an array of ``(path, problem)`` violations: missing, json_null or wrong_kind.

    Array elements, undeclared fields and children of invalid fields are not validated.
    """
    root_violation = _violation("$", "'wrong_kind'")
    return f"IF({expr} IS NULL, {root_violation}, {_field_violations(expr, document, layout)})"


def _field_violations(
    expr: str, parent: JsonAccessor, layout: dict[str, Layout]
) -> str:
    violations = []
    for name, field_layout in layout.items():
        field = f"{expr}.`{name}`"
        node = parent.field(name)
        is_valid = (
            has_type(field, field_layout)
            if isinstance(field_layout, str)
            else f"{field} IS NOT NULL"
        )
        child_violations = (
            _field_violations(field, node, field_layout)
            if isinstance(field_layout, dict)
            else "array()"
        )
        problem = f"IF({node.exists}, IF({node.is_null}, 'json_null', 'wrong_kind'), 'missing')"
        violations.append(
            f"IF({is_valid}, {child_violations}, {_violation(node.path, problem)})"
        )
    return f"concat({', '.join(violations)})"


def _violation(path: str, problem: str) -> str:
    return f"array(named_struct('path', {literal(path)}, 'problem', {problem}))"
