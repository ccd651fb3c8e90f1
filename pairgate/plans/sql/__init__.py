"""DuckDB reference queries for the plans, run against views named after the input tables.

The queries define each plan's expected result without regard to scale, and the tests compare the
plans against them. DuckDB parses JSON more leniently than the library does, so the two agree on
typical dirty data but not on every adversarial input.
"""

import re
from importlib.resources import files

_SHARED_SQL_NAME = "shared_terms"

# Macros of the form name(document, 'pointer'), expanded inline so each query is self-contained.
_MACROS = {
    "string_at": "IF(json_type({0}) = 'VARCHAR', json_extract_string({0}), NULL)",
    "long_at": "IF(json_type({0}) LIKE '%BIGINT', TRY_CAST(json_extract({0}) AS BIGINT), NULL)",
    "length_at": "IF(json_type({0}) = 'ARRAY', json_array_length({0})::INT, NULL)",
    "text_at": r"""CASE
        WHEN coalesce(json_type({0}), 'ARRAY') IN ('OBJECT', 'ARRAY') THEN ''
        WHEN json_type({0}) = 'DOUBLE'
            AND regexp_matches(json_extract_string({0}), '\d{{8}}\.|^-?0\.000|e')
        THEN regexp_replace(
            printf('%.15e', json_extract({0})::DOUBLE), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')
        ELSE coalesce(json_extract_string({0}), 'null') END""",
}
_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]*)\)")


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    filenames = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        {filename.removesuffix(".sql") for filename in filenames} - {_SHARED_SQL_NAME}
    )


def render_sql(plan_name: str) -> str:
    """Build a self-contained query for a plan by prepending shared CTEs and expanding macros."""
    query = f"{_text(_SHARED_SQL_NAME)}SELECT * FROM (\n{_text(plan_name)})"
    return _MACRO_PATTERN.sub(lambda match: _MACROS[match[1]].format(match[2]), query)


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
