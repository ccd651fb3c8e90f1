"""Strict parsing and minification of JSON text, using only built-in expressions.

Spark's parser rejects some valid JSON: very deep nesting and very long field names. These functions
try that parser first, and fall back to a slower, non-recursive implementation without those limits
only for rejected input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pairgate.functions.sql_text import let, literal

# Parse trees are built recursively, so cap the depth. Deeper levels are validated and passed on.
MAX_TREE_DEPTH = 200

# Optional string field in a struct schema, populated if any part of the record fails to parse.
CORRUPT_RECORD_COLUMN = "corrupt.text"

_UNLIMITED = 2**31 - 1
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Possessive quantifiers prevent recursion in Java's regex engine.
_CHARACTER = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING = f'"{_CHARACTER}*+"'


def from_json(text: str, schema: str, max_depth: int = MAX_TREE_DEPTH) -> str:
    """Return SQL for a strict ``from_json`` call with no string or number length limits."""
    options = {**_PARSER_OPTIONS, "maxNestingDepth": max_depth}
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({text}, {literal(schema)}, map({options_sql}))"


def is_utf8(text: str) -> str:
    """Return SQL like ``is_valid_utf8``, but faster on long text via a Java string round trip."""
    return f"(format_string('%s', {text}) = {text})"


def is_json(column: str) -> str:
    """Return SQL that checks for a single strict UTF-8 JSON value of any size and depth.

    Valid strings are emptied, and the parser skips the rest without materializing it. Because the
    parser ignores trailing content, the value is embedded in both an array and an object: no input
    with trailing content is valid in both. Flat objects of strings are checked by regex alone.
    """
    text = f"CAST({column} AS STRING)"
    emptied = rf"""regexp_replace({text}, r'\G([^"]*+){_STRING}', '$1""')"""
    wrapped = f"""format_string('{{"a":[%1$s],"b":%1$s,"end":true}}', {emptied})"""
    parsed = from_json(wrapped, "struct<end:boolean>", _UNLIMITED)
    is_flat_object = (
        rf"{text} RLIKE r'\A\{{{_STRING}:{_STRING}(?:,{_STRING}:{_STRING})*+\}}\z'"
    )
    return f"(is_valid_utf8({text}) AND ({is_flat_object} OR {parsed} <=> named_struct('end', true)))"


def sanitize_json(text: str) -> str:
    """Return SQL that fits valid JSON within Spark's parser limits, preserving addressable paths.

    Containers at ``MAX_TREE_DEPTH`` are emptied, and names over 10,000 characters are replaced.
    """
    safe_pattern = rf'[^"]|"{_CHARACTER}{{0,10000}}+"|{_STRING}(?!\s*:)'
    renamed = rf"""regexp_replace({text}, r'\G((?:{safe_pattern})*+){_STRING}', '$1"long.name"')"""
    tokens = rf"""regexp_extract_all({renamed}, r'(?:{_STRING}|[^"\[\]{{}}])++|.', 0)"""
    within_depth_limit = f"depth - IF(piece IN ('[', '{{'), 1, 0) < {MAX_TREE_DEPTH}"
    return _replace_by_depth(tokens, f"IF({within_depth_limit}, piece, '')")


def extract_top_level_field(text: str, name: str) -> str:
    """Return SQL for the raw value of the last top-level ``name`` field in a minified object."""
    tokens = rf"""regexp_extract_all({text}, r'(?:{_STRING}|[^",\[\]{{}}])++|.', 0)"""
    # Minified JSON contains no newlines, so they are safe to use as delimiters.
    lines = _replace_by_depth(
        tokens, "IF(depth = 0 OR depth = 1 AND piece IN ('{', ','), chr(10), piece)"
    )
    prefix = f"concat(to_json(CAST({name} AS VARIANT)), ':')"
    matches = f"filter(split({lines}, chr(10)), line -> startswith(line, {prefix}))"
    return f"substring(try_element_at({matches}, -1), length({prefix}) + 1)"


def format_double(value: str) -> str:
    """Return SQL for a double's shortest round-trip string, which Java < 19 doesn't guarantee."""
    return f"reflect('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {value}, true)"


def minify_json(column: str) -> Column:
    """Remove whitespace and unnecessary escapes from a column of valid JSON.

    Field order is preserved. Floating-point numbers use their shortest double representation unless
    they would overflow. Spark's writer escapes characters outside the Basic Multilingual Plane as
    surrogate pairs, so these are unescaped in the rare documents that contain them.
    """
    text = f"CAST({column} AS STRING)"
    # Java may misformat a double that has an exponent and over 15 digits, or is close to zero.
    needs_fallback = r"""json IS NULL OR contains(json, 'Infinity"')
        OR json RLIKE r'E(?:(?<=\d{15}E)|-3\d\d)'"""
    minified = let(
        "json",
        _reserialize(text),
        f"IF({needs_fallback}, {_reserialize_by_token(text)}, json)",
    )
    tokens = r"regexp_extract_all(json, r'\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]+', 0)"
    decoded_char = "CAST(parse_json(concat('\"', piece, '\"')) AS STRING)"
    unescaped = rf"transform({tokens}, piece -> IF(startswith(piece, r'\uD'), {decoded_char}, piece))"
    result = rf"IF(contains(json, r'\uD'), array_join({unescaped}, ''), json)"
    return expr(let("json", minified, result))


def _replace_by_depth(tokens: str, replacement: str) -> str:
    """Replace and concatenate tokens. ``replacement`` sees ``piece`` and the ``depth`` after it."""
    depths = """aggregate(
        sequence(0, CAST(log2(size(pieces)) AS INT)),
        transform(pieces, piece -> decode(piece, '[', 1, '{', 1, ']', -1, '}', -1, 0)),
        (sums, k) -> transform(sums, (own, at) -> own + coalesce(get(sums, at - (1 << k)), 0)))"""
    replaced = f"zip_with(pieces, {depths}, (piece, depth) -> {replacement})"
    return let("pieces", tokens, f"array_join({replaced}, '')")


def _reserialize(text: str) -> str:
    """Return SQL that round-trips JSON through Spark's parser and writer; null if parsing fails."""
    items = from_json(
        f"concat('[[', {text}, ']]')", "array<string>", MAX_TREE_DEPTH + 2
    )
    unwrapped = "CAST(substring(bytes, 2, length(bytes) - 2) AS STRING)"
    return let("bytes", f"CAST(get({items}, 0) AS BINARY)", unwrapped)


def _reserialize_by_token(text: str) -> str:
    """Return SQL that normalizes escaped strings, floats and ``-0``, preserving other tokens."""
    passthrough_pattern = r'(?:"[^"\\]*+"|[^"\s\d-]|(?!-0)-?\d++(?![.eE]))++'
    tokens = rf"regexp_extract_all({text}, r'{passthrough_pattern}|{_STRING}|[-+.\deE]++', 0)"
    normalized = rf"""CASE
        WHEN contains(token, chr(92)) THEN {_reserialize("token")}
        WHEN token = '-0' THEN '0'
        WHEN token RLIKE r'^-?\d++[.eE]' AND abs(try_cast(token AS DOUBLE)) < DOUBLE('inf')
        THEN {format_double("DOUBLE(token)")}
        ELSE token END"""
    return f"array_join(transform({tokens}, token -> {normalized}), '')"
