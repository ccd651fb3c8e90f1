"""Helpers for strict JSON parsing, path extraction and compact serialization."""

import json
import re
from decimal import Decimal

MISSING = object()
MALFORMED = object()


def parse(raw):
    """Parse bytes or text as strict JSON. Return MISSING for None and MALFORMED if invalid."""
    if raw is None:
        return MISSING
    try:
        return json.loads(
            raw if isinstance(raw, str) else raw.decode(), parse_constant=int
        )
    except ValueError:
        return MALFORMED


def at(value, path):
    for segment in path.rstrip(".").split("."):
        if isinstance(value, dict):
            value = value.get(segment, MISSING)
        elif (
            isinstance(value, list)
            and re.fullmatch("[0-9]+", segment)
            and int(segment) < len(value)
        ):
            value = value[int(segment)]
        else:
            return MISSING
    return value


def kind(value):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return "missing" if value is MISSING else json_types.get(type(value), "number")


def text(value, path):
    node = at(value, path)
    if kind(node) in ("missing", "object", "array"):
        return ""
    return node if isinstance(node, str) else compact(node)


def build_composite_key(value, paths):
    return ":".join(text(value, path) for path in paths)


def is_long(value):
    return type(value) is int and -(2**63) <= value < 2**63


def get_long(value, path):
    return at(value, path) if is_long(at(value, path)) else None


def get_string(value, path):
    return at(value, path) if isinstance(at(value, path), str) else None


def get_list(value, path):
    return at(value, path) if isinstance(at(value, path), list) else []


def get_array_length(value, path):
    return len(at(value, path)) if isinstance(at(value, path), list) else None


def compact(value):
    if isinstance(value, dict):
        fields = (f"{compact(name)}:{compact(child)}" for name, child in value.items())
        return "{" + ",".join(fields) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, float):
        return _format_double(value)
    serialized = json.dumps(None if value is MISSING else value, ensure_ascii=False)
    return re.sub(
        r"\\\\|\\u(....)", lambda m: rf"\u{m[1].upper()}" if m[1] else m[0], serialized
    )


def _format_double(number):
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    sign, digits, exponent = Decimal(repr(number)).normalize().as_tuple()
    fraction = "".join(map(str, digits[1:])) or "0"
    return f"{'-' * sign}{digits[0]}.{fraction}E{exponent + len(digits) - 1}"
