"""Helpers for building expressions as SQL strings."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

_PLAIN_TEXT = re.compile(r"[\w .,:<>`-]*", re.ASCII)


def literal(text: str) -> str:
    """Return a SQL string literal. Unsafe text is hex-encoded so parser settings can't alter it."""
    if _PLAIN_TEXT.fullmatch(text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown on it.

    Catalyst pushes a filter on a new column below the projection, which evaluates the expression
    twice. It does not push the filter through an ``explode``, even of a single element.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))
