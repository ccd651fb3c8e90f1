"""An inverted index of byte trigrams, and Boolean queries derived from regular expressions.

A query is a prefilter: every text that matches the regex satisfies it. Both the index and the
queries use ASCII case folding, so one index serves patterns with and without ``(?i)``. Patterns are
parsed with ``re.ASCII``.
"""

import re
from collections.abc import Collection, Iterable
from functools import reduce
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairgate.llm.batches import get_byte_buffer

# A subpattern that expands to more literal strings than this is treated as matching anything.
MAX_SPELLINGS = 16


class BooleanQuery(NamedTuple):
    """An AND of ``parts`` if ``needs_all`` is set, otherwise an OR."""

    needs_all: bool
    parts: frozenset


# A single trigram, a Boolean combination of queries, or None to match every text.
Query = bytes | BooleanQuery | None


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every match of ``pattern`` satisfies, or None if no trigram is required."""
    return _query_from_sequence(_parser.parse(pattern, re.ASCII))


def trigrams_in(query: Query) -> set[bytes]:
    if isinstance(query, BooleanQuery):
        return set().union(*map(trigrams_in, query.parts))
    return set() if query is None else {query}


class TrigramIndex:
    """An inverted index from each of the given ``trigrams`` to the texts in a batch containing it."""

    def __init__(self, texts: pa.Array, trigrams: Collection[bytes]) -> None:
        data, offsets = get_byte_buffer(pc.ascii_lower(texts))
        data_int32 = data.astype(np.int32)
        codes = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True
        positions = np.flatnonzero(is_indexed[codes])
        text_ids = offsets.searchsorted(positions, "right") - 1
        postings = codes[positions].astype(np.int64) << 32 | text_ids
        self._entries = np.unique(postings[positions + 3 <= offsets[text_ids + 1]])
        self._size = len(texts)

    def candidates(self, query: Query) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy ``query``."""
        if query is None:
            return np.arange(self._size)
        if isinstance(query, BooleanQuery):
            merge = np.intersect1d if query.needs_all else np.union1d
            return reduce(merge, sorted(map(self.candidates, query.parts), key=len))
        base_key = int.from_bytes(query) << 32
        start, end = self._entries.searchsorted([base_key, base_key + (1 << 32)])
        return self._entries[start:end] - base_key


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {None}
    return BooleanQuery(True, parts) if len(parts) > 1 else next(iter(parts), None)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if None in parts:
        return None
    return BooleanQuery(False, parts) if len(parts) > 1 else next(iter(parts))


def _query_from_spellings(literals: set[bytes]) -> Query:
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in literals
    )


def _query_from_sequence(nodes: Iterable[tuple]) -> Query:
    """AND the queries for runs of nodes that expand to few literals and for the nodes between them."""
    required, run_literals = [], {b""}
    for node in nodes:
        literals = _spellings(node)
        if extended := _concat_spellings(run_literals, literals):
            run_literals = extended
        else:
            required += [
                _query_from_spellings(run_literals),
                None if literals else _query_from_node(node),
            ]
            run_literals = literals or {b""}
    return _all_of([*required, _query_from_spellings(run_literals)])


def _query_from_node(node: tuple) -> Query:
    match node[0].name, node[1]:
        case "BRANCH", (_, branches):
            return _any_of(map(_query_from_sequence, branches))
        case ("SUBPATTERN", (*_, body)) | ("ATOMIC_GROUP", body):
            return _query_from_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            _,
            body,
        ) if min_count:
            return _query_from_sequence(body)
    return None


def _spellings(node: tuple) -> set[bytes] | None:
    """Return all ASCII-lowercased strings a node can match, or None if there are too many."""
    match node[0].name, node[1]:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
        case "RANGE", (low, high) if high - low < MAX_SPELLINGS:
            return _union_spellings(
                _spellings((_parser.LITERAL, code)) for code in range(low, high + 1)
            )
        case "IN", members:
            return _union_spellings(map(_spellings, members))
        case "BRANCH", (_, branches):
            return _union_spellings(map(_sequence_spellings, branches))
        case ("SUBPATTERN", (*_, body)) | ("ATOMIC_GROUP", body):
            return _sequence_spellings(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            body,
        ):
            if max_count <= MAX_SPELLINGS:
                return _union_spellings(
                    _sequence_spellings(list(body) * n)
                    for n in range(min_count, max_count + 1)
                )
    return None


def _sequence_spellings(nodes: Iterable[tuple]) -> set[bytes] | None:
    return reduce(_concat_spellings, map(_spellings, nodes), {b""})


def _concat_spellings(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if heads and tails and len(heads) * len(tails) <= MAX_SPELLINGS:
        return {head + tail for head in heads for tail in tails}
    return None


def _union_spellings(alternatives: Iterable[set[bytes] | None]) -> set[bytes] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    union = set().union(*alternatives)
    return union if len(union) <= MAX_SPELLINGS else None
