"""Count the nodes of JSON messages by path and type in a Python worker.

SQL needs one pass per level to traverse arbitrarily nested data. This traversal processes all
values at a path together, so it loops over paths rather than individual nodes.
"""

import json
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value with each query, so workers don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTS_SCHEMA = "topic STRING, path STRING, kind STRING, nodes BIGINT, records BIGINT"

_MESSAGES_PER_CHUNK = 512
_TOKEN = re.compile(r'("(?:[^"\\]|\\.)*+")\s*:|"(?:[^"\\]|\\.)*+"|[\[\]{}]|[^\s,\]}]+')
_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    type(None): "null",
}


class _Found(NamedTuple):
    """The values at one JSON path, each with the index of its source message in ``owners``."""

    path: str
    owners: Sequence[int]
    values: Sequence

    def split_by(
        self, key_func: Callable[[object], Hashable]
    ) -> dict[Hashable, "_Found"]:
        keys = list(map(key_func, self.values))
        if len(set(keys)) == 1:
            return {keys[0]: self}
        groups = defaultdict(lambda: _Found(self.path, [], []))
        for key, message_index, value in zip(keys, self.owners, self.values):
            groups[key].owners.append(message_index)
            groups[key].values.append(value)
        return groups

    def elements(self) -> "_Found":
        message_indexes = chain.from_iterable(
            map(repeat, self.owners, map(len, self.values))
        )
        return _Found(
            f"{self.path}[]",
            list(message_indexes),
            list(chain.from_iterable(self.values)),
        )

    def fields(self) -> Iterator["_Found"]:
        for field_names, group in self.split_by(tuple).items():
            for name, field_values in zip(
                field_names, zip(*map(dict.values, group.values))
            ):
                yield _Found(f"{self.path}.{name}", group.owners, field_values)


def count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of ``(topic, valid JSON text)`` into rows of ``COUNTS_SCHEMA``."""
    for batch in batches:
        node_counts, record_counts = Counter(), Counter()
        for topic, messages in _iter_parsed_chunks(batch):
            message_indexes = defaultdict(set)
            for node_type, group in _walk(messages):
                node_counts[topic, group.path, node_type] += len(group.owners)
                message_indexes[topic, group.path, node_type].update(group.owners)
            record_counts.update(
                {key: len(indexes) for key, indexes in message_indexes.items()}
            )
        if node_counts:
            yield pa.RecordBatch.from_pydict(
                {
                    "topic": [topic for topic, _, _ in node_counts],
                    "path": [
                        path.encode(errors="replace").decode()
                        for _, path, _ in node_counts
                    ],
                    "kind": [_KINDS[node_type] for _, _, node_type in node_counts],
                    "nodes": list(node_counts.values()),
                    "records": [record_counts[key] for key in node_counts],
                }
            )


def _iter_parsed_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, list]]:
    # Only types matter, so use ``len`` to get a placeholder int regardless of the number of digits.
    parse = json.JSONDecoder(parse_int=len).decode
    for start in range(0, len(batch), _MESSAGES_PER_CHUNK):
        messages_by_topic = defaultdict(list)
        for topic, text in zip(
            *batch.slice(start, _MESSAGES_PER_CHUNK).to_pydict().values()
        ):
            try:
                messages_by_topic[topic].append(parse(text))
            except RecursionError:
                messages_by_topic[topic].append(_parse_deep(text, parse))
        yield from messages_by_topic.items()


def _parse_deep(text: str, parse_scalar: Callable[[str], object]) -> object:
    """Parse valid JSON without recursion, using an explicit stack of open containers."""
    root, field_name = [], None
    stack = [root]
    for token in _TOKEN.finditer(text):
        if token[1] is not None:
            field_name = parse_scalar(token[1])
        elif token[0] in ("]", "}"):
            stack.pop()
        else:
            value = (
                []
                if token[0] == "["
                else {} if token[0] == "{" else parse_scalar(token[0])
            )
            if isinstance(stack[-1], list):
                stack[-1].append(value)
            else:
                stack[-1][field_name] = value
            if token[0] in ("[", "{"):
                stack.append(value)
    return root[0]


def _walk(messages: list) -> Iterator[tuple[type, _Found]]:
    stack = [_Found("$", range(len(messages)), messages)]
    while stack:
        for node_type, group in stack.pop().split_by(type).items():
            yield node_type, group
            if node_type is list:
                stack.append(group.elements())
            elif node_type is dict:
                stack.extend(group.fields())
