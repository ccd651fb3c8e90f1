"""Expected rows for the plans covering decoding, offsets, join keys and message schemas."""

import unicodedata
from collections import Counter
from itertools import pairwise

from tests.model.json_text import (
    MISSING,
    at,
    compact,
    is_long,
    build_composite_key,
    kind,
    get_array_length,
    get_long,
    parse,
    get_string,
    text,
)
from tests.model.tables import (
    COORDINATES,
    META,
    OPPOSITE_TOPIC,
    PATHS,
    REPO,
    epoch_ms_to_date,
    group_by,
    mean,
    percentile,
)


def envelope_decode(tables):
    for r in tables.sides:
        key, value = (raw and compact(parse(raw)) for raw in (r.raw_key, r.raw))
        yield r.id, r.topic, r.partition_no, r.offset, r.event_ms, key, value


def rejected_records(tables):
    for r in tables.records:
        if r.fault or r.topic not in OPPOSITE_TOPIC:
            size = None if r.raw is None else r.size
            yield r.id, r.topic, r.partition_no, r.offset, r.fault or "unexpected_topic", size


def intake_counts_stream(tables):
    daily_records = group_by(
        tables.records, lambda r: (r.topic, epoch_ms_to_date(r.received_ms))
    )
    for group, records in daily_records.items():
        malformed = sum(bool(r.fault) for r in records)
        valid = len(records) - malformed
        accepted, unexpected = (valid, 0) if group[0] in OPPOSITE_TOPIC else (0, valid)
        tombstones = sum(r.raw is None for r in records)
        sizes = [r.size for r in records]
        yield *group, len(records), malformed, accepted, unexpected, tombstones, sum(
            sizes
        ), max(sizes)


def _group_by_partition(tables):
    return group_by(tables.records, lambda r: (r.topic, r.partition_no))


def poison_record_blockage(tables):
    for (topic, partition_no), records in _group_by_partition(tables).items():
        poison_offsets = {r.offset for r in records if r.fault}
        valid_offsets = {r.offset for r in records} - poison_offsets
        first_poison = min(poison_offsets, default=None)
        blocked = sum(
            first_poison is not None and offset > first_poison
            for offset in valid_offsets
        )
        if topic in OPPOSITE_TOPIC:
            yield topic, partition_no, len(poison_offsets), first_poison, len(
                valid_offsets
            ) - blocked, blocked


def offset_audit(tables):
    for partition, records in _group_by_partition(tables).items():
        offsets = sorted({r.offset for r in records})
        gaps = [
            after - before - 1
            for before, after in pairwise(offsets)
            if after > before + 1
        ]
        counts = len(records), len(records) - len(offsets)
        gap_stats = len(gaps), sum(gaps), max(gaps, default=0)
        yield *partition, *counts, offsets[0], offsets[-1], *gap_stats


def committed_offsets(tables):
    commits = [c for c in tables.rows("offset_commits") if c.next_offset is not None]
    commits.sort(key=lambda c: (c.committed_at, c.next_offset))
    return {(c.consumer_group, c.topic, c.partition_no): c.next_offset for c in commits}


def consumer_lag(tables):
    committed = committed_offsets(tables)
    for (topic, partition_no), records in _group_by_partition(tables).items():
        for group in {
            group for group, commit_topic, _ in committed if commit_topic == topic
        }:
            next_offset = committed.get((group, topic, partition_no))
            unread = [
                r for r in records if next_offset is None or r.offset >= next_offset
            ]
            end_offset = max(r.offset for r in records) + 1
            oldest_ms = min((r.event_ms for r in unread), default=None)
            yield group, topic, partition_no, next_offset, end_offset, len(
                {r.offset for r in unread}
            ), oldest_ms


def nested_path_text(tables):
    paths = [
        "input.input.version",
        "input.input.input.version.",
        "input.payload.dependencyData.dependencies.0.optional",
        "payload",
        "created_at",
    ]
    for r in tables.records:
        if not r.fault:
            for path in paths:
                yield r.id, path, kind(at(r.value, path)), text(r.value, path)


def composite_key(tables):
    return [(r.id, r.topic, r.key, r.fields.count("")) for r in tables.keyed(PATHS)]


def _classify_key_field(value):
    if not isinstance(value, str):
        labels = {"missing": "missing", "null": "json_null", "object": "container"}
        return (
            "container"
            if isinstance(value, list)
            else labels.get(kind(value), "not_string")
        )
    checks = {
        "empty": value == "",
        "padded": value != value.strip(" \t\r\n"),
        "has_colon": ":" in value,
        "non_ascii": not value.isascii(),
    }
    return next((name for name, applies in checks.items() if applies), "ok")


def key_field_quality(tables):
    findings = [
        (r.topic, name, _classify_key_field(at(r.value, path)), r.key)
        for r in tables.sides
        for name, path in zip(COORDINATES, PATHS[r.topic])
    ]
    for group, group_findings in group_by(
        findings, lambda finding: finding[:3]
    ).items():
        keys = {finding[3] for finding in group_findings}
        yield *group, len(group_findings), len(keys), len(keys - tables.gate.done)


def key_collisions(tables):
    for key, records in group_by(tables.sides, lambda r: r.key).items():
        coordinates = {r.fields for r in records}
        pair = tables.gate.pairs.get(key)
        if len(coordinates) > 1:
            yield key, len(coordinates), len(records), pair and pair[0].fields != pair[
                1
            ].fields


def _normalized_key_forms(key):
    stripped = key.translate(dict.fromkeys(b" \t\r\n"))
    normalized = unicodedata.normalize("NFC", stripped)
    return {
        "white_space": stripped,
        "unicode_form": normalized,
        "letter_case": normalized.lower(),
    }


def near_miss_keys(tables):
    by_normalized_key = group_by(
        tables.gate.waiting.values(),
        lambda r: _normalized_key_forms(r.key)["letter_case"],
    )
    for records in by_normalized_key.values():
        for repo_key in (r.key for r in records if r.topic == REPO):
            for meta_key in (r.key for r in records if r.topic == META):
                causes = (
                    name
                    for name, form in _normalized_key_forms(repo_key).items()
                    if form == _normalized_key_forms(meta_key)[name]
                )
                yield repo_key, meta_key, next(causes)


def payload_key_mismatch(tables):
    for key in tables.gate.pairs:
        repo_key, meta_key = (
            build_composite_key(
                at(tables.gate.paired(key, topic).value, path), COORDINATES
            )
            for topic, path in ((REPO, "payload"), (META, "input.input.payload"))
        )
        if repo_key != key or meta_key != key:
            yield key, repo_key, meta_key, repo_key == meta_key


def _nodes(value, path):
    numeric_types = {int: "integer", float: "decimal"}
    yield path, numeric_types.get(type(value)) or kind(value)
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _nodes(child, f"{path}.{name}")
    elif isinstance(value, list):
        for child in value:
            yield from _nodes(child, f"{path}[]")


def message_schema_profile(tables):
    node_counts, record_counts = Counter(), Counter()
    for r in tables.sides:
        nodes = (
            []
            if r.value is MISSING
            else [(r.topic, *node) for node in _nodes(r.value, "$")]
        )
        node_counts.update(nodes)
        record_counts.update(set(nodes))
    return [(*node, count, record_counts[node]) for node, count in node_counts.items()]


def _fields_layout(string_fields, **typed_fields):
    return {**dict.fromkeys(string_fields.split(), str), **typed_fields}


def _stage_layout(input_schema, payload):
    string_fields = "plugin_version host plugin_name"
    return _fields_layout(
        string_fields,
        input=input_schema,
        payload=payload,
        consumed_at=int,
        created_at=int,
    )


_SOURCE_FIELDS = "groupId artifactId version repoUrl forge sourcesUrl commitTag"
_MANIFEST_STAGE_LAYOUT = _stage_layout(
    _fields_layout("groupId artifactId version", date=int),
    _fields_layout(
        f"{_SOURCE_FIELDS} projectName packagingType parentCoordinate",
        date=int,
        dependencyData={
            "dependencyManagement": {"dependencies": list},
            "dependencies": list,
        },
    ),
)
_LAYOUTS = {
    REPO: _stage_layout(
        _MANIFEST_STAGE_LAYOUT,
        _fields_layout(f"{_SOURCE_FIELDS} repoType repoPath", date=int),
    ),
    META: _stage_layout(
        _stage_layout(_MANIFEST_STAGE_LAYOUT, _fields_layout("link dir")),
        _fields_layout(
            "product version", nodes=list, edges=list, index=int, numInternalNodes=int
        ),
    ),
}


def _find_violations(value, schema, prefix=""):
    for name, expected_type in schema.items():
        actual = value.get(name, MISSING)
        if actual is MISSING or actual is None:
            yield prefix + name, "json_null" if actual is None else "missing"
        elif isinstance(expected_type, dict) and isinstance(actual, dict):
            yield from _find_violations(actual, expected_type, f"{prefix}{name}.")
        elif not (
            is_long(actual) if expected_type is int else type(actual) is expected_type
        ):
            yield prefix + name, "wrong_kind"


def message_schema_violations(tables):
    violations = []
    for r in tables.sides:
        is_object = isinstance(r.value, dict)
        problems = (
            _find_violations(r.value, _LAYOUTS[r.topic])
            if is_object
            else [("$", "wrong_kind")]
        )
        version = text(r.value, "plugin_version")
        violations += [(r.topic, version, *problem, r.id) for problem in problems]
    for group, rows in group_by(violations, lambda row: row[:4]).items():
        yield *group, len(rows), rows[0][4]


def _get_object_records(tables, topic):
    return [r for r in tables.sides if r.topic == topic and isinstance(r.value, dict)]


def repo_messages_typed(tables):
    for r in _get_object_records(tables, REPO):
        yield (
            r.id,
            *(get_string(r.value, path) for path in PATHS[REPO]),
            get_long(r.value, "input.input.date"),
            get_string(r.value, "input.payload.projectName"),
            get_string(r.value, "input.payload.packagingType"),
            get_array_length(r.value, "input.payload.dependencyData.dependencies"),
            get_string(r.value, "payload.repoUrl"),
            get_string(r.value, "payload.repoType"),
            get_string(r.value, "payload.repoPath"),
            get_string(r.value, "host"),
            get_long(r.value, "created_at"),
        )


def meta_messages_typed(tables):
    for r in _get_object_records(tables, META):
        yield (
            r.id,
            *(get_string(r.value, path) for path in PATHS[META]),
            get_string(r.value, "input.payload.link"),
            isinstance(at(r.value, "payload"), dict),
            get_string(r.value, "payload.product"),
            get_long(r.value, "payload.index"),
            get_long(r.value, "payload.numInternalNodes"),
            get_array_length(r.value, "payload.nodes"),
            get_array_length(r.value, "payload.edges"),
            get_long(r.value, "created_at"),
        )


def upstream_stage_latency(tables):
    runs = set()
    for r in tables.sides:
        for stage in (r.value, at(r.value, "input"), at(r.value, "input.input")):
            plugin = get_string(stage, "plugin_name")
            consumed_at = get_long(stage, "consumed_at")
            created_at = get_long(stage, "created_at")
            if None not in (plugin, consumed_at, created_at):
                input_created_at = get_long(stage, "input.created_at")
                queue_time = (
                    None if input_created_at is None else consumed_at - input_created_at
                )
                runs.add(
                    (
                        plugin,
                        text(stage, "host"),
                        r.key,
                        consumed_at,
                        created_at - consumed_at,
                        queue_time,
                    )
                )
    for worker, worker_runs in group_by(runs, lambda run: run[:2]).items():
        run_times = [run[4] for run in worker_runs]
        queue_times = [run[5] for run in worker_runs if run[5] is not None]
        yield *worker, len(worker_runs), mean(run_times), percentile(
            run_times, 95
        ), mean(queue_times)
