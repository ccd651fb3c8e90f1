"""Expected rows for the plans that read published messages and text logs."""

import datetime as dt
import re
from collections import namedtuple

from tests.model.json_text import (
    compact,
    is_long,
    build_composite_key,
    get_long,
    parse,
    get_string,
    text,
)
from tests.model.tables import (
    DELAY_TOPIC,
    JOINED_TOPIC,
    OPPOSITE_TOPIC,
    PATHS,
    REPO,
    group_by,
    truncate_to_hour,
    mean,
)

Message = namedtuple("Message", "topic partition_no offset published_ms raw value key")
Line = namedtuple(
    "Line", "file number logged_ms level event key topic event_ms duration_ms error"
)

_EVENT_TYPES = ("INCOMING", "DUPLICATE", "DUPLICATE-OVERRIDE", "JOIN", "DELAY")


def _deduplicate_messages(tables):
    """Yield deduplicated messages in publish order."""
    rows = tables.rows("published_records")
    deduplicated = {
        (r.published_at, r.topic, r.partition_no, r.record_offset): r.record_value
        for r in rows
    }
    for published_us, *position in sorted(deduplicated):
        raw = deduplicated[published_us, *position]
        yield Message(
            *position,
            published_us // 1000,
            raw,
            parse(raw),
            get_string(parse(raw), "key"),
        )


def _group_messages_by_key(tables, topic, keep=lambda value: True):
    keyed = (
        m
        for m in _deduplicate_messages(tables)
        if m.topic == topic and m.key is not None
    )
    return group_by((m for m in keyed if keep(m.value)), lambda m: m.key)


def published_joins_once(tables):
    complete_joins = _group_messages_by_key(
        tables, JOINED_TOPIC, lambda value: OPPOSITE_TOPIC.keys() <= value.keys()
    )
    for key, (first, *_) in complete_joins.items():
        yield key, first.partition_no, first.offset, first.published_ms, len(first.raw)


def open_delays_stream(tables):
    joins = _group_messages_by_key(tables, JOINED_TOPIC)
    for key, notices in _group_messages_by_key(tables, DELAY_TOPIC).items():
        times = notices[0].published_ms, notices[-1].published_ms
        joined_ms = joins[key][0].published_ms if key in joins else None
        error = text(notices[-1].value, "error")
        yield key, len(notices), *times, error, joined_ms, key not in joins


def release_catalog_upsert(tables):
    valid_joins = _group_messages_by_key(
        tables, JOINED_TOPIC, lambda value: isinstance(value.get(REPO), dict)
    )
    entries = []
    for key, (first, *_) in valid_joins.items():
        repo_message = first.value[REPO]
        group, artifact, version = (text(repo_message, path) for path in PATHS[REPO])
        released_at = get_long(repo_message, "input.input.date")
        entries.append(
            (
                group,
                artifact,
                key,
                version,
                released_at,
                text(repo_message, "payload.repoUrl"),
            )
        )
    for artifact, releases in group_by(entries, lambda entry: entry[:2]).items():
        latest = max(
            releases, key=lambda entry: (entry[4] is not None, entry[4] or 0, entry[2])
        )
        yield *artifact, len(releases), *latest[2:]


def _find_format_problem(message):
    if not isinstance(message.value, dict):
        return "unreadable"
    if message.key is None:
        return "no_key"
    sides = [topic for topic in OPPOSITE_TOPIC if topic in message.value]
    if len(sides) != (1 if message.topic == DELAY_TOPIC else 2):
        return "wrong_sides"
    expected_error = f"Missing information from {OPPOSITE_TOPIC[sides[0]]}"
    if len(sides) == 1 and message.value.get("error") != expected_error:
        return "wrong_error"
    if any(
        build_composite_key(message.value[side], PATHS[side]) != message.key
        for side in sides
    ):
        return "key_mismatch"
    return None


def published_message_check(tables):
    for m in _deduplicate_messages(tables):
        if m.topic in (JOINED_TOPIC, DELAY_TOPIC) and _find_format_problem(m):
            yield m.topic, m.partition_no, m.offset, _find_format_problem(m), m.key


def state_output_reconciliation(tables):
    joins = _group_messages_by_key(tables, JOINED_TOPIC)
    states = {
        s.sync_key: "done" if s.join_done else "waiting"
        for s in tables.rows("saved_state")
    }
    for key in joins.keys() | states.keys():
        state = states.get(key, "absent")
        message_count = len(joins[key])
        version_count = len({m.raw for m in joins[key]})
        problems = {
            "never_published": state == "done" and message_count == 0,
            "not_marked_done": state != "done" and message_count > 0,
            "conflicting": version_count > 1,
        }
        if any(problems.values()):
            yield key, next(
                filter(problems.get, problems)
            ), state, message_count, version_count


def parse_line(line):
    """Parse an event log line into the ``Line`` fields from ``logged_ms`` on, or return None."""
    header, _, body = (line or "").partition("] - [")
    leading, (event, _, rest) = header[1:].split("] ["), body.partition("] [")
    key, *trailing = rest[:-1].rsplit("] [", 4)
    if not (
        header.startswith("[")
        and rest.endswith("]")
        and len(leading) == len(trailing) == 4
    ):
        return None
    (timestamp, level, _, _), (topic, event_time, duration, error) = leading, trailing
    numeric_match = re.fullmatch(r"(-?[0-9]+)i (-?[0-9]+)", f"{event_time} {duration}")
    if (
        event not in _EVENT_TYPES
        or not numeric_match
        or re.search(r"[\[\]]", "".join(leading + trailing))
    ):
        return None
    event_ms, duration_ms = map(int, numeric_match.groups())
    try:
        since_epoch = dt.datetime.strptime(
            timestamp, "%Y-%m-%d %H:%M:%S,%f"
        ) - dt.datetime(1970, 1, 1)
    except ValueError:
        return None
    if len(timestamp) != 23 or not is_long(event_ms) or not is_long(duration_ms):
        return None
    logged_ms = since_epoch // dt.timedelta(milliseconds=1)
    wait_ms = None if duration_ms == -1 else duration_ms
    return logged_ms, level.strip(" "), event, key, topic, event_ms, wait_ms, error


def log_events_parse(tables):
    parsed_lines = {
        (r.log_file, r.line_no): parse_line(r.line_text)
        for r in tables.rows("job_log_lines")
    }
    return [
        Line(*position, *fields) for position, fields in parsed_lines.items() if fields
    ]


def log_metrics_stream(tables):
    hourly_events = group_by(
        log_events_parse(tables),
        lambda e: (truncate_to_hour(e.logged_ms), e.event, e.topic),
    )
    for group, events in hourly_events.items():
        durations = [e.duration_ms for e in events if e.duration_ms is not None]
        error_count = sum(e.error != "NONE" for e in events)
        yield *group, len(events), error_count, len(durations), mean(durations), max(
            durations, default=None
        )


def lost_delay_notices(tables):
    notices = _group_messages_by_key(tables, DELAY_TOPIC)
    joins = _group_messages_by_key(tables, JOINED_TOPIC)
    delay_events = [
        e for e in log_events_parse(tables) if e.event == "DELAY" and e.topic != "NONE"
    ]
    for key, events in group_by(delay_events, lambda e: e.key).items():
        published_count, last_ms = len(notices[key]), max(e.logged_ms for e in events)
        if len(events) > published_count:
            joined_since = any(m.published_ms >= last_ms for m in joins[key])
            yield key, len(events), published_count, len(
                events
            ) - published_count, last_ms, joined_since


def sync_state_from_outputs(tables):
    outputs = (
        m
        for m in _deduplicate_messages(tables)
        if m.topic in (JOINED_TOPIC, DELAY_TOPIC)
    )
    for key, messages in group_by(
        (m for m in outputs if not _find_format_problem(m)), lambda m: m.key
    ).items():
        if joins := [m for m in messages if m.topic == JOINED_TOPIC]:
            yield key, True, None, None, joins[0].partition_no, joins[0].offset
        else:
            (topic,) = OPPOSITE_TOPIC.keys() & messages[-1].value.keys()
            value = (
                None
                if messages[-1].value[topic] is None
                else compact(messages[-1].value[topic])
            )
            yield key, False, topic, value, messages[-1].partition_no, messages[
                -1
            ].offset


def log_failure_entries(tables):
    lines = {(r.log_file, r.line_no): r.line_text for r in tables.rows("job_log_lines")}
    traces, entry_position = {}, None
    for position, line in sorted(lines.items()):
        if line is None or line.startswith("["):
            entry_position, traces[position] = position, []
        elif line and entry_position and entry_position[0] == position[0]:
            traces[entry_position].append(line)
    entry_pattern = re.compile(
        r"\[(.{23})\] \[([^][]*)\] \[[^][]*\] \[([^][]*)\] - (.*)", re.DOTALL
    )
    for position, trace in traces.items():
        if match := entry_pattern.fullmatch(lines[position] or ""):
            timestamp, level, logger, message = match.groups()
            parsed = parse_line(
                f"[{timestamp}] [{level}] [] [] - [JOIN] [] [] [0i] [0] []"
            )
            failure_levels = (
                ("ERROR",) if message.startswith("[") else ("ERROR", "WARN")
            )
            if parsed and (trace or parsed[1] in failure_levels):
                yield *position, *parsed[:2], logger, message, "\n".join(trace) or None
