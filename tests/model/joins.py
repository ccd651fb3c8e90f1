"""Expected rows for the plans covering the join, its timers, monitoring and dependencies."""

from collections import Counter, namedtuple
from itertools import pairwise

from tests.model.gate import LAG_MS, JoinModel
from tests.model.json_text import (
    at,
    compact,
    is_long,
    build_composite_key,
    get_list,
    parse,
    text,
)
from tests.model.tables import (
    HOUR_MS,
    JOINED_TOPIC,
    META,
    OPPOSITE_TOPIC,
    REPO,
    Record,
    epoch_ms_to_date,
    group_by,
    truncate_to_hour,
    mean,
    percentile,
)

Event = namedtuple(
    "Event", "event record_id key alarm_ms topic event_ms duration_ms error"
)


def build_joined_message(first, second):
    return compact(
        {"key": first.key, first.topic: first.value, second.topic: second.value}
    )


def build_delay_message(record):
    error = f"Missing information from {OPPOSITE_TOPIC[record.topic]}"
    return compact({"key": record.key, "error": error, record.topic: record.value})


def first_pair_join(tables):
    for key, (first, second) in tables.gate.pairs.items():
        yield key, first.topic, first.id, second.topic, second.id, second.event_ms - first.event_ms


def first_pair_join_by_offset(tables):
    by_position = group_by(
        tables.sides, lambda r: (r.topic == META, r.partition_no, r.offset)
    )
    model = JoinModel().replay(
        min(by_position[position], key=lambda r: r.id)
        for position in sorted(by_position)
    )
    counts = Counter((step.record.key, step.decision) for step in model.steps)
    for key, (repo, meta) in model.pairs.items():
        yield key, repo.id, meta.id, counts[key, "replaced"], counts[key, "dropped"]


def join_pairs_with_ttl(records, ttl_s):
    for key, key_records in group_by(records, lambda r: r.key).items():
        buffered = None
        is_joined = False
        updated_us = None
        join_count = 0
        for r in key_records:
            if (
                updated_us is not None
                and r.received_us - updated_us > ttl_s * 1_000_000
            ):
                buffered, is_joined = None, False
            if is_joined:
                continue
            if buffered is not None and buffered.topic != r.topic:
                is_joined, join_count = True, join_count + 1
                yield key, join_count, buffered.id, r.id
            buffered, updated_us = r, r.received_us


def first_pair_join_expiring(tables):
    return join_pairs_with_ttl(tables.sides, 24 * 3600)


def joined_envelope_json(tables):
    return [
        (key, JOINED_TOPIC, build_joined_message(*pair))
        for key, pair in tables.gate.pairs.items()
    ]


def dropped_after_join(tables):
    for r, decision, _ in tables.gate.steps:
        if decision == "dropped":
            matched = tables.gate.paired(r.key, r.topic)
            second = tables.gate.pairs[r.key][1]
            is_redelivery = (r.partition_no, r.offset) == (
                matched.partition_no,
                matched.offset,
            )
            since_join_ms = r.event_ms - second.event_ms
            yield r.id, r.key, r.topic, matched.id, r.raw == matched.raw, is_redelivery, since_join_ms


def override_audit(tables):
    for r, decision, buffered in tables.gate.steps:
        if decision == "replaced":
            yield r.id, r.key, r.topic, buffered.id, r.event_ms - buffered.event_ms, r.raw == buffered.raw


def unmatched_keys(tables):
    records_by_key = group_by(tables.sides, lambda r: r.key)
    for key, buffered in tables.gate.waiting.items():
        oldest_ms = min(r.event_ms for r in records_by_key[key])
        is_overdue = oldest_ms + HOUR_MS <= tables.gate.watermark
        yield key, buffered.topic, OPPOSITE_TOPIC[buffered.topic], len(
            records_by_key[key]
        ), buffered.id, oldest_ms, is_overdue


def click_purchase_sync(tables):
    events = [
        e
        for e in tables.rows("events")
        if e.event_type in ("click", "purchase") and e.ts is not None
    ]
    model = JoinModel()
    for e in sorted(events, key=lambda e: (e.ts, e.event_id, e.event_type)):
        fields = "" if e.user_id is None else str(e.user_id), text(parse(e.props), "k")
        model.take(Record(e.event_id, e.event_type, 0, received_us=e.ts, fields=fields))
    for key, (first, second) in model.pairs.items():
        yield key, first.topic, first.id, second.id, second.received_us - first.received_us


def order_line_sync(tables):
    rows = [(o.o_orderdate, 0, "order", o.o_orderkey) for o in tables.rows("orders")]
    rows += [
        (line.l_shipdate, 1, "line", line.l_orderkey)
        for line in tables.rows("lineitem")
    ]
    model = JoinModel()
    for timestamp_us, _, side, key in sorted(row for row in rows if row[0] is not None):
        model.take(Record(None, side, 0, received_us=timestamp_us, fields=(str(key),)))
    for key, steps in group_by(model.steps, lambda step: step.record.key).items():
        pair = model.pairs.get(key)
        counts = Counter(step.decision for step in steps)
        wait_s = pair and (pair[1].received_us - pair[0].received_us) // 1_000_000
        first_side = steps[0].record.topic
        yield int(key), first_side, bool(pair), wait_s, counts["replaced"], counts[
            "dropped"
        ]


def _with_max_event_time(tables):
    """Yield each record and its decision with the maximum event time seen before it."""
    max_event_ms = None
    for step in tables.gate.steps:
        yield step.record, step.decision, max_event_ms
        max_event_ms = (
            step.record.event_ms
            if max_event_ms is None
            else max(max_event_ms, step.record.event_ms)
        )


def late_records_join(tables):
    for r, decision, max_event_ms in _with_max_event_time(tables):
        if max_event_ms is not None and r.event_ms <= max_event_ms - LAG_MS:
            yield r.id, r.key, r.topic, max_event_ms - LAG_MS - r.event_ms, decision


def watermark_steps(tables):
    steps = _with_max_event_time(tables)
    advances = [
        (r, max_event_ms)
        for r, _, max_event_ms in steps
        if max_event_ms is None or r.event_ms > max_event_ms
    ]
    for step_no, (r, max_event_ms) in enumerate(advances, 1):
        advance_ms = None if max_event_ms is None else r.event_ms - max_event_ms
        yield r.id, r.topic, step_no, r.event_ms - LAG_MS, advance_ms


def out_of_orderness_sweep(tables):
    for topic, steps in group_by(
        _with_max_event_time(tables), lambda step: step[0].topic
    ).items():
        lags = [
            0 if max_event_ms is None else max(max_event_ms - r.event_ms, 0)
            for r, _, max_event_ms in steps
        ]
        for bound_s in (0, 60, 900, 3600, 21600, 86400):
            late_count = sum(lag > bound_s * 1000 for lag in lags)
            yield topic, bound_s, len(lags), late_count, late_count / len(lags), max(
                lags
            )


def idle_partition_watermarks(tables):
    watermarks, min_watermarks = {}, []
    for minute, records in group_by(
        tables.sides, lambda r: r.received_ms // 60_000
    ).items():
        active_partitions = group_by(records, lambda r: (r.topic, r.partition_no))
        for partition, partition_records in active_partitions.items():
            watermark = max(r.event_ms for r in partition_records) - LAG_MS
            watermarks[partition] = max(watermark, watermarks.get(partition, watermark))
        min_watermarks.append(
            min(watermarks[partition] for partition in active_partitions)
        )
        skew_ms = max(watermarks.values()) - max(min_watermarks)
        yield minute * 60_000, len(active_partitions), min_watermarks[-1], max(
            min_watermarks
        ), skew_ms


def alarm_outcomes(tables):
    model = tables.gate
    fired = {firing.set_by: firing for firing in model.firings}
    for r in (
        step.record for step in model.steps if step.decision in ("stored", "replaced")
    ):
        if r in fired and fired[r].carried is not None:
            outcome = "fired", fired[r].trigger.id
        elif r.key in model.pairs and model.pairs[r.key][0].event_ms == r.event_ms:
            outcome = "cancelled", model.pairs[r.key][1].id
        else:
            outcome = (
                ("stale", fired[r].trigger.id) if r in fired else ("pending", None)
            )
        yield r.id, r.key, r.event_ms + HOUR_MS, *outcome


def delay_envelope_json(tables):
    for alarm_ms, trigger, buffered in tables.gate.notices:
        yield buffered.key, alarm_ms, trigger.id, build_delay_message(buffered)


def delay_latest_only(tables):
    for r, alarm_ms, trigger, buffered in tables.gate.firings:
        if buffered is r:
            yield r.id, r.key, alarm_ms, OPPOSITE_TOPIC[r.topic], trigger.id


def joined_after_delay(tables):
    for key, notices in group_by(
        tables.gate.notices, lambda notice: notice.carried.key
    ).items():
        if key in tables.gate.pairs:
            second = tables.gate.pairs[key][1]
            alarm_ms = min(n.alarm_ms for n in notices)
            yield key, second.topic, len(
                notices
            ), alarm_ms, second.id, second.event_ms - alarm_ms


def window_time_sweep(tables):
    for window_s in (180, 900, 3600, 14400, 86400):
        model = JoinModel(window_s).replay(tables.sides)
        delayed_keys = {notice.carried.key for notice in model.notices}
        recovered_keys = delayed_keys & model.done
        unreported_keys = model.waiting.keys() - delayed_keys
        yield window_s, len(model.notices), len(delayed_keys), len(recovered_keys), len(
            unreported_keys
        )


def event_log(tables):
    for r, decision, buffered in tables.gate.steps:
        incoming = Event("INCOMING", r.id, r.key, -1, r.topic, r.event_ms, -1, "NONE")
        yield incoming
        if decision == "dropped":
            yield incoming._replace(event="DUPLICATE", error="JoinAlreadyDoneException")
        elif decision != "stored":
            event_type = "JOIN" if decision == "joined" else "DUPLICATE-OVERRIDE"
            topic = "BOTH" if decision == "joined" else r.topic
            wait_ms = r.received_ms - buffered.received_ms
            yield incoming._replace(event=event_type, topic=topic, duration_ms=wait_ms)
    for alarm_ms, trigger, buffered in tables.gate.notices:
        wait_ms = trigger.received_ms - buffered.received_ms
        buffered_fields = buffered.topic, buffered.event_ms
        yield Event(
            "DELAY",
            trigger.id,
            buffered.key,
            alarm_ms,
            *buffered_fields,
            wait_ms,
            "NONE",
        )


def event_log_summary(tables):
    groups = group_by(
        event_log(tables), lambda e: (epoch_ms_to_date(e.event_ms), e.event, e.topic)
    )
    for group, events in groups.items():
        durations = [e.duration_ms for e in events]
        summary = (
            mean(durations),
            percentile(durations, 50),
            percentile(durations, 95),
            max(durations),
        )
        if group[1] in ("INCOMING", "DUPLICATE"):
            summary = [None] * 4
        yield *group, len(events), len({e.key for e in events}), *summary


def backlog_by_hour(tables):
    hourly_records = group_by(tables.sides, lambda r: truncate_to_hour(r.received_ms))
    model = JoinModel()
    for hour in range(
        min(hourly_records, default=1), max(hourly_records, default=0) + 1, HOUR_MS
    ):
        processed_count = len(model.steps)
        counts = Counter(
            step.decision
            for step in model.replay(hourly_records[hour]).steps[processed_count:]
        )
        backlog = Counter(r.topic for r in model.waiting.values())
        stored_bytes = sum(r.size for r in model.waiting.values())
        state = backlog[REPO], backlog[META], len(model.done), stored_bytes
        yield hour, counts["stored"], counts["joined"], *state


def group_sync_progress(tables):
    states = []
    for r in (step.record for step in tables.gate.steps if step.decision == "stored"):
        state = "joined" if r.key in tables.gate.done else r.topic
        levels = (
            ("artifact", *r.fields[:2]),
            ("group", r.fields[0], ""),
            ("all", "", ""),
        )
        states += [(level, state) for level in levels]
    for level, entries in group_by(states, lambda entry: entry[0]).items():
        counts = Counter(state for _, state in entries)
        join_rate = counts["joined"] / len(entries)
        yield *level, len(entries), counts["joined"], counts[REPO], counts[
            META
        ], join_rate


def hot_keys(tables):
    steps = group_by(tables.gate.steps, lambda step: step.record.key)
    for rank, key in enumerate(
        sorted(steps, key=lambda key: (-len(steps[key]), key))[:20], 1
    ):
        total_bytes = sum(step.record.size for step in steps[key])
        dropped = sum(step.decision == "dropped" for step in steps[key])
        yield key, rank, len(steps[key]), len(steps[key]) / len(
            tables.sides
        ), total_bytes, dropped


def topic_silences(tables):
    for topic in OPPOSITE_TOPIC:
        for start, end in pairwise(
            sorted({r.event_ms for r in tables.sides if r.topic == topic})
        ):
            if end - start > 1_800_000:
                opposite_records = (r for r in tables.sides if r.topic != topic)
                keys = [r.key for r in opposite_records if start < r.event_ms < end]
                yield topic, start, end, len(keys), len(set(keys))


def _parse_declared_dependencies(tables, key):
    value = tables.gate.paired(key, REPO).value
    for dependency in get_list(value, "input.payload.dependencyData.dependencies"):
        key_paths = ["groupId", "artifactId", "versionConstraints.0.lowerBound"]
        yield build_composite_key(dependency, key_paths), dependency


def _build_dependency_graph(tables):
    return {
        key: {target for target, _ in _parse_declared_dependencies(tables, key)}
        for key in tables.gate.pairs
    }


def synced_dependencies(tables):
    status = dict.fromkeys(tables.gate.waiting, "waiting")
    status |= dict.fromkeys(tables.gate.done, "joined")
    for key in tables.gate.pairs:
        for index, (target, dependency) in enumerate(
            _parse_declared_dependencies(tables, key)
        ):
            details = text(dependency, "scope"), at(dependency, "optional") is True
            yield key, index, target, *details, status.get(target, "unknown")


def synced_call_edges(tables):
    for key in tables.gate.pairs:
        graph = at(tables.gate.paired(key, META).value, "payload")
        internal_count = at(graph, "numInternalNodes")
        nodes = [node if is_long(node) else None for node in get_list(graph, "nodes")]
        internal_nodes = (
            nodes[: max(internal_count, 0)] if type(internal_count) is int else []
        )
        node_types = dict.fromkeys(nodes, "external") | dict.fromkeys(
            internal_nodes, "internal"
        )
        edges = [
            tuple(edge) for edge in get_list(graph, "edges") if isinstance(edge, list)
        ]
        calls = Counter(
            edge for edge in edges if len(edge) == 2 and all(map(is_long, edge))
        )
        for (caller, callee), call_count in calls.items():
            yield key, caller, callee, call_count, node_types.get(callee, "dangling")


def dependency_call_usage(tables):
    nodes_by_key = {}
    for key in tables.gate.pairs:
        graph = at(tables.gate.paired(key, META).value, "payload")
        internal_count = at(graph, "numInternalNodes")
        internal_nodes = (
            get_list(graph, "nodes")[: max(internal_count, 0)]
            if type(internal_count) is int
            else []
        )
        nodes_by_key[key] = set(filter(is_long, internal_nodes))
    edges = group_by(synced_call_edges(tables), lambda edge: (edge[0], edge[4]))
    for key, targets in _build_dependency_graph(tables).items():
        for target in targets - {key}:
            target_edges = [
                edge
                for edge in edges[key, "external"]
                if edge[2] in nodes_by_key.get(target, ())
            ]
            call_count = sum(edge[3] for edge in target_edges)
            caller_count = len({edge[1] for edge in target_edges})
            fallback_status = (
                "unused"
                if nodes_by_key[key] and nodes_by_key.get(target)
                else "unknown"
            )
            yield key, target, call_count, caller_count, (
                "called" if target_edges else fallback_status
            )


def shortest_path_lengths(dependencies, start):
    """Return the minimum hop count (at least one) to each node reachable from ``start``."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            target for key in frontier for target in dependencies.get(key, ())
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def waves(dependencies):
    """Return each node's topological level, omitting nodes that can reach a cycle."""
    levels = {}
    while ready := [
        n for n in dependencies if n not in levels and dependencies[n] <= levels.keys()
    ]:
        levels |= {
            n: 1 + max((levels[dep] for dep in dependencies[n]), default=-1)
            for n in ready
        }
    return levels


def _find_blocking_dependencies(tables):
    """Yield ``(key, hops, target)`` for each unmatched key reachable from a joined key."""
    dependencies = _build_dependency_graph(tables)
    for key in dependencies:
        for target, hops in shortest_path_lengths(dependencies, key).items():
            if target in tables.gate.waiting:
                yield key, hops, target


def blocked_releases(tables):
    return [
        min(rows)
        for rows in group_by(
            _find_blocking_dependencies(tables), lambda row: row[0]
        ).values()
    ]


def missing_release_impact(tables):
    dependents = group_by(_find_blocking_dependencies(tables), lambda row: row[2])
    for rank, key in enumerate(
        sorted(dependents, key=lambda key: (-len(dependents[key]), key)), 1
    ):
        direct_count = sum(hops == 1 for _, hops, _ in dependents[key])
        yield key, OPPOSITE_TOPIC[tables.gate.waiting[key].topic], direct_count, len(
            dependents[key]
        ), rank


def release_processing_order(tables):
    joined_graph = {
        key: deps & tables.gate.done
        for key, deps in _build_dependency_graph(tables).items()
    }
    levels = waves(joined_graph)
    return [(key, len(deps), levels.get(key)) for key, deps in joined_graph.items()]
