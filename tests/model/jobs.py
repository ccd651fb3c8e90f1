"""Expected rows for the plans that run the job end to end."""

import datetime as dt
from collections import Counter
from dataclasses import replace

from tests.model.gate import JoinModel
from tests.model.intake import committed_offsets
from tests.model.joins import alarm_outcomes, event_log
from tests.model.json_text import MALFORMED, parse, text
from tests.model.tables import (
    DELAY_TOPIC,
    JOINED_TOPIC,
    LICENSE,
    META,
    OPPOSITE_TOPIC,
    PATHS,
    REPO,
    Record,
    epoch_ms_to_date,
    group_by,
    truncate_to_hour,
)


def sync_job_stream(tables):
    model = tables.gate
    for key, (first, second) in model.pairs.items():
        yield JOINED_TOPIC, key, second.event_ms, first.topic, first.id, second.id
    yield from {
        (DELAY_TOPIC, buffered.key, alarm_ms, buffered.topic, None, None)
        for alarm_ms, _, buffered in model.notices
        if buffered.key in model.waiting
    }


def sync_job_joins_only(tables):
    model = JoinModel().replay(
        tables.keyed({topic: PATHS[topic][:2] for topic in (REPO, LICENSE)})
    )
    for key, (first, _) in model.pairs.items():
        ids = (model.paired(key, topic).id for topic in (REPO, LICENSE))
        yield key, "hub.terms.out", first.topic, *ids


def sync_job_restart(tables):
    for key, (first, second) in tables.gate.pairs.items():
        runs = [
            1 if str(epoch_ms_to_date(r.received_ms)) < "2024-03-07" else 2
            for r in (first, second)
        ]
        yield key, first.id, second.id, runs[1], runs == [1, 2]


def sync_job_backfill(tables):
    for key, (first, second) in tables.gate.pairs.items():
        yield JOINED_TOPIC, key, second.event_ms, second.id, first.id
    for alarm_ms, trigger, buffered in tables.gate.notices:
        yield DELAY_TOPIC, buffered.key, alarm_ms, trigger.id, buffered.id


def replay_from_saved_state(tables):
    model = JoinModel()
    for state in tables.rows("saved_state"):
        if state.join_done:
            model.done.add(state.sync_key)
        elif state.stored_topic in OPPOSITE_TOPIC:
            event_ms = state.stored_event_ts and state.stored_event_ts // 1000
            buffered = Record(
                None, state.stored_topic, event_ms, value=parse(state.stored_value)
            )
            model.waiting[state.sync_key] = replace(buffered, fields=(state.sync_key,))
    return model.replay(tables.sides)


def sync_job_resume_state(tables):
    for key, (first, second) in replay_from_saved_state(tables).pairs.items():
        yield key, first.topic, first.id, first.event_ms, first.id is None, second.id


def _split_at_commits(tables):
    committed = committed_offsets(tables)

    def is_consumed(r):
        next_offset = committed.get(
            ("hub.repo.out.meta.out.sync", r.topic, r.partition_no)
        )
        return next_offset is not None and r.offset < next_offset

    split = group_by(tables.sides, is_consumed)
    return split[True], split[False]


def sync_job_from_commits(tables):
    consumed_model, unread_model = (
        JoinModel().replay(records) for records in _split_at_commits(tables)
    )
    for key, (first, second) in unread_model.pairs.items():
        yield key, first.id, second.id, key in consumed_model.done


def _get_stored_record_ref(model, key):
    buffered = model.waiting.get(key)
    return buffered and buffered.topic, buffered and buffered.id


def sync_job_bounded_replay(tables):
    consumed, _ = _split_at_commits(tables)
    model = JoinModel().replay(consumed)
    for key, record_count in Counter(r.key for r in consumed).items():
        yield key, key in model.done, record_count, *_get_stored_record_ref(model, key)


def sync_state_daily_merge(tables):
    model = tables.gate
    latest_updates = {
        r.key: r for r, decision, _ in model.steps if decision != "dropped"
    }
    for key, r in latest_updates.items():
        yield key, key in model.done, *_get_stored_record_ref(
            model, key
        ), epoch_ms_to_date(r.received_ms)


def sync_job_three_topics(tables):
    release_model = tables.gate
    completing_ids = {second.id for _, second in tables.gate.pairs.values()}
    candidates = [
        r for r in tables.keyed(PATHS) if r.topic == LICENSE or r.id in completing_ids
    ]
    topic_by_id = {r.id: r.topic for r in candidates}
    inputs = (
        r if r.topic == LICENSE else replace(r, topic=JOINED_TOPIC) for r in candidates
    )
    model = JoinModel().replay(inputs)
    for key, (_, last) in model.pairs.items():
        matched = (
            release_model.paired(key, REPO),
            release_model.paired(key, META),
            model.paired(key, LICENSE),
        )
        yield key, *(r.id for r in matched), topic_by_id[last.id]


def sync_jobs_from_options(tables):
    for job in tables.rows("sync_deployments"):
        required = [
            value for name, value in vars(job).items() if name != "topic_prefix"
        ]
        if None in required or "" in required or job.topic_one == job.topic_two:
            yield job.job_name, "", True, None, None, None
            continue
        key_paths = {
            job.topic_one: job.topic_one_keys.split(","),
            job.topic_two: job.topic_two_keys.split(","),
        }
        prefix = "hub" if job.topic_prefix is None else job.topic_prefix
        for key, (first, second) in (
            JoinModel().replay(tables.keyed(key_paths)).pairs.items()
        ):
            yield job.job_name, key, False, f"{prefix}.{job.output_topic}.out", first.id, second.id


def delay_stream(tables):
    model = JoinModel()
    daily_records = group_by(tables.sides, lambda r: epoch_ms_to_date(r.received_ms))
    for batch_no, batch in enumerate([*daily_records.values(), []], 1):
        watermark = model.watermark
        for r in batch:
            model.take(r)
        model.fire(watermark, batch_no)
    for alarm_ms, batch_no, buffered in model.notices:
        yield buffered.key, alarm_ms, batch_no, OPPOSITE_TOPIC[
            buffered.topic
        ], buffered.id


def decision_counts_stream(tables):
    hourly_steps = group_by(
        tables.gate.steps,
        lambda s: (s.record.topic, truncate_to_hour(s.record.event_ms)),
    )
    for group, steps in hourly_steps.items():
        counts = Counter(step.decision for step in steps)
        decisions = "stored", "replaced", "joined", "dropped"
        yield *group, len(steps), *(counts[decision] for decision in decisions)


def sync_job_text_log(tables):
    records_by_id = {r.id: r for r in tables.records}

    def build_log_row(record_id, level, logger, *fields):
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(
            milliseconds=records_by_id[record_id].received_ms
        )
        header = f"[{ts:%Y-%m-%d %H:%M:%S},{ts.microsecond // 1000:03}] [{level} ] [match-task]"
        return (
            record_id,
            f"{header} [{logger}] - "
            + "[{}] [{}] [{}] [{}i] [{}] [{}]".format(*fields),
        )

    for event, record_id, key, _, *rest in event_log(tables):
        level = "WARN" if event == "DUPLICATE-OVERRIDE" else "INFO"
        yield build_log_row(record_id, level, "Matcher", event, key, *rest)
    for key, _, _, trigger_id in {
        row[1:] for row in alarm_outcomes(tables) if row[3] == "stale"
    }:
        yield build_log_row(
            trigger_id, "WARN", "Matcher", "DELAY", key, "NONE", 0, -1, "NONE"
        )
    for r in tables.records:
        if r.topic not in OPPOSITE_TOPIC and not r.fault:
            fields = "INCOMING", "NONE", r.topic, r.event_ms, -1, "JobException"
            yield build_log_row(r.id, "INFO", "Keying", *fields)


def sync_job_offset_commits(tables):
    records = [r for r in tables.records if r.topic in OPPOSITE_TOPIC]
    completing_ids = {second.id for _, second in tables.gate.pairs.values()}
    for batch_no, day in enumerate(
        group_by(records, lambda r: epoch_ms_to_date(r.received_ms)), 1
    ):
        for partition, partition_records in group_by(
            records, lambda r: (r.topic, r.partition_no)
        ).items():
            if consumed := [
                r for r in partition_records if epoch_ms_to_date(r.received_ms) <= day
            ]:
                next_offset = max(r.offset for r in consumed) + 1
                join_count = sum(r.id in completing_ids for r in consumed)
                lag = len(
                    {r.offset for r in partition_records if r.offset >= next_offset}
                )
                yield "hub.repo.out.meta.out.sync", batch_no, *partition, next_offset, join_count, lag


def repair_quarantined_records(tables):
    """Yield quarantined records with their key fields, reparsing non-UTF-8 values as Latin-1."""
    for r in tables.records:
        if r.topic in OPPOSITE_TOPIC and r.fault:
            is_utf8 = r.raw is None or r.raw.decode(errors="ignore").encode() == r.raw
            value = r.value if is_utf8 else parse(r.raw.decode("latin-1"))
            yield replace(
                r, value=value, fields=tuple(text(value, p) for p in PATHS[r.topic])
            )


def quarantine_redrive(tables):
    model = JoinModel().replay(tables.sides)
    for r in repair_quarantined_records(tables):
        if r.value is MALFORMED:
            yield r.id, r.topic, None, "unmended", None
        else:
            model.take(r)
            _, decision, buffered = model.steps[-1]
            yield r.id, r.topic, r.key, decision, buffered and buffered.id
