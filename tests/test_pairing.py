"""Tests for the set-based join, alarms and expiry against the record-at-a-time reference model.

The random input has densely clustered timestamps so that ties and boundary cases are common.
"""

import random
from dataclasses import replace

import pytest

from pairgate.operators import alarms
from pairgate.operators.expiry import expiring_pairs
from tests.helpers import SIMPLE_OPTIONS, assert_same_rows
from tests.model import joins
from tests.model.gate import LAG_MS, JoinModel
from tests.model.tables import Record

pytestmark = pytest.mark.usefixtures("sliced")


def generate_random_records(seed):
    rng = random.Random(seed)
    records = []
    for index, record_id in enumerate(rng.sample(range(900), 900)):
        key = rng.choice(["hot", str(index // 12), str(rng.randrange(150))])
        topic = (
            "left"
            if key == "hot" and index < 600
            else rng.choice(["left", "left", "right"])
        )
        event_ms = (index // 40 + rng.randrange(-4, 2)) * 3_600_000 + rng.randrange(
            -1, 2
        )
        received_us = index // 5 * 1_000_000 + rng.randrange(2)
        records.append(Record(record_id, topic, event_ms, received_us, fields=(key,)))
    return sorted(records, key=lambda r: (r.received_us, r.id))


def headers(spark, records):
    rows = sorted((r.id, r.key, r.topic, r.event_ms, r.received_us) for r in records)
    schema = (
        "record_id LONG, sync_key STRING, topic STRING, event_ms LONG, received_us LONG"
    )
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("window_s", [-7200, 0, 3600])
def test_decisions_and_notices_match_model(spark, window_s):
    records = generate_random_records(window_s)
    options = replace(SIMPLE_OPTIONS, window_time=window_s)
    model = JoinModel(window_s).replay(records)
    timeline_df = alarms.build_timeline(headers(spark, records), options).checkpoint()

    decisions_df = alarms.extract_decisions(timeline_df).selectExpr(
        "record_id", "decision", "IF(decision = 'dropped', NULL, previous.record_id)"
    )
    expected_decisions = (
        (r.id, decision, buffered and buffered.id)
        for r, decision, buffered in model.steps
    )
    assert_same_rows(decisions_df.collect(), expected_decisions)
    notices_df = alarms.extract_notices(timeline_df, options).select(
        "alarm_ms", "record_id", "carried.record_id"
    )
    assert_same_rows(
        notices_df.collect(),
        (
            (alarm_ms, source.id, buffered.id)
            for alarm_ms, source, buffered in model.notices
        ),
    )


def test_compare_windows_matches_individual_runs(spark):
    records = generate_random_records(5)
    windows_s = [-7200, 0, 3600, 36_000]
    expected = []
    for window_s in windows_s:
        model = JoinModel(window_s).replay(records)
        notified_keys = {notice.carried.key for notice in model.notices}
        recovered_keys = notified_keys & model.done
        unnotified_keys = model.waiting.keys() - notified_keys
        counts = map(
            len, (model.notices, notified_keys, recovered_keys, unnotified_keys)
        )
        expected.append((window_s, *counts))
    actual_df = alarms.compare_windows(headers(spark, records), windows_s, LAG_MS)
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("lifetime_s", [0, 2, 1000])
def test_join_with_state_ttl_matches_model(spark, lifetime_s):
    records = generate_random_records(lifetime_s)
    actual = expiring_pairs(headers(spark, records), lifetime_s).collect()
    assert_same_rows(actual, joins.join_pairs_with_ttl(records, lifetime_s))
