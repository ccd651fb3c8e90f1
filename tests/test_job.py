"""End-to-end tests for the sync job: output messages, state, failure handling and recovery.

The malformed records are synthetic test data.
"""

import datetime as dt
import json
import random
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from pairgate import OptionError
from pairgate.jobs.backfill import backfill
from pairgate.jobs.daily import merge_days
from pairgate.jobs.rebuild import rebuild_state
from pairgate.operators.decode import triage_records
from pairgate.plans import downstream, sync_jobs
from pairgate.sources.tables import (
    BATCH_BYTES_SETTING,
    RECORD_SCHEMA,
    SCHEMAS,
    stream_files,
)
from pairgate.sources.topics import TopicFolderSink
from pairgate.streaming.job import SyncJob
from pairgate.streaming.runner import Schedule
from tests.helpers import (
    NOON,
    NOON_MS,
    SIMPLE_OPTIONS,
    assert_same_rows,
    make_records_df,
    record,
    read_topic_messages,
)
from tests.model import downstream as downstream_model
from tests.model.tables import HOUR_MS, JOINED_TOPIC

JOINED, LATE = SIMPLE_OPTIONS.targets


@pytest.fixture
def topics(spark, tmp_path):
    return TopicFolderSink(spark, str(tmp_path / "topics"))


@pytest.fixture
def new_job(spark, tmp_path, topics):
    def build_job(sink=topics, **overrides):
        return SyncJob(
            spark, replace(SIMPLE_OPTIONS, **overrides), sink, str(tmp_path / "state")
        )

    return build_job


def test_delayed_key_retains_state_and_joins_once(spark, new_job, topics):
    job = new_job()
    unmatched_rows = [
        record(1, "left", "k"),
        record(2, "left", "k", -1),
        record(3, "right", "clock", 3),
    ]
    job.apply(make_records_df(spark, unmatched_rows), 0)
    job.apply(
        make_records_df(
            spark, [record(4, "right", "k", -90), record(5, "left", "k", -90)]
        ),
        1,
    )

    notice = (
        '{"key":"k","error":"Missing information from right","left":{"id":"k","n":2}}'
    )
    assert read_topic_messages(topics, LATE) == [notice, notice]
    assert read_topic_messages(topics, JOINED) == [
        '{"key":"k","left":{"id":"k","n":2},"right":{"of":{"id":"k"},"n":4}}'
    ]
    events_df = (
        job.events.read().filter("event != 'INCOMING'").select("event", "duration_ms")
    )
    assert sorted(events_df.collect()) == [
        ("DELAY", 1000),
        ("DELAY", 1000),
        ("DUPLICATE", -1),
        ("DUPLICATE-OVERRIDE", 1000),
        ("JOIN", 2000),
    ]


def test_backfill_joins_matched_keys_and_reports_unmatched_keys(
    spark, topics, tmp_path
):
    rng, events = random.Random(7), []
    sides_by_hour = {
        -5: ["left"],
        -4: ["left", "right"],
        -3: ["right"],
        -2: ["right", "left"],
    }
    for hours, sides in sides_by_hour.items():
        events += [
            (side, f"{hours}/{n}", hours + rng.random())
            for side in sides
            for n in range(25)
        ]
    events += [("left", "now", 0), ("right", "also now", 0)]
    rows = [record(record_id, *event) for record_id, event in enumerate(events)]
    for _ in range(2):
        backfill(
            make_records_df(spark, rows),
            SIMPLE_OPTIONS,
            topics,
            str(tmp_path / "quarantine"),
        )

    for topic, expected_hours in ((JOINED, (-2, -4)), (LATE, (-3, -5))):
        keys = sorted(
            json.loads(message)["key"] for message in read_topic_messages(topics, topic)
        )
        assert keys == sorted(
            f"{hours}/{n}" for hours in expected_hours for n in range(25)
        )


@pytest.mark.parametrize(
    ("changes", "notices"),
    [({"enable_delay": False}, 0), ({"delay_policy": "latest_only"}, 1)],
)
def test_delay_options_suppress_notices(spark, new_job, topics, changes, notices):
    rows = [
        record(1, "left", "k"),
        record(2, "left", "k", -1),
        record(3, "right", "clock", 3),
    ]
    new_job(**changes).apply(make_records_df(spark, rows), 0)
    assert len(read_topic_messages(topics, LATE)) == notices


def test_slow_partition_blocks_timers_until_idle(spark, new_job, topics):
    job = new_job(watermark_rule="slowest_partition")
    job.apply(
        make_records_df(spark, [record(1, "left", "k"), record(2, "right", "fast", 9)]),
        0,
    )
    assert read_topic_messages(topics, LATE) == []
    job.apply(make_records_df(spark, [record(62, "right", "fast", 9)]), 1)
    assert [
        json.loads(message)["key"] for message in read_topic_messages(topics, LATE)
    ] == ["k"]


def test_failed_batch_is_retried_without_data_loss_or_duplicates(
    spark, new_job, topics, tmp_path
):
    class FailOnceSink:
        failed = False

        def publish(self, messages, topic, run_id, batch_no):
            topics.publish(messages, topic, run_id, batch_no)
            if batch_no == 1 and not self.failed:
                self.failed = True
                raise ConnectionError("lost after sending")

    sink = FailOnceSink()
    input_dir = str(tmp_path / "inbox")
    rows_per_run = [
        [record(1, "left", "a"), record(2, "left", "b"), record(3, "right", "b")],
        [record(4, "right", "a"), record(5, "right", "b"), record(6, "left", "b")],
        None,
    ]
    for rows in rows_per_run:
        if rows:
            make_records_df(spark, rows).write.mode("append").parquet(input_dir)
        job = new_job(sink, enable_delay=False)
        job.run(
            stream_files(spark, input_dir, RECORD_SCHEMA),
            Schedule(None, 1, restart_delay_s=0),
        )

    assert sink.failed
    joined_df = topics.read(JOINED).select(
        "sync_key", "carried_record_id", "record_id", "batch_no"
    )
    assert sorted(joined_df.collect()) == [("a", 1, 4, 1), ("b", 2, 3, 0)]
    offsets_df = job.commits().select("topic", "next_offset")
    assert sorted(offsets_df.collect()) == [("left", 7), ("right", 6)]
    assert (tmp_path / "state" / "left_right_sync").is_dir()
    with pytest.raises(OptionError, match="topic_one_keys"):
        new_job(topic_one_keys=("other",))


def test_malformed_record_fails_job_unless_quarantine_is_enabled(spark, new_job):
    records_df = make_records_df(
        spark, [record(1, "left", "k"), record(2, "right", raw=b"{'of': \xff")]
    )
    with pytest.raises(
        PySparkException, match="malformed_value: record 2 .topic right"
    ):
        new_job().apply(records_df, 0)
    job = new_job(quarantine=True)
    job.apply(records_df, 0)
    quarantined_rows = job.quarantine.read().select("record_value", "reason").collect()
    assert quarantined_rows == [(b"{'of': \xff", "malformed_value")]


def test_unexpected_topic_error_lists_actual_and_expected_topics(spark):
    with pytest.raises(
        PySparkException, match="unexpected_topic.*stray.*left or right"
    ):
        triage_records(
            make_records_df(spark, [record(1, "stray", "k")]),
            SIMPLE_OPTIONS.key_paths,
            False,
        ).collect()


def test_50_mb_message_is_joined_without_truncation(spark, new_job, topics):
    payload_expr = (
        'concat(\'{"id":"k","blob":"\', repeat(\'x\', 49990000 + record_id), \'"}\')'
    )
    records_df = make_records_df(
        spark, [record(0, "left", "k"), record(1, "right", "k")]
    ).selectExpr(
        "* EXCEPT (record_value)",
        f"IF(topic = 'left', CAST({payload_expr} AS BINARY), record_value) AS record_value",
    )
    job = new_job(enable_delay=False)
    for batch_no in (0, 1):
        job.apply(records_df.filter(f"record_id = {batch_no}"), batch_no)
    (message,) = read_topic_messages(topics, JOINED)
    assert len(json.loads(message)["left"]["blob"]) == 49_990_000


def test_restored_state_joins_records_and_fires_timers(spark, new_job, topics):
    saved_state = [
        ("done", True, None, None, None, None, [NOON_MS]),
        ("joins", False, "left", '{ "saved": 1.50 }', None, "5", [NOON_MS]),
        ("waits", False, "right", None, NOON, "5", [NOON_MS, NOON_MS + 99 * HOUR_MS]),
    ]
    job = new_job()
    job.adopt(spark.createDataFrame(saved_state, SCHEMAS["saved_state"]))
    rows = [
        record(1, "left", "done"),
        record(2, "right", "done"),
        record(3, "right", "joins", 2),
    ]
    job.apply(make_records_df(spark, rows), 0)

    assert read_topic_messages(topics, JOINED) == [
        '{"key":"joins","left":{"saved":1.5},"right":{"of":{"id":"joins"},"n":3}}'
    ]
    assert read_topic_messages(topics, LATE) == [
        '{"key":"waits","error":"Missing information from left","right":null}'
    ]
    assert sorted(
        job.export().select("sync_key", "join_done", "alarm_times").collect()
    ) == [
        ("done", True, None),
        ("joins", True, None),
        ("waits", False, [NOON_MS + 99 * HOUR_MS]),
    ]


def test_daily_merge_is_idempotent_and_matches_full_rebuild(spark, new_job, topics):
    tomorrow = NOON + dt.timedelta(days=1)
    first_day = [
        record(1, "left", "a"),
        record(2, "left", "b"),
        record(3, "left", "b", 1),
    ]
    second_day = [record(4, "right", "a", 2.5, received=tomorrow)]
    for cutoff_date, expected_batch in [
        (tomorrow.date(), 20240305),
        (None, 20240306),
        (None, 20240306),
    ]:
        job = new_job()
        merge_days(job, make_records_df(spark, first_day + second_day), cutoff_date)
        assert job.state.last_batch == expected_batch

    assert topics.read(JOINED).select("sync_key", "batch_no").collect() == [
        ("a", 20240306)
    ]
    _, rebuilt_df = rebuild_state(
        make_records_df(spark, first_day + second_day), SIMPLE_OPTIONS
    )
    assert sorted(job.export().collect()) == sorted(rebuilt_df.collect())
    assert rebuilt_df.dtypes == spark.createDataFrame([], SCHEMAS["saved_state"]).dtypes


@pytest.fixture
def small_batches(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "50000")
    return session


@pytest.mark.parametrize("name", ["published_joins_once", "release_catalog_upsert"])
def test_consumers_are_unaffected_by_batch_boundaries_and_reruns(
    small_batches, awkward, tmp_path, name
):
    small_batches.conf.set(BATCH_BYTES_SETTING, "15000")
    for _ in range(2):
        result_df = getattr(downstream, name)(
            small_batches, awkward.folder, str(tmp_path)
        )
        assert_same_rows(result_df.collect(), getattr(downstream_model, name)(awkward))
    assert len(list((tmp_path / "releases").glob("batch_no=*"))) >= 3


def test_chained_job_nests_upstream_message(spark, awkward, topics, tmp_path):
    sync_jobs.sync_job_three_topics(spark, awkward.folder, str(tmp_path))
    upstream_messages = [
        json.loads(text) for text in read_topic_messages(topics, JOINED_TOPIC)
    ]
    cleared_messages = [
        json.loads(text) for text in read_topic_messages(topics, "hub.cleared.out")
    ]
    assert cleared_messages
    for message in cleared_messages:
        assert message.keys() == {"key", JOINED_TOPIC, "license.out"}
        assert message[JOINED_TOPIC] in upstream_messages
