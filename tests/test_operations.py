"""Tests across multiple batches and runs: batching, state migration, I/O cost, logs and recovery.

The adversarial and malformed records are synthetic test data.
"""

import datetime as dt
import json
import math
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from pairgate import OptionError, cli
from pairgate.jobs.backfill import backfill
from pairgate.jobs.deployments import launch_deployments
from pairgate.plans import downstream, intake, monitoring, sync_jobs
from pairgate.plans.releases import RELEASE_SYNC_OPTIONS
from pairgate.sources import batch_tables
from pairgate.sources.storage import short_lived
from pairgate.sources.tables import (
    BATCH_BYTES_SETTING,
    RECORD_SCHEMA,
    SCHEMAS,
    read_table,
    stream_files,
)
from pairgate.sources.topics import TopicFolderSink
from pairgate.streaming import clock
from pairgate.streaming.clock import (
    EMPTY_BATCH_STATS,
    WatermarkClock,
    PartitionTime,
    BatchStats,
)
from pairgate.streaming.job import SyncJob
from pairgate.streaming.runner import DEVELOPMENT
from tests.helpers import (
    NOON,
    NOON_MS,
    SIMPLE_OPTIONS,
    assert_same_rows,
    make_records_df,
    record,
    read_topic_messages,
)
from tests.model import jobs as jobs_model
from tests.model.joins import build_delay_message, build_joined_message
from tests.model.json_text import MALFORMED
from tests.model.tables import DELAY_TOPIC, HOUR_MS, JOINED_TOPIC

JOINED, LATE = SIMPLE_OPTIONS.targets
SLOWEST_PARTITION_CONFIG = replace(SIMPLE_OPTIONS, watermark_rule="slowest_partition")


@pytest.fixture
def topics(spark, tmp_path):
    return TopicFolderSink(spark, str(tmp_path / "topics"))


@pytest.fixture
def new_job(spark, tmp_path, topics):
    def build_job(options=SIMPLE_OPTIONS, name="state", **job_kwargs):
        return SyncJob(spark, options, topics, str(tmp_path / name), **job_kwargs)

    return build_job


def as_stream(spark, rows, input_dir):
    make_records_df(spark, rows).write.mode("append").parquet(str(input_dir))
    return stream_files(spark, str(input_dir), RECORD_SCHEMA)


def read_published_messages(topics, topic):
    columns = "unix_millis(event_ts)", "record_id", "STRING(record_value)"
    return topics.read(topic).selectExpr(*columns).collect()


@pytest.mark.parametrize("batches", [1, 4])
def test_output_is_independent_of_batch_size(spark, awkward, topics, tmp_path, batches):
    session = spark.newSession()
    capture_path = Path(awkward.folder, "topic_records.parquet")
    session.conf.set(
        BATCH_BYTES_SETTING, math.ceil(capture_path.stat().st_size / batches)
    )
    rows = sync_jobs.sync_job_stream(session, awkward.folder, str(tmp_path)).collect()

    assert topics.read(JOINED_TOPIC).select("batch_no").distinct().count() == batches
    assert_same_rows(rows, jobs_model.sync_job_stream(awkward))
    model = awkward.gate
    assert read_topic_messages(topics, JOINED_TOPIC) == sorted(
        build_joined_message(*p) for p in model.pairs.values()
    )
    notices = [
        (n.alarm_ms, n.trigger.id, build_delay_message(n.carried))
        for n in model.notices
    ]
    assert_same_rows(read_published_messages(topics, DELAY_TOPIC), notices)


def test_micro_batches_with_restart_match_backfill_output(spark, new_job, tmp_path):
    rng = random.Random(5)
    sides = rng.choices(["left", "right"], [3, 1], k=400)
    rows = [
        record(
            n, side, f"k{n // 8 + rng.randrange(25)}", n / 20 - rng.choice([0, 0, 1, 5])
        )
        for n, side in enumerate(sides)
    ]
    backfill_sink = TopicFolderSink(spark, str(tmp_path / "backfill"))
    with short_lived(spark):
        backfill(
            make_records_df(spark, rows),
            SIMPLE_OPTIONS,
            backfill_sink,
            str(tmp_path / "quarantine"),
        )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    job = new_job()
    for batch_no in range(20):
        job = new_job() if batch_no == 4 else job
        job.apply(
            make_records_df(spark, rows[20 * batch_no : 20 * batch_no + 20]), batch_no
        )

    for topic in SIMPLE_OPTIONS.targets:
        assert len(expected := read_published_messages(backfill_sink, topic)) > 40
        assert_same_rows(read_published_messages(job.sink, topic), expected)
    assert set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints
    assert len(list(Path(job.folder).glob("alarms/batch_*"))) <= 13


def test_restored_timer_fires_before_key_joins_in_same_batch(spark, new_job, topics):
    saved_state = [("k", False, "left", "{}", NOON, "5", [NOON_MS + HOUR_MS])]
    job = new_job()
    job.adopt(spark.createDataFrame(saved_state, SCHEMAS["saved_state"]))
    job.apply(
        make_records_df(
            spark, [record(1, "left", "clock", 3), record(2, "right", "k", 3)]
        ),
        0,
    )
    assert [
        [row[1] for row in read_published_messages(topics, topic)]
        for topic in (LATE, JOINED)
    ] == [[1], [2]]


def test_oversized_json_joins_and_crafted_invalid_json_is_quarantined(
    spark, new_job, topics
):
    nested_json = "[" * 5_000 + "]" * 5_000
    long_name_json = '{"' + "n" * 60_000 + '":1}'
    values = [
        f'{{"id":"{n}","extra":{extra}}}'
        for n, extra in enumerate([nested_json, long_name_json, "0"])
    ]
    rows = [record(n, "left", raw=value.encode()) for n, value in enumerate(values)]
    rows[2] = (*rows[2][:6], b'{"n":' + b"7" * 1_200 + b"}", rows[2][7])
    rows += [record(3, "left", raw=b'{"id":"3","text.length":38} not json }')]
    job = new_job(replace(SIMPLE_OPTIONS, quarantine=True, enable_delay=False))
    job.apply(
        make_records_df(
            spark, rows + [record(10 + n, "right", str(n)) for n in range(4)]
        ),
        0,
    )

    assert read_topic_messages(topics, JOINED) == [
        f'{{"key":"{n}","left":{value},"right":{{"of":{{"id":"{n}"}},"n":1{n}}}}}'
        for n, value in enumerate(values)
    ]
    assert job.quarantine.read().select("record_id").collect() == [(3,)]


def test_state_migration_with_same_topics_emits_each_join_exactly_once(
    spark, given, tmp_path
):
    capture_df = read_table(spark, given.folder, "topic_records")
    before_cutover = col("received_at") < dt.datetime(2024, 3, 7, tzinfo=dt.UTC)
    runs = {
        "first": (before_cutover, f"--save_to={tmp_path}/saved"),
        "second": (
            ~before_cutover,
            f"--saved_state={tmp_path}/saved/saved_state.parquet",
        ),
    }
    for name, (predicate, state_arg) in runs.items():
        capture_df.filter(predicate).write.parquet(f"{tmp_path}/{name}/capture")
        argv = [
            *(
                "--topic_one=repo.out",
                f"--topic_one_keys={','.join(RELEASE_SYNC_OPTIONS.topic_one_keys)}",
            ),
            *(
                "--topic_two=meta.out",
                f"--topic_two_keys={','.join(RELEASE_SYNC_OPTIONS.topic_two_keys)}",
            ),
            *("-o=output", "--delay_topic=delay", "-w=3600", "--enable_delay=false"),
            *(
                f"--capture={tmp_path}/{name}/capture",
                f"--state_folder={tmp_path}/{name}",
            ),
            *(f"--topic_folder={tmp_path}", "--quarantine", "--bounded", state_arg),
        ]
        cli.run(spark, *cli.parse_arguments(argv))

    topics = TopicFolderSink(
        spark, str(tmp_path), f"{RELEASE_SYNC_OPTIONS.state_name}_stream"
    )
    joined = topics.read(JOINED_TOPIC).select("sync_key", "run_id").collect()
    assert sorted(key for key, _ in joined) == sorted(given.gate.pairs)
    assert len({run_id for _, run_id in joined}) == 2


def test_resetting_only_checkpoint_or_only_state_raises(spark, new_job, tmp_path):
    options = replace(SIMPLE_OPTIONS, enable_delay=False)
    stream_df = as_stream(spark, [record(1, "left", "a")], tmp_path / "in")
    job = new_job(options)
    job.run(stream_df)
    for subpath in ("stream", "finished"):
        backup_path = Path(job.folder, subpath).rename(tmp_path / "aside")
        with pytest.raises(OptionError, match="does not belong to the state"):
            new_job(options).run(stream_df)
        backup_path.rename(Path(job.folder, subpath))


def test_small_batch_io_does_not_scale_with_state_size(
    spark, tmp_path, topics, monkeypatch
):
    monkeypatch.setattr(batch_tables, "BUCKET_ROWS", 2_000)
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )

    def get_io_bytes():
        return [
            storage_stats.get("file").getLong(name)
            for name in ("bytesRead", "bytesWritten")
        ]

    def measure_batch_io(num_keys):
        job = SyncJob(
            session, SIMPLE_OPTIONS, topics, str(tmp_path / f"state_{num_keys}")
        )
        job.adopt(
            session.range(num_keys).selectExpr(
                "STRING(id) AS sync_key",
                "false AS join_done",
                "'left' AS stored_topic",
                "to_json(struct(sha2(STRING(id), 512))) AS stored_value",
                "timestamp_millis(0) AS stored_event_ts",
                "'0' AS state_timestamp",
                f"array({NOON_MS} + id * 997) AS alarm_times",
            )
        )
        job.apply(make_records_df(session, [record(1, "left", "clock")]), 0)
        baseline_bytes = get_io_bytes()
        job.apply(
            make_records_df(
                session, [record(2, "right", "7"), record(3, "left", "new")]
            ),
            1,
        )
        return [after - before for after, before in zip(get_io_bytes(), baseline_bytes)]

    small_state_io = measure_batch_io(12_000)
    large_state_io = measure_batch_io(120_000)
    assert (
        large_state_io[0] < 1.5 * small_state_io[0]
        and large_state_io[1] < 1.5 * small_state_io[1]
    )
    assert len(read_topic_messages(topics, JOINED)) == 2


def test_unseen_partitions_block_watermark_until_idle_timeout():
    def make_stats(received_s, event_hours):
        return BatchStats(
            1,
            {"0/left": PartitionTime(received_s * 1_000_000, 0, event_hours * HOUR_MS)},
            {},
        )

    blocked_clock = (
        WatermarkClock()
        .advance(make_stats(0, 1), SLOWEST_PARTITION_CONFIG)
        .advance(make_stats(59, 9), SLOWEST_PARTITION_CONFIG)
    )
    assert blocked_clock.watermark_ms is None
    assert (
        blocked_clock.advance(make_stats(60, 9), SLOWEST_PARTITION_CONFIG).watermark_ms
        == 8 * HOUR_MS - 1
    )
    assert (
        blocked_clock.advance(
            EMPTY_BATCH_STATS, SLOWEST_PARTITION_CONFIG, quiet_s=1
        ).watermark_ms
        == 8 * HOUR_MS - 1
    )


def expected_slowest_partition_notices(rows):
    """Yield the key, timer timestamp and triggering record ID of each expected delay notice.

    Replays ``rows`` one record at a time under ``SLOWEST_PARTITION_CONFIG``.
    """
    last_seen, max_event_ms, first_topic_by_key, joined_keys, timers, watermark = (
        {},
        {},
        {},
        set(),
        set(),
        -math.inf,
    )
    for record_id, topic, partition, _, event_ts, received_at, _, raw in rows:
        value = json.loads(raw)
        event_ms = round(event_ts.timestamp() * 1000)
        key = value.get("of", value)["id"]
        if first_topic_by_key.setdefault(key, topic) != topic:
            joined_keys.add(key)
        timers.add((key, event_ms + SLOWEST_PARTITION_CONFIG.window_ms))
        last_seen |= {row[1:3]: received_at for row in rows if row[5] == received_at}
        max_event_ms[topic, partition] = max(
            event_ms, max_event_ms.get((topic, partition), event_ms)
        )
        idle_cutoff = received_at - dt.timedelta(
            seconds=SLOWEST_PARTITION_CONFIG.idle_seconds
        )
        if rows[0][5] <= idle_cutoff:
            active_times = (
                max_event_ms.get(tp, -math.inf)
                for tp in last_seen
                if last_seen[tp] >= idle_cutoff
            )
            watermark = max(
                watermark, min(active_times) - SLOWEST_PARTITION_CONFIG.watermark_lag_ms
            )
        expired_timers = {timer for timer in timers if timer[1] <= watermark}
        timers -= expired_timers
        yield from (
            (*timer, record_id)
            for timer in expired_timers
            if timer[0] not in joined_keys
        )


@pytest.mark.parametrize(("batches", "band"), [(1, 32), (3, 4)])
def test_slowest_partition_watermark_fires_timers_at_expected_record(
    spark, new_job, sliced, monkeypatch, batches, band
):
    monkeypatch.setattr(clock, "PARTITIONS_PER_BAND", band, raising=False)
    rng = random.Random(3)
    rows = []
    received_at = NOON
    for n in range(180):
        received_at += dt.timedelta(
            seconds=0 if n % 3 else rng.choice([5, 20, 30, 60, 90])
        )
        side = rng.choice(["left", "right"])
        key = f"k{n // 6 + rng.randrange(25)}"
        hours = n / 4 - rng.choice([0, 0, 1, 9])
        rows.append(
            record(
                n, side, key, hours, partition_no=rng.randrange(3), received=received_at
            )
        )
    job = new_job(SLOWEST_PARTITION_CONFIG)
    batch_size = len(rows) // batches
    for batch_no in range(batches):
        job.apply(
            make_records_df(
                spark, rows[batch_size * batch_no : batch_size * (batch_no + 1)]
            ),
            batch_no,
        )

    delays_df = (
        job.events.read()
        .filter("event = 'DELAY'")
        .select("sync_key", "alarm_ms", "record_id")
    )
    assert len(expected := list(expected_slowest_partition_notices(rows))) > 40
    assert_same_rows(delays_df.collect(), expected)


def test_live_job_log_is_independent_of_shuffled_file_batching(spark, given, tmp_path):
    capture_path = tmp_path / "topic_records.parquet"
    logs = []
    read_table(spark, given.folder, "topic_records").repartition(8).write.parquet(
        str(capture_path)
    )
    total_bytes = sum(path.stat().st_size for path in capture_path.iterdir())
    for num_batches in (1, 4):
        session = spark.newSession()
        session.conf.set(BATCH_BYTES_SETTING, math.ceil(total_bytes / num_batches))
        logs.append(sync_jobs.sync_job_live_broker(session, str(tmp_path)).collect())

    assert_same_rows(*([row[:-1] for row in log] for log in logs))
    assert [len({row.batch_no for row in log}) for log in logs] == [1, 4]
    delayed_keys = {row.sync_key for row in logs[0] if row.event == "DELAY"}
    assert delayed_keys & given.gate.pairs.keys()


def test_slow_partition_becomes_idle_without_new_records(
    spark, new_job, topics, tmp_path
):
    job = new_job(SLOWEST_PARTITION_CONFIG)
    input_dir = tmp_path / "in"
    job.run(
        as_stream(
            spark, [record(1, "left", "k"), record(2, "right", "fast", 9)], input_dir
        )
    )
    job.pass_time(30)
    assert read_topic_messages(topics, LATE) == []
    job.pass_time(60)
    assert [
        json.loads(message)["key"] for message in read_topic_messages(topics, LATE)
    ] == ["k"]
    job.run(as_stream(spark, [record(99, "right", "k", 9)], input_dir))
    assert (
        len(read_topic_messages(topics, LATE)),
        len(read_topic_messages(topics, JOINED)),
    ) == (1, 1)


def test_unbounded_run_advances_idle_time_automatically(
    spark, new_job, topics, tmp_path
):
    job = new_job(replace(SLOWEST_PARTITION_CONFIG, idle_seconds=2))
    original_pass_time = job.pass_time

    def stop_after_first_notice(quiet_s):
        original_pass_time(quiet_s)
        if read_topic_messages(topics, LATE) or quiet_s > 30:
            for query in spark.streams.active:
                query.stop()

    job.pass_time = stop_after_first_notice
    rows = [record(1, "left", "k"), record(2, "right", "fast", 9)]
    job.run(as_stream(spark, rows, tmp_path / "in"), DEVELOPMENT)
    assert [
        json.loads(message)["key"] for message in read_topic_messages(topics, LATE)
    ] == ["k"]


def test_monitoring_plans_read_job_log_and_committed_offsets(spark, new_job):
    job = new_job(replace(SIMPLE_OPTIONS, quarantine=True), monitored=True)
    rows = [
        record(1, "left", "k"),
        record(2, "left", "k", 0.5),
        record(3, "right", "k", 1),
    ]
    rows += [
        record(4, "stray", "x"),
        record(5, "left", "clock", 9),
        record(6, "left", raw=b"{"),
    ]
    make_records_df(spark, [*rows, record(7, "left", "unread")]).write.parquet(
        f"{job.folder}/topic_records.parquet"
    )
    job.apply(make_records_df(spark, rows[:3]), 0)
    job.apply(make_records_df(spark, rows[3:]), 1)

    lines = [
        line
        for (line,) in spark.read.text(job.text_log.folder).select("value").collect()
    ]
    assert (
        sum(line.endswith("[DELAY] [k] [NONE] [0i] [-1] [NONE]") for line in lines) == 1
    )
    assert sum("[Keying] - [INCOMING] [NONE] [stray]" in line for line in lines) == 1
    assert monitoring.log_events_parse(spark, job.folder).count() == len(lines) == 8
    metrics_df = monitoring.log_metrics_stream(spark, job.folder)
    assert sum(row.events for row in metrics_df.collect()) == 8
    lag_df = intake.consumer_lag(spark, job.folder).select(
        "topic", "committed_offset", "unread"
    )
    assert sorted(lag_df.collect()) == [("left", 7, 1), ("right", 4, 0)]


def test_only_deployments_with_delay_enabled_emit_notices(spark, tmp_path):
    deployments = [
        (name, "left", "right", "id", "of.id", name, None, 60, "late", enabled)
        for name, enabled in {"loud": True, "quiet": False}.items()
    ]
    stream_df = as_stream(
        spark, [record(1, "left", "k"), record(2, "left", "j", 9)], tmp_path / "in"
    )
    launch_deployments(
        spark.createDataFrame(deployments, SCHEMAS["sync_deployments"]),
        [stream_df],
        str(tmp_path),
    )
    sinks = (
        TopicFolderSink(spark, str(tmp_path / "topics"), name)
        for name in ("loud", "quiet")
    )
    assert [len(read_topic_messages(sink, LATE)) for sink in sinks] == [1, 0]


def test_joins_only_job_leaves_delay_topic_empty(spark, awkward, topics, tmp_path):
    assert sync_jobs.sync_job_joins_only(spark, awkward.folder, str(tmp_path)).count()
    assert read_topic_messages(topics, sync_jobs.TERMS_SYNC_OPTIONS.delay_target) == []


def test_bounded_replay_persists_returned_state(spark, awkward, tmp_path):
    result_df = sync_jobs.sync_job_bounded_replay(spark, awkward.folder, str(tmp_path))
    saved_df = spark.read.parquet(str(tmp_path / "rebuilt_state"))
    assert saved_df.dtypes == spark.createDataFrame([], SCHEMAS["saved_state"]).dtypes
    common_columns = "sync_key", "join_done", "stored_topic"
    assert_same_rows(
        saved_df.select(*common_columns).collect(),
        result_df.select(*common_columns).collect(),
    )


def test_redrive_is_idempotent_and_preserves_unrepaired_payloads(
    spark, awkward, topics, tmp_path
):
    for _ in range(2):
        rows = sync_jobs.quarantine_redrive(
            spark, awkward.folder, str(tmp_path)
        ).collect()
    assert_same_rows(rows, jobs_model.quarantine_redrive(awkward))
    expected = [
        *awkward.gate.pairs,
        *(row.sync_key for row in rows if row.outcome == "joined"),
    ]
    assert sorted(
        row.sync_key for row in topics.read(JOINED_TOPIC).collect()
    ) == sorted(expected)
    redrive_job = SyncJob(
        spark, RELEASE_SYNC_OPTIONS, topics, str(tmp_path / "redrive" / "state")
    )
    assert_same_rows(
        redrive_job.quarantine.read()
        .select("record_id", "record_key", "record_value")
        .collect(),
        (
            (r.id, r.raw_key, r.raw)
            for r in jobs_model.repair_quarantined_records(awkward)
            if r.value is MALFORMED
        ),
    )


def test_job_starts_from_state_rebuilt_from_outputs(spark, new_job, topics, tmp_path):
    def make_notice(offset, json_suffix):
        value = '{"key":"::","error":"Missing information from meta.out",' + json_suffix
        return DELAY_TOPIC, 0, offset, NOON, value.encode()

    messages = [make_notice(1, '"repo.out":1}'), make_notice(3, '"repo.out":')]
    messages += [
        make_notice(2, r'"repo.out":2, "repo.out": {"a": [1e23, "},"]}, "z":{}}')
    ] * 2
    published_df = spark.createDataFrame(messages, SCHEMAS["published_records"])
    published_df.write.parquet(str(tmp_path / "published_records.parquet"))
    (state,) = downstream.sync_state_from_outputs(
        spark, str(tmp_path), str(tmp_path)
    ).collect()
    assert state == ("::", False, "repo.out", '{"a":[1.0E23,"},"]}', 0, 2)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "record_offset", "problem"
    )
    assert quarantined_df.collect() == [(3, "unreadable")]

    job = new_job(RELEASE_SYNC_OPTIONS)
    job.adopt(read_table(spark, str(tmp_path), "saved_state"))
    job.apply(make_records_df(spark, [record(1, "meta.out", raw=b"{}")]), 0)
    expected_message = (
        '{"key":"::","repo.out":' + state.stored_value + ',"meta.out":{}}'
    )
    assert read_topic_messages(topics, JOINED_TOPIC) == [expected_message]
