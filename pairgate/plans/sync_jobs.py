"""End-to-end plans for each deployment mode of the sync job.

These plans replay the captured topics in place of a broker. Each writes its messages to
``<output>/topics`` and its state to ``<output>/state``, then reads its result back from there.
"""

import datetime as dt
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_millis, when, zeroifnull

from pairgate.functions.keys import other_topic
from pairgate.jobs.backfill import backfill
from pairgate.jobs.daily import daily_state, merge_days
from pairgate.jobs.deployments import launch_deployments
from pairgate.jobs.rebuild import rebuild_state
from pairgate.jobs.redrive import mended
from pairgate.operators.balance import salted_join, ensure_parallelism
from pairgate.operators.decode import decode, keyed, filter_topics
from pairgate.operators.offsets import (
    PARTITION_COLUMNS,
    split_at_commits,
    with_unread_count,
)
from pairgate.operators.pairing import (
    JOINED,
    REPLACED,
    has_decision,
    aggregate_key_states,
)
from pairgate.options import SyncOptions
from pairgate.plans.releases import (
    LICENSE,
    RELEASE_PATHS,
    RELEASE_SYNC_OPTIONS,
    REPO,
    read_topic_records,
)
from pairgate.sources.batch_tables import AppendTable
from pairgate.sources.kafka import Kafka
from pairgate.sources.storage import child_path, resolve_output_folder
from pairgate.sources.tables import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    read_table,
    table_path,
)
from pairgate.sources.topics import TopicFolderSink
from pairgate.streaming.job import SyncJob
from pairgate.streaming.metrics import DecisionCountObserver
from pairgate.streaming.replay import TableReplay, delivery_by_day, replay_in_order
from pairgate.streaming.runner import PRODUCTION

# Joins an artifact with its license scan, ignoring the version. Delay notices are disabled.
TERMS_SYNC_OPTIONS = replace(
    RELEASE_SYNC_OPTIONS,
    topic_two=LICENSE,
    topic_one_keys=RELEASE_PATHS[REPO][:2],
    topic_two_keys=RELEASE_PATHS[LICENSE][:2],
    output_topic="terms",
    window_time=180,
    delay_topic="terms_delay",
    enable_delay=False,
)

# Joins the output of the RELEASE_SYNC_OPTIONS job with the license scan of the same release.
CLEARANCE_SYNC_OPTIONS = replace(
    RELEASE_SYNC_OPTIONS,
    topic_one=RELEASE_SYNC_OPTIONS.joined_target,
    topic_two=LICENSE,
    topic_one_keys=("key",),
    topic_two_keys=RELEASE_PATHS[LICENSE],
    output_topic="cleared",
    delay_topic="cleared_delay",
    enable_delay=False,
)

RESTART_AT = dt.datetime(2024, 3, 7, tzinfo=dt.UTC)


class _Deployment:
    """Inputs, sink and output paths for running a sync job against the captured topics."""

    def __init__(
        self, spark: SparkSession, sf_dir: str, output: str | None, options: SyncOptions
    ) -> None:
        self.spark = spark
        self.options = options
        self.sf_dir = sf_dir
        self.capture_path = table_path(sf_dir, "topic_records")
        self.folder = resolve_output_folder(spark, output, "sync")
        self.topics = TopicFolderSink(spark, child_path(self.folder, "topics"))
        self.state_folder = child_path(self.folder, "state")

    @cached_property
    def records(self) -> DataFrame:
        return filter_topics(
            read_topic_records(self.spark, self.sf_dir), self.options.topics
        )

    def job(self, **job_kwargs: object) -> SyncJob:
        """Create a new job instance, whose only prior state comes from the state folder."""
        return SyncJob(
            self.spark, self.options, self.topics, self.state_folder, **job_kwargs
        )

    def replay(self, batch_key: Column) -> TableReplay:
        return TableReplay(self.records, batch_key, child_path(self.folder, "replay"))

    def drain(self, job: SyncJob, commits: DataFrame | None = None) -> None:
        """Stream captured records through the job in arrival order, from ``commits`` if given."""

        def filter_input(records: DataFrame) -> DataFrame:
            records = filter_topics(records, self.options.topics)
            if commits is None:
                return records
            return split_at_commits(records, commits, self.options.consumer_group)[1]

        replay_folder = child_path(self.folder, "replay")
        path = self.capture_path
        for stream in replay_in_order(
            self.spark, path, RECORD_SCHEMA, "received_at", replay_folder, filter_input
        ):
            job.run(stream)

    def joined(self) -> DataFrame:
        return self.topics.read(self.options.joined_target)

    def notices(self) -> DataFrame:
        return self.topics.read(self.options.delay_target)


def sync_job_stream(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the production job: stream both topics and publish joined releases and delay notices.

    Returns all joined messages, plus the notices for releases that never join. Notices for
    releases that join later are also published. Neither output depends on batch boundaries.
    """
    deployment = _Deployment(spark, sf_dir, output, RELEASE_SYNC_OPTIONS)
    deployment.drain(deployment.job())

    common_columns = [
        "topic AS target_topic",
        "sync_key",
        "unix_millis(event_ts) AS at_ms",
        "carried_topic AS first_topic",
    ]
    joined = deployment.joined().selectExpr(
        *common_columns,
        "carried_record_id AS first_record_id",
        "record_id AS second_record_id",
    )
    notices = deployment.notices().selectExpr(*common_columns)
    unmatched_notices = salted_join(
        notices, joined.select("sync_key"), "sync_key", "left_anti"
    )
    return joined.unionByName(unmatched_notices.distinct(), allowMissingColumns=True)


def sync_job_joins_only(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Join a nested topic with a flat one on a two-field key, with delay notices disabled."""
    deployment = _Deployment(spark, sf_dir, output, TERMS_SYNC_OPTIONS)
    deployment.drain(deployment.job())
    return deployment.joined().selectExpr(
        "sync_key",
        "topic AS target_topic",
        "carried_topic AS first_topic",
        f"{_record_id_sql(REPO)} AS repo_record_id",
        f"{_record_id_sql(LICENSE)} AS license_record_id",
    )


def sync_job_restart(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    stop_at: dt.datetime = RESTART_AT,
) -> DataFrame:
    """Stop the job at ``stop_at`` and restart it from its checkpoint without losing a join."""
    deployment = _Deployment(spark, sf_dir, output, RELEASE_SYNC_OPTIONS)
    replay = deployment.replay(when(col("received_at") < stop_at, 1).otherwise(2))
    first_run_last_batch = -1
    for run_no in replay.deliveries():
        job = deployment.job()
        job.run(replay.stream())
        if run_no == 1:
            first_run_last_batch = job.state.last_batch

    in_second_run = col("batch_no") > first_run_last_batch
    return deployment.joined().select(
        "sync_key",
        col("carried_record_id").alias("first_record_id"),
        col("record_id").alias("second_record_id"),
        when(in_second_run, 2).otherwise(1).alias("run_no"),
        (in_second_run & (col("carried_received_at") < stop_at)).alias(
            "crossed_restart"
        ),
    )


def sync_job_resume_state(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Resume from saved state, joining pending releases without rejoining completed ones."""
    deployment = _Deployment(spark, sf_dir, output, RELEASE_SYNC_OPTIONS)
    job = deployment.job()
    job.adopt(read_table(spark, sf_dir, "saved_state"))
    deployment.drain(job)
    return deployment.joined().selectExpr(
        "sync_key",
        "carried_topic AS first_topic",
        "carried_record_id AS first_record_id",
        "carried_event_ms AS first_event_ms",
        "carried_record_id IS NULL AS from_saved_state",
        "record_id AS second_record_id",
    )


def sync_job_from_commits(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Start from the group's committed offsets with empty state and flag republished releases."""
    deployment = _Deployment(spark, sf_dir, output, RELEASE_SYNC_OPTIONS)
    commits = read_table(spark, sf_dir, "offset_commits")
    deployment.drain(deployment.job(), commits)

    committed_records, _ = split_at_commits(
        deployment.records, commits, RELEASE_SYNC_OPTIONS.consumer_group
    )
    prior_states = aggregate_key_states(
        keyed(ensure_parallelism(committed_records), RELEASE_SYNC_OPTIONS.key_paths)
    )
    return (
        deployment.joined()
        .join(prior_states, "sync_key", "left")
        .selectExpr(
            "sync_key",
            "carried_record_id AS first_record_id",
            "record_id AS second_record_id",
            "join_done IS TRUE AS joined_before",
        )
    )


def sync_job_live_broker(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    broker: Kafka | None = None,
) -> DataFrame:
    """Run the job with its live Kafka configuration and return its event log on termination.

    The slowest partition active in the last minute sets the watermark, and durations use the
    consumer's wall clock. With a ``broker``, it consumes and publishes indefinitely, checkpointing
    every five seconds. Otherwise it replays the captured records in arrival order and then stops.
    """
    options = replace(
        RELEASE_SYNC_OPTIONS, watermark_rule="slowest_partition", idle_seconds=60
    )
    deployment = _Deployment(spark, sf_dir, output, options)
    if broker is None:
        job = deployment.job()
        deployment.drain(job)
    else:
        state_folder = deployment.state_folder
        job = SyncJob(
            spark, options, broker, state_folder, monitored=True, cache_input=True
        )
        job.run(broker.stream(spark, options), PRODUCTION)
    return job.events.read()


def delay_stream(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Emit delay notices from daily batches of valid records, including for keys that join later.

    Each batch fires timers using the watermark from earlier batches, so a final empty batch ends
    the run. A day with no valid records does not get its own batch.
    """
    options = replace(RELEASE_SYNC_OPTIONS, watermark_rule="previous_batch")
    deployment = _Deployment(spark, sf_dir, output, options)
    job = deployment.job()
    replay = deployment.replay(delivery_by_day("received_at"))
    for day in replay.deliveries():
        if not decode(replay.rows_of(day)).filter("reason IS NULL").isEmpty():
            job.run(replay.stream())
    replay.close()
    job.run(replay.stream())
    return deployment.notices().select(
        "sync_key",
        unix_millis("event_ts").alias("alarm_ms"),
        expr("CAST(batch_no + 1 AS INT) AS delivery_no"),
        other_topic("carried_topic", options.topics).alias("missing_topic"),
        "carried_record_id",
    )


def decision_counts_stream(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly record counts per topic and decision while the streaming job runs."""
    deployment = _Deployment(
        spark, sf_dir, output, replace(RELEASE_SYNC_OPTIONS, enable_delay=False)
    )
    observer = DecisionCountObserver(
        spark, child_path(deployment.folder, "decision_counts")
    )
    deployment.drain(deployment.job(observer=observer))
    return observer.table.read().drop("batch_no")


def sync_job_text_log(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all topics through the job and return the text log lines that it writes."""
    deployment = _Deployment(spark, sf_dir, output, RELEASE_SYNC_OPTIONS)
    job = deployment.job(monitored=True)
    replay_folder = child_path(deployment.folder, "replay")
    for stream in replay_in_order(
        spark, deployment.capture_path, RECORD_SCHEMA, "received_at", replay_folder
    ):
        job.run(stream, all_topics=True)
    return job.text_log.lines.read().select("record_id", "line_text")


def sync_job_offset_commits(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Stream daily batches and return the offsets committed after each one.

    Each commit includes its partition's cumulative join count and the number of unread
    offsets.
    """
    deployment = _Deployment(
        spark, sf_dir, output, replace(RELEASE_SYNC_OPTIONS, enable_delay=False)
    )
    job = deployment.job(monitored=True)
    replay = deployment.replay(delivery_by_day("received_at"))
    for _ in replay.deliveries():
        job.run(replay.stream())

    record_partitions = deployment.records.select("record_id", *PARTITION_COLUMNS)
    trigger_records = (
        deployment.joined()
        .select("record_id", "batch_no")
        .join(record_partitions, "record_id")
    )
    join_counts = trigger_records.groupBy(*PARTITION_COLUMNS, "batch_no").count()
    cumulative_joins = F.sum("count").over(
        Window.partitionBy(*PARTITION_COLUMNS).orderBy("batch_no")
    )
    commits = job.commit_table.read().join(
        join_counts, [*PARTITION_COLUMNS, "batch_no"], "left"
    )
    progress = commits.select(
        "consumer_group",
        expr("CAST(batch_no + 1 AS INT) AS delivery_no"),
        *PARTITION_COLUMNS,
        "next_offset",
        zeroifnull(cumulative_joins).alias("joins"),
    )
    return with_unread_count(progress, deployment.records)


def quarantine_redrive(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the job, repair and reprocess its quarantined records, and return each one's outcome.

    The second run restores the first run's saved state into a new state folder and appends to the
    same topics. Rerunning with the same ``output`` is idempotent: nothing is republished.
    """
    deployment = _Deployment(spark, sf_dir, output, RELEASE_SYNC_OPTIONS)
    initial_job = deployment.job()
    folder = child_path(deployment.folder, "redrive")
    deployment.drain(initial_job)
    initial_job.export().write.mode("ignore").parquet(table_path(folder, "saved_state"))

    base_schema = "record_id LONG, topic STRING, sync_key STRING, outcome STRING, other_record_id LONG"
    outcomes = AppendTable(
        spark, child_path(folder, "outcomes"), f"{base_schema}, met_saved BOOLEAN"
    )

    def write_outcomes(decisions: DataFrame, batch_no: int) -> None:
        matched_record = when(has_decision(JOINED, REPLACED), col("previous"))
        base_columns = "record_id", "topic", "sync_key", "decision"
        batch_outcomes = decisions.select(
            *base_columns, matched_record.record_id, ~matched_record.is_new
        )
        outcomes.append(batch_outcomes.toDF(*outcomes.columns), batch_no)

    redrive_job = SyncJob(
        spark,
        RELEASE_SYNC_OPTIONS,
        deployment.topics,
        child_path(folder, "state"),
        write_outcomes,
    )
    redrive_job.adopt(read_table(spark, folder, "saved_state"))
    quarantine = initial_job.quarantine
    replay_folder = child_path(folder, "replay")
    for stream in replay_in_order(
        spark, quarantine.path, quarantine.schema, "received_at", replay_folder, mended
    ):
        redrive_job.run(stream)

    # Saved state has no record IDs, so look them up in the initial job's state table.
    saved_ids = initial_job.state.key_table.read(columns=["record_id"]).toDF(
        "sync_key", "saved_id", "_"
    )
    reprocessed = salted_join(
        outcomes.read(), saved_ids, "sync_key", "left"
    ).selectExpr(
        *("record_id", "topic", "sync_key", "outcome"),
        "IF(met_saved, saved_id, other_record_id) AS other_record_id",
    )
    unrepaired = redrive_job.quarantine.read().selectExpr(
        "record_id", "topic", "'unmended' AS outcome"
    )
    return reprocessed.unionByName(unrepaired, allowMissingColumns=True)


def sync_job_backfill(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all captured records in one batch and route each message to its topic's folder."""
    deployment = _Deployment(spark, sf_dir, output, RELEASE_SYNC_OPTIONS)
    quarantine_path = child_path(deployment.folder, "quarantine")
    backfill(
        deployment.records, RELEASE_SYNC_OPTIONS, deployment.topics, quarantine_path
    )
    messages = deployment.joined().unionByName(deployment.notices())
    return messages.selectExpr(
        "topic AS target_topic",
        "sync_key",
        "unix_millis(event_ts) AS at_ms",
        "record_id AS trigger_record_id",
        "carried_record_id",
    )


def sync_job_bounded_replay(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Replay up to the consumer group's committed offsets and save the rebuilt job state."""
    commits = read_table(spark, sf_dir, "offset_commits")
    committed_records, _ = split_at_commits(
        read_topic_records(spark, sf_dir), commits, RELEASE_SYNC_OPTIONS.consumer_group
    )
    key_states, saved_state = rebuild_state(committed_records, RELEASE_SYNC_OPTIONS)
    folder = resolve_output_folder(spark, output, "replay")
    saved_state.write.parquet(child_path(folder, "rebuilt_state"))
    return key_states.selectExpr(
        "sync_key",
        "join_done",
        "records",
        "stored.topic AS stored_topic",
        "stored.record_id AS stored_record_id",
    )


def sync_state_daily_merge(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each day's records into the job's state table and return that table."""
    deployment = _Deployment(
        spark, sf_dir, output, replace(RELEASE_SYNC_OPTIONS, enable_delay=False)
    )
    job = deployment.job()
    merge_days(job, deployment.records)
    return daily_state(job).selectExpr(
        "sync_key",
        "join_done",
        "topic AS stored_topic",
        "record_id AS stored_record_id",
        "changed_on",
    )


def sync_job_three_topics(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Chain two jobs so that a release is published only after three plugins have processed it."""
    folder = resolve_output_folder(spark, output, "chain")
    sink = TopicFolderSink(spark, child_path(folder, "topics"))
    records = read_topic_records(spark, sf_dir)

    def run_backfill(options: SyncOptions, input_records: DataFrame) -> DataFrame:
        backfill(
            input_records,
            options,
            sink,
            child_path(folder, "quarantine", options.state_name),
        )
        return sink.read(options.joined_target)

    joined_releases = run_backfill(
        replace(RELEASE_SYNC_OPTIONS, enable_delay=False), records
    )
    license_scans = filter_topics(records, [LICENSE])
    cleared_releases = run_backfill(
        CLEARANCE_SYNC_OPTIONS,
        license_scans.unionByName(joined_releases.select(*RECORD_COLUMNS)),
    )

    repo_topic, meta_topic = RELEASE_SYNC_OPTIONS.topics
    release_pairs = joined_releases.select(
        "sync_key",
        expr(f"{_record_id_sql(repo_topic)} AS repo_record_id"),
        expr(f"{_record_id_sql(meta_topic)} AS meta_record_id"),
        other_topic("carried_topic", RELEASE_SYNC_OPTIONS.topics).alias(
            "completing_topic"
        ),
    )
    return cleared_releases.join(release_pairs, "sync_key").selectExpr(
        "sync_key",
        "repo_record_id",
        "meta_record_id",
        f"{_record_id_sql(LICENSE)} AS license_record_id",
        f"IF(carried_topic = '{LICENSE}', completing_topic, '{LICENSE}') AS last_topic",
    )


def sync_jobs_from_options(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each deployment's options, reject invalid ones and run the rest concurrently."""
    folder = resolve_output_folder(spark, output, "deployments")
    capture_path = table_path(sf_dir, "topic_records")
    streams = replay_in_order(
        spark, capture_path, RECORD_SCHEMA, "received_at", child_path(folder, "replay")
    )
    deployments = read_table(spark, sf_dir, "sync_deployments")
    launch_result = launch_deployments(deployments, streams, folder)

    rejected_jobs = deployments.filter(
        col("job_name").isin(list(launch_result.refused))
    ).selectExpr(
        "job_name",
        "'' AS sync_key",
        "true AS refused",
        "CAST(NULL AS STRING) AS target_topic",
        "CAST(NULL AS BIGINT) AS first_record_id",
        "CAST(NULL AS BIGINT) AS second_record_id",
    )
    job_outputs = (
        joined.select(
            lit(job_name),
            "sync_key",
            lit(False),
            "topic",
            "carried_record_id",
            "record_id",
        )
        for job_name, joined in launch_result.joined.items()
    )
    return reduce(DataFrame.union, job_outputs, rejected_jobs)


def _record_id_sql(topic: str) -> str:
    """Return a SQL expression for the ID of a joined message's source record from ``topic``."""
    return f"IF(carried_topic = '{topic}', carried_record_id, record_id)"
