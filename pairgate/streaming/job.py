"""The sync job: join two topics in micro-batches, and publish joined messages and delay notices.

State is stored in tables and joins are set-based and run in the JVM, so batches can be any size
and a hot key is spread across many tasks. Each batch reads state only for its own keys.
"""

import json
import logging
import threading
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, from_json, lit
from pyspark.sql.streaming import StreamingQuery

from pairgate.operators import events
from pairgate.operators.balance import ensure_parallelism
from pairgate.operators.decode import (
    REJECTED_SCHEMA,
    get_accepted_records,
    get_rejected_records,
    filter_topics,
    triage_records,
)
from pairgate.operators.publish import route, attach_payloads
from pairgate.operators.saved_state import (
    from_saved_state,
    to_saved_state,
    with_alarm_lists,
)
from pairgate.options import OptionError, SyncOptions
from pairgate.session import run_concurrently
from pairgate.sources.batch_tables import AppendTable, empty_dataframe
from pairgate.sources.storage import child_path, materialize, short_lived
from pairgate.sources.tables import RECORD_SCHEMA, SCHEMAS, table_path
from pairgate.sources.topics import Sink
from pairgate.streaming import step
from pairgate.streaming.clock import (
    EMPTY_BATCH_STATS,
    WatermarkClock,
    BatchStats,
    track_slowest_partition,
)
from pairgate.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    has_committed,
    run_stream,
    stream_id,
)
from pairgate.streaming.state import BOOTSTRAP_BATCH_NO, MicroBatchId, SyncState
from pairgate.streaming.text_log import TextLog

log = logging.getLogger(__name__)


class SyncJob:
    """A sync deployment that stores its data in ``<state_folder>/<topic one>_<topic two>_sync``.

    Attributes:
        state: The per-key state, alarms and watermark clock.
        events: The event log table of join decisions.
        quarantine: The rejected records with their raw bytes.
        observer: Callback given each batch's decisions and number, for example to record metrics.
        monitored: Whether each batch also appends to ``text_log`` and ``commit_table``, which are
            stored in the job's folder as ``job_log_lines`` and ``offset_commits``.
        cache_input: Whether to cache each batch, so that it is fetched from the broker only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: SyncOptions,
        sink: Sink,
        state_folder: str,
        observer: Callable[[DataFrame, int], None] | None = None,
        monitored: bool = False,
        cache_input: bool = False,
    ) -> None:
        self.spark = spark
        self.options = options
        self.sink = sink
        self.observer = observer
        self.monitored = monitored
        self.cache_input = cache_input
        self.folder = child_path(state_folder, options.state_name)
        self.state = SyncState(spark, self.folder, options)
        self.events = AppendTable(
            spark, child_path(self.folder, "events"), events.EVENT_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, child_path(self.folder, "quarantine"), REJECTED_SCHEMA
        )
        self.text_log = TextLog(spark, self.folder)
        commits_path = table_path(self.folder, "offset_commits")
        self.commit_table = AppendTable(spark, commits_path, SCHEMAS["offset_commits"])
        self._checkpoint = child_path(self.folder, "stream")
        self._one_at_a_time = threading.Lock()
        self._last_heard = time.monotonic()

    def adopt(self, saved_state: DataFrame) -> None:
        """Bootstrap from another run's saved state. Does nothing if state already exists."""
        if self.state.last_batch is None:
            writers = self.state.key_table.upsert, self.state.add_alarms
            tables = from_saved_state(saved_state, self.options)
            load_tasks = (
                partial(write, df, BOOTSTRAP_BATCH_NO)
                for write, df in zip(writers, tables)
            )
            with short_lived(self.spark):
                run_concurrently(self.spark, load_tasks)
            self.state.finish(BOOTSTRAP_BATCH_NO, WatermarkClock())

    def export(self) -> DataFrame:
        """Return the state as of the last completed batch, in the format ``adopt`` accepts."""
        return to_saved_state(with_alarm_lists(self.state.keys(), self.state.alarms()))

    def commits(self) -> DataFrame:
        """Return each partition's next offset, since Spark does not commit offsets to Kafka."""
        positions_json = lit(json.dumps(self.state.clock.positions))
        positions = explode(from_json(positions_json, "map<string,array<bigint>>"))
        return (
            self.spark.range(1, numPartitions=1)
            .select(positions)
            .select(
                lit(self.options.consumer_group).alias("consumer_group"),
                expr("split(key, '/', 2)[1] AS topic"),
                expr("BIGINT(split(key, '/', 2)[0]) AS partition_no"),
                expr("value[0] AS next_offset"),
                expr("timestamp_micros(value[1]) AS committed_at"),
            )
        )

    def run(
        self,
        records: DataFrame,
        schedule: Schedule = AVAILABLE_NOW,
        await_query: Callable[[StreamingQuery], object] | None = None,
        all_topics: bool = False,
    ) -> None:
        """Consume a stream of records, resuming from the last checkpoint.

        Records from other topics are skipped, or rejected like malformed ones with ``all_topics``.
        Only unbounded runs track wall-clock idle time; bounded runs must not depend on their speed.
        """
        self._check_checkpoint()
        input_df = (
            records if all_topics else filter_topics(records, self.options.topics)
        )
        default_await = (
            StreamingQuery.awaitTermination
            if schedule.interval_ms is None
            else self._keep_time
        )
        run_stream(
            input_df,
            self._take,
            self._checkpoint,
            schedule,
            await_query or default_await,
        )

    def apply(self, records: DataFrame, batch_no: int) -> None:
        """Process a batch of raw records unless already completed. Batch numbers must increase."""
        if not self.state.has_finished(batch_no):
            self._handle(records, batch_no)

    def pass_time(self, quiet_s: float) -> None:
        """Advance the watermark after ``quiet_s`` idle seconds and fire any due alarms."""
        options, clock = self.options, self.state.clock
        if options.enable_delay and options.watermark_rule == "slowest_partition":
            if (
                clock.advance(EMPTY_BATCH_STATS, options, quiet_s).watermark_ms
                != clock.watermark_ms
            ):
                empty_df = empty_dataframe(self.spark, RECORD_SCHEMA)
                self._handle(empty_df, self.state.next_batch, quiet_s=quiet_s)

    def _check_checkpoint(self) -> None:
        """Raise ``OptionError`` if the checkpoint or the state was reset without the other."""
        if self.state.mark is None:
            is_consistent = not has_committed(self.spark, self._checkpoint)
        else:
            is_consistent = self.state.mark.stream_id == stream_id(
                self.spark, self._checkpoint
            )
        if not is_consistent:
            raise OptionError(
                f"state_folder: {self._checkpoint} does not belong to the state beside it; to read "
                "from other offsets, hand the state to a new folder with save_to and saved_state"
            )

    def _keep_time(self, query: StreamingQuery) -> None:
        """Await termination while polling for idle timeouts, which can expire between batches."""
        while not query.awaitTermination(max(self.options.idle_seconds / 10, 1)):
            with self._one_at_a_time:
                self.pass_time(time.monotonic() - self._last_heard)

    def _take(self, records: DataFrame, micro_batch: int) -> None:
        with self._one_at_a_time:
            if self.state.mark is None or micro_batch > self.state.mark.micro_batch:
                micro_batch_id = MicroBatchId(
                    stream_id(self.spark, self._checkpoint), micro_batch
                )
                self._handle(records, self.state.next_batch, micro_batch_id)
            else:
                self._commit()
            self._last_heard = time.monotonic()

    def _handle(
        self,
        records: DataFrame,
        batch_no: int,
        micro_batch_id: MicroBatchId | None = None,
        quiet_s: float = 0,
    ) -> None:
        if self.cache_input:
            records.cache()
        try:
            with short_lived(self.spark):
                clock = self._write(records, batch_no, quiet_s)
        finally:
            if self.cache_input:
                records.unpersist()
        self.state.finish(batch_no, clock, micro_batch_id)
        self._commit()
        log.info(
            "%s finished batch %d at watermark %s",
            self.folder,
            batch_no,
            clock.watermark_ms,
        )

    def _commit(self) -> None:
        if self.monitored:
            self.commit_table.append(self.commits(), self.state.last_batch)

    def _write(
        self, records: DataFrame, batch_no: int, quiet_s: float
    ) -> WatermarkClock:
        """Write a batch's outputs and state updates, and return the advanced clock."""
        options, state = self.options, self.state
        triaged = materialize(
            triage_records(
                ensure_parallelism(records), options.key_paths, options.quarantine
            )
        )
        stats = BatchStats.of(filter_topics(triaged, options.topics))
        clock = state.clock.advance(stats, options, quiet_s)
        arrivals = progress_df = get_accepted_records(triaged)
        if (
            options.enable_delay
            and options.watermark_rule == "slowest_partition"
            and stats.times
        ):
            progress_df, clock = track_slowest_partition(
                arrivals, state.clock, clock, options
            )
        history = materialize(self._history(arrivals, progress_df, clock))

        notices = step.notices(history, options) if options.enable_delay else None
        stored_payloads = None if state.last_batch is None else state.values
        outcomes, enriched_notices = attach_payloads(
            step.outcomes(history), notices, records, stored_payloads
        )
        log_events = events.record_events(step.get_new_decisions(history))

        state_updates = step.get_state_updates(outcomes)
        writes = [
            partial(self.quarantine.append, get_rejected_records(triaged)),
            partial(
                state.key_table.upsert, state_updates, at_most=stats.records, dealt=True
            ),
        ]
        if options.enable_delay:
            pending_alarms = step.get_pending_alarms(history, clock, options)
            writes.append(
                partial(state.add_alarms, pending_alarms, at_most=stats.records)
            )
            log_events = log_events.unionByName(events.delay_events(notices))
        writes.append(partial(self.events.append, log_events))
        pairs = outcomes.filter("second IS NOT NULL")
        for topic, messages in route(pairs, enriched_notices, options).items():
            writes.append(partial(self.sink.publish, messages, topic, state.run_id))
        if self.observer is not None:
            writes.append(partial(self.observer, step.get_new_decisions(history)))
        if self.monitored:
            if options.enable_delay:
                stale_events = events.stale_events(step.stale_alarms(history, options))
                log_events = log_events.unionByName(stale_events)
            all_events = log_events.unionByName(
                events.rejection_events(get_rejected_records(triaged))
            )
            writes.append(partial(self.text_log.append, all_events))

        run_concurrently(self.spark, (partial(write, batch_no) for write in writes))
        return clock

    def _history(
        self, arrivals: DataFrame, progress_df: DataFrame, clock: WatermarkClock
    ) -> DataFrame:
        """Build a batch's decision history from the state of keys with a record or a due alarm."""
        options, state = self.options, self.state
        can_fire_alarms = options.enable_delay and clock.watermark_ms is not None
        stored_alarms = state.alarms(clock.watermark_ms).filter(lit(can_fire_alarms))

        def load_key_state() -> DataFrame:
            key_state = state.headers(
                arrivals.select("sync_key").union(stored_alarms.select("sync_key"))
            )
            return key_state if state.last_batch is None else materialize(key_state)

        def find_due_alarms() -> DataFrame | None:
            if not can_fire_alarms:
                return None
            return step.get_due_alarms(
                progress_df, stored_alarms, state.clock, clock, options
            )

        return step.build_history(
            arrivals, *run_concurrently(self.spark, [load_key_state, find_due_alarms])
        )
