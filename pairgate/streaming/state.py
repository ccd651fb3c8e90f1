"""Job state persisted between batches: per-key state, pending alarms and the watermark clock."""

import json
import re
import uuid
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pairgate.functions.times import MINUTE_MS, floor_div
from pairgate.operators.decode import ARRIVAL_COLUMNS
from pairgate.operators.saved_state import ALARMS_SCHEMA, KEYS_SCHEMA
from pairgate.options import OptionError, SyncOptions
from pairgate.sources.batch_tables import UpsertTable, empty_dataframe
from pairgate.sources.storage import FileStore, child_path
from pairgate.streaming.clock import WatermarkClock

# State imported from another run is treated as the batch before batch 0.
BOOTSTRAP_BATCH_NO = -1

_COMMIT_FILE_PATTERN = re.compile(r"(-?\d+)\.json")


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch by the query ID and batch ID in its stream's checkpoint."""

    stream_id: str
    micro_batch: int


class SyncState:
    """The state stored in ``state_dir``, as of the last committed batch.

    A batch is committed once its commit file exists in the ``finished`` subdirectory. Partial writes
    from a later, failed batch are invisible to readers and are overwritten when it is retried.

    Alarms are append-only and bucketed by the minute in which they are due. Those up to
    ``fired_ms`` have already fired and are dropped when their directory is next compacted.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, options: SyncOptions
    ) -> None:
        self.spark = spark
        self.folder = state_dir
        self.options = options
        self.key_table = UpsertTable(
            spark, child_path(state_dir, "keys"), KEYS_SCHEMA, ["sync_key"]
        )
        self._alarm_table = UpsertTable(
            spark,
            child_path(state_dir, "alarms"),
            ALARMS_SCHEMA,
            ["sync_key", "alarm_ms"],
            place=floor_div("alarm_ms", MINUTE_MS),
        )
        self._files = FileStore(spark, state_dir)
        self._notes = child_path(state_dir, "finished")
        self._own_note: str | None = None
        self._key_paths = {
            topic: list(paths) for topic, paths in options.key_paths.items()
        }

        matches = filter(
            None, map(_COMMIT_FILE_PATTERN.fullmatch, self._files.names(self._notes))
        )
        self.last_batch: int | None = max(
            (int(match[1]) for match in matches), default=None
        )
        self.clock = WatermarkClock()
        self.fired_ms: int | None = None
        self.mark: MicroBatchId | None = None
        if self.last_batch is not None:
            self._read_note()

    @cached_property
    def run_id(self) -> str:
        """A unique ID, persisted with the state, that distinguishes its batches from other runs'."""
        path = child_path(self.folder, "run.txt")
        if not self._files.exists(path):
            self._files.write_text(path, uuid.uuid4().hex)
        return self._files.read_text(path)

    @property
    def next_batch(self) -> int:
        return 0 if self.last_batch is None else self.last_batch + 1

    def has_finished(self, batch_no: int) -> bool:
        return self.last_batch is not None and batch_no <= self.last_batch

    def keys(self) -> DataFrame:
        """Return the state of every key, with the batch number that last updated it."""
        return self.key_table.read(self._unfinished)

    def headers(self, keys_df: DataFrame) -> DataFrame:
        """Return the state of the given keys without reading the stored message payloads."""
        columns = ["join_done", "topic", "event_ms", *ARRIVAL_COLUMNS]
        return self.key_table.read(self._unfinished, keys_df, columns)

    def values(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored message payloads for the given keys."""
        return self.key_table.read(self._unfinished, keys_df, ["value"]).drop(
            "batch_no"
        )

    def alarms(self, until_ms: int | None = None) -> DataFrame:
        """Return the pending alarms, optionally only those due by ``until_ms``.

        The result may contain duplicates, and is empty if delay notices are disabled.
        """
        if not self.options.enable_delay:
            return empty_dataframe(self.spark, ALARMS_SCHEMA)
        minute_buckets = None
        if until_ms is not None and self.fired_ms is not None:
            minute_buckets = range(
                self.fired_ms // MINUTE_MS, until_ms // MINUTE_MS + 1
            )
        pending_df = self._alarm_table.versions(
            self._unfinished, minute_buckets
        ).filter(self._is_pending)
        is_due = "true" if until_ms is None else f"alarm_ms <= {until_ms}"
        return pending_df.filter(is_due).drop("batch_no")

    def add_alarms(
        self, alarms_df: DataFrame, batch_no: int, at_most: int | None = None
    ) -> None:
        self._alarm_table.upsert(alarms_df, batch_no, at_most, keep=self._is_pending)

    def finish(
        self,
        batch_no: int,
        clock: WatermarkClock,
        micro_batch_id: MicroBatchId | None = None,
    ) -> None:
        """Commit a batch, making its writes to the key and alarm tables visible."""
        fired_ms = clock.watermark_ms if self.options.enable_delay else self.fired_ms
        micro_batch_id = micro_batch_id or self.mark
        commit = {
            "key_paths": self._key_paths,
            "clock": vars(clock),
            "fired_ms": fired_ms,
            "mark": micro_batch_id,
        }
        path = child_path(self._notes, f"{batch_no}.json")
        self._files.write_text(path, json.dumps(commit))
        self.last_batch, self.clock, self.fired_ms, self.mark = (
            batch_no,
            clock,
            fired_ms,
            micro_batch_id,
        )
        previous_path, self._own_note = self._own_note, path
        if previous_path is not None:
            self._files.remove(previous_path)

    @property
    def _unfinished(self) -> int:
        return BOOTSTRAP_BATCH_NO if self.last_batch is None else self.last_batch + 1

    @property
    def _is_pending(self) -> str:
        return "true" if self.fired_ms is None else f"alarm_ms > {self.fired_ms}"

    def _read_note(self) -> None:
        commit = json.loads(
            self._files.read_text(child_path(self._notes, f"{self.last_batch}.json"))
        )
        if commit["key_paths"] != self._key_paths:
            raise OptionError(
                f"topic_one_keys and topic_two_keys differ from those of the state in {self.folder}"
            )
        self.clock, self.fired_ms = (
            WatermarkClock.from_note(commit["clock"]),
            commit["fired_ms"],
        )
        self.mark = commit["mark"] and MicroBatchId(*commit["mark"])
