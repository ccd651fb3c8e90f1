"""Streaming query execution: trigger intervals, checkpointing and restart policy."""

import json
import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairgate.sources.storage import FileStore, child_path

log = logging.getLogger(__name__)

# Defaults for streams with stateful operators. Session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Trigger and restart settings for a stream. Every micro-batch ends in a checkpoint.

    Attributes:
        interval_ms: Trigger interval; None to process the available data and then stop.
        restarts: Maximum number of restarts after failures; None for unlimited.
        restart_delay_s: Delay before each restart.
    """

    interval_ms: int | None
    restarts: int | None
    restart_delay_s: float = 10


PRODUCTION = Schedule(interval_ms=5000, restarts=None)
DEVELOPMENT = Schedule(interval_ms=500, restarts=0)
AVAILABLE_NOW = Schedule(interval_ms=None, restarts=2)


def run_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    schedule: Schedule = AVAILABLE_NOW,
    await_query: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination,
) -> None:
    """Pass each micro-batch's new or updated rows to ``handle_batch`` until ``await_query`` returns.

    After a failure, the uncommitted batch is replayed with the same batch ID and rows.
    """
    for restart_count in count():
        query = _start_query(stream_df, handle_batch, checkpoint_dir, schedule)
        try:
            await_query(query)
            return
        except (PySparkException, Py4JJavaError):
            if schedule.restarts is not None and restart_count >= schedule.restarts:
                raise
            log.exception("stream failed; restarting in %s s", schedule.restart_delay_s)
        finally:
            query.stop()
        time.sleep(schedule.restart_delay_s)


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str | None:
    """Return the query ID from Spark's checkpoint metadata, or None if there is no checkpoint."""
    files = FileStore(spark, checkpoint_dir)
    path = child_path(checkpoint_dir, "metadata")
    return json.loads(files.read_text(path))["id"] if files.exists(path) else None


def has_committed(spark: SparkSession, checkpoint_dir: str) -> bool:
    """Return whether the checkpoint contains at least one committed micro-batch."""
    return any(
        map(
            str.isdigit,
            FileStore(spark, checkpoint_dir).names(
                child_path(checkpoint_dir, "commits")
            ),
        )
    )


def _start_query(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    schedule: Schedule,
) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    if schedule.interval_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.interval_ms} milliseconds")

    # A query copies the session config on start, so the defaults can be unset afterwards.
    conf = stream_df.sparkSession.conf
    with _START_LOCK:
        unset_keys = [key for key in _STATE_STORE_CONF if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _STATE_STORE_CONF[key])
            return writer.foreachBatch(handle_batch).start()
        finally:
            for key in unset_keys:
                conf.unset(key)
