"""Helpers for creating a Spark session and running actions on it concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Optional tuning for multi-megabyte messages and long-running jobs, which repeat the same query
# plans and must not accumulate checkpoints. These settings also avoid opening unnecessary ports.
SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, shuffle_partitions: int | None = None) -> SparkSession:
    """Get or create a session with ``SPARK_CONF`` defaults, which ``spark-submit`` can override."""
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in SPARK_CONF.items():
        conf.setIfMissing(key, value)
    builder = SparkSession.builder.config(conf=conf).appName(app_name)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", shuffle_partitions)
    return builder.getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Cancelling the caller's job group stops them."""

    def run_in_session(action: Callable[[], T]) -> T:
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return action()

    # Wrap each action separately: each needs its own mutable copy of the caller's local properties.
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_session),
                action,
            )
            for action in actions
        ]
    return [future.result() for future in futures]
