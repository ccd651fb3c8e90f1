"""Streaming metrics for the job's input, decisions and text log.

No watermark is used, so late rows always count toward their own time bucket. The aggregations keep
one row per bucket and are partially aggregated before each shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, unix_millis

from pairgate.functions.log_lines import NONE, parse_event_lines
from pairgate.functions.times import HOUR_MS, round_down, utc_day
from pairgate.operators.decode import decode
from pairgate.operators.pairing import DECISIONS
from pairgate.operators.traffic import VALUE_BYTES
from pairgate.sources.batch_tables import UpsertTable


def aggregate_intake_counts(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Aggregate accepted, malformed and unexpected record counts and sizes by topic and arrival day."""
    is_valid = col("reason").isNull()
    is_expected_topic = col("topic").isin(*topics)
    return (
        decode(records)
        .groupBy("topic", utc_day(unix_millis("received_at")).alias("received_on"))
        .agg(
            count("*").alias("records"),
            count_if(~is_valid).alias("malformed"),
            count_if(is_valid & is_expected_topic).alias("accepted"),
            count_if(is_valid & ~is_expected_topic).alias("stray"),
            expr("count_if(record_value IS NULL) AS tombstones"),
            expr(f"sum({VALUE_BYTES}) AS value_bytes"),
            expr(f"max({VALUE_BYTES}) AS largest_bytes"),
        )
    )


def aggregate_log_metrics(lines: DataFrame) -> DataFrame:
    """Deduplicate log lines and aggregate counts, errors and durations by hour, event and topic."""
    return (
        parse_event_lines(lines)
        .dropDuplicates(["log_file", "line_no"])
        .groupBy(round_down("logged_ms", HOUR_MS).alias("hour_ms"), "event", "topic")
        .agg(
            count("*").alias("events"),
            count_if(col("error") != NONE).alias("errors"),
            count("duration_ms").alias("timed"),
            avg("duration_ms").alias("mean_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


class DecisionCountObserver:
    """A ``SyncJob`` observer that counts decisions by topic and event-time hour."""

    _COUNTS = ("incoming", *DECISIONS)

    def __init__(self, spark: SparkSession, path: str) -> None:
        count_columns = ", ".join(f"{name} BIGINT" for name in self._COUNTS)
        schema = f"topic STRING, hour_ms BIGINT, {count_columns}"
        self.table = UpsertTable(spark, path, schema, ["topic", "hour_ms"])

    def __call__(self, decisions: DataFrame, batch_no: int) -> None:
        increments = decisions.withColumn(
            "hour_ms", round_down("event_ms", HOUR_MS)
        ).selectExpr(
            "topic",
            "hour_ms",
            "1L AS incoming",
            *(f"IF(decision = '{name}', 1L, 0L) AS {name}" for name in DECISIONS),
        )
        self.table.accumulate(
            increments, batch_no, *(F.sum(name).alias(name) for name in self._COUNTS)
        )
