"""Event-time watermark tracking, with one entry per broker partition, advanced once per batch.

Spark's built-in watermark always follows the fastest partition and drops late rows. The job must
keep late rows and may follow the slowest partition, so it maintains its own watermark.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    struct,
    when,
)

from pairgate.operators.decode import ARRIVAL_COLUMNS
from pairgate.operators.ordered import running_max, with_running_aggregates
from pairgate.options import SyncOptions
from pairgate.sources.storage import materialize

# Number of partitions tracked as columns of a single row. This value does not affect results.
PARTITIONS_PER_BAND = 32

# Sentinel earlier than any event time, so that no alarm becomes due.
_HELD_WATERMARK_MS = -(1 << 62)

_PARTITION_NAME_SQL = "concat_ws('/', partition_no, topic) AS name"


class PartitionTime(NamedTuple):
    """The arrival time and ID of a partition's last valid record, and its maximum event time."""

    received_us: int
    record_id: int
    high_ms: int


class PartitionPosition(NamedTuple):
    """A partition's next offset and last read time, counting both valid and rejected records."""

    next_offset: int
    read_us: int


class BatchStats(NamedTuple):
    """Summary statistics for a batch. Partitions are keyed by ``<number>/<topic>``.

    ``first_us`` is the arrival time of the batch's first valid record.
    """

    records: int
    times: Mapping[str, PartitionTime]
    positions: Mapping[str, PartitionPosition]
    first_us: int | None = None

    @classmethod
    def of(cls, triaged: DataFrame) -> BatchStats:
        """Compute the stats, collecting one small row per broker partition at any batch size."""
        is_valid = col("rejected").isNull()
        summary = triaged.groupBy(expr(_PARTITION_NAME_SQL)).agg(
            count("*").alias("records"),
            F.min(when(is_valid, col("received_us"))).alias("first_us"),
            F.max(when(is_valid, struct(*ARRIVAL_COLUMNS))).alias("last"),
            F.max(when(is_valid, col("event_ms"))).alias("high_ms"),
            struct(F.max("record_offset") + 1, F.max("received_us")).alias("position"),
        )
        rows = summary.collect()
        return cls(
            sum(row.records for row in rows),
            {
                row.name: PartitionTime(*row.last, row.high_ms)
                for row in rows
                if row.last
            },
            {row.name: PartitionPosition(*row.position) for row in rows},
            min((row.first_us for row in rows if row.last), default=None),
        )


EMPTY_BATCH_STATS = BatchStats(0, {}, {})


@dataclass(frozen=True)
class WatermarkClock:
    """A job's watermark state. Alarms are due up to ``watermark_ms``, which never decreases.

    ``started_us`` is the arrival time of the first valid record on any partition.
    """

    watermark_ms: int | None = None
    started_us: int | None = None
    partitions: Mapping[str, PartitionTime] = field(default_factory=dict)
    positions: Mapping[str, PartitionPosition] = field(default_factory=dict)

    @classmethod
    def from_note(cls, data: Mapping) -> WatermarkClock:
        """Restore a clock from its JSON-decoded attributes."""
        partitions = {
            name: PartitionTime(*values) for name, values in data["partitions"].items()
        }
        positions = {
            name: PartitionPosition(*values)
            for name, values in data["positions"].items()
        }
        return cls(data["watermark_ms"], data["started_us"], partitions, positions)

    @property
    def now(self) -> PartitionTime | None:
        """The partition entry with the most recently received record."""
        return max(self.partitions.values(), default=None)

    def advance(
        self, stats: BatchStats, options: SyncOptions, quiet_s: float = 0
    ) -> WatermarkClock:
        """Return the clock after a batch followed by ``quiet_s`` idle seconds."""
        partitions = dict(self.partitions)
        positions = dict(self.positions)
        for name, time in stats.times.items():
            high_ms = max(time.high_ms, partitions.get(name, time).high_ms)
            partitions[name] = time._replace(high_ms=high_ms)
        for name, position in stats.positions.items():
            positions[name] = PartitionPosition(
                *map(max, position, positions.get(name, position))
            )
        started_us = stats.first_us if self.started_us is None else self.started_us
        if started_us is None and partitions:
            started_us = min(partitions.values()).received_us

        if options.watermark_rule == "slowest_partition" and partitions:
            high_ms = _min_active_event_time(
                partitions.values(), started_us, options.idle_seconds - quiet_s
            )
        else:
            source_partitions = (
                self.partitions
                if options.watermark_rule == "previous_batch"
                else partitions
            )
            high_ms = max(
                (time.high_ms for time in source_partitions.values()), default=None
            )
        candidate = [] if high_ms is None else [high_ms - options.watermark_lag_ms]
        previous = [] if self.watermark_ms is None else [self.watermark_ms]
        return WatermarkClock(
            max(candidate + previous, default=None), started_us, partitions, positions
        )


def track_slowest_partition(
    arrivals: DataFrame,
    before: WatermarkClock,
    after: WatermarkClock,
    options: SyncOptions,
) -> tuple[DataFrame, WatermarkClock]:
    """Compute ``slowest_ms``, the slowest active partition's event time after each record.

    This value can decrease when an idle partition resumes, but the watermark cannot. A copy of
    ``after`` is therefore also returned, with the highest watermark reached during the batch.
    """
    partition_names = sorted(after.partitions)
    band_size = min(len(partition_names), PARTITIONS_PER_BAND)
    ordinal = array_position(
        from_json(lit(json.dumps(partition_names)), "array<string>"), col("name")
    )
    banded_df = (
        _build_partition_activity(arrivals, before)
        .withColumn("number", ordinal - 1)
        .selectExpr(
            "*",
            f"explode(sequence(0, {len(partition_names) - 1}, {band_size})) AS band",
        )
        .selectExpr("* EXCEPT (name, number)", "number - band AS slot")
    )
    idle_cutoff = f"received_us - {options.idle_seconds * 1_000_000}"
    aggregates, active_times = {}, []
    for slot in range(band_size):
        received_sql, event_sql = (
            f"IF(slot = {slot}, {name}, NULL)" for name in ("received_us", "event_ms")
        )
        aggregates |= {
            f"heard_{slot}": running_max(expr(received_sql)),
            f"high_{slot}": running_max(expr(event_sql)),
        }
        active_times += [
            f"IF(heard_{slot} >= {idle_cutoff}, greatest(high_{slot}, {event_sql}, {_HELD_WATERMARK_MS}L), NULL)"
        ]
    startup_hold = (
        f"IF({after.started_us}L > {idle_cutoff}, {_HELD_WATERMARK_MS}L, NULL)"
    )
    progress_df = materialize(
        with_running_aggregates(
            banded_df, ["band"], ["is_new", *ARRIVAL_COLUMNS], **aggregates
        )
        .filter("record_id IS NOT NULL")
        .groupBy("sync_key", "event_ms", *ARRIVAL_COLUMNS)
        .agg(
            expr(f"min(least({startup_hold}, {', '.join(active_times)})) AS slowest_ms")
        )
    )
    (high_ms,) = progress_df.agg(F.max("slowest_ms")).first()
    candidate = (
        [] if high_ms == _HELD_WATERMARK_MS else [high_ms - options.watermark_lag_ms]
    )
    previous = [] if before.watermark_ms is None else [before.watermark_ms]
    return progress_df, replace(
        after, watermark_ms=max(candidate + previous, default=None)
    )


def _build_partition_activity(arrivals: DataFrame, before: WatermarkClock) -> DataFrame:
    """Union the records with per-partition poll and prior-state rows, whose ``record_id`` is null.

    Poll rows mark all partitions in a poll as active at the same time. Otherwise, after an idle
    period, the poll's first partition would advance the watermark ahead of the others.
    """
    records = arrivals.selectExpr(
        _PARTITION_NAME_SQL, "sync_key", "event_ms", *ARRIVAL_COLUMNS
    )
    polls = records.select("name", "received_us").distinct()
    previous_times = from_json(
        lit(json.dumps(before.partitions)), "map<string,array<bigint>>"
    )
    previous_df = (
        arrivals.sparkSession.range(1, numPartitions=1)
        .select(explode(previous_times).alias("name", "time"))
        .selectExpr(
            "name", "time[0] AS received_us", "time[2] AS event_ms", "false AS is_new"
        )
    )
    current_df = records.unionByName(polls, True).withColumn("is_new", lit(True))
    return current_df.unionByName(previous_df, True)


def _min_active_event_time(
    times: Collection[PartitionTime], started_us: int, idle_timeout_s: float
) -> int | None:
    """Return the slowest partition time among those active within the timeout of the last record.

    Partitions are unknown until they send a record, so this returns None for the first
    ``idle_timeout_s`` seconds. If all partitions are idle, the most recently active one is used.
    """
    idle_cutoff = max(times).received_us - max(idle_timeout_s, 0) * 1_000_000
    if started_us > idle_cutoff:
        return None
    return min(time.high_ms for time in times if time.received_us >= idle_cutoff)
