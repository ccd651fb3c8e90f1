"""Analyze offsets: consumer group lag, capture completeness and blocking poison records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, unix_millis, when

from pairgate.operators.balance import broadcast_if_small
from pairgate.operators.ordered import running_max, with_running_aggregates, total
from pairgate.sources.storage import materialize

PARTITION_COLUMNS = ["topic", "partition_no"]


def positions(commits: DataFrame) -> DataFrame:
    """Return the latest ``committed_offset`` per group and partition, even if it is a rewind."""
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return (
        commits.filter("next_offset IS NOT NULL")
        .groupBy("consumer_group", *PARTITION_COLUMNS)
        .agg(latest_offset.alias("committed_offset"))
    )


def split_at_commits(
    records: DataFrame, commits: DataFrame, group_id: str
) -> tuple[DataFrame, DataFrame]:
    """Split records into read and unread for ``group_id``. Partitions with no commit are unread."""
    group_offsets = positions(commits.filter(col("consumer_group") == group_id)).drop(
        "consumer_group"
    )
    with_commits = records.join(
        broadcast_if_small(materialize(group_offsets)), PARTITION_COLUMNS, "left"
    )
    is_read = expr("(record_offset < committed_offset) <=> true")
    return (
        with_commits.filter(is_read).select(*records.columns),
        with_commits.filter(~is_read).select(*records.columns),
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of the topics it has commits on."""
    committed_offsets = positions(commits)
    end_offsets = records.groupBy(*PARTITION_COLUMNS).agg(
        (F.max("record_offset") + 1).alias("end_offset")
    )
    group_partitions = materialize(
        committed_offsets.select("consumer_group", "topic")
        .distinct()
        .join(end_offsets, "topic")
        .join(committed_offsets, ["consumer_group", *PARTITION_COLUMNS], "left")
    )
    offsets = records.groupBy(*PARTITION_COLUMNS, "record_offset").agg(
        unix_millis(F.min("event_ts")).alias("event_ms")
    )
    is_unread = expr("committed_offset IS NULL OR record_offset >= committed_offset")
    return (
        offsets.join(broadcast_if_small(group_partitions), PARTITION_COLUMNS)
        .groupBy("consumer_group", *PARTITION_COLUMNS, "committed_offset", "end_offset")
        .agg(
            count_if(is_unread).alias("unread"),
            F.min(when(is_unread, col("event_ms"))).alias("oldest_unread_ms"),
        )
    )


def with_unread_count(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``unread`` to each commit: the number of distinct offsets at or after its position."""
    offsets = records.select(
        *PARTITION_COLUMNS, (-col("record_offset")).alias("back")
    ).distinct()
    commit_offsets = commits.withColumn("back", -col("next_offset"))
    is_record = col("next_offset").isNull()
    combined = offsets.unionByName(commit_offsets, allowMissingColumns=True)
    with_counts = with_running_aggregates(
        combined,
        PARTITION_COLUMNS,
        ["back", "next_offset"],
        unread=total(is_record.cast("long")),
    )
    return with_counts.filter(~is_record).select(*commits.columns, "unread")


def audit_offsets(records: DataFrame) -> DataFrame:
    """Summarize each partition's offset range, redeliveries and gaps."""
    order_cols = ["record_offset", "record_id"]
    offsets = records.select(*PARTITION_COLUMNS, *order_cols)
    with_previous = with_running_aggregates(
        offsets, PARTITION_COLUMNS, order_cols, previous=running_max("record_offset")
    )
    gap_size = expr("greatest(record_offset - previous - 1, 0L)")
    return with_previous.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("records"),
        expr("count_if(record_offset = previous) AS redelivered"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("largest_gap"),
    )


def summarize_poison_records(decoded: DataFrame) -> DataFrame:
    """Count each partition's poison offsets and the valid offsets before and after the first."""
    offsets = decoded.groupBy(*PARTITION_COLUMNS, "record_offset").agg(
        expr("bool_or(reason IS NOT NULL) AS is_poisoned")
    )
    flagged = with_running_aggregates(
        offsets,
        PARTITION_COLUMNS,
        ["record_offset"],
        is_stuck=running_max("is_poisoned"),
    )
    return flagged.groupBy(*PARTITION_COLUMNS).agg(
        expr("count_if(is_poisoned) AS poisoned"),
        expr("min(record_offset) FILTER (WHERE is_poisoned) AS first_poisoned_offset"),
        expr("count_if(NOT is_poisoned AND is_stuck IS NOT TRUE) AS readable"),
        expr("count_if(NOT is_poisoned AND is_stuck) AS blocked"),
    )
