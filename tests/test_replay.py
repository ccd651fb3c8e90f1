"""Tests for the partitioning of replay batches."""

from pyspark.sql.functions import lit, spark_partition_id

from pairgate.streaming.replay import TableReplay


def test_batch_from_single_partition_is_read_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    source_df = session.range(300_000, numPartitions=1).selectExpr(
        "sha2(STRING(id), 512) AS text"
    )
    replay = TableReplay(source_df, lit(1), str(tmp_path))
    (batch_id,) = replay.deliveries()
    counts_df = replay.rows_of(batch_id).groupBy(spark_partition_id()).count()
    partition_counts = [count for _, count in counts_df.collect()]
    assert sum(partition_counts) == 300_000 and max(partition_counts) < 150_000
