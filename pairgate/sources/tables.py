"""Input table readers. Each table is a ``<name>.parquet`` file or folder with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from pairgate.sources.storage import FileStore

# A raw consumer record. Arrival order is received_at, with the unique record_id as tiebreaker.
RECORD_SCHEMA = (
    "record_id BIGINT, topic STRING, partition_no BIGINT, record_offset BIGINT, "
    "event_ts TIMESTAMP, received_at TIMESTAMP, record_key BINARY, record_value BINARY"
)
RECORD_COLUMNS = tuple(column.split()[0] for column in RECORD_SCHEMA.split(","))

SCHEMAS = {
    "topic_records": RECORD_SCHEMA,
    "published_records": (
        "topic STRING, partition_no BIGINT, record_offset BIGINT, published_at TIMESTAMP, "
        "record_value BINARY"
    ),
    "job_log_lines": "log_file STRING, line_no BIGINT, line_text STRING",
    "saved_state": (
        "sync_key STRING, join_done BOOLEAN, stored_topic STRING, stored_value STRING, "
        "stored_event_ts TIMESTAMP, state_timestamp STRING, alarm_times ARRAY<BIGINT>"
    ),
    "offset_commits": (
        "consumer_group STRING, topic STRING, partition_no BIGINT, next_offset BIGINT, "
        "committed_at TIMESTAMP"
    ),
    "sync_deployments": (
        "job_name STRING, topic_one STRING, topic_two STRING, topic_one_keys STRING, "
        "topic_two_keys STRING, output_topic STRING, topic_prefix STRING, window_time BIGINT, "
        "delay_topic STRING, enable_delay BOOLEAN"
    ),
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, props STRING",
    "orders": "o_orderkey BIGINT, o_orderdate TIMESTAMP",
    "lineitem": "l_orderkey BIGINT, l_shipdate TIMESTAMP",
}

# Spark config key for the on-disk bytes read per micro-batch, and its per-core default.
BATCH_BYTES_SETTING = "spark.pairgate.batchBytes"
BATCH_BYTES_PER_CORE = 256 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_files(
    spark: SparkSession, path: str, schema: str, **options: int
) -> DataFrame:
    """Stream the Parquet files at ``path`` in place. By default, a batch reads all new files.

    The file source rejects a single-file path, so such a path is rewritten as an equivalent glob.
    """
    if FileStore(spark, path).is_file(path):
        path = f"{path[:-1]}{{{path[-1]}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table in size-limited micro-batches, with no ordering guarantee."""
    path = table_path(folder, name)
    return stream_files(
        spark, path, SCHEMAS[name], maxBytesPerTrigger=get_batch_bytes(spark)
    )


def get_batch_bytes(spark: SparkSession) -> int:
    default = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))
