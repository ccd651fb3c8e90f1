"""The text log of a running job, for log shippers and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when

from pairgate.functions.log_lines import REJECTED_ERROR, format_event_line
from pairgate.sources.batch_tables import AppendTable
from pairgate.sources.storage import child_path, materialize
from pairgate.sources.tables import SCHEMAS, table_path

# The thread and logger names that dashboards match on.
THREAD = "match-task"
MATCHER = "Matcher"
KEYING = "Keying"

# The low bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_BITS = 33


class TextLog:
    """Writes text files to ``<output_dir>/log``, one per batch and task, each in event order.

    Attributes:
        lines: The ``job_log_lines`` table, which holds the same lines with their source record IDs.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.folder = child_path(output_dir, "log")
        schema = f"{SCHEMAS['job_log_lines']}, record_id BIGINT"
        self.lines = AppendTable(spark, table_path(output_dir, "job_log_lines"), schema)

    def append(self, events_df: DataFrame, batch_no: int) -> None:
        logger_name = when(col("error") == REJECTED_ERROR, KEYING).otherwise(MATCHER)
        sorted_df = events_df.sortWithinPartitions(
            "logged_ms", "record_id", "alarm_ms", "duration_ms"
        )
        lines_df = materialize(
            sorted_df.select(
                format_event_line(THREAD, logger_name).alias("line_text"),
                "record_id",
                monotonically_increasing_id().alias("place"),
            )
        )
        batch_dir = f"batch_no={batch_no}"
        lines_df.select("line_text").write.mode("overwrite").text(
            child_path(self.folder, batch_dir)
        )
        numbered_df = lines_df.selectExpr(
            f"format_string('{batch_dir}/part-%05d', place >> {_ROW_BITS}) AS log_file",
            f"place % {1 << _ROW_BITS} + 1 AS line_no",
            "line_text",
            "record_id",
        )
        self.lines.append(numbered_df, batch_no)
