"""Extract errors, client warnings and exceptions, with stack traces, from the job's text logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, sort_array, struct, when

from pairgate.functions.log_lines import parse_headers
from pairgate.operators.balance import broadcast_if_small
from pairgate.operators.ordered import running_max, with_running_aggregates
from pairgate.sources.storage import materialize


def parse_failure_entries(lines: DataFrame) -> DataFrame:
    """Return entries with a stack trace, ERROR entries, and WARN entries that are not event lines.

    An entry starts with ``[``, and its trace is the non-empty lines up to the next entry or null
    line. Duplicate rows are counted once. Only line numbers are shuffled for all other lines, and
    log files can be arbitrarily long.
    """
    line_positions = lines.filter("NOT line_text <=> ''").selectExpr(
        "log_file",
        "line_no",
        "IF(startswith(line_text, '['), NULL, line_text) AS trace_line",
    )
    entry_boundary = when(col("trace_line").isNull(), col("line_no"))
    sorted_lines = sort_array(collect_set(struct("line_no", "trace_line")))
    traces = (
        with_running_aggregates(
            line_positions,
            ["log_file"],
            ["line_no"],
            entry_no=running_max(entry_boundary),
        )
        .filter("trace_line IS NOT NULL AND entry_no IS NOT NULL")
        .groupBy("log_file", "entry_no")
        .agg(array_join(sorted_lines["trace_line"], "\n").alias("trace_text"))
        .withColumnRenamed("entry_no", "line_no")
    )
    lines_with_traces = lines.join(
        broadcast_if_small(materialize(traces)), ["log_file", "line_no"], "left"
    )
    is_candidate = "trace_text IS NOT NULL OR line_text LIKE ANY ('%ERROR%', '%WARN%')"
    return (
        parse_headers(lines_with_traces.filter(is_candidate))
        .filter("""trace_text IS NOT NULL OR log_level = 'ERROR'
            OR log_level = 'WARN' AND NOT startswith(message, '[')""")
        .select(
            "log_file",
            "line_no",
            "logged_ms",
            "log_level",
            "logger",
            "message",
            "trace_text",
        )
        .distinct()
    )
