"""Constants, formatting and parsing for the job's event log.

Event lines have the format ``[time] [level] [thread] [logger] - [event] [key] [topic] [<event ms>i]
[<duration ms>] [error]``. Only the key may contain square brackets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    expr,
    format_string,
    lit,
    regexp_replace,
    split,
    when,
)

from pairgate.functions.sql_text import with_column_no_pushdown

# Event names and placeholders that dashboards match on.
INCOMING, DUPLICATE, OVERRIDE, JOIN, DELAY = EVENTS = (
    "INCOMING",
    "DUPLICATE",
    "DUPLICATE-OVERRIDE",
    "JOIN",
    "DELAY",
)
BOTH = "BOTH"
NONE = "NONE"
ALREADY_JOINED_ERROR = "JoinAlreadyDoneException"
REJECTED_ERROR = "JobException"
NO_DURATION = -1

_TEXT = r"[^\[\]]*"
_HEADER = (
    r"(?s)\A\[(?<time>\d{4}-\d\d-\d\d \d\d:\d\d:\d\d),(?<millis>\d{3})\]"
    rf" \[(?<level>{_TEXT})\] \[{_TEXT}\] \[(?<logger>{_TEXT})\] - "
)
_EVENT_LINE = _HEADER + (
    rf"\[(?<event>{'|'.join(EVENTS)})\] \[(?<key>.*)\] \[(?<topic>{_TEXT})\]"
    rf" \[(?<at>-?\d+)i\] \[(?<duration>-?\d+)\] \[(?<error>{_TEXT})\]\z"
)

# Rewrites a line as delimited fields in one regex match. The key is last as it may contain "]".
_FIELDS = (
    "${time}.${millis}Z]${level}]${event}]${topic}]${at}]${duration}]${error}]${key}"
)


def format_event_line(thread: str, logger: Column | str) -> Column:
    """Format a row of the event table as a log line.

    Overrides, and delay timers that fire with no pending record, are logged at WARN level.
    """
    is_warning = expr(f"event = '{OVERRIDE}' OR event = '{DELAY}' AND topic = '{NONE}'")
    logged_at = expr("timestampadd(MILLISECOND, logged_ms, TIMESTAMP_NTZ '1970-01-01')")
    return format_string(
        "[%s] [%-5s] [%s] [%s] - [%s] [%s] [%s] [%si] [%s] [%s]",
        date_format(logged_at, "yyyy-MM-dd HH:mm:ss,SSS"),
        when(is_warning, "WARN").otherwise("INFO"),
        lit(thread),
        lit(logger),
        *("event", "sync_key", "topic", "event_ms", "duration_ms", "error"),
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid log header and extract their time, level, logger and ``message``."""
    delimited = regexp_replace(
        "line_text", _HEADER, "${time}.${millis}Z]${level}]${logger}]"
    )
    return (
        with_column_no_pushdown(
            lines.filter(col("line_text").rlike(_HEADER)),
            "field",
            split(delimited, r"\]", 4),
        )
        .selectExpr(
            "* EXCEPT (field)",
            "unix_millis(try_cast(field[0] AS TIMESTAMP)) AS logged_ms",
            "trim(field[1]) AS log_level",
            "field[2] AS logger",
            "field[3] AS message",
        )
        .filter("logged_ms IS NOT NULL")
    )


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse event lines from a batch or streaming log into typed columns. Duplicates are kept."""
    fields = split(regexp_replace("line_text", _EVENT_LINE, _FIELDS), r"\]", 8)
    return (
        with_column_no_pushdown(
            lines.filter(col("line_text").rlike(_EVENT_LINE)), "field", fields
        )
        .selectExpr(
            "log_file",
            "line_no",
            "unix_millis(try_cast(field[0] AS TIMESTAMP)) AS logged_ms",
            "trim(field[1]) AS log_level",
            "field[2] AS event",
            "field[7] AS sync_key",
            "field[3] AS topic",
            "try_cast(field[4] AS BIGINT) AS event_ms",
            "try_cast(field[5] AS BIGINT) AS duration_ms",
            "field[6] AS error",
        )
        .dropna(subset=["logged_ms", "event_ms", "duration_ms"])
        .withColumn("duration_ms", expr(f"nullif(duration_ms, {NO_DURATION})"))
    )
