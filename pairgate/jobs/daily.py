"""Run the sync job as a daily batch instead of a stream."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_millis

from pairgate.functions.times import utc_day
from pairgate.operators.decode import filter_topics
from pairgate.streaming.job import SyncJob


def merge_day(job: SyncJob, records: DataFrame, day: dt.date) -> None:
    """Merge the records received on one UTC day, unless it or a later day is already merged.

    The batch number is the day as yyyymmdd. The filter is pushed down to the scan, so a table
    organized by arrival time is read for that day only.
    """
    start = dt.datetime.combine(day, dt.time(), dt.UTC)
    received_at = col("received_at")
    day_records = records.filter(
        (received_at >= start) & (received_at < start + dt.timedelta(days=1))
    )
    job.apply(filter_topics(day_records, job.options.topics), int(f"{day:%Y%m%d}"))


def merge_days(job: SyncJob, records: DataFrame, before: dt.date | None = None) -> None:
    """Merge every day that has records, oldest first.

    Each day is merged only once, so pass the first incomplete day as ``before`` to exclude it.
    """
    days = filter_topics(records, job.options.topics).select(
        utc_day(unix_millis("received_at"))
    )
    for (day,) in sorted(days.distinct().collect()):
        if before is None or day < before:
            merge_day(job, records, day)


def daily_state(job: SyncJob) -> DataFrame:
    """Return a daily job's state table, with each key's last update date as ``changed_on``."""
    batch_date_sql = (
        "make_date(batch_no div 10000, batch_no div 100 % 100, batch_no % 100)"
    )
    return job.state.keys().withColumn("changed_on", expr(batch_date_sql))
