"""Building small inputs and comparing results."""

import datetime as dt
import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

from pairgate import SyncOptions
from pairgate.operators import balance, ordered
from pairgate.sources.tables import RECORD_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
NOON = dt.datetime(2024, 3, 5, 12, tzinfo=dt.UTC)
NOON_MS = int(NOON.timestamp() * 1000)

SIMPLE_OPTIONS = SyncOptions(
    topic_one="left",
    topic_two="right",
    topic_one_keys=("id",),
    topic_two_keys=("of.id",),
    output_topic="both",
    window_time=3600,
    delay_topic="late",
    enable_delay=True,
)


def record(number, topic, key=None, hours=0.0, raw=None, partition_no=0, received=None):
    """A record for ``SIMPLE``: the ``number``-th to arrive, with an event time after noon."""
    if key is not None:
        value = {"id": key} if topic == "left" else {"of": {"id": key}}
        raw = json.dumps({**value, "n": number}).encode()
    times = NOON + dt.timedelta(hours=hours), received or NOON + dt.timedelta(
        seconds=number
    )
    return number, topic, partition_no, number, *times, None, raw


def make_records_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def to_input_rows(model_records):
    """Records of the model, back in the layout of the input table."""
    for r in model_records:
        times = (
            EPOCH + dt.timedelta(microseconds=us)
            for us in (r.event_ms * 1000, r.received_us)
        )
        yield r.id, r.topic, r.partition_no, r.offset, *times, r.raw_key, r.raw


def read_topic_messages(topics, name):
    """The messages in a topic's folder, sorted."""
    return sorted(
        row[0].decode() for row in topics.read(name).select("record_value").collect()
    )


def assert_same_rows(actual, expected):
    """Compare as multisets, and fractions to nine digits."""

    def counted(rows):
        return Counter(
            tuple(f"{v:.9g}" if type(v) is float else v for v in row) for row in rows
        )

    actual = counted(actual)
    expected = counted(expected)
    missing = list(expected - actual)[:3]
    unexpected = list(actual - expected)[:3]
    assert actual == expected, f"missing: {missing}\nunexpected: {unexpected}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def fine_slices():
    """Slice, salt and shuffle a few hundred rows as if they were billions."""
    with (
        patch.multiple(ordered, ROWS_PER_SAMPLE=3, SAMPLES_PER_LARGE_GROUP=4),
        patch.multiple(balance, ROWS_PER_SAMPLE=1, SAMPLES_PER_SALT=2),
        patch.multiple(balance, BROADCAST_BYTES=0, ONE_TASK_BYTES=0),
    ):
        yield


def run_plans_concurrently(spark, plans, folder):
    """Run plans side by side, since one small plan leaves most cores idle.

    Returns for each plan's name a finished future of its column names and rows.
    """

    def run(plan):
        result = plan(spark, folder)
        return result.columns, result.collect()

    with ThreadPoolExecutor(6) as pool:
        return {plan.__name__: pool.submit(run, plan) for plan in plans}
