"""Tests for text log generation in a monitored job."""

from dataclasses import replace
from unittest.mock import patch

from pairgate.sources.topics import TopicFolderSink
from pairgate.streaming import step
from pairgate.streaming.job import SyncJob
from tests.helpers import SIMPLE_OPTIONS, make_records_df, record


def test_disabling_notices_skips_stale_alarm_lookup_without_changing_log(
    spark, tmp_path
):
    rows = [
        record(1, "left", "a"),
        record(2, "right", "a"),
        record(3, "left", raw=b"{"),
    ]

    def run_job(enable_delay):
        options = replace(SIMPLE_OPTIONS, enable_delay=enable_delay)
        folder = tmp_path / str(enable_delay)
        sink = TopicFolderSink(spark, str(folder / "topics"))
        job = SyncJob(
            spark, replace(options, quarantine=True), sink, str(folder), monitored=True
        )
        with patch.object(
            step, "stale_alarms", wraps=step.stale_alarms
        ) as stale_alarms_spy:
            job.apply(make_records_df(spark, rows), 0)
        return stale_alarms_spy.call_count, sorted(
            r.line_text for r in job.text_log.lines.read().collect()
        )

    lookup_count, lines = run_job(True)
    assert lookup_count == 1 and lines
    assert run_job(False) == (0, lines)
