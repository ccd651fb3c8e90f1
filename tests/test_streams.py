"""Tests that streaming aggregates are unaffected by micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest

from pairgate.plans.catalog import PLANS
from pairgate.sources.tables import BATCH_BYTES_SETTING, table_path
from tests.helpers import assert_same_rows
from tests.model import downstream, intake


@pytest.mark.parametrize(
    ("table", "model"),
    [
        ("topic_records", intake.intake_counts_stream),
        ("job_log_lines", downstream.log_metrics_stream),
        ("published_records", downstream.open_delays_stream),
    ],
)
def test_handles_incremental_out_of_order_files(spark, awkward, tmp_path, table, model):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    rows = pq.read_table(table_path(awkward.folder, table))
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()

    for new_parts in ([2, 0], [1]):
        for part in new_parts:
            pq.write_table(rows[part::3], source_dir / f"{part}.parquet")
        result_df = PLANS[model.__name__](session, str(tmp_path), str(tmp_path / "out"))

    assert_same_rows(result_df.collect(), model(awkward))
    assert len(list((tmp_path / "out" / "table").iterdir())) == 3
