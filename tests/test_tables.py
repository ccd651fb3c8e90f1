"""Tests for incrementally written tables and paths under a job's directory."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pairgate.sources import batch_tables
from pairgate.sources.batch_tables import AppendTable, UpsertTable
from pairgate.sources.storage import child_path, materialize, short_lived, stored

SCHEMA = "key STRING, n BIGINT"


def test_retried_append_overwrites_previous_attempt(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert table.read().collect() == []
    for batch_id, key in [(0, "a"), (1, "failed attempt"), (1, "b")]:
        table.append(spark.createDataFrame([(key, 1)], SCHEMA), batch_id)
    assert sorted(table.read().collect()) == [("a", 1, 0), ("b", 1, 1)]
    assert table.read(before=1).collect() == [("a", 1, 0)]


def test_totals_are_correct_after_retries_and_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    for batch_id in [0, 1, 2, 2, 3, 3, 4]:
        batch_df = spark.sql(
            f"SELECT explode(array('all', 'only {batch_id}')) AS key, 1L AS n"
        )
        table.accumulate(batch_df, batch_id, F.sum("n").alias("n"))
    single_batch_rows = [(f"only {i}", 1, i) for i in range(5)]
    assert sorted(table.read().collect()) == [("all", 5, 4), *single_batch_rows]
    assert not (tmp_path / "batch_0").exists()


def test_compaction_bounds_directory_count_without_rewriting_large_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "BUCKET_ROWS", 100)
    first_run_table, table = (
        UpsertTable(spark, str(tmp_path), SCHEMA, ["key"]) for _ in range(2)
    )
    first_run_table.upsert(
        spark.range(1_000).selectExpr("STRING(id) AS key", "0L AS n"), 0
    )
    initial_files = set(tmp_path.glob("batch_0/*/*.parquet"))
    for batch_id in range(1, 41):
        batch_df = spark.sql(f"SELECT '{batch_id % 20}' AS key, {batch_id}L AS n")
        (first_run_table if batch_id < 3 else table).upsert(
            batch_df, batch_id, at_most=1
        )
        assert len(list(tmp_path.iterdir())) <= table.compact_after + 3

    assert set(tmp_path.glob("batch_0/*/*.parquet")) == initial_files
    assert (
        tmp_path / "batch_1"
    ).exists(), "a run removes only the folders that it wrote itself"
    assert table.read().count() == 1_000
    matched_df = table.read(
        among=spark.sql("SELECT explode(array('1', '500', 'none')) AS key")
    )
    assert sorted(matched_df.collect()) == [("1", 21, 21), ("500", 0, 0)]
    assert (
        sum("batch_0" in path for path in matched_df.inputFiles())
        <= 3
        < len(initial_files)
    )


def test_short_lived_cleans_up_intermediates_and_keeps_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = {*checkpoint_dir.glob("table-*"), *checkpoint_dir.glob("*/rdd-*")}
    with short_lived(spark) as keep_result:
        result_df = keep_result(stored(materialize(spark.range(3))))
    assert (
        len(
            {*checkpoint_dir.glob("table-*"), *checkpoint_dir.glob("*/rdd-*")}
            - existing_paths
        )
        == 1
    )
    assert result_df.count() == 3


@pytest.mark.parametrize(
    "name", ["..", "../up", "a/b", "_hidden", ".hidden", "a*", "{a,b}", "a:b"]
)
def test_child_path_escapes_name_to_single_non_hidden_segment(name):
    escaped = child_path("/state/", name).removeprefix("/state/")
    assert escaped[0] not in "._" and not set(escaped) & set("/*{}:")
