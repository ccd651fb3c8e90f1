"""Tests for joining payloads to pairs and notices in a single shuffle."""

import json
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from pairgate.jobs.backfill import backfill
from pairgate.operators import balance, lookup, publish
from pairgate.plans import joins
from pairgate.sources.topics import TopicFolderSink
from tests.helpers import (
    SIMPLE_OPTIONS,
    fine_slices,
    make_records_df,
    record,
    read_topic_messages,
)


def above_payload_scan(node):
    children = [node.children().apply(n) for n in range(node.children().size())]
    if not children:
        return [node.nodeName()] if "record_value" in node.toString() else []
    child_path = next(filter(None, map(above_payload_scan, children)), [])
    return child_path and [*child_path, node.nodeName()]


def test_payloads_are_shuffled_once_when_pairs_exceed_broadcast_threshold(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(balance, "BROADCAST_BYTES", 0)
    messages_df = joins.joined_envelope_json(spark, awkward.folder)
    plan = messages_df._jdf.queryExecution().executedPlan().executedPlan()
    assert above_payload_scan(plan).count("Exchange") == 1


@pytest.mark.parametrize("filter_bytes", [4_000, lookup.FILTER_BYTES])
def test_assigns_buckets_to_all_requested_ids_with_few_false_positives(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(lookup, "FILTER_BYTES", filter_bytes)
    requested_ids = range(-50_000, 50_000, 100)
    ids_df = spark.range(-50_000, 50_000, 100).selectExpr(
        "id", "INT(pmod(id, 65536)) AS lot"
    )
    actual = lookup.assign_buckets(
        spark.range(-50_000, 50_000), ids_df, len(requested_ids)
    ).collect()
    assert {(n, n % 65536) for n in requested_ids} <= set(actual) and len(
        actual
    ) < 2_000


def test_payload_join_partitions_scale_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(publish, "MAX_LOT_PAYLOADS", 256, raising=False)
    records_df = spark.range(8_000).selectExpr(
        "id AS record_id", "BINARY(STRING(id)) AS record_value"
    )
    pairs_df = spark.range(4_000).selectExpr(
        "STRING(id) AS sync_key",
        "struct(id AS record_id) AS first",
        "struct(id + 4000 AS record_id) AS second",
    )
    joined_df = publish.with_pair_values(pairs_df, records_df)
    match_count = expr(
        "count_if(first_value = first.record_id AND second_value = second.record_id)"
    )
    partition_counts = [
        count
        for _, count in joined_df.groupBy(spark_partition_id())
        .agg(match_count)
        .collect()
    ]
    assert sum(partition_counts) == 4_000 and max(partition_counts) < 256


def test_record_with_many_notices_uses_salted_join(spark, tmp_path):
    rows = [record(n, "left", "a", n / 100) for n in range(1, 13)] + [
        record(13, "left", "b", 5)
    ]
    unsalted_sink, salted_sink = (
        TopicFolderSink(spark, str(tmp_path / name)) for name in ("plain", "salted")
    )
    with patch.object(publish, "salted_join", wraps=publish.salted_join) as join_spy:
        backfill(
            make_records_df(spark, rows),
            SIMPLE_OPTIONS,
            unsalted_sink,
            str(tmp_path / "quarantine"),
        )
        assert join_spy.call_count == 0
        with fine_slices():
            backfill(
                make_records_df(spark, rows),
                SIMPLE_OPTIONS,
                salted_sink,
                str(tmp_path / "quarantine"),
            )
        assert join_spy.call_count == 1
    notices = read_topic_messages(unsalted_sink, SIMPLE_OPTIONS.delay_target)
    assert [json.loads(text)["left"]["n"] for text in notices] == [12] * 12
    assert read_topic_messages(salted_sink, SIMPLE_OPTIONS.delay_target) == notices


def test_topic_sink_uses_zstd_compression(spark, tmp_path):
    TopicFolderSink(spark, str(tmp_path)).publish(
        spark.range(5, numPartitions=1), "out", "run", 0
    )
    (path,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
