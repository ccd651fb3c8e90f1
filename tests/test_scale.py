"""Tests for cluster-scale behavior: key skew, pushdown and broadcast size checks."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, spark_partition_id

from pairgate.jobs.backfill import backfill
from pairgate.operators import balance, lookup, ordered, publish
from pairgate.operators.balance import broadcast_if_small, salted_join
from pairgate.operators.decode import HEADER_COLUMNS
from pairgate.operators.key_audit import find_near_matches
from pairgate.operators.pairing import with_decisions
from pairgate.operators.saved_state import with_alarm_lists
from pairgate.operators.watermarks import with_high_water_mark
from pairgate.plans import delays, joins
from pairgate.plans.releases import read_release_records
from pairgate.sources.storage import get_checkpoint_root
from pairgate.sources.topics import TopicFolderSink
from tests.helpers import (
    SIMPLE_OPTIONS,
    assert_same_rows,
    make_records_df,
    get_physical_plan,
    record,
)

NUM_ROWS = 600_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return headers with one arrival time, a third on one hot key, and fixed shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, 'hot', CAST(id div 4 AS STRING)) AS sync_key",
        "IF(id % 2 = 0 AND id > 400000, 'right', 'left') AS topic",
        "id AS event_ms",
        "0L AS received_us",
        "id AS record_id",
    )


def get_max_rows_per_task(df, column):
    counts_df = df.groupBy(spark_partition_id()).agg(F.count(column))
    return max(count for _, count in counts_df.collect())


def test_hot_key_decisions_are_distributed_across_tasks(skewed):
    decisions_df = with_decisions(skewed)
    assert get_max_rows_per_task(decisions_df, "decision") < NUM_ROWS / 6
    joined_df = decisions_df.filter("sync_key = 'hot' AND decision = 'joined'")
    assert joined_df.select("previous.record_id", "record_id").collect() == [
        (399_999, 400_002)
    ]


def test_watermark_computation_is_distributed_across_tasks(skewed):
    assert get_max_rows_per_task(with_high_water_mark(skewed), "high_ms") < NUM_ROWS / 6


@pytest.mark.parametrize("by", [[], ["key"]])
def test_large_scan_scales_beyond_configured_shuffle_partitions(spark, monkeypatch, by):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 5_000, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    source_df = session.range(NUM_ROWS).selectExpr("id", "md5(STRING(id div 4)) AS key")
    aggregated_df = ordered.with_running_aggregates(
        source_df, by, ["id"], earlier=ordered.total(lit(1))
    )
    correct_df = aggregated_df.filter("earlier = id % 4" if by else "earlier = id")
    assert correct_df.count() == NUM_ROWS
    assert get_max_rows_per_task(correct_df, "earlier") < NUM_ROWS / 6


def test_salted_join_distributes_hot_key_across_tasks(skewed):
    lookup_df = (
        skewed.select("sync_key").distinct().withColumn("found", length("sync_key"))
    )
    assert (
        get_max_rows_per_task(salted_join(skewed, lookup_df, "sync_key"), "found")
        < NUM_ROWS / 6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, sliced, how):
    facts_df = spark.range(200).selectExpr(
        "nullif(id % 4 * (id % 5), 3) AS key", "id % 90 AS fact"
    )
    lookup_rows = [(0, "a"), (0, "b"), (12, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "key LONG, v STRING")
    expected = facts_df.join(lookup_df, "key", how).collect()
    assert_same_rows(salted_join(facts_df, lookup_df, "key", how).collect(), expected)


def test_broadcasts_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(balance, "BROADCAST_BYTES", 1000)
    plans = [
        get_physical_plan(
            spark.range(10**9).join(broadcast_if_small(spark.range(num_rows)), "id")
        )
        for num_rows in (10, 1000)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize("filter_bytes", [0, lookup.FILTER_BYTES])
def test_semi_join_is_exact_when_keys_exceed_broadcast_threshold(
    spark, sliced, monkeypatch, filter_bytes
):
    monkeypatch.setattr(lookup, "FILTER_BYTES", filter_bytes)
    source_df = spark.range(100_000).selectExpr("CAST(id AS STRING) AS sync_key", "id")
    keys_df = spark.range(4000).selectExpr("CAST(id div 2 * 100 AS STRING) AS sync_key")
    matched_df = lookup.semi_join(source_df, keys_df)
    assert ("Broadcast" in get_physical_plan(matched_df)) == (filter_bytes > 0)
    assert sorted(row.id for row in matched_df.collect()) == list(
        range(0, 100_000, 100)
    )


def test_key_extraction_uses_one_pruned_scan_without_python_udfs(spark, given):
    plan = get_physical_plan(
        read_release_records(spark, given.folder).select(*HEADER_COLUMNS)
    )
    assert plan.count("FileScan") == 1
    assert "PushedFilters: [In(topic" in plan
    assert "record_offset" not in plan
    assert "Python" not in plan


def get_pre_shuffle_operators(df):
    """Return the physical operator names from the payload scan through the first exchange."""

    def find_scan_path(node):
        children = [node.children().apply(n) for n in range(node.children().size())]
        if not children:
            return [node.nodeName()] if "record_value" in node.toString() else []
        child_path = next(filter(None, map(find_scan_path, children)), [])
        return child_path and [*child_path, node.nodeName()]

    names = find_scan_path(df._jdf.queryExecution().executedPlan().executedPlan())
    return names[
        : next(index for index, name in enumerate(names) if "Exchange" in name) + 1
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, balance.BROADCAST_BYTES])
@pytest.mark.parametrize(
    "messages", [joins.joined_envelope_json, delays.delay_envelope_json]
)
def test_payloads_are_filtered_at_scan_and_never_broadcast(
    spark, awkward, monkeypatch, messages, broadcast_bytes
):
    monkeypatch.setattr(balance, "BROADCAST_BYTES", broadcast_bytes)
    operators = get_pre_shuffle_operators(messages(spark, awkward.folder))
    assert "BroadcastHashJoin" in operators and operators[-1] == "Exchange"


def test_backfill_fetches_payloads_once(spark, tmp_path):
    rows = [record(1, "left", "a"), record(2, "left", "b"), record(3, "right", "a", 5)]
    sink = TopicFolderSink(spark, str(tmp_path))
    with patch.object(publish, "_payloads", wraps=publish._payloads) as payloads_spy:
        backfill(
            make_records_df(spark, rows),
            SIMPLE_OPTIONS,
            sink,
            str(tmp_path / "quarantine"),
        )
    assert payloads_spy.call_count == 1
    assert [sink.read(target).count() for target in SIMPLE_OPTIONS.targets] == [1, 1]


def test_prefilter_splits_ids_into_ranges_when_filter_size_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "FILTER_BYTES", 1_000)
    filtered_df = lookup.prefilter_by_ids(
        spark.range(100_000), spark.range(0, 100_000, 100)
    )
    ids = [row.id for row in filtered_df.collect()]
    assert set(range(0, 100_000, 100)) <= set(ids) and len(set(ids)) == len(ids) < 2_000


def test_near_matches_for_hot_normalized_key_are_distributed_across_tasks(skewed):
    key_variants_df = skewed.sparkSession.range(3_000).selectExpr(
        "concat('k', translate(bin(id), '01', concat(' ', chr(9)))) AS sync_key",
        "IF(id % 2 = 0, 'left', 'right') AS topic",
        *("id AS event_ms", "0L AS received_us", "id AS record_id"),
    )
    assert (
        get_max_rows_per_task(
            find_near_matches(key_variants_df, SIMPLE_OPTIONS.topics), "cause"
        )
        < 1_500**2 / 5
    )


def test_alarms_are_not_aggregated_for_joined_keys(skewed):
    keys_df = skewed.sparkSession.sql("SELECT 'hot' AS sync_key, true AS join_done")
    alarms_df = skewed.selectExpr("sync_key", "event_ms AS alarm_ms")
    assert with_alarm_lists(keys_df, alarms_df).first().alarms is None


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
