"""Tests that sketches meet their error bounds and models beat a constant baseline on holdout days."""

import datetime as dt
import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from pairgate.operators.sketches import (
    KeyBloomFilter,
    build_daily_key_sketches,
    estimate_key_overlap,
)
from pairgate.plans import estimates
from tests.awkward import write_tables
from tests.helpers import to_input_rows, assert_same_rows
from tests.model.tables import META, REPO, Tables, epoch_ms_to_date, group_by, mean

CUTOFF_US = int(dt.datetime(2024, 3, 9, tzinfo=dt.UTC).timestamp()) * 1_000_000
HOUR_US = 3_600_000_000


@pytest.fixture(scope="module")
def week(data_dir):
    return Tables(data_dir / "sf0.1")


def test_approx_key_overlap_is_within_tolerance(spark, given):
    periods = {
        "all": given.sides,
        **group_by(given.sides, lambda r: str(epoch_ms_to_date(r.received_ms))),
    }
    rows = estimates.approx_key_overlap(spark, given.folder).collect()
    assert sorted(row.period_name for row in rows) == sorted(periods)
    for period, record_count, *approx_counts in rows:
        repo, meta = (
            {r.key for r in periods[period] if r.topic == t} for t in (REPO, META)
        )
        assert record_count == len(periods[period])
        exact_counts = [len(keys) for keys in (repo, meta, repo | meta, repo & meta)]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    records_df = spark.range(900_000).selectExpr(
        "CAST(id % 600000 AS STRING) AS sync_key",
        "IF(id < 500000, 'left', 'right') AS topic",
        "id % 3 * 86400000000 AS received_us",
    )
    sketches_df = build_daily_key_sketches(records_df).checkpoint()
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 300_000
    overall = (
        estimate_key_overlap(sketches_df, ("left", "right"))
        .filter("day IS NULL")
        .first()
    )
    assert overall[1:] == pytest.approx(
        (900_000, 500_000, 400_000, 600_000, 300_000), rel=0.05
    )


def test_approx_wait_percentiles_are_within_rank_tolerance(spark, given):
    pairs = group_by(
        given.gate.pairs.values(),
        lambda p: (epoch_ms_to_date(p[1].event_ms), p[1].topic),
    )
    rows = estimates.approx_wait_percentiles(spark, given.folder).collect()
    assert_same_rows(
        (row[:3] for row in rows), ((*g, pct) for g in pairs for pct in (50, 90, 99))
    )
    for day, topic, pct, join_count, wait_ms in rows:
        waits = sorted(
            second.event_ms - first.event_ms for first, second in pairs[day, topic]
        )
        rank = math.ceil(pct * join_count / 100)
        tolerance = math.ceil(join_count / 200)
        assert join_count == len(waits)
        assert (
            waits[max(rank - tolerance, 1) - 1]
            <= wait_ms
            <= waits[min(rank + tolerance, join_count) - 1]
        )


def test_done_key_filter_has_no_false_negatives_and_few_false_positives(spark, given):
    done_keys = {
        state.sync_key for state in given.rows("saved_state") if state.join_done
    }
    rows = estimates.approx_done_key_filter(spark, given.folder).collect()
    assert_same_rows(
        (row[:2] for row in rows), Counter(r.key for r in given.sides).items()
    )
    rows_by_done = group_by(rows, lambda row: row.sync_key in done_keys)
    assert rows_by_done[True] and all(row.maybe_done for row in rows_by_done[True])
    assert (
        sum(row.maybe_done for row in rows_by_done[False])
        <= len(rows_by_done[False]) / 100 + 5
    )


@pytest.mark.parametrize("count", [0, 100_000])
def test_saved_bloom_filter_uses_at_most_four_bytes_per_key(spark, tmp_path, count):
    keys_df = spark.range(200_000).selectExpr("id", "concat('key ', id) AS sync_key")
    KeyBloomFilter.of(keys_df.filter(col("id") < count)).save(str(tmp_path))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.orc")) <= 4 * count + 1024
    )
    matched_df = (
        KeyBloomFilter.load(spark, str(tmp_path)).test(keys_df, "maybe").filter("maybe")
    )
    true_positives, positives = matched_df.selectExpr(
        f"count_if(id < {count})", "count(*)"
    ).first()
    assert true_positives == count and positives - true_positives < 1000


def get_join_wait_times(tables):
    """Yield each key's first record and its join wait in microseconds (None if never joined)."""
    for first, decision, _ in tables.gate.steps:
        if decision == "stored":
            pair = tables.gate.pairs.get(first.key)
            yield first, pair and pair[1].received_us - first.received_us


@pytest.mark.parametrize(("tables", "least_area"), [("given", 0.62), ("week", 0.68)])
def test_delay_risk_model_meets_minimum_auc(request, spark, tables, least_area):
    tables = request.getfixturevalue(tables)
    rows = estimates.delay_risk_model(spark, tables.folder).collect()
    label_cutoff_us = tables.sides[-1].received_us - HOUR_US
    assert_same_rows(
        (row[:3] for row in rows),
        (
            (first.key, first.id, wait_us is None or wait_us > HOUR_US)
            for first, wait_us in get_join_wait_times(tables)
            if CUTOFF_US <= first.received_us <= label_cutoff_us
        ),
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    neg_scores = sorted(row.risk for row in rows if not row.slow)
    doubled_ranks = [
        bisect_left(neg_scores, r.risk) + bisect_right(neg_scores, r.risk)
        for r in rows
        if r.slow
    ]
    assert mean(doubled_ranks) / 2 / len(neg_scores) >= least_area


@pytest.mark.parametrize("tables", ["given", "week"])
def test_wait_time_model_beats_median_baseline(request, spark, tables):
    tables = request.getfixturevalue(tables)
    rows = estimates.wait_time_model(spark, tables.folder).collect()
    waits = list(get_join_wait_times(tables))
    assert_same_rows(
        (row[:3] for row in rows),
        (
            (r.key, r.id, wait and wait // 10**6)
            for r, wait in waits
            if r.received_us >= CUTOFF_US
        ),
    )
    train_waits_s = [
        w // 10**6 for r, w in waits if w is not None and r.received_us + w < CUTOFF_US
    ]

    def mean_absolute_log_error(predict):
        joined = [row for row in rows if row.wait_s is not None]
        return mean(
            [abs(math.log1p(predict(row)) - math.log1p(row.wait_s)) for row in joined]
        )

    median = statistics.median(train_waits_s)
    assert mean_absolute_log_error(
        lambda row: row.predicted_s
    ) <= 0.95 * mean_absolute_log_error(lambda row: median)


@pytest.mark.parametrize(
    "model", [estimates.delay_risk_model, estimates.wait_time_model]
)
def test_predictions_use_only_first_record_per_key_after_cutoff(
    spark, given, tmp_path, model
):
    steps = given.gate.steps
    censored_records = [
        r
        for r, decision, _ in steps
        if r.received_us < CUTOFF_US or decision == "stored"
    ]
    censored_dir = write_tables(
        tmp_path, topic_records=list(to_input_rows(censored_records))
    )
    censored_scores = {
        row.sync_key: row[-1] for row in model(spark, censored_dir).collect()
    }
    full_scores = {
        row.sync_key: row[-1] for row in model(spark, given.folder).collect()
    }
    assert censored_scores and censored_scores.items() <= full_scores.items()
