"""Tests that the sliced scan and operators built on it match standard window functions."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, last, zeroifnull

from pairgate.operators import ordered
from pairgate.operators.ordered import (
    as_of_join,
    running_max,
    latest,
    running_min,
    with_row_number,
    with_running_aggregates,
    total,
)
from pairgate.operators.percentiles import summarize_distribution
from tests.helpers import NOON, assert_same_rows
from tests.model.tables import group_by, mean, percentile

pytestmark = pytest.mark.usefixtures("sliced")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", "warm", str(rng.randrange(60))]),
            rng.choice([None, NOON + dt.timedelta(microseconds=rng.randrange(9))]),
            rng.choice(["", 'a"', "é", "\U0001f9ed", "￮"]),
            row_id,
            rng.choice([None] * 20 + [rng.randrange(-50, 50)]),
        )
        for row_id in range(700)
    ]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(
        rows, "key STRING, at TIMESTAMP, text STRING, id LONG, v LONG"
    )


@pytest.mark.parametrize("by", [["key"], ["key", "at"], []])
@pytest.mark.parametrize("max_samples", [40, ordered.MAX_SAMPLES])
def test_running_aggregates_match_window_functions(table, monkeypatch, by, max_samples):
    monkeypatch.setattr(ordered, "MAX_SAMPLES", max_samples)
    order_by, v = ["at", "text", "id"], col("v")
    aggregates = {
        "a": latest(v),
        "b": running_max(v),
        "c": running_min(v),
        "d": total(v),
    }
    actual_df = with_running_aggregates(
        table, by, order_by, last_flag="is_last", **aggregates
    )

    preceding = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_aggs = [agg.over(preceding) for agg in (last(v, True), F.max(v), F.min(v))]
    is_last = count("*").over(preceding) + 1 == count("*").over(Window.partitionBy(*by))
    expected_df = table.select(
        "*", *window_aggs, zeroifnull(F.sum(v).over(preceding)), is_last
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_row_numbers_follow_utf8_order(table, rows):
    sorted_rows = sorted(rows, key=lambda row: (row[2].encode(), row[3]))
    actual = with_row_number(table, ["text", "id"], "n").select("id", "n").collect()
    assert_same_rows(
        actual, ((row[3], row_number) for row_number, row in enumerate(sorted_rows, 1))
    )


def test_as_of_join_includes_equal_timestamps(spark):
    fact_rows = [("k", 10, "ten"), ("k", 90, "ninety")]
    facts_df = spark.createDataFrame(fact_rows, "key STRING, at LONG, f STRING")
    probes_df = spark.range(300).selectExpr(
        "IF(id < 200, 'k', 'other') AS key", "id div 2 AS at"
    )
    for key, ts, value in as_of_join(
        probes_df, facts_df, ["key"], ["at"], "f"
    ).collect():
        assert value == (
            None if key != "k" or ts < 10 else "ten" if ts < 90 else "ninety"
        )


def test_percentiles_are_exact(table, rows):
    actual_df = summarize_distribution(
        table.withColumn("x", expr("id * id % 311")), ["key"], "x", [1, 50, 95]
    )
    expected = []
    for key, group_rows in group_by(rows, lambda row: row[0]).items():
        values = [row[3] ** 2 % 311 for row in group_rows]
        percentiles = (percentile(values, percent) for percent in (1, 50, 95))
        expected.append((key, len(values), mean(values), max(values), *percentiles))
    assert_same_rows(actual_df.collect(), expected)
