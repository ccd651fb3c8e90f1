"""Tests for running Spark actions concurrently."""

import threading
from functools import partial

import pytest

from pairgate.session import run_concurrently


def test_actions_inherit_isolated_copies_of_local_properties(spark):
    context = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def set_label(label):
        inherited = context.getLocalProperty("label")
        context.setLocalProperty("label", label)
        barrier.wait()
        return inherited, context.getLocalProperty("label")

    context.setLocalProperty("label", "caller")
    try:
        labels = run_concurrently(
            spark, [partial(set_label, "a"), partial(set_label, "b")]
        )
    finally:
        context.setLocalProperty("label", None)
    assert labels == [("caller", "a"), ("caller", "b")]


def test_exception_is_raised_after_all_actions_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(spark.range(3).count())]
        )
    assert completed == [3]
