"""Tests for every plan against the brute-force model on sample, edge-case and empty tables."""

from contextlib import nullcontext

import duckdb
import pytest

from pairgate.plans import sql
from pairgate.plans.catalog import PLANS
from pairgate.sources.tables import SCHEMAS, table_path
from tests.helpers import assert_same_rows, fine_slices, run_plans_concurrently
from tests.model import downstream, intake, jobs, joins

MODELS = {
    name: getattr(module, name)
    for module in (intake, joins, jobs, downstream)
    for name in PLANS
    if hasattr(module, name)
}

# These plans have no single correct result. Dedicated tests check bounds, accuracy and round trips.
PLANS_WITHOUT_MODEL = {
    "approx_done_key_filter",
    "approx_key_overlap",
    "approx_wait_percentiles",
    "delay_risk_model",
    "wait_time_model",
    "event_log_lines",
    "sync_job_live_broker",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Return a cached plan result lookup. The first call per dataset runs all selected plans."""
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    selected_names = {callspec.params.get("plan") for callspec in callspecs if callspec}
    plans = [plan for name, plan in PLANS.items() if name in selected_names]
    cache = {}

    def get_result(tables, plan):
        if tables not in cache:
            with fine_slices() if tables == "awkward" else nullcontext():
                folder = request.getfixturevalue(tables).folder
                cache[tables] = run_plans_concurrently(spark, plans, folder)
        return cache[tables][plan].result()

    return get_result


def test_every_plan_is_covered():
    assert MODELS.keys() | PLANS_WITHOUT_MODEL == PLANS.keys()


@pytest.mark.parametrize("plan", MODELS)
@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
def test_plan_matches_model(request, results, tables, plan):
    _, rows = results(tables, plan)
    assert_same_rows(rows, MODELS[plan](request.getfixturevalue(tables)))
    assert rows or tables == "empty"


@pytest.mark.parametrize("plan", sql.list_sql_plans())
def test_plan_matches_reference_sql(results, given, plan):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(table_path(given.folder, table)).create_view(table)
        expected = conn.sql(sql.render_sql(plan))
        columns, rows = results("given", plan)
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("plan", sorted(PLANS_WITHOUT_MODEL))
def test_plan_handles_edge_case_and_empty_tables(results, plan):
    columns, rows = results("awkward", plan)
    assert rows
    assert results("empty", plan) == (columns, [])


@pytest.mark.parametrize("plan", ["event_log_lines"])
def test_log_lines_round_trip_to_events(results, awkward, plan):
    parsed = [
        downstream.parse_line(row.line_text)[2:] for row in results("awkward", plan)[1]
    ]
    expected = []
    for e in joins.event_log(awkward):
        duration_ms = None if e.duration_ms == -1 else e.duration_ms
        expected.append((e.event, e.key, e.topic, e.event_ms, duration_ms, e.error))
    assert_same_rows(parsed, expected)


@pytest.mark.parametrize("plan", ["sync_job_live_broker"])
def test_unbounded_job_log_is_consistent_with_batch_log(results, given, plan):
    _, rows = results("given", plan)
    assert_same_rows(
        (row[:8] for row in rows if row.event != "DELAY"),
        (event for event in joins.event_log(given) if event.event != "DELAY"),
    )
    fired_alarms = {
        (row.sync_key, row.alarm_ms) for row in rows if row.event == "DELAY"
    }
    assert fired_alarms and fired_alarms <= {
        (n.carried.key, n.alarm_ms) for n in given.gate.notices
    }
