"""Tests for call usage when a call graph node belongs to multiple releases."""

from pairgate.operators.calls import call_usage

CALL_GRAPH_SCHEMA = (
    "sync_key STRING, edges ARRAY<ARRAY<LONG>>, nodes ARRAY<LONG>, own_count DOUBLE"
)


def test_shared_node_counts_toward_each_declared_dependency(spark):
    call_graphs = [
        (
            "app",
            [[1, 10], [1, 10], [2, 10], [2, 20], [1, 2], [1, 30]],
            [1, 2, 10, 20],
            2.0,
        ),
        ("lib", None, [10, 10, 20], 3.0),
        ("fork", [], [10], 9.0),
        ("undeclared", [], [10], 1.0),
        ("idle", [], [30], 1.0),
        ("hollow", [], [10], None),
    ]
    declared_deps = [
        ("app", target) for target in ("lib", "fork", "idle", "hollow", "absent")
    ]
    usage_df = call_usage(
        spark.createDataFrame(call_graphs, CALL_GRAPH_SCHEMA),
        spark.createDataFrame(declared_deps, "sync_key STRING, target_key STRING"),
    )
    assert sorted(row[1:] for row in usage_df.collect()) == [
        ("absent", 0, 0, "unknown"),
        ("fork", 3, 2, "called"),
        ("hollow", 0, 0, "unknown"),
        ("idle", 0, 0, "unused"),
        ("lib", 4, 2, "called"),
    ]
