"""Compare graph operators with reference traversals on a chain, cycles, a diamond and a hub."""

import pytest

from pairgate.operators import graph
from pairgate.operators.graph import DependencyGraph
from tests.helpers import assert_same_rows
from tests.model.joins import shortest_path_lengths, waves
from tests.model.tables import group_by

TARGETS = [f"t{number}" for number in range(70)]


@pytest.fixture(params=["shallow", "deep", "too dense to jump"])
def needs(request, monkeypatch):
    """Return an adjacency map from each node to its direct dependencies."""
    depth = 300 if request.param == "deep" else 6
    if request.param != "shallow":
        monkeypatch.setattr(graph, "SINGLE_STEPS", 2)
    if request.param == "too dense to jump":
        monkeypatch.setattr(graph, "MAX_JUMPS_PER_EDGE", 1)
    return {
        **{f"chain{number}": {f"chain{number + 1}"} for number in range(depth)},
        f"chain{depth}": {"hub"},
        "hub": set(TARGETS[1:]),
        **{f"fan{number}": {"hub", "t0"} for number in range(20)},
        "loop_a": {"loop_b", "t5"},
        "loop_b": {"loop_c"},
        "loop_c": {"loop_a"},
        "above_loop": {"loop_b", "chain4"},
        "selfish": {"selfish"},
        "diamond": {"chain0", f"chain{depth}"},
        "alone": set(),
        **{target: set() for target in TARGETS},
    }


def build_graph(spark, adjacency):
    edges = [(node, dependency) for node in adjacency for dependency in adjacency[node]]
    return DependencyGraph(
        spark.createDataFrame(edges * 2, "dependent STRING, dependency STRING")
    )


def nodes(spark, names):
    return spark.createDataFrame([(name,) for name in names], "node STRING")


def routes(adjacency):
    for node in adjacency:
        for target, hops in shortest_path_lengths(adjacency, node).items():
            if target in TARGETS:
                yield node, hops, target


def test_nearest_target(spark, needs):
    expected = map(min, group_by(routes(needs), lambda path: path[0]).values())
    assert_same_rows(
        build_graph(spark, needs).nearest(nodes(spark, TARGETS)).collect(), expected
    )


def test_dependents_are_counted_once_across_multiple_paths(spark, needs):
    expected = [
        (target, sum(hops == 1 for _, hops, _ in paths), len(paths))
        for target, paths in group_by(routes(needs), lambda path: path[2]).items()
    ]
    counts_df = build_graph(spark, needs).dependent_counts(nodes(spark, TARGETS))
    assert_same_rows(counts_df.collect(), expected)


def test_many_targets_are_traversed_in_bounded_batches(spark, monkeypatch):
    adjacency = {
        f"user{number}": {f"t{number}", f"twin{number}"} for number in range(150)
    }
    adjacency |= {
        "hub": set(adjacency),
        **{f"fan{number}": {"hub"} for number in range(100)},
    }
    sizes, original_measure = [], graph.measure
    monkeypatch.setattr(graph, "MAX_LABEL_ROWS", 1)
    monkeypatch.setattr(
        graph, "measure", lambda df: sizes.append(original_measure(df)) or sizes[-1]
    )
    targets = [f"{prefix}{number}" for prefix in ("t", "twin") for number in range(150)]
    counts_df = build_graph(spark, adjacency).dependent_counts(nodes(spark, targets))
    assert_same_rows(counts_df.collect(), [(target, 1, 102) for target in targets])
    assert max(size.rows for size in sizes) <= 100


def test_nodes_that_depend_on_a_cycle_have_no_wave(spark, needs):
    wave_by_node = waves(needs)
    assert "diamond" in wave_by_node and "above_loop" not in wave_by_node
    expected = [(node, len(needs[node]), wave_by_node.get(node)) for node in needs]
    assert_same_rows(
        build_graph(spark, needs).waves(nodes(spark, needs)).collect(), expected
    )
