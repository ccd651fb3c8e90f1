import random

import pytest

from pairgate.llm import components
from pairgate.llm.components import ConnectedComponents
from tests.llm.helpers import find_connected_components


def labels(spark, edges, n_nodes):
    graph = ConnectedComponents(spark.createDataFrame(edges, "a long, b long"))
    return {
        row.id: row.root
        for row in graph.label(spark.range(n_nodes), "id", "root").collect()
    }


@pytest.mark.parametrize("task_links", [0, 100_000])
def test_random_graph_with_hub_matches_brute_force(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    rng = random.Random(1)
    edges = {(rng.randrange(300), rng.randrange(300)) for _ in range(170)}
    edges |= {(399, node) for node in range(300, 399)}
    expected = find_connected_components(
        range(400), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert labels(spark, list(edges), 400) == expected


def test_pointer_jumping_contracts_long_chain(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 0)
    assert set(labels(spark, [(n, n + 1) for n in range(499)], 500).values()) == {0}


def test_isolated_nodes_form_singleton_components(spark):
    assert labels(spark, [(1, 1), (2, None)], 3) == {0: 0, 1: 1, 2: 2}
