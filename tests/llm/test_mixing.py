import json
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest

from pairgate.llm.corpus import DOMAIN_WEIGHTS
from pairgate.llm.mixing import MixLevel, Recipe, compute_leaf_quotas, mix_sources
from pairgate.llm.queries import training_mix
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    with_conflicting_columns,
)

LEVELS = (
    MixLevel("domain", {"web": 3, "banned": 0}),
    MixLevel("lang", {"en": 2}),
    MixLevel("source"),
)


def collect_quotas(spark, leaf_tokens, recipe):
    rows = [
        (json.dumps(path, separators=(",", ":")), tokens)
        for path, tokens in leaf_tokens.items()
    ]
    quotas_df = compute_leaf_quotas(
        spark.createDataFrame(rows, "leaf string, tokens long"), recipe
    )
    return {tuple(json.loads(row.leaf)): row.quota for row in quotas_df.collect()}


def allocate_budget(capacities, budget, depth=0):
    """Allocate the budget by weight, redistributing any excess over a child's capacity to its siblings."""
    if depth == len(LEVELS):
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for path, capacity in capacities.items():
        children[path[depth]][path] = capacity
    weights = {name: LEVELS[depth].weights.get(name, 1) for name in children}
    quotas = {}
    for name in sorted(
        children, key=lambda name: sum(children[name].values()) / weights[name]
    ):
        share = min(
            sum(children[name].values()), budget * weights[name] / sum(weights.values())
        )
        quotas |= allocate_budget(children[name], share, depth + 1)
        budget -= share
        del weights[name]
    return quotas


def test_redistributes_unused_quota_to_siblings_first(spark):
    leaf_tokens = {
        ("web", "en", "a"): 50,
        ("web", "en", "b"): 900,
        ("web", "de", "a"): 900,
    }
    leaf_tokens |= {("books", "en", "a"): 900, ("banned", "en", "a"): 900}
    quotas = collect_quotas(spark, leaf_tokens, Recipe(LEVELS, budget_tokens=800))
    assert [quotas.get(path) for path in leaf_tokens] == [50, 350, 200, 200, None]


def test_quotas_match_reference_on_random_tree(spark, sliced):
    rng = random.Random(0)
    paths = [
        (rng.choice(["web", "code", None]), rng.choice(["en", "de", "fr"]), f"s{i}")
        for i in range(90)
    ]
    leaf_tokens = {path: int(10 ** rng.uniform(1, 5)) for path in paths}
    quotas = collect_quotas(
        spark, leaf_tokens, Recipe(LEVELS, budget_share=1.1, max_epochs=1.5)
    )
    expected = allocate_budget(
        {path: 1.5 * n for path, n in leaf_tokens.items()},
        1.1 * sum(leaf_tokens.values()),
    )
    assert quotas == pytest.approx(expected, abs=0.51)


def test_fills_leaf_quota_with_full_epochs_then_shortest_prefix(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "hot" if doc_id % 50 else "rare", rng.randrange(1, 40))
        for doc_id in range(5_000)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size int")
    recipe = Recipe(
        [MixLevel("source", {"hot": 9})], budget_tokens=50_000, max_epochs=3
    )

    def collect_sample(recipe, docs_df=docs_df):
        mixed_df = mix_sources(docs_df, recipe, tokens="size")
        return sorted(
            mixed_df.select(
                "epoch", "draw_order", "source", "n_tokens", "doc_id"
            ).collect()
        )

    all_rows = collect_sample(replace(recipe, budget_tokens=10**9))
    sampled_rows = collect_sample(recipe, docs_df.repartition(3))
    assert len(all_rows) == 3 * len(rows)
    for source, quota in {"hot": 45_000, "rare": 5_000}.items():
        source_rows = [row for row in all_rows if row.source == source]
        token_offsets = accumulate((row.n_tokens for row in source_rows), initial=0)
        prefix = [
            row for row, offset in zip(source_rows, token_offsets) if offset < quota
        ]
        assert [row for row in sampled_rows if row.source == source] == prefix
    assert {row.doc_id for row in collect_sample(replace(recipe, seed=1))} != {
        row.doc_id for row in sampled_rows
    }


def test_training_mix_matches_domain_weights(spark, data_dir):
    tokens = Counter()
    for row in training_mix(spark, str(data_dir / "sf0.1")).collect():
        tokens[row.domain] += row.n_tokens
    shares = {domain: count / tokens.total() for domain, count in tokens.items()}
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.01)


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(1, "a b", None, None, None)] * 2 + [(None, "c " * 300_000, "en", "x", 1)]
    rows += [(2, None, "en", "x", 0), (3, "", "de", "wordless", 0)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "leaf", "epoch"
    )
    mixed_rows = mix_sources(
        docs_df, Recipe([MixLevel("lang"), MixLevel("source")])
    ).collect()
    assert Counter(
        (row.doc_id, row.n_tokens, row.epoch, row.leaf) for row in mixed_rows
    ) == {
        (1, 2, 0, "mine"): 2,
        (None, 300_000, 0, "mine"): 1,
        (2, 0, 0, "mine"): 1,
    }


def test_handles_empty_input(spark):
    assert (
        mix_sources(
            make_documents_df(spark, []), Recipe([MixLevel("source")])
        ).collect()
        == []
    )
