import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode

from pairgate.llm import minhash
from pairgate.llm.minhash import SimilarityConfig, drop_near_duplicates, near_duplicates
from pairgate.llm.queries import text_duplicates
from pairgate.llm.shingles import Banding, count_intersections, shingle_sets
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    ascii_lower,
    find_connected_components,
    make_documents_df,
    generate_text,
    split_words,
    table,
    with_conflicting_columns,
)


def get_shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(texts, width, threshold_pct):
    sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left_id, right_id):
        overlap = len(sets[left_id] & sets[right_id])
        return overlap and 100 * overlap >= threshold_pct * (
            len(sets[left_id]) + len(sets[right_id]) - overlap
        )

    roots = find_connected_components(sets, is_similar)
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def test_report_matches_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in table(corpus, "documents")}
    assert_same_rows(
        text_duplicates(spark, str(corpus)).collect(), brute_force_dedup(texts, 3, 85)
    )


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    short_text = generate_text(1, 9)
    long_text = generate_text(2, 200_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "one two",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        short_text,
        short_text.rsplit(" ", 1)[0],
        short_text.split(" ", 2)[2],
        long_text,
        f"{long_text} tail",
        "x " * 999,
    ]
    actual = near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts), "kept", "cluster")
    ).collect()
    assert_same_rows(actual, brute_force_dedup(dict(enumerate(texts)), 5, 80))
    assert {row.doc_id for row in actual if not row.kept} == {5, 13, 16}


def test_large_cluster_preserves_edges_across_tiles(spark, sliced):
    base = generate_text(1, 120)
    passage = generate_text(2, 90)
    texts = [apply_random_edits(base, 1 + seed % 7, seed) for seed in range(260)] + [
        base
    ] * 150
    texts += [
        f"{passage} {generate_text(seed // 2 + 10, 25)} {seed}" for seed in range(120)
    ]
    result_df = near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.85, tile_documents=12)
    )
    assert_same_rows(
        result_df.collect(), brute_force_dedup(dict(enumerate(texts)), 3, 85)
    )


def test_variants_similar_only_to_original_are_clustered_in_one_pass(
    spark, monkeypatch
):
    words = generate_text(1, 200).split()

    def make_variant(seed, n_edits):
        positions = random.Random(seed).sample(range(2, 198, 3), n_edits)
        return " ".join(
            f"own{seed}" if i in positions else word for i, word in enumerate(words)
        )

    texts = [make_variant(i, 7 if i % 10 == 9 else 4) for i in range(400)] + [
        " ".join(words)
    ]
    input_counts, original_compare = [], minhash._meet

    def compare_spy(sets_df, *args):
        input_counts.append(sets_df.count())
        return original_compare(sets_df, *args)

    monkeypatch.setattr(minhash, "_meet", compare_spy)
    result_df = near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.85, tile_documents=20)
    )
    assert_same_rows(
        result_df.collect(), brute_force_dedup(dict(enumerate(texts)), 3, 85)
    )
    assert input_counts[1:] == []


@pytest.fixture
def visits(monkeypatch):
    """Record the number of (shingle set, comparison group) assignments in each pass."""
    counts, original_compare = [], minhash._meet

    def compare_spy(sets_df, comparison_groups, similarity):
        counts.append(sets_df.select(explode(comparison_groups)).count())
        return original_compare(sets_df, comparison_groups, similarity)

    monkeypatch.setattr(minhash, "_meet", compare_spy)
    return counts


def test_deduplicates_documents_with_shared_boilerplate_in_linear_work(spark, visits):
    def make_variant(words, seed):
        positions = random.Random(seed).sample(range(2, 48, 3), 4)
        return " ".join(
            f"own{seed}" if i in positions else word for i, word in enumerate(words)
        )

    originals = [generate_text(seed, 50) for seed in (1, 2, 3)]
    variants = [make_variant(originals[i % 3].split(), i) for i in range(300)]
    pairs = [f"{generate_text(10 + i // 2, 50)} {i}" for i in range(300)]
    texts = [f"{generate_text(0, 150)} {body}" for body in originals + variants + pairs]
    result_df = near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.85, tile_documents=10)
    )
    assert_same_rows(
        result_df.collect(), brute_force_dedup(dict(enumerate(texts)), 3, 85)
    )
    assert len(visits) > 1 and sum(visits) <= 5 * len(texts)


def test_prefix_filter_preserves_edges_between_components(spark):
    rng, threshold = random.Random(5), Fraction(4, 5)
    base_sets = [
        rng.sample(range(10**6), rng.randint(4, 20)) + [-1, -2, -3] for _ in range(80)
    ]
    sets = [
        set(rng.sample(base, len(base) - rng.randrange(4))) for base in base_sets * 5
    ]
    components = [i if i % 3 else 0 for i in range(len(sets))]
    rows = [
        (i, len(shingles), 0, components[i], sorted(shingles))
        for i, shingles in enumerate(sets)
    ]
    schema = (
        "id long, n_shingles long, cluster long, component long, shingles array<long>"
    )
    clustered_df = minhash._cluster_by_prefix_filter(
        spark.createDataFrame(rows, schema), threshold
    )
    cluster_by_id = dict(clustered_df.select("id", "cluster").collect())
    jaccard = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if components[a] != components[b]
    }
    assert threshold in jaccard.values()
    assert all(
        cluster_by_id[a] == cluster_by_id[b]
        for (a, b), value in jaccard.items()
        if value >= threshold
    )
    assert max(Counter(cluster_by_id.values()).values()) <= 5


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(1)),
        (None, generate_text(1)),
        (3, None),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    expected = [(1, 76, 1, True)] * 2 + [(2, 76, 1, False), (None, 76, None, True)]
    assert_same_rows(
        near_duplicates(docs_df).collect(), expected + [(3, 0, 3, True)] * 2
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(), [rows[0], rows[3], rows[4]]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_min_max_hash_estimate_is_unbiased_and_reduces_variance():
    word_lists = [generate_text(seed, 6).split() for seed in range(4_000)]
    texts = [" ".join(part) for words in word_lists for part in (words[:5], words[2:])]
    signatures = Banding(rows=8, groups=2).signatures(shingle_sets(pa.array(texts), 1))
    agreement = signatures[..., ::2] == signatures[..., 1::2]
    assert agreement.mean(axis=(1, 2)) == pytest.approx([0.5, 0.5], abs=0.01)
    assert agreement.mean(axis=(0, 1)).var() < 0.9 * 0.25 / 32


def test_counts_intersections_of_rare_and_frequent_shingles():
    rng = random.Random(3)
    sets = [
        {int(rng.paretovariate(0.3)) % 2**62 for _ in range(60)} for _ in range(200)
    ]
    overlaps = count_intersections(
        np.concatenate([sorted(s) for s in sets]), np.array(list(map(len, sets)))
    )
    assert all(
        overlaps[a, b] == len(sets[a] & sets[b]) for a, b in combinations(range(200), 2)
    )
