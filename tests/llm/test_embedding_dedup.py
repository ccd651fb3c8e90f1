import numpy as np
import pytest

from pairgate.llm.embedding_dedup import Routing, embedding_near_duplicates
from pairgate.llm.int8_tiles import quantise
from pairgate.llm.queries import embedding_duplicates
from tests.helpers import assert_same_rows
from tests.llm.helpers import find_connected_components, table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_dedup(ids, vectors):
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    index_by_id = {vec_id: index for index, vec_id in enumerate(ids)}
    roots = find_connected_components(
        ids, lambda a, b: adjacency[index_by_id[a], index_by_id[b]]
    )
    return [
        (n, int(adjacency[index_by_id[n]].sum()) - 1, roots[n], roots[n] == n)
        for n in ids
    ]


def make_near_threshold_vectors():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(size=(41, 48)), [150, *[4] * 40], axis=0)
    vectors = centroids + 0.25 * rng.normal(size=centroids.shape)
    return rng.permutation(np.vstack([vectors, np.tile(vectors[0], (120, 1))])).tolist()


@pytest.mark.parametrize("tile_rows", [70, 90])
def test_matches_double_precision_regardless_of_tile_size(spark, sliced, tile_rows):
    vectors = make_near_threshold_vectors()
    embeddings_df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    actual = embedding_near_duplicates(embeddings_df, tile_rows=tile_rows).collect()
    assert_same_rows(actual, brute_force_dedup(range(len(vectors)), vectors))


def test_routing_deduplicates_pairs_found_in_multiple_buckets(spark):
    vectors = make_near_threshold_vectors()
    routing = Routing.missing(1e-7, 0.95, planes=4)
    embeddings_df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    assert embeddings_df.select(routing.buckets("embedding")[0]).distinct().count() > 8
    actual = embedding_near_duplicates(
        embeddings_df, tile_rows=90, routing=routing
    ).collect()
    assert_same_rows(actual, brute_force_dedup(range(len(vectors)), vectors))


def test_duplicates_report_matches_brute_force(spark, corpus):
    ids, vectors = zip(
        *((row["vec_id"], row["embedding"]) for row in table(corpus, "embeddings"))
    )
    assert_same_rows(
        embedding_duplicates(spark, str(corpus)).collect(),
        brute_force_dedup(ids, vectors),
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (21, [1e30, 2e30]),
        (21, [1e30, 2e30]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0]), (None, [1.0, 2.0])]
    rows += [(30, [1.0] * 3_000), (31, [2.0] * 3_000)]
    result_df = embedding_near_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "vector")
    )
    expected = [(n, 0, n, True) for n in (*range(12), 22, 23, None)]
    expected += [(20, 2, 20, True), *[(21, 2, 20, False)] * 2]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert_same_rows(result_df.collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quantisation_error_bound_holds_for_heavy_tailed_vectors():
    vectors = np.random.default_rng(1).standard_cauchy((400, 32))
    codes, scales, errors = quantise(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    dequantised = codes * scales[:, None]
    bounds = np.add.outer(errors, errors) + np.outer(errors, errors)
    assert (
        np.abs(dequantised @ dequantised.T - unit_vectors @ unit_vectors.T)
        <= bounds + 1e-6
    ).all()
