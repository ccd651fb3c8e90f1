import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pairgate.llm.language_id import fit_languages
from pairgate.llm.lattice import Lattice, PieceTrie
from pairgate.llm.queries import language_predictions
from pairgate.llm.vocabulary import read_vocabulary
from tests.llm.helpers import (
    collect_by_id,
    make_documents_df,
    table,
    with_conflicting_columns,
)

EXAMPLES = [
    ("en", "the weather is fine and the children are playing in the garden"),
    ("de", "das Wetter ist schön und die Kinder spielen in dem Garten"),
    ("ru", "погода хорошая и дети играют в саду"),
    ("twin", "погода хорошая и дети играют в саду"),
    ("silent", None),
    (None, "unlabelled"),
]


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [pieces[word[:end]], *rest]
                for rest in enumerate_segmentations(word[end:], pieces)
            )


def pieces_by_bytes(vocabulary):
    pieces = {bytes([byte]): piece for byte, piece in enumerate(vocabulary.byte_ids)}
    return pieces | {text.encode(): piece for text, piece in vocabulary.ids.items()}


def forward_backward(word, pieces, weights):
    max_piece_len = max(map(len, pieces))
    edges = [
        (start, end, pieces[word[start:end]])
        for start in range(len(word))
        for end in range(start + 1, min(start + max_piece_len, len(word)) + 1)
        if word[start:end] in pieces
    ]
    forward, backward = np.full((2, len(word) + 1), -np.inf)
    forward[0] = backward[-1] = 0
    for start, end, piece in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + weights[piece])
    counts = np.zeros(len(weights))
    for start, end, piece in reversed(edges):
        backward[start] = np.logaddexp(backward[start], backward[end] + weights[piece])
        counts[piece] += math.exp(
            forward[start] + weights[piece] + backward[end] - forward[-1]
        )
    return forward[-1], counts


def test_lattice_sums_over_all_segmentations():
    vocabulary = read_vocabulary()
    words = ["a", "there", "schön", "🧪x", "nation"]
    pieces = pieces_by_bytes(vocabulary)
    weights = np.random.default_rng(0).uniform(-9, -1, len(vocabulary.scores))
    likelihoods, counts = [], Counter()
    for frequency, word in enumerate(words, 1):
        paths = list(enumerate_segmentations(f" {word}".encode(), pieces))
        likelihoods.append(
            math.log(sum(math.exp(weights[path].sum()) for path in paths))
        )
        for path in paths:
            for piece in path:
                counts[piece] += frequency * math.exp(
                    weights[path].sum() - likelihoods[-1]
                )

    lattice = Lattice(pa.array(words), PieceTrie(vocabulary))
    assert lattice.log_likelihoods(weights) == pytest.approx(likelihoods)
    actual = lattice.expected_counts(weights, np.arange(1, len(words) + 1))
    assert {piece: actual[piece] for piece in np.flatnonzero(actual)} == pytest.approx(
        counts
    )


@pytest.mark.parametrize("span_bytes", [1, 200, 512])
def test_splitting_long_words_preserves_all_segmentations(span_bytes):
    vocabulary = read_vocabulary()
    rng = np.random.default_rng(1)
    long_word = "".join(rng.choice(["the", "nation", "inter", "station", "ere"], 700))
    words = [
        "the" * 900,
        "short",
        "-" * 2_500,
        long_word,
        "天气很好孩子们在花园里玩" * 90,
        "─" * 800,
    ]
    weight_tables = rng.uniform(-9, -1, (2, len(vocabulary.scores)))
    pieces = pieces_by_bytes(vocabulary)
    frequencies = np.arange(1, len(words) + 1)
    lattice = Lattice(pa.array(words), PieceTrie(vocabulary), span_bytes)
    for weights, actual in zip(weight_tables, lattice.log_likelihoods(weight_tables)):
        expected = (
            forward_backward(f" {word}".encode(), pieces, weights) for word in words
        )
        likelihoods, counts = zip(*expected)
        np.testing.assert_allclose(actual, likelihoods, rtol=1e-11)
        np.testing.assert_allclose(
            lattice.expected_counts(weights, frequencies), frequencies @ counts
        )


def test_scores_very_long_word_in_bounded_memory():
    word = (
        np.random.default_rng(2).integers(97, 123, 3 << 20, np.uint8).tobytes().decode()
    )
    trie = PieceTrie(read_vocabulary())
    tracemalloc.start()
    try:
        (log_likelihood,) = Lattice(pa.array([word]), trie).log_likelihoods(
            np.full(trie.size, -10.0)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.isfinite(log_likelihood) and peak_bytes < 80 << 20


def test_predicts_language_of_held_out_documents(spark, corpus):
    report = collect_by_id(language_predictions(spark, str(corpus)))
    docs = table(corpus, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(report) == len(docs)
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in report.items() if row.held_out
    }
    assert (
        np.mean([report[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in report.values())


def test_handles_edge_case_rows_and_tied_languages(spark):
    model = fit_languages(
        spark.createDataFrame(EXAMPLES * 2, "lang string, text string")
    )
    assert model.languages == ["de", "en", "ru", "twin"]
    texts = [
        None,
        "",
        "12 + 3!",
        "THE GARDEN",
        "die Kinder",
        "die Kinder",
        "дети",
        "the" * 200_000,
    ]
    rows = collect_by_id(
        model.predict(
            with_conflicting_columns(make_documents_df(spark, texts), "score")
        )
    )
    assert [rows[doc_id].lang_pred for doc_id in sorted(rows)] == ["und"] * 3 + [
        "en",
        "de",
        "de",
        "ru",
        "en",
    ]
    assert (rows[0].score, rows[6].score) == (0, pytest.approx(0.5, abs=0.01))


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_languages(make_documents_df(spark, []))
    assert model.predict(make_documents_df(spark, [])).collect() == []
    assert model.predict(make_documents_df(spark, ["text"])).first().lang_pred == "und"
