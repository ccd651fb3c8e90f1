"""The insults in this file are synthetic test data."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from pairgate.llm.queries import toxicity_scores
from pairgate.llm.toxicity import KneserNey, fit_toxicity
from tests.llm.helpers import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)


def generate_toxic_text(seed):
    words = generate_text(seed).split() + ["Numbskull!", "numbskulls", "dolt"]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_kneser_ney_models_are_normalized_and_use_continuation_counts():
    bigrams = {
        (1, 2): (90, 0),
        (1, 3): (1, 1),
        (2, 3): (1, 0),
        (4, 3): (1, 0),
        (3, 4): (0, 5),
    }
    bigrams[0, 0] = 50, 7
    keys = np.array([6 * a + b for a, b in bigrams])
    counts = np.array(list(bigrams.values())).T
    probs = KneserNey.of(keys, counts, 6).probabilities(np.arange(36)).reshape(2, 6, 6)
    assert probs.sum(axis=2) == pytest.approx(np.ones((2, 6))) and (probs > 0).all()
    unseen_context_probs = probs[0, 5]
    # A word seen in three contexts is more probable than one seen 90 times in a single context.
    # A word seen only in the other class is more probable than one seen in neither class.
    assert unseen_context_probs[3] > unseen_context_probs[2]
    assert unseen_context_probs[4] > unseen_context_probs[5]


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, data_dir
):
    corpus_dir = data_dir / "sf0.1"
    report = collect_by_id(toxicity_scores(spark, str(corpus_dir)))
    for doc_id, row in report.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labeled_rows = (
        (label["toxic"], report[label["doc_id"]])
        for label in table(corpus_dir, "labels")
    )
    confusion_matrix = Counter(
        (toxic, row.predicted) for toxic, row in labeled_rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_scores(spark, corpus, tmp_path):
    flip_expr = "IF(crc32(STRING(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(str(corpus / "labels.parquet")).selectExpr(
        "doc_id", flip_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(corpus / "documents.parquet")
    baseline, flipped = (
        collect_by_id(toxicity_scores(spark, str(path))) for path in (corpus, tmp_path)
    )
    assert [baseline[i].score for i in baseline] == pytest.approx(
        [flipped[i].score for i in baseline]
    )


def test_handles_edge_case_rows(spark):
    rows = [(0, generate_text(seed)) for seed in range(200)] + [
        (1, generate_toxic_text(-i)) for i in range(300, 340)
    ]
    rows += [(None, "dolt"), (7, "dolt"), (0, None), (1, ""), *rows[:20]]
    train_df = spark.createDataFrame(rows, "toxic int, text string")
    model = fit_toxicity(with_conflicting_columns(train_df, "label"))
    texts = [
        None,
        "",
        "?!",
        generate_text(900, 100_000),
        *[generate_toxic_text(901)] * 2,
        "dolt " * 200_000,
    ]
    scored = collect_by_id(
        model.score(with_conflicting_columns(make_documents_df(spark, texts), "score"))
    )
    assert [scored[doc_id].score >= 0.5 for doc_id in sorted(scored)] == [False] * 4 + [
        True
    ] * 3
    assert scored[0].log_ratio == 0 and scored[4].score == scored[5].score


def test_selects_rare_stem_with_multiple_forms_but_not_repeated_word(spark):
    rows = [(0, generate_text(seed)) for seed in range(90)] + [
        (1, generate_text(seed)) for seed in range(90, 96)
    ]
    rows += [
        (1, f"{generate_text(seed)} numbskull Numbskulls, numbskullery")
        for seed in (96, 97)
    ]
    rows += [(1, generate_text(seed) + " teapot" * 50) for seed in (98, 99)]
    assert fit_toxicity(
        spark.createDataFrame(rows, "toxic int, text string")
    ).stems == ["numbsk"]


def test_selects_rare_toxic_stem_among_many_stronger_features(spark):
    non_toxic_text = generate_text(1, 1_200)
    toxic_text = generate_text(2, 1_200)
    rows = [(0, f"{non_toxic_text} {generate_text(seed)}") for seed in range(100, 160)]
    rows += [(1, f"{toxic_text} {generate_text(seed)}") for seed in range(200, 260)]
    rows += [(1, f"{generate_text(seed)} dolt") for seed in range(300, 330)]
    model = fit_toxicity(spark.createDataFrame(rows, "toxic int, text string"))
    assert set(model.stems) == {*non_toxic_text.split(), *toxic_text.split(), "dolt"}
    scored = collect_by_id(
        model.score(make_documents_df(spark, ["you dolt", "you friend"]))
    )
    assert scored[0].log_ratio > scored[1].log_ratio


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity(spark.createDataFrame([], "toxic int, text string"))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert 0 < model.score(make_documents_df(spark, ["dolt"])).first().score < 0.5
