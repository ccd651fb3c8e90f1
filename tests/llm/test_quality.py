import random
import re
from collections import Counter

from pairgate.llm.quality import extract_host, evaluate_quality
from pairgate.llm.queries import quality_report
from tests.llm.helpers import (
    assert_no_python_udfs,
    collect_by_id,
    make_documents_df,
    generate_text,
    split_words,
    table,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_report_has_exact_counts_and_separates_high_and_low_quality_documents(
    spark, corpus
):
    report = collect_by_id(quality_report(spark, str(corpus)))
    for doc in table(corpus, "documents"):
        row = report[doc["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_quality_counts(
            doc["text"]
        )
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labeled_rows = [
        (label["quality"], report[label["doc_id"]]) for label in table(corpus, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labeled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_counts_match_reference_for_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [None, "", " ", "a", "a a a a", "x\n\nx\n \n \nx\r\n", "😀 \xa0\x0b#<>"]
    texts += ["a b c " * 50_000]
    texts += [
        "".join(rng.choices(["a", "b", " ", " ", "\n", "\t"], k=90)) for _ in range(150)
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(
            make_documents_df(spark, texts), "kept", "words", "Host"
        )
    )
    assert_no_python_udfs(quality_df)
    rows = collect_by_id(quality_df)
    for doc_id, text in enumerate(texts):
        assert tuple(
            rows[doc_id][name] for name in COUNT_COLUMNS
        ) == compute_quality_counts(text)
    assert (rows[0].kept, rows[0].host) == (False, "site")
    assert rows[0].words == rows[0]["a.b"] == "mine"


def test_rejects_low_quality_host_but_smooths_failure_rate_of_small_host(spark, sliced):
    host_counts = {f"good{i}.example": (2 + i % 3, 30) for i in range(30)}
    host_counts |= {"spam.example": (380, 20), "tiny.example": (2, 1), None: (50, 1)}
    rows = [
        (host, "buy now" if i < n_bad else generate_text(0))
        for host, (n_bad, n_good) in host_counts.items()
        for i in range(n_bad + n_good)
    ]
    results = evaluate_quality(
        spark.createDataFrame(rows, "source string, text string")
    ).collect()
    assert len(results) == len(rows)
    expected_counts = {
        host: n_good
        for host, (_, n_good) in host_counts.items()
        if host != "spam.example"
    }
    assert Counter(row.source for row in results if row.kept) == expected_counts
    failure_rates = {row.source: row.host_failure_rate for row in results}
    assert (
        failure_rates["tiny.example"] < 0.5
        and 0.9 < failure_rates["spam.example"] < 0.95
        and not failure_rates[None]
    )


def test_rejects_no_hosts_in_uniformly_low_quality_corpus(spark):
    quality_df = evaluate_quality(
        make_documents_df(spark, ["short"] * 99 + [generate_text(1)])
    )
    assert [row.doc_id for row in quality_df.filter("kept").collect()] == [99]


def test_extract_host_normalizes_urls_to_domain(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://m.example.org:80",
        "Wiki",
        " ",
        "http://m.me",
    ]
    hosts_df = spark.createDataFrame(zip(urls), "url string").select(
        extract_host("url")
    )
    assert [row[0] for row in hosts_df.collect()] == ["example.org"] * 2 + [
        "wiki",
        None,
        "m.me",
    ]


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0
