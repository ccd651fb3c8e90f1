import random
import re
from re import _parser

from pairgate.llm.license_signatures import SIGNATURES, Signature
from pairgate.llm.licenses import scan_licenses
from pairgate.llm.queries import license_report
from tests.helpers import get_physical_plan
from tests.llm.helpers import (
    ascii_lower,
    assert_no_python_udfs,
    collect_by_id,
    make_documents_df,
    table,
    with_conflicting_columns,
)

FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def summarize_family_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in FAMILIES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def generate_matching_text(nodes, rng):
    """Generate a random string that matches a parsed signature regex."""
    generators = {
        "LITERAL": chr,
        "RANGE": lambda bounds: chr(rng.randint(*bounds)),
        "CATEGORY": lambda _: "x",
        "IN": lambda members: generate_matching_text([rng.choice(members)], rng),
        "BRANCH": lambda branch: generate_matching_text(rng.choice(branch[1]), rng),
        "MAX_REPEAT": lambda r: generate_matching_text(
            list(r[2]) * rng.randint(r[0], min(r[1], 3)), rng
        ),
    }
    return "".join(generators[opcode.name](value) for opcode, value in nodes)


def test_report_finds_all_matches_of_base_license_families(spark, corpus, tmp_path):
    texts = [row["text"] for row in table(corpus, "documents")]
    texts += [
        None,
        "",
        "CC-BY cc_by\ncc by",
        "MİT License",
        "submit license",
        "mit\xa0license",
    ]
    texts += [
        "Apache\x00LICENSE",
        "😀 mit license é",
        "cc by " * 20_000 + "mit license",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_by_id(license_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        assert report[doc_id][1:6] == summarize_family_matches(text)
        assert set(report[doc_id].base_labels.split(",")) - {""} <= set(
            report[doc_id].labels.split(",")
        )
        assert (
            (0 < report[doc_id].score <= 1)
            if report[doc_id].labels
            else report[doc_id].score == 0
        )


def test_every_signature_passes_its_own_prefilter(spark):
    assert len(SIGNATURES) > 200
    rng = random.Random(0)
    texts = [
        generate_matching_text(_parser.parse(sig.pattern), rng)
        for sig in SIGNATURES
        for _ in range(8)
    ]
    for doc_id, row in collect_by_id(
        scan_licenses(make_documents_df(spark, texts))
    ).items():
        assert any(
            detection.rule == doc_id // 8 for detection in row.detections
        ), row.text


def test_reports_most_specific_license(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
        "All rights reserved. Apache License, Version 2.0": [
            "all-rights-reserved",
            "apache-2.0",
        ],
        "Er kam mit dem Zug, and the Apache helicopter left.": [],
    }
    scanned_df = scan_licenses(make_documents_df(spark, expected))
    assert {row.text: row.licenses for row in scanned_df.collect()} == expected


def test_overlap_suppression_matches_brute_force(spark):
    patterns = ["b c", "a b", "c a b", "a", "c a", "b (?:c )+a", "a b", "c c c c"]
    signatures = [
        Signature(f"l{i}", (pattern[0],), pattern, 0.5)
        for i, pattern in enumerate(patterns)
    ]
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcc", k=60)) for _ in range(60)]
    for row in scan_licenses(make_documents_df(spark, texts), signatures).collect():
        matches = {
            (detection.start, detection.end, detection.rule)
            for detection in row.detections
        }
        outermost = {
            (start, end, rule)
            for start, end, rule in matches
            if not any(
                end <= e and (s, -e, r) < (start, -end, rule) for s, e, r in matches
            )
        }
        unsuppressed = {
            (start, end, rule)
            for start, end, rule in outermost
            if not any(r < rule and s < end and start < e for s, e, r in outermost)
        }
        assert (
            unsuppressed
            == {
                detection[:3]
                for detection in row.detections
                if not detection.suppressed
            }
            != matches
        )


def test_handles_duplicates_and_conflicting_columns_without_shuffle_or_python_udfs(
    spark,
):
    docs_df = spark.createDataFrame(
        [(None, "MIT License")] * 2, "doc_id long, text string"
    )
    scanned_df = scan_licenses(with_conflicting_columns(docs_df, "score", "words"))
    assert_no_python_udfs(scanned_df)
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert [(row.licenses, row.score, row.words) for row in scanned_df.collect()] == [
        (["mit"], 0.6, "mine")
    ] * 2


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
