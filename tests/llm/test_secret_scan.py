"""All credentials in this file are fake test values."""

import hashlib
import random
import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pairgate.llm.queries import secret_report
from pairgate.llm.secret_scan import RULES, scan_secrets
from pairgate.llm.trigrams import TrigramIndex, build_trigram_query, trigrams_in
from tests.llm.helpers import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
GENERIC_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]

SAMPLE_SECRETS = {
    "aws_session": "ASIA" + "Z" * 16,
    "azure_storage": "AccountKey=" + "z" * 44,
    "basic_auth": "Authorization: Basic " + "z" * 16,
    "bearer": "BEARER " + "z" * 30,
    "github": "ghp_" + "z" * 36,
    "gitlab": "glpat-" + "z" * 20,
    "google_api": "AIza" + "z" * 35,
    "hugging_face": "hf_" + "z" * 34,
    "jwt": ".".join(["eyJ" + "z" * 12] * 3),
    "npm": "npm_" + "z" * 36,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nzzzz\n-----END RSA PRIVATE KEY-----",
    "pypi": "pypi-AgE" + "z" * 50,
    "sendgrid": f"SG.{'z' * 22}.{'z' * 43}",
    "slack": "xoxb-" + "z" * 12,
    "slack_webhook": "https://hooks.slack.com/services/" + "Z" * 40,
    "stripe": "sk_test_" + "z" * 24,
    "url_password": "postgres://me:zzzzzz@db.example",
}

patterns = st.recursive(
    st.sampled_from(
        [*"abCé.", "abc", "bca", "[ab]", "[^a]", r"\b", "(?=a)", "(?i:Ab)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(inner, st.sampled_from([*"?*+", "{2}"])).map(
            lambda p: "(?:{}){}".format(*p)
        ),
    ),
    max_leaves=8,
)
_rng = random.Random(0)
SHORT_TEXTS = [
    "".join(_rng.choices(["a", "b", "C", "é", "abc", "bca"], k=5)) for _ in range(300)
]


def generic_spans(text):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(GENERIC_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return set(TrigramIndex(pa.array(texts), trigrams_in(query)).candidates(query))


def test_report_matches_full_scan(spark, corpus, tmp_path):
    texts = [row["text"] for row in table(corpus, "documents")]
    texts += [
        None,
        "",
        "ab",
        "😀 API_KEY':  'abcdef0123456789x",
        "toKen=" + "z" * 20,
        "f" * 15,
    ]
    texts += ["token=secret = " + "z" * 12, "AKIAAKIA" + "Z" * 10]
    texts += [generate_text(1, 300_000) + " " + "0" * 16]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_by_id(secret_report(spark, str(tmp_path)))
    for doc_id, spans in enumerate(map(generic_spans, texts)):
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in GENERIC_RULES
        ]
        assert report[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(report[doc_id].spans.split(","))


def test_reports_full_assignment_but_redacts_only_value(spark):
    texts = [f'😀 token = "{"a" * 16}"', "password = " + "z" * 11]
    rows = collect_by_id(scan_secrets(make_documents_df(spark, texts), redact_with="#"))
    assert rows[0].secrets == [("assign", 2, 27), ("hex", 11, 27)]
    assert rows[0].redacted == '😀 token = "#"'
    assert rows[1].secrets == []


@given(patterns)
def test_trigram_index_has_no_false_negatives(pattern):
    matching_ids = {
        i for i, text in enumerate(SHORT_TEXTS) if re.search(pattern, text, re.ASCII)
    }
    assert matching_ids <= candidates(pattern, SHORT_TEXTS)


def test_trigram_index_prefilters_rules_with_required_trigrams():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) is None
    ] == ["hex"]
    assert candidates(
        ASSIGNMENT_PATTERN, ["tok", "en", "a TOKEN", "apikey", "pass word", ""]
    ) == {2, 3}


def test_detects_and_redacts_each_secret_format(spark):
    docs_df = make_documents_df(
        spark, [f"before {secret} after" for secret in SAMPLE_SECRETS.values()]
    )
    rows = collect_by_id(scan_secrets(docs_df, redact_with="[X]"))
    assert [rows[doc_id].secrets[0].kind for doc_id in sorted(rows)] == list(
        SAMPLE_SECRETS
    )
    for row in rows.values():
        assert re.fullmatch(r"before .*\[X\].* after", row.redacted)
        assert "zzz" not in row.redacted.lower()


def test_handles_url_credentials_of_any_length(spark):
    credentials = [("me", "z" * 2_000), ("u" * 2_000, "zzz")]
    texts = [f"https://{user}:{password}@db.example" for user, password in credentials]
    incomplete_urls = ["https://me:" + "z:" * 500_000, "://me:zzz" * 100_000]
    rows = collect_by_id(
        scan_secrets(
            make_documents_df(spark, texts + incomplete_urls), redact_with="[X]"
        )
    )
    redacted_urls = [f"https://{user}:[X]@db.example" for user, _ in credentials]
    assert rows[0].secrets == [("url_password", 11, 2_011)]
    assert [
        rows[doc_id].redacted for doc_id in sorted(rows)
    ] == redacted_urls + incomplete_urls


def test_handles_overlapping_spans_duplicates_and_conflicting_columns(spark):
    rows = [(None, f'token = "{"a" * 20}" ok')] * 2 + [(1, None)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "secrets"
    )
    scanned_rows = scan_secrets(docs_df, redact_with="#").collect()
    actual = [(len(row.secrets), row.redacted) for row in scanned_rows]
    assert actual == [(2, 'token = "#" ok')] * 2 + [(0, "")]


def test_handles_empty_input(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []
