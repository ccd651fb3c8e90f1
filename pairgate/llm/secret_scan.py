"""Detect and redact credentials in text.

The corpus is indexed locally, one batch at a time: each task builds a trigram inverted index of its
batch, evaluates each rule's trigram query against it and runs the rule's regex only on the
candidates. A rule with no required trigrams scans every text. No shuffle is needed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pairgate.llm.batches import map_texts, to_struct_array
from pairgate.llm.frames import expand_struct
from pairgate.llm.trigrams import TrigramIndex, build_trigram_query, trigrams_in

_SPANS = "secrets:array<struct<kind:string,start:bigint,end:bigint>>"
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    The secret is capture ``group`` of each leftmost match of ``pattern``, and must be at least
    ``min_chars`` long. If ``reports_match`` is set, the reported span covers the whole match, such
    as a variable name together with its value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    reports_match: bool = False


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
        reports_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("aws_session", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule("azure_storage", r"AccountKey=([A-Za-z0-9+/]{40,}={0,2})", group=1),
    SecretRule(
        "basic_auth", r"(?i)authorization: *basic +([A-Za-z0-9+/]{12,}={0,2})", group=1
    ),
    SecretRule("bearer", r"(?i)\bbearer +([\w.~+/-]{24,}={0,2})", group=1),
    SecretRule("github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("google_api", r"\bAIza[\w-]{35}"),
    SecretRule("hugging_face", r"\bhf_[A-Za-z0-9]{34,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{10,}"),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}\b"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----|(?:\s+[A-Za-z0-9+/=]{16,})*)",
    ),
    SecretRule("pypi", r"\bpypi-AgE[\w-]{50,}"),
    SecretRule("sendgrid", r"\bSG\.[\w-]{22}\.[\w-]{43}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "slack_webhook", r"hooks\.slack\.com/services/([A-Za-z0-9/]{30,})", group=1
    ),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    # Neither quantifier consumes a slash, so match attempts never overlap and the search is linear.
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]{3,}+)@", group=1),
)

RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text: Column | str = "text",
    redact_with: str | None = None,
) -> DataFrame:
    """Add a ``secrets`` column of matched code point spans, sorted by start and then rule order.

    If ``redact_with`` is set, also add ``redacted``: the text with each run of overlapping secrets
    replaced by that string. Existing columns with these names are overwritten. Each row is scanned
    independently and in full, including duplicates. Null text is treated as empty, and an empty
    input returns an empty DataFrame.
    """
    compiled_rules = [
        (rule, re.compile(rule.pattern, re.ASCII), build_trigram_query(rule.pattern))
        for rule in rules
    ]
    query_trigrams = set().union(*(trigrams_in(query) for *_, query in compiled_rules))

    def scan_batch(batch: pa.Array) -> pa.Array:
        index = TrigramIndex(batch, query_trigrams)
        texts = batch.to_pylist()
        findings = [[] for _ in texts]
        redaction_spans = [[] for _ in texts]
        for rule, regex, query in compiled_rules:
            for text_idx in index.candidates(query):
                for match in regex.finditer(texts[text_idx]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_chars:
                        span = match.span() if rule.reports_match else (start, end)
                        findings[text_idx].append((rule.kind, *span))
                        redaction_spans[text_idx].append((start, end))
        for spans in findings:
            spans.sort(key=lambda span: span[1])
        fields = {"secrets": pa.array(findings, pa.list_(_SPAN))}
        if redact_with is not None:
            redacted = (
                _redact_text(*pair, redact_with) for pair in zip(texts, redaction_spans)
            )
            fields["redacted"] = pa.array(redacted, pa.string())
        return to_struct_array(**fields)

    fields = _SPANS if redact_with is None else f"{_SPANS},redacted:string"
    return expand_struct(docs, map_texts(scan_batch, f"struct<{fields}>", text))


def _redact_text(text: str, spans: Sequence[tuple[int, int]], replacement: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
