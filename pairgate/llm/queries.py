"""Predefined reports, each applying one operator to a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from pairgate.llm.chat import format_chats, parse_windows
from pairgate.llm.corpus import domain, read_corpus_table, training_recipe
from pairgate.llm.embedding_dedup import embedding_near_duplicates
from pairgate.llm.frames import LookupTable
from pairgate.llm.language_id import fit_languages
from pairgate.llm.license_signatures import FAMILY_RULES
from pairgate.llm.licenses import scan_licenses
from pairgate.llm.minhash import SimilarityConfig, near_duplicates
from pairgate.llm.mixing import mix_sources
from pairgate.llm.piece_codec import encode_pieces
from pairgate.llm.quality import evaluate_quality
from pairgate.llm.secret_scan import GENERIC_RULES, scan_secrets
from pairgate.llm.toxicity import fit_toxicity


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses and where it mentions the four most common families."""
    scanned = scan_licenses(read_corpus_table(spark, folder, "documents"))
    family_matches = F.filter(
        "detections", lambda detection: detection.rule.isin(FAMILY_RULES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches.start).alias("first_word"),
        array_max(family_matches.start).alias("last_word"),
        _join_distinct_labels(family_matches.label).alias("base_labels"),
        _join_distinct_labels(concat(family_matches.label, "licenses")).alias("labels"),
        "score",
        _join_distinct_labels(col("licenses")).alias("resolved_labels"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, component and keep flag."""
    return embedding_near_duplicates(
        read_corpus_table(spark, folder, "embeddings"), 0.95
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    labels = (
        read_corpus_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    model = fit_toxicity(LookupTable(labels).onto(docs.select("doc_id", "text")))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "log_ratio",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _assign_fold(4) == 2
    predictions = fit_languages(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component at Jaccard similarity >= 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return near_duplicates(docs, SimilarityConfig(shingle_words=3, threshold=0.85))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of generic secrets, plus the spans of all secrets."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scan_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and loss targets, parsed from its windows.

    SHA-256 cannot be partially aggregated, so this collects each conversation's text into one row.
    """
    windows = parse_windows(format_chats(turns))
    newline = lit("\n")
    lines = transform("new_turns", lambda t: concat(t.role, newline, t.text, newline))
    window_content = struct(
        "first_turn",
        array_join(lines, "").alias("turns"),
        array_join("targets", "").alias("loss"),
    )
    conversations = windows.groupBy("conv_id").agg(
        sort_array(collect_list(window_content)).alias("parts"),
        F.sum(size("new_turns")).alias("n_turns"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    encoded = encode_pieces(read_corpus_table(spark, folder, "documents"), decode=True)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training mix: one row per document and epoch, with leaf keys and word count."""
    sampled = mix_sources(
        read_corpus_table(spark, folder, "documents"), training_recipe()
    )
    return sampled.select(
        "doc_id",
        domain().alias("domain"),
        "lang",
        "source",
        "n_tokens",
        "epoch",
        "draw_order",
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals, failed rules and host evaluation."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, folder, "documents"), carry=["doc_id"]
    )
    base_rules = lit(["few_words", "repeated_words"])
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
