"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and tokenize.

Each stage reads the previous stage's output, and its result is materialized as Parquet in the
shared directory before the next stage starts. Every stage except the last returns only the columns
of the documents table. All stages accept empty input.

Usage: ``spark-submit corpus_pipeline.py <directory with documents.parquet> <new output directory>``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from pairgate.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, training_recipe
from pairgate.llm.frames import text_or_empty
from pairgate.llm.minhash import SimilarityConfig, drop_near_duplicates
from pairgate.llm.mixing import mix_sources
from pairgate.llm.piece_codec import encode_pieces
from pairgate.llm.quality import evaluate_quality
from pairgate.llm.secret_scan import scan_secrets
from pairgate.session import build_session
from pairgate.sources.storage import short_lived

REDACTION_MARK = "[REDACTED]"

# Arrow batches sent to Python are copied several times off-heap, and Spark's default cap is 64 MB.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty) or have a rejected host."""
    return (
        evaluate_quality(docs, carry=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the lowest ID) per near-duplicate group. Texts with no words are all kept."""
    _limit_arrow_batch_size(spark)
    similarity_config = SimilarityConfig(shingle_words=5, threshold=0.8)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), similarity_config)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Rows without secrets are unchanged."""
    _limit_arrow_batch_size(spark)
    scanned_df = scan_secrets(
        docs.select(*DOCUMENT_COLUMNS), redact_with=REDACTION_MARK
    )
    has_secrets = size("secrets") > 0
    redacted_columns = {
        "text": when(has_secrets, col("redacted")).otherwise(col("text")),
        "n_chars": when(has_secrets, length("redacted")).otherwise(col("n_chars")),
    }
    return scanned_df.withColumns(redacted_columns).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix for a single epoch, so that no document is repeated.

    A null language or source forms its own group and gets the default weight for unlisted values.
    """
    return mix_sources(docs, training_recipe(max_epochs=1)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token IDs and flag whether it round-trips. Null is treated as empty."""
    _limit_arrow_batch_size(spark)
    return encode_pieces(docs.select(*DOCUMENT_COLUMNS), decode=True).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty("text")).alias("round_trips"),
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. Never reset, as stages are evaluated lazily."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. Only the final output is retained."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with short_lived(spark) as write_final_output:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            with short_lived(spark) as write_stage_output:
                write = (
                    write_final_output
                    if stage_number == len(STAGES)
                    else write_stage_output
                )
                docs = write(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token ids."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("result", help="new Parquet folder for the encoded documents")
    arguments = parser.parse_args()
    spark = build_session("corpus_pipeline")
    with short_lived(spark):
        run(spark, arguments.tables).write.parquet(arguments.result)


if __name__ == "__main__":
    main()
