"""Corpus tables and the training data mix sampled from them."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from pairgate.llm.mixing import MixLevel, Recipe
from pairgate.sources.storage import estimate_input_bytes
from pairgate.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Typical Parquet row group size. A row group is read by one task regardless of the split size.
ROW_GROUP_BYTES = 128 << 20

# Sources by domain. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8"),
    "forums": ("src9", "src10", "src11", "src12"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "reference": 0.25, "news": 0.2, "forums": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def read_corpus_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is too small and has too few files to use all cores."""
    df = spark.read.parquet(table_path(base_path, name))
    cores = spark.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(df) >= cores * ROW_GROUP_BYTES
        or len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(cores)


def domain() -> Column:
    cases = (
        when(col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*cases, lit("web"))


def training_recipe(**overrides: float) -> Recipe:
    """Build the default mix: 80% of corpus tokens by domain, language and source, max 2 epochs."""
    levels = (
        MixLevel(domain(), DOMAIN_WEIGHTS),
        MixLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixLevel("source"),
    )
    return replace(Recipe(levels, budget_share=0.8, max_epochs=2), **overrides)
