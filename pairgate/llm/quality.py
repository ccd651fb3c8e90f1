"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, its remaining documents are rejected too. Each host's
failure rate is shrunk towards the mean using a beta prior fitted to all hosts, so a small host is
not rejected for a few bad pages. Only Spark built-in functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from pairgate.llm.frames import LookupTable, pack_row, text_or_empty, unpack_row
from pairgate.sources.storage import materialize, stored

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_shouted",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate allowed per host."""

    min_words: int = 50
    max_repeat_word_share: float = 0.5
    max_dup_line_share: float = 0.7
    max_symbols_per_word: float = 0.25
    max_shouted_share: float = 0.5
    mean_word_chars: tuple[float, float] = (2, 20)
    max_host_failure_rate: float = 0.6

    def failures(self) -> Column:
        """Return the names of the rules that a row fails, based on its ``SIGNALS`` columns."""
        n_words, (min_chars, max_chars) = col("n_words"), self.mean_word_chars
        violations = {
            "few_words": n_words < self.min_words,
            "repeated_words": col("n_repeat_words")
            > self.max_repeat_word_share * n_words,
            "repeated_lines": col("n_dup_lines")
            > self.max_dup_line_share * col("n_lines"),
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "shouting": col("n_shouted") > self.max_shouted_share * n_words,
            "word_length": ~col("word_chars").between(
                min_chars * n_words, max_chars * n_words
            ),
        }
        return array_compact(
            array(*(when(cond, name) for name, cond in violations.items()))
        )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: Column | str = "text",
    origin: Column | str = "source",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Compute quality signals, evaluate each document and its host, and add a ``kept`` flag.

    Returns one row per input row, including duplicates: the columns in ``carry`` (default: all),
    then ``SIGNALS``, ``failed_rules``, ``host``, ``host_failure_rate``, ``host_rejected`` and
    ``kept``, which replace columns of the same name. A null text has no words. A document with a
    null or empty ``origin`` has no host, so only the document rules apply. Empty input returns an
    empty DataFrame.

    Signals are computed once on the full text. The resulting rows are written to shared storage,
    so limit ``carry`` to the columns you need.
    """
    rows = docs.select(pack_row(docs, carry), extract_host(origin), text_or_empty(text))
    rows = rows.toDF("row", "host", "text")
    signals = stored(_with_signals(rows).withColumn("failed_rules", rules.failures()))
    failed = size("failed_rules") > 0
    hosts = evaluate_hosts(
        signals.withColumn("failed", failed), rules.max_host_failure_rate
    )
    host_lookup = LookupTable(
        hosts.select("host", "host_failure_rate", "host_rejected")
    )
    evaluated = (
        host_lookup.onto(signals, how="left")
        .fillna({"host_rejected": False})
        .withColumn("kept", ~failed & ~col("host_rejected"))
    )
    return unpack_row(
        evaluated, [*SIGNALS, "failed_rules", *host_lookup.table.columns, "kept"]
    )


def extract_host(origin: Column | str) -> Column:
    """Return a URL's domain without ``www.`` or ``m.``, or the source name if it is not a URL."""
    name = lower(trim(text_or_empty(origin)))
    domain = regexp_replace(
        try_parse_url(name, lit("HOST")), r"^(www\d?|m)\.(?=.*\.)", ""
    )
    return nullif(coalesce(domain, name), lit(""))


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into counts, a smoothed failure rate and a rejection flag.

    A host is rejected if its smoothed rate exceeds both the threshold and the mean across hosts,
    because in a uniformly low-quality corpus the host carries no information about a document.
    """
    hosts = materialize(
        outcomes.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("failed").alias("failures"))
    )
    mean, strength = _fit_beta_prior(hosts)
    excess = (col("failures") - mean * col("documents")) / (col("documents") + strength)
    return hosts.withColumns(
        {
            "host_failure_rate": mean + excess,
            "host_rejected": (mean + excess > max_failure_rate)
            & (F.round(excess, 9) > 0),
        }
    )


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta-binomial by the method of moments and return the prior's mean and strength.

    Hosts are weighted equally regardless of size. The strength is a pseudo-count of documents,
    clamped between 2 and 1,000 so that the prior neither vanishes nor outweighs a large host.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_noise = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, 1000.0
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(1 / max(correlation, 1 / 1001) - 1, 2.0)


def _with_signals(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``SIGNALS`` columns.

    Repeated word trigrams are found with two sorts: first all trigrams by a 32-bit hash, packed
    into one long with their position, then only those that share a hash by their text.
    """
    text, parts, words, lines = map(col, ("text", "parts", "words", "lines"))
    hashed, candidates, repeat_positions = map(col, ("hashed", "suspects", "repeats"))

    def pack_hash_and_position(word: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(word, words[pos + 1], words[pos + 2]), 32) + pos

    def get_trigram_and_position(key: Column) -> Column:
        pos = key.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = array_join(F.slice(words, pos + 1, 3), " ")
        return struct(trigram.alias("window"), pos.alias("at"))

    def count_newly_covered(pos: Column, index: Column) -> Column:
        return least(pos - get(repeat_positions, index - 1), lit(3))

    trigram_starts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    hash_matches = _filter_adjacent_duplicates(hashed, lambda key: shiftright(key, 32))
    exact_matches = _filter_adjacent_duplicates(
        candidates, lambda candidate: candidate["window"]
    )
    signals = (
        size(words),
        length(text) - size(parts) + 1,
        regexp_count(text, lit("[#*$%&|<>]")),
        regexp_count(text, lit(r"\p{Lu}{2}\S*")),
        size(lines),
        size(lines) - size(array_distinct(lines)),
        aggregate(
            transform(repeat_positions, count_newly_covered),
            lit(0),
            lambda acc, n: acc + n,
        ),
    )
    return (
        df.withColumn("parts", split(text, r"\s"))
        .withColumn("words", array_remove(parts, ""))
        .withColumn(
            "hashed", sort_array(transform(trigram_starts, pack_hash_and_position))
        )
        .withColumn(
            "suspects", sort_array(transform(hash_matches, get_trigram_and_position))
        )
        .withColumn("repeats", sort_array(exact_matches["at"]))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
        .select(
            "row",
            "host",
            *(n.cast("long").alias(name) for name, n in zip(SIGNALS, signals))
        )
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    def is_duplicate(element: Column, index: Column) -> Column:
        prev_key = key(get(sorted_array, index - 1))
        next_key = key(get(sorted_array, index + 1))
        return (key(element) == prev_key) | (key(element) == next_key)

    return F.filter(sorted_array, is_duplicate)
