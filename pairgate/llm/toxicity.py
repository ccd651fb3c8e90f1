"""Toxicity scoring with interpolated Kneser-Ney bigram models of toxic and ordinary text.

Each model discounts its own bigram counts and backs off to its own continuation counts, then to
continuation counts pooled over both classes, so a bigram unseen in one class gets a small but
nonzero probability there. Words that do not significantly discriminate between the classes map to
one shared symbol: given that symbol, each such word has the same probability in both models and
cancels out. Logistic calibration (Platt scaling) converts the per-word log-likelihood ratio into a
probability.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, least, lit, log, zeroifnull

from pairgate.llm.batches import (
    EncodedWords,
    to_list_array,
    lengths_to_offsets,
    map_texts,
    to_struct_array,
    dictionary_encode_words,
)
from pairgate.llm.frames import sample_per_class, column, text_or_empty, expand_struct
from pairgate.sources.storage import short_lived, stored

DISCOUNT = 0.75

# Words are lowercased and truncated to this length so that inflected forms share their counts.
STEM_CHARS = 6

# Added to a text's word count to limit the effect of one unusual word in a very short text.
_PRIOR_WORDS = 20

# Several distinct forms of a stem in one text are stronger evidence than one repeated form. Each
# form counts as one vote, up to this cap, which bounds the influence of a single text.
_MAX_VOTES = 3

_SHARED, _START, _FIRST_STEM = 0, 1, 2


@dataclass(frozen=True)
class KneserNey:
    """Bigram models for both classes; axis 0 of each array is the class (ordinary, then toxic).

    Attributes:
        bigrams: Keys (``context * vocab_size + word``) of the bigrams seen in either class.
        discounted: Discounted bigram probabilities, with a trailing 0 for unseen bigrams.
        backoff: Probability mass that each context reserves for the lower-order model.
        lower: Lower-order continuation probability of each word.
    """

    bigrams: pd.Index
    discounted: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, vocab_size: int) -> "KneserNey":
        contexts, words = np.divmod(keys, vocab_size)
        # The shared symbol covers so many words that each occurrence counts as a new bigram type.
        type_counts = np.where(
            (contexts == _SHARED) | (words == _SHARED), counts, counts > 0
        )

        def sum_by(symbols: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return np.array(
                [np.bincount(symbols, row, vocab_size) for row in weights], float
            )

        continuations = sum_by(words, type_counts)
        pooled = _discount_and_interpolate(
            continuations.sum(axis=0), np.full(vocab_size, 1 / vocab_size)
        )
        lower = np.array(
            [
                _discount_and_interpolate(class_counts, pooled)
                for class_counts in continuations
            ]
        )
        totals = sum_by(contexts, counts)
        backoff = np.where(
            totals > 0,
            DISCOUNT * sum_by(contexts, type_counts) / np.maximum(totals, 1),
            1,
        )
        discounted = (counts - DISCOUNT * type_counts) / np.maximum(
            totals[:, contexts], 1
        )
        return cls(pd.Index(keys), np.pad(discounted, ((0, 0), (0, 1))), backoff, lower)

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return P(word | context) for each bigram key, per class."""
        contexts, words = np.divmod(keys, self.lower.shape[1])
        discounted = self.discounted[:, self.bigrams.get_indexer(keys)]
        return discounted + self.backoff[:, contexts] * self.lower[:, words]


@dataclass(frozen=True)
class ToxicityModel:
    stems: list[str]
    models: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add ``log_ratio`` (toxic minus ordinary log-likelihood per word) and ``score`` (0 to 1).

        Existing columns with these names are overwritten. Each row is scored independently and in
        full, including duplicates. Text that is null or has no words gets a ratio of 0. An empty
        input returns an empty DataFrame.
        """
        result_type = "struct<log_ratio:double,score:double>"
        return expand_struct(docs, map_texts(self._score, result_type, text))

    def _score(self, texts: pa.Array) -> pa.Array:
        keys, text_ids = _extract_bigrams(texts, self.stems)
        codes, unique_keys = pd.factorize(keys)
        ordinary, toxic = self.models.probabilities(unique_keys)
        totals = np.bincount(text_ids, np.log(toxic / ordinary)[codes], len(texts))
        ratios = totals / (np.bincount(text_ids, minlength=len(texts)) + _PRIOR_WORDS)
        return to_struct_array(
            log_ratio=ratios, score=_sigmoid(self.slope * ratios + self.intercept)
        )


def fit_toxicity(
    examples: DataFrame,
    label: Column | str = "toxic",
    text: Column | str = "text",
    rows_per_class: int = 20_000,
    min_evidence: float = 20.0,
) -> ToxicityModel:
    """Fit and calibrate a toxicity model on about ``rows_per_class`` distinct texts per class.

    Args:
        examples: Labelled texts. Rows whose label is neither 0 nor 1 are ignored. If there are no
            toxic rows, every text scores below 0.5.
        rows_per_class: Sample size limit per class, which also bounds the model size.
        min_evidence: Minimum G statistic for a stem to get its own vocabulary entry.
    """
    label_col = column(label).try_cast("double")
    labelled = examples.where(label_col.isin(0, 1)).select(
        label_col.cast("int"), text_or_empty(text)
    )
    labelled = labelled.toDF("label", "text")
    with short_lived(examples.sparkSession):
        sample = stored(sample_per_class(labelled, rows_per_class))
        votes = map_texts(_extract_stem_votes, "array<string>", "text")
        stems = _select_discriminative_stems(
            stored(_class_counts(sample, votes)), min_evidence
        )

        def extract_bigram_lists(texts: pa.Array) -> pa.Array:
            keys, text_ids = _extract_bigrams(texts, stems)
            return to_list_array(
                keys, lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
            )

        bigram_counts = _class_counts(
            sample, map_texts(extract_bigram_lists, "array<bigint>", "text")
        )
        keys, *counts = (
            col.to_numpy() for col in bigram_counts.toArrow().sort_by("item").columns
        )
        model = ToxicityModel(
            stems, KneserNey.of(keys, np.array(counts), _FIRST_STEM + len(stems))
        )
        return _calibrate(
            model, sample, dict(labelled.groupBy("label").count().collect())
        )


def _class_counts(sample: DataFrame, items: Column) -> DataFrame:
    return (
        sample.select("label", explode(items).alias("item"))
        .groupBy("item")
        .agg(F.sum(1 - F.col("label")).alias("ordinary"), F.sum("label").alias("toxic"))
    )


def _select_discriminative_stems(counts: DataFrame, min_evidence: float) -> list[str]:
    """Return stems whose class distribution differs from the overall one, by descending G statistic."""
    totals = counts.agg(
        *(F.sum(name).alias(name) for name in ("ordinary", "toxic"))
    ).first()
    if not all(totals):
        return []
    stem_total = F.col("ordinary") + F.col("toxic")
    g_statistic = 2 * sum(
        zeroifnull(F.col(name) * log(F.col(name) / stem_total * (sum(totals) / total)))
        for name, total in totals.asDict().items()
    )
    ranked = counts.where(g_statistic >= min_evidence).orderBy(
        g_statistic.desc(), "item"
    )
    return [row.item for row in ranked.select("item").collect()]


def _calibrate(
    model: ToxicityModel, sample: DataFrame, class_sizes: dict[int, int]
) -> ToxicityModel:
    """Fit Platt scaling to a histogram of the sample's log ratios, reweighted to the class priors."""
    ratio = F.round(greatest(least("log_ratio", lit(10.0)), lit(-10.0)), 3)
    histogram = model.score(sample).groupBy("label", ratio).count().collect()
    labels, ratios, weights = np.array(sorted(histogram), float).reshape(-1, 3).T
    sample_sizes = np.bincount(labels.astype(int), weights, 2)
    if not sample_sizes.all():
        return replace(
            model,
            intercept=float(np.log((sample_sizes[1] + 1) / (sample_sizes[0] + 2))),
        )
    priors = np.array([class_sizes[0], class_sizes[1]]) / sum(class_sizes.values())
    weights = weights * (priors * sample_sizes.sum() / sample_sizes)[labels.astype(int)]

    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    targets = np.where(
        labels == 1,
        (sample_sizes[1] + 1) / (sample_sizes[1] + 2),
        1 / (sample_sizes[0] + 2),
    )
    slope, intercept = _fit_logistic(ratios, targets, weights)
    return replace(model, slope=float(slope), intercept=float(intercept))


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept by Newton's method, with step halving to avoid overshooting."""
    features = np.column_stack([values, np.ones(len(values))])

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(features @ coefs)
        hessian = (
            features.T * weights * fitted * (1 - fitted)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - fitted)))
        coefs = min(
            (coefs + step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return coefs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _discount_and_interpolate(counts: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Discount ``counts`` and redistribute the discounted mass according to ``fallback``."""
    if not counts.any():
        return fallback
    discounted_mass = DISCOUNT * np.count_nonzero(counts)
    return (
        np.maximum(counts - DISCOUNT, 0) + discounted_mass * fallback
    ) / counts.sum()


def _extract_word_forms(texts: pa.Array) -> EncodedWords:
    """Extract lowercase alphanumeric runs, splitting each distinct token only once."""
    tokens = dictionary_encode_words(pc.ascii_split_whitespace(texts))
    runs = dictionary_encode_words(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+")
    )
    counts = np.bincount(runs.owners, minlength=len(tokens.distinct))
    codes = (
        to_list_array(runs.codes, lengths_to_offsets(counts))
        .take(tokens.codes)
        .flatten()
        .to_numpy()
    )
    return EncodedWords(
        runs.distinct, codes, np.repeat(tokens.owners, counts[tokens.codes])
    )


def _to_stems(forms: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(forms, 0, STEM_CHARS)


def _extract_stem_votes(texts: pa.Array) -> pa.Array:
    """Return each text's stems, repeated once per distinct word form, up to ``_MAX_VOTES`` times."""
    forms = _extract_word_forms(texts)
    stems = _to_stems(forms.distinct).dictionary_encode()
    text_ids, codes = np.divmod(
        pd.unique(forms.owners.astype(np.int64) << 32 | forms.codes), 1 << 32
    )
    keys, votes = np.unique(
        text_ids << 32 | stems.indices.to_numpy()[codes], return_counts=True
    )
    text_ids, codes = np.divmod(np.repeat(keys, np.minimum(votes, _MAX_VOTES)), 1 << 32)
    counts = np.bincount(text_ids, minlength=len(texts))
    return to_list_array(stems.dictionary.take(codes), lengths_to_offsets(counts))


def _extract_bigrams(
    texts: pa.Array, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (previous word, word) bigram key and the source text index for each word."""
    forms = _extract_word_forms(texts)
    stem_ids = pc.index_in(
        _to_stems(forms.distinct), pa.array(vocabulary, forms.distinct.type)
    )
    words = (
        pc.add(stem_ids, _FIRST_STEM)
        .fill_null(_SHARED)
        .to_numpy()
        .astype(np.int64)[forms.codes]
    )
    contexts = np.where(
        np.diff(forms.owners, prepend=-1) != 0, _START, np.roll(words, 1)
    )
    return contexts * (_FIRST_STEM + len(vocabulary)) + words, forms.owners
