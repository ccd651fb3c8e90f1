"""Language identification using unigram models over a fixed, shared subword vocabulary.

Each language has its own probabilities for the same pieces. A text's likelihood in a language is
marginalised over all segmentations, so no language is tied to another's segmentation. The
probabilities are fitted by expectation maximisation (EM), one Spark job per step, over the table of
each language's distinct words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from pairgate.llm.batches import (
    CHUNK_BYTES,
    EncodedWords,
    iter_chunks,
    map_texts,
    to_struct_array,
    dictionary_encode_words,
)
from pairgate.llm.frames import sample_per_class, column, text_or_empty, expand_struct
from pairgate.llm.lattice import Lattice, PieceTrie
from pairgate.llm.vocabulary import read_vocabulary
from pairgate.sources.storage import short_lived, stored

UNDETERMINED = "und"

# Bounds the model size: it is sent to every task and holds one value per language and piece.
MAX_LANGUAGES = 512

# Fraction of each language's probability mass spread uniformly over all pieces.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log-probabilities indexed by language and piece."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    def predict(self, docs: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, its posterior probability under a uniform prior.

        Existing columns with these names are replaced. Each row is scored independently, without
        truncation or deduplication. Text that is null or has no letters gets ``und`` with score 0,
        as does all text if the model has no languages. Ties go to the first language by name.
        Empty input produces empty output.
        """
        result_type = "struct<lang_pred:string,score:double>"
        return expand_struct(
            docs, map_texts(self._predict, result_type, text, 2 * CHUNK_BYTES)
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods indexed by language and text."""
        words = _tokenize(texts)
        totals = np.zeros((len(self.languages), len(texts)))
        lattice = Lattice(words.distinct, self.trie)
        # Score 16 languages at a time to bound the size of the word score matrix.
        for start in range(0, len(self.languages), 16):
            scores = lattice.log_likelihoods(self.log_probabilities[start : start + 16])
            for lang_idx, word_scores in enumerate(scores, start):
                totals[lang_idx] = np.bincount(
                    words.owners, word_scores[words.codes], len(texts)
                )
        return totals

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            totals = self.log_likelihoods(texts)[:, has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                totals.argmax(axis=0)
            ]
            scores[has_letters] = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def fit_languages(
    examples: DataFrame,
    label: Column | str = "lang",
    text: Column | str = "text",
    model_path: str | None = None,
    rows_per_language: int = 4_000,
    steps: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to about ``rows_per_language`` distinct texts per language.

    Rows with a null label or no words are ignored; if none remain, the model has no languages.
    ``model_path`` is the SentencePiece model that supplies the pieces; its scores are not used.
    """
    trie = PieceTrie(read_vocabulary(model_path))
    training_df = examples.select(
        column(label).cast("string"), make_valid_utf8(text_or_empty(text))
    )
    with short_lived(examples.sparkSession):
        sample_df = sample_per_class(
            training_df.toDF("label", "text"), rows_per_language
        )
        partial_counts_df = sample_df.mapInArrow(
            _word_counts, "label string, word string, count long"
        )
        word_counts_df = stored(
            partial_counts_df.groupBy("label", "word").agg(
                F.sum("count").alias("count")
            )
        )
        labels_df = word_counts_df.select("label").distinct().limit(MAX_LANGUAGES + 1)
        languages = sorted(label for (label,) in labels_df.collect())
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"more than {MAX_LANGUAGES} languages; is the label column right?"
            )

        uniform_log_probs = np.full(
            (len(languages), trie.size), -np.log(trie.size), np.float32
        )
        model = LanguageModel(trie, languages, uniform_log_probs)
        for _ in range(steps if languages else 0):
            model = _run_em_step(model, word_counts_df)
        return model


def _run_em_step(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    expected_counts_df = word_counts_df.mapInArrow(
        partial(_expected_counts, model=model), "cell long, count double"
    )
    flat_indices, sums = (
        expected_counts_df.groupBy("cell").sum("count").toArrow().columns
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[flat_indices.to_numpy()] = sums.to_numpy()
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING / model.trie.size
    return LanguageModel(
        model.trie, model.languages, np.log(smoothed).astype(np.float32)
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    return dictionary_encode_words(pc.ascii_split_whitespace(pc.utf8_lower(texts)))


def _split_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for label in batch["label"].unique():
            yield label.as_py(), batch.filter(pc.equal(batch["label"], label))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for label, batch in _split_by_label(batches):
        for texts in iter_chunks(
            batch["text"], pc.binary_length(batch["text"]), CHUNK_BYTES
        ):
            words = _tokenize(texts)
            labels = pa.repeat(label, len(words.distinct))
            yield pa.record_batch(
                {
                    "label": labels,
                    "word": words.distinct,
                    "count": np.bincount(words.codes),
                }
            )


def _expected_counts(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(model.log_probabilities.shape)
    for label, batch in _split_by_label(batches):
        lang_idx = model.languages.index(label)
        counts[lang_idx] += Lattice(batch["word"], model.trie).expected_counts(
            model.log_probabilities[lang_idx], batch["count"].to_numpy()
        )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "count": counts.flat[flat_indices]})
