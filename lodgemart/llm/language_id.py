"""Word- and document-level language identification with a conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and membership in per-language lexicons of
frequent words. Learned transition weights favour the same label for adjacent words unless the features indicate
a language switch. Labels are only available per text, so training sequences are spliced from multiple texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.llm import ragged
from lodgemart.llm.crf import forward_backward
from lodgemart.llm.tasks import (
    DEFAULT_SLICE_SIZE,
    Columns,
    text_or_empty,
    with_computed_columns,
)
from lodgemart.llm.words import WHITESPACE, Words

UNDETERMINED = "und"
# The model takes 0.5 MB per language, so this also caps the broadcast size.
MAX_LANGUAGES = 256
FEATURE_BITS = 17
NGRAM_SIZES = (1, 2, 3)
AFFIX_SIZES = (2, 3, 4)
LEXICON_WORDS = 500
# Texts are split into chains of this many words for inference, so long texts vectorise as well as short ones.
CHAIN_WORDS = 256

MEAN_WORDS_BETWEEN_SPLICES = 24
TRAINING_CHAIN_WORDS = 48
WORDS_PER_STEP = 8192
FEWEST_STEPS, FEWEST_EPOCHS = 60, 2
LEARNING_RATE = 0.05
TRANSITION_LEARNING_RATE = 0.5

_OUTPUT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAM, _PREFIX, _SUFFIX, _LEXICON = range(4)


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and keep only letters and their combining marks. Words with no letters become empty."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words), r"^\p{M}+|[^\p{L}\p{M}]\p{M}*", ""
    )


def _feature_indices(
    kind: int, hashes: np.ndarray, present: np.ndarray | bool = True
) -> np.ndarray:
    """Map feature hashes to weight matrix rows. Row 0 represents a missing feature and is always zero."""
    return (
        (hashes + np.uint64(kind)) * _HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)
    ).astype(np.int32) * present


@dataclass(frozen=True)
class Lexicon:
    """A mapping from each frequent word to an ID for the set of languages in which it is frequent."""

    words: pa.Array
    listings: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str], labels: Sequence[int]) -> Lexicon:
        counts = defaultdict(Counter)
        labels_by_word = defaultdict(tuple)
        for word, label in zip(words, labels):
            counts[label][word] += 1
        for label in sorted(counts):
            for word, count in counts[label].most_common(LEXICON_WORDS):
                if count > 1:
                    labels_by_word[word] += (label,)
        label_set_ids = {
            label_set: idx
            for idx, label_set in enumerate(sorted(set(labels_by_word.values())), 1)
        }
        word_label_set_ids = [
            label_set_ids[label_set] for label_set in labels_by_word.values()
        ]
        return cls(
            pa.array(list(labels_by_word), pa.large_string()),
            np.array([*word_label_set_ids, 0], np.uint64),
        )

    def listing_of(self, words: pa.Array) -> np.ndarray:
        return self.listings[pc.index_in(words, self.words).fill_null(-1).to_numpy()]


class _Features:
    """Hashed features for distinct, non-empty words: n-grams per character, affix and lexicon features per word."""

    def __init__(self, words: pa.Array, lexicon: Lexicon) -> None:
        self._lengths = lengths = pc.utf8_length(words).to_numpy()
        offsets = ragged.lengths_to_offsets(lengths)
        self._firsts = offsets[:-1]
        code_points = np.frombuffer(
            ragged.from_strings(words)[0].decode().encode("utf-32-le"), "<u4"
        )
        remaining = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
        self._per_letter = []
        self._per_word = [_feature_indices(_LEXICON, lexicon.listing_of(words))]
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for size in range(1, max(*NGRAM_SIZES, *AFFIX_SIZES) + 1):
            ngram_hashes = (
                ngram_hashes + np.roll(code_points, 1 - size)
            ) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                self._per_letter.append(
                    _feature_indices(_GRAM, ngram_hashes, remaining >= size)
                )
            if size in AFFIX_SIZES:
                suffix_starts = np.maximum(offsets[1:] - size, 0)
                self._per_word.append(
                    _feature_indices(
                        _PREFIX, ngram_hashes[self._firsts], lengths >= size
                    )
                )
                self._per_word.append(
                    _feature_indices(
                        _SUFFIX, ngram_hashes[suffix_starts], lengths >= size
                    )
                )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-potential of each word for each language."""
        char_scores = sum(weights.take(feature, axis=0) for feature in self._per_letter)
        word_scores = sum(weights.take(feature, axis=0) for feature in self._per_word)
        return np.add.reduceat(char_scores, self._firsts) + word_scores

    def gradient(self, score_grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate a gradient through `scores`, returning the affected weight rows and their gradients."""
        weight_rows, inverse_indices, word_indices = self._uses
        return weight_rows, _sum_by(
            inverse_indices, score_grad.take(word_indices, axis=0)
        )

    @cached_property
    def _uses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        char_word_indices = [ragged.row_indices(self._lengths)] * len(self._per_letter)
        word_indices = np.concatenate(
            char_word_indices + [np.arange(len(self._lengths))] * len(self._per_word)
        )
        features = np.concatenate(self._per_letter + self._per_word)
        weight_rows, inverse_indices = np.unique(
            features[features > 0], return_inverse=True
        )
        return (
            weight_rows,
            inverse_indices.astype(np.int32),
            word_indices[features > 0].astype(np.int32),
        )


def _sum_by(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, min_groups) for column in values.T], axis=1
    )


def _chain_lengths(word_counts: np.ndarray, max_length: int) -> np.ndarray:
    n_chains = -(-word_counts // max_length)
    return np.minimum(
        np.repeat(word_counts, n_chains)
        - max_length * ragged.concat_ranges(0, n_chains),
        max_length,
    )


def _dictionary_encode_words(words: Words) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the indices of words containing a letter, the normalised vocabulary, and each word's vocabulary ID."""
    encoded = words.lowered.dictionary_encode()
    vocab = _normalise_words(encoded.dictionary)
    vocab_ids = encoded.indices.to_numpy()
    has_letter = pc.binary_length(vocab).to_numpy() > 0
    word_indices = np.flatnonzero(has_letter[vocab_ids])
    return (
        word_indices,
        vocab.filter(has_letter),
        (np.cumsum(has_letter) - 1)[vocab_ids[word_indices]],
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Its size depends only on the number of languages."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> Columns:
        """Predict languages and return the columns that `identify_languages` adds."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        words = Words.of(texts, WHITESPACE)
        word_indices, vocab, vocab_ids = _dictionary_encode_words(words)
        word_counts = np.diff(np.searchsorted(word_indices, words.offsets))
        scores = (
            _Features(vocab, self.lexicon).scores(self.weights).take(vocab_ids, axis=0)
        )
        marginals, _ = forward_backward(
            scores, _chain_lengths(word_counts, CHAIN_WORDS), self.transitions
        )

        names = pa.array([*self.languages, UNDETERMINED])
        text_indices = ragged.row_indices(word_counts)
        labels = marginals.argmax(axis=1)
        mean_probs = (
            _sum_by(text_indices, marginals, len(texts))
            / np.maximum(word_counts, 1)[:, None]
        )
        is_start = ragged.run_start_mask(text_indices, labels)
        spans = words.spans(
            word_indices[is_start],
            word_indices[np.roll(is_start, -1)],
            lang=names.take(labels[is_start]),
        )
        predictions = np.where(
            word_counts > 0, mean_probs.argmax(axis=1), len(self.languages)
        )
        return (
            names.take(predictions),
            mean_probs.max(axis=1).round(6).clip(0, 1),
            spans,
        )


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 1000,
    words_per_text: int = 96,
) -> LanguageModel:
    """Train a model on texts labelled with their language. Rows with a null label or no letters are ignored.

    Training uses a bounded sample: up to `texts_per_language` distinct texts per language, and an excerpt of up
    to `words_per_text` words from each. Both are selected by text hash, so the model is independent of IDs, row
    order, partitioning and duplicates. If there are no usable rows, the model predicts `und` for every text.
    """
    sample = _sample_training_texts(
        labelled_df, text, label, texts_per_language, words_per_text
    )
    languages = sorted({language for language, _ in sample})
    words = Words.of(
        pa.array([excerpt for _, excerpt in sample], pa.string()), WHITESPACE
    )
    word_indices, vocab, vocab_ids = _dictionary_encode_words(words)
    text_indices = words.text_of(word_indices)
    labels = np.array([languages.index(language) for language, _ in sample], int)[
        text_indices
    ]

    lexicon = Lexicon.of(vocab.take(vocab_ids).to_pylist(), labels.tolist())
    weights = np.zeros((2**FEATURE_BITS, len(languages)), np.float32)
    model = LanguageModel(
        languages, lexicon, weights, np.zeros((len(languages), len(languages)))
    )
    if len(word_indices):
        order = _random_splice_order(text_indices)
        _train(model, vocab.take(vocab_ids[order]), labels[order])
    return model


def _sample_training_texts(
    df: DataFrame, text: str, label: str, max_texts: int, max_words: int
) -> list[tuple[str, str]]:
    valid_df = df.select(
        F.col(label).cast("string").alias("language"), text_or_empty(text).alias("text")
    )
    valid_df = valid_df.filter(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_df = valid_df.withColumn("lot", F.shiftrightunsigned(F.xxhash64("text"), 1))
    counts = (
        valid_df.groupBy("language")
        .agg(F.approx_count_distinct("lot"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    if not counts:
        return []

    # Downsample each language to about twice its quota, so the window ranks few rows regardless of input size.
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in counts
            for item in (lang, 2.0 * max_texts / max(count, 1))
        )
    )
    sampled_df = valid_df.filter(F.col("lot") / 2.0**63 <= fractions[F.col("language")])
    words_df = sampled_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"\p{L}\S{0,63}"), 0)
    )
    start = (
        F.pmod("lot", F.greatest(F.size("words") - max_words + 1, F.lit(1))).cast("int")
        + 1
    )
    excerpts_df = words_df.select(
        "language",
        "lot",
        F.array_join(F.slice("words", start, max_words), " ").alias("excerpt"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("language").orderBy("lot", "excerpt")
    )
    selected_df = (
        excerpts_df.distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_texts)
    )
    return sorted((row.language, row.excerpt) for row in selected_df.collect())


def _random_splice_order(text_indices: np.ndarray) -> np.ndarray:
    """Return a word permutation that splits the texts into random-length segments and shuffles the segments."""
    rng = np.random.default_rng(0)
    is_start = ragged.run_start_mask(text_indices) | (
        rng.random(len(text_indices)) < 1 / MEAN_WORDS_BETWEEN_SPLICES
    )
    return np.argsort(
        rng.permutation(is_start.sum())[np.cumsum(is_start) - 1], kind="stable"
    )


def _train(model: LanguageModel, words: pa.Array, labels: np.ndarray) -> None:
    """Maximise the conditional log-likelihood with AdaGrad. The gradient is observed minus expected feature counts."""
    batches = []
    for start in range(0, len(words), WORDS_PER_STEP):
        encoded = words[start : start + WORDS_PER_STEP].dictionary_encode()
        targets = np.eye(len(model.languages), dtype=np.float32)[
            labels[start : start + WORDS_PER_STEP]
        ]
        batches.append(
            (
                _Features(encoded.dictionary, model.lexicon),
                encoded.indices.to_numpy(),
                targets,
            )
        )

    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    for step in range(max(FEWEST_STEPS, FEWEST_EPOCHS * len(batches))):
        features, vocab_ids, targets = batches[step % len(batches)]
        lengths = _chain_lengths(np.array([len(targets)]), TRAINING_CHAIN_WORDS)
        marginals, expected = forward_backward(
            features.scores(model.weights)[vocab_ids], lengths, model.transitions
        )

        rows, weight_grad = features.gradient(_sum_by(vocab_ids, targets - marginals))
        weight_grad_sq_sum[rows] += weight_grad**2
        model.weights[rows] += (
            LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq_sum[rows])
        )

        next_indices = np.flatnonzero(ragged.concat_ranges(0, lengths))
        transition_grad = targets[next_indices - 1].T @ targets[next_indices] - expected
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] += (
            TRANSITION_LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict the language of every word in each text, without a shuffle, and add three columns.

    `lang_pred` is the language with the highest expected word count, with ties broken by name, and `score` is its
    expected fraction of the words. `lang_spans` lists the spans of a single `lang` as [`start`, `end`) code point
    offsets. Texts that are null or have no letters get `und`, a score of 0 and no spans.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    # Scale the slice size to bound memory: each character and word needs one score per language.
    slice_size = 4 * DEFAULT_SLICE_SIZE // max(4, len(model.languages))
    return with_computed_columns(
        docs,
        text_or_empty(text),
        lambda texts: model_bc.value.label(texts),
        _OUTPUT_SCHEMA,
        slice_size,
    )
