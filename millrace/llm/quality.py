"""A quality classifier over supervised subword embeddings.

Each document is represented by the mean embedding of its hashed features: words, the character
n-grams of each word, and word bigrams. A softmax layer over that mean predicts the label (Joulin et
al., "Bag of Tricks for Efficient Text Classification", 2016). Case and punctuation are preserved
because they are strong quality signals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
    sums,
)
from millrace.llm.corpus import sample_training_documents
from millrace.llm.inference import predict_from_text
from millrace.llm.texts import VISIBLE_BYTES, Texts, Words, text_slices
from millrace.operators.shipping import register_pickle_by_value
from millrace.scratch import scratch_scope

register_pickle_by_value(__name__)

CLASSES = 2
# Each input byte produces several features, so feature extraction uses smaller batches.
EXAMPLE_BATCH_BYTES = 256 * 1024
# A bag of words does not capture repetition, so the first two buckets count consecutive duplicate
# words and word trigrams that already occurred in the same text.
REPETITION_BUCKETS = 2
# Features added per repetition, roughly the number of character n-grams in a word.
REPETITION_WEIGHT = 16


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled documents used for training.
        max_bytes: Maximum bytes of text used for training. Both limits apply to a seeded sample.
        steps: Number of gradient steps, with one example per step.
    """

    buckets: int = 2**18
    dimensions: int = 8
    ngrams: tuple[int, ...] = (2, 3, 4)
    max_examples: int = 20_000
    max_bytes: int = 12 * 1024 * 1024
    steps: int = 20_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: one embedding per feature bucket and a softmax output layer."""

    settings: QualitySettings
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        words = texts.words(VISIBLE_BYTES)
        # The layer is linear, so it can be applied before mean pooling, to far fewer vectors.
        logits = (self.vectors @ self.output).astype(np.float64)
        subwords, subword_counts = _subword_features(words.vocabulary, self.settings)
        bigrams, bigram_counts, repetitions = _context_features(words, self.settings)
        word_logits = sums(
            logits.take(subwords, axis=0), sizes_to_offsets(subword_counts)
        )
        logit_sums = (
            sums(word_logits.take(words.codes, axis=0), words.bounds)
            + sums(logits.take(bigrams, axis=0), sizes_to_offsets(bigram_counts))
            + repetitions @ logits[:REPETITION_BUCKETS]
        )
        feature_counts = (
            sums(subword_counts[words.codes], words.bounds)
            + bigram_counts
            + repetitions.sum(axis=1)
        )
        return _softmax(
            logit_sums / np.maximum(feature_counts, 1)[:, None] + self.bias
        )[:, 1]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the classifier by stochastic gradient descent on a bounded sample.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``label`` (1 for high quality, 0 for low quality).
            See `sample_training_documents` for edge cases. With no labels, every text scores 0.5.
    """
    with scratch_scope():
        limits = settings.max_examples, settings.max_bytes
        sample = (
            sample_training_documents(docs, labels, *limits, settings.seed)
            .toArrow()
            .sort_by("doc_id")
        )
    bags = [
        bag
        for batch_slice in text_slices(sample["text"], EXAMPLE_BATCH_BYTES)
        for bag in extract_feature_bags(Texts.of(sample["text"][batch_slice]), settings)
    ]
    return _fit_sgd(bags, np.asarray(sample["label"]), settings)


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability that each row's full ``text`` is high quality.

    All rows are preserved. The score depends only on the text, so identical texts score the same.
    Null and empty texts have no features and are scored from the bias alone.
    """
    score = predict_from_text(
        docs.sparkSession, lambda texts: pa.array(model.scores(texts)), "double"
    )
    return docs.withColumn(column, score)


def extract_feature_bags(
    texts: Texts, settings: QualitySettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    words = texts.words(VISIBLE_BYTES)
    subwords, subword_counts = _subword_features(words.vocabulary, settings)
    bigrams, bigram_counts, repetitions = _context_features(words, settings)
    features_per_token = subword_counts[words.codes]
    repetition_rows, repetition_buckets = np.divmod(
        parent_indices(repetitions.ravel()), REPETITION_BUCKETS
    )
    subwords = subwords[
        concat_ranges(sizes_to_offsets(subword_counts)[words.codes], features_per_token)
    ]
    bucket = np.concatenate([subwords, bigrams, repetition_buckets])
    row = np.concatenate(
        [
            np.repeat(parent_indices(words.sizes), features_per_token),
            parent_indices(bigram_counts),
            repetition_rows,
        ]
    )
    keys, counts = np.unique(row * settings.buckets + bucket, return_counts=True)
    frequencies = (
        counts / np.bincount(row, minlength=len(texts))[keys // settings.buckets]
    )
    split_indices = np.searchsorted(keys, np.arange(1, len(texts)) * settings.buckets)
    buckets = (keys % settings.buckets).astype(np.int32)
    return list(
        zip(
            np.split(buckets, split_indices),
            np.split(frequencies.astype(np.float32), split_indices),
        )
    )


def _subword_features(
    vocabulary: Texts, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each word and its character n-grams, and the feature count per word."""
    characters, offsets = vocabulary.characters()
    # Zero-pad each word on both sides so that n-grams distinguish prefixes and suffixes.
    lengths = np.diff(offsets) + 2
    starts = sizes_to_offsets(lengths)[:-1]
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[concat_ranges(starts + 1, lengths - 2)] = characters.hashes()

    counts = {size: np.maximum(lengths - size + 1, 0) for size in settings.ngrams}
    subword_counts = sum(counts.values(), np.ones_like(lengths))
    hashes = np.empty(subword_counts.sum(), np.uint64)
    write_offsets = sizes_to_offsets(subword_counts)[:-1]
    ngram_hashes = splitmix64(padded)
    for size in range(1, max(counts, default=0) + 1):
        if size in counts:
            hashes[concat_ranges(write_offsets, counts[size])] = ngram_hashes[
                concat_ranges(starts, counts[size])
            ]
            write_offsets += counts[size]
        ngram_hashes = splitmix64(ngram_hashes[:-1] + padded[size:])
    hashes[write_offsets] = vocabulary.hashes()
    return _hash_to_bucket(hashes, settings), subword_counts


def _context_features(
    words: Words, settings: QualitySettings
) -> tuple[np.ndarray, ...]:
    """Return all word bigram buckets, plus each text's bigram count and repetition features."""
    hashes = words.vocabulary.hashes()[words.codes]
    positions = concat_ranges(0, words.sizes)
    bigrams = splitmix64(np.roll(hashes, 1)) + hashes
    trigrams = (
        splitmix64(np.roll(bigrams, 1) + parent_indices(words.sizes).astype(np.uint64))
        + hashes
    )
    is_repeated_word = (positions >= 1) & (hashes == np.roll(hashes, 1))
    is_repeated_trigram = positions >= 2
    is_repeated_trigram[
        np.flatnonzero(is_repeated_trigram)[
            np.unique(trigrams[is_repeated_trigram], return_index=True)[1]
        ]
    ] = False
    repetitions = sums(
        np.column_stack([is_repeated_word, is_repeated_trigram]) * REPETITION_WEIGHT,
        words.bounds,
    )
    return (
        _hash_to_bucket(bigrams[positions >= 1], settings),
        np.maximum(words.sizes - 1, 0),
        repetitions,
    )


def _hash_to_bucket(hashes: np.ndarray, settings: QualitySettings) -> np.ndarray:
    return 1 + (hashes % np.uint64(settings.buckets - 1)).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(bags: list, labels: np.ndarray, settings: QualitySettings) -> QualityModel:
    """Minimize cross-entropy with single-example SGD and linear learning rate decay to zero."""
    rng = np.random.default_rng(settings.seed)
    # Zero-initialize the embeddings so that features unseen in training contribute no signal.
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    weights = rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, CLASSES))
    weights = weights.astype(np.float32)
    bias = np.zeros(CLASSES, np.float32)

    example_indices = rng.integers(len(bags), size=settings.steps) if bags else []
    for step, example_index in enumerate(example_indices):
        buckets, frequencies = bags[example_index]
        bag_embeddings = embeddings.take(buckets, axis=0)
        mean = frequencies @ bag_embeddings
        error = _softmax(mean @ weights + bias)
        error[labels[example_index]] -= 1
        error *= settings.learning_rate * (1 - step / settings.steps)
        embeddings[buckets] = bag_embeddings - np.outer(frequencies, weights @ error)
        weights -= np.outer(mean, error)
        bias -= error
    return QualityModel(settings, embeddings, weights, bias)
