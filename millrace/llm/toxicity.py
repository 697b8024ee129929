"""Toxicity scoring on deobfuscated document text.

A few words can make a long document toxic, so the scorer uses a noisy-OR model, not an average.
Each occurrence of a learned cue (a word, prefix or suffix) has an independent probability of making
the document toxic, and the score is the probability that at least one does. Cues are learned from
document-level labels; there is no built-in word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from millrace.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
    sums,
)
from millrace.llm.corpus import broadcast_if_small, stored, sample_training_documents
from millrace.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    deobfuscate_texts,
)
from millrace.llm.inference import predict_from_text
from millrace.llm.texts import Texts, Words, text_slices
from millrace.operators.shipping import register_pickle_by_value
from millrace.scratch import scratch_scope

register_pickle_by_value(__name__)

THRESHOLD = 0.7
# The lengths, in characters, of the prefixes and suffixes that can be cues.
AFFIX_LENGTHS = range(3, 9)
# The noisy-OR leak term: baseline evidence for every document, even one without cues.
BASE_EVIDENCE = 0.002


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the scorer. The language model is always fitted on the full corpus.

    Attributes:
        max_examples: The maximum number of labelled training documents.
        max_bytes: The maximum size of the training text. Both limits apply to a seeded sample.
        min_lift: The minimum ratio of a cue's frequency in toxic text to that in clean text.
        penalty: The pseudo-count of clean occurrences added to every cue for regularization.
        gain: A multiplier for the weights, which the penalty shrinks too much for unseen text.
        iterations: The number of EM iterations, kept low for early stopping. At convergence, a
            minimal set of cues would absorb the weight of insults that only co-occur with them.
        min_weight: Cues whose fitted weight does not exceed this are pruned.
    """

    max_examples: int = 50_000
    max_bytes: int = 48 * 1024 * 1024
    min_lift: float = 8.0
    penalty: float = 2.0
    gain: float = 2.6
    iterations: int = 25
    min_weight: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The language model used for deobfuscation, plus the sorted cue hashes and their weights."""

    language: CharacterModel
    cues: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        words = self.language.restore(texts).lowered().words()
        word_idx, cue_idx = _match_cues(words.vocabulary, self.cues)
        word_weights = np.bincount(
            word_idx, self.weights[cue_idx], len(words.vocabulary)
        )
        return -np.expm1(-BASE_EVIDENCE - sums(word_weights[words.codes], words.bounds))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a language model on all ``docs``, then learn cues from a bounded, deobfuscated sample.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``label`` (1 if toxic, otherwise 0); see `sample_training_documents`
            for edge cases. Without toxic examples, nothing is classified as toxic.
    """
    with scratch_scope():
        language_model = fit_character_model(docs)
        sample_limits = settings.max_examples, settings.max_bytes
        sample = sample_training_documents(docs, labels, *sample_limits, settings.seed)
        deobfuscated = (
            stored(deobfuscate_texts(sample, language_model, "text"))
            .toArrow()
            .sort_by("doc_id")
        )
    is_toxic = np.asarray(deobfuscated["label"]) == 1
    toxic, clean = (deobfuscated["text"].filter(mask) for mask in (is_toxic, ~is_toxic))
    return ToxicityModel(language_model, *_fit_cue_weights(toxic, clean, settings))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability that each row's full ``text`` is toxic.

    All rows are kept. The score depends only on the text, so identical texts score the same. Null
    and empty texts get the lowest score, and scores are not normalized by length. Cue matching is
    case-insensitive in any script.
    """
    return docs.withColumn(column, _score(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below ``threshold``, unchanged."""
    # Include the text hash in the join key, since ids may be null or duplicated.
    join_key = struct(docs["doc_id"], xxhash64(docs["text"]).alias("text"))
    toxic_keys = docs.filter(_score(docs.sparkSession, model) >= threshold).select(
        join_key.alias("row")
    )
    rejected_keys = broadcast_if_small(stored(toxic_keys))
    return docs.join(rejected_keys, join_key == rejected_keys["row"], "left_anti")


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    return predict_from_text(
        spark, lambda texts: pa.array(model.scores(texts)), "double"
    )


def _features(vocabulary: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and hashes of each word, its prefixes and suffixes."""
    lowercased = Texts.of(pc.utf8_lower(vocabulary.to_arrow(pa.string())))
    characters, offsets = lowercased.characters()
    char_hashes = characters.hashes()
    lengths = np.diff(offsets)
    word_indices = [np.arange(len(vocabulary))]
    hashes = [lowercased.hashes()]
    for starts, step in ((offsets[:-1], 1), (offsets[1:] - 1, -1)):
        word_idx = word_indices[0]
        affix_hashes = splitmix64(np.full(len(vocabulary), step))
        for length in range(1, AFFIX_LENGTHS.stop):
            long_enough = lengths[word_idx] >= length
            word_idx = word_idx[long_enough]
            affix_hashes = splitmix64(
                affix_hashes[long_enough]
                + char_hashes[starts[word_idx] + step * (length - 1)]
            )
            if length in AFFIX_LENGTHS:
                word_indices.append(word_idx)
                hashes.append(affix_hashes)
    return np.concatenate(word_indices), np.concatenate(hashes)


def _match_cues(vocabulary: Texts, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and cue index of every match as parallel arrays, sorted by word."""
    word_idx, hashes = _features(vocabulary)
    cue_idx = np.asarray(pc.index_in(hashes, pa.array(cues)).fill_null(-1))
    matches = np.flatnonzero(cue_idx >= 0)
    matches = matches[np.argsort(word_idx[matches], kind="stable")]
    return word_idx[matches], cue_idx[matches]


def _word_batches(texts: pa.ChunkedArray) -> Iterator[Words]:
    return (Texts.of(texts[chunk]).lowered().words() for chunk in text_slices(texts))


def _fit_cue_weights(
    toxic: pa.ChunkedArray, clean: pa.ChunkedArray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the cue weights by expectation maximization (EM).

    The E-step assigns responsibility for each toxic document to its cues in proportion to weight.
    The M-step sets each weight to the cue's responsibility per occurrence, so spurious cues decay.
    """
    if not len(toxic):
        return np.empty(0, np.uint64), np.empty(0)
    cues, clean_counts = _select_candidate_cues(toxic, clean, settings)
    doc_idx, cue_idx, counts = _count_cue_occurrences(toxic, cues)
    exposure = clean_counts + np.bincount(cue_idx, counts, len(cues)) + settings.penalty
    weights = (np.bincount(cue_idx, minlength=len(cues)) - 1) / exposure
    for _ in range(settings.iterations):
        evidence = counts * weights[cue_idx]
        toxic_prob = -np.expm1(
            -BASE_EVIDENCE - np.bincount(doc_idx, evidence, len(toxic))
        )
        weights = (
            np.bincount(cue_idx, evidence / toxic_prob[doc_idx], len(cues)) / exposure
        )
    above_min_weight = weights > settings.min_weight
    return cues[above_min_weight], settings.gain * weights[above_min_weight]


def _select_candidate_cues(
    toxic: pa.ChunkedArray, clean: pa.ChunkedArray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features with high lift in toxic text, and their counts in clean text."""

    def count_features(texts: pa.ChunkedArray) -> tuple[np.ndarray, int]:
        counts, total_words = np.zeros(len(features)), 1
        for words in _word_batches(texts):
            word_idx, feature_idx = _match_cues(words.vocabulary, features)
            counts += np.bincount(
                feature_idx, words.frequencies[word_idx], len(features)
            )
            total_words += len(words.codes)
        return counts, total_words

    batch_features = (_features(words.vocabulary)[1] for words in _word_batches(toxic))
    features = reduce(np.union1d, batch_features, np.empty(0, np.uint64))
    (toxic_counts, toxic_total), (clean_counts, clean_total) = count_features(
        toxic
    ), count_features(clean)
    meets_min_lift = (
        toxic_counts / toxic_total >= settings.min_lift * clean_counts / clean_total
    )
    return (
        features[meets_min_lift & (toxic_counts > 1)],
        clean_counts[meets_min_lift & (toxic_counts > 1)],
    )


def _count_cue_occurrences(texts: pa.ChunkedArray, cues: np.ndarray) -> np.ndarray:
    """Return sparse (COO) counts as three rows: document index, cue index and occurrence count."""
    batch_counts, doc_offset = [], 0
    for words in _word_batches(texts):
        word_idx, cue_idx = _match_cues(words.vocabulary, cues)
        cues_per_word = np.bincount(word_idx, minlength=len(words.vocabulary))
        cues_per_token = cues_per_word[words.codes]
        cue_idx = cue_idx[
            concat_ranges(sizes_to_offsets(cues_per_word)[words.codes], cues_per_token)
        ]
        doc_idx = doc_offset + np.repeat(parent_indices(words.sizes), cues_per_token)
        pairs, counts = np.unique(doc_idx << 32 | cue_idx, return_counts=True)
        batch_counts.append([pairs >> 32, pairs & 0xFFFFFFFF, counts])
        doc_offset += len(words.sizes)
    return np.concatenate(batch_counts, axis=1)
