"""Compute word shingles, MinHash signatures and exact Jaccard similarities within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    parent_indices,
    concat_ranges,
    splitmix64,
    sums,
)
from millrace.llm.texts import Texts
from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

DIGIT = np.dtype("<u2")
# Number of shingles permuted per chunk, small enough to fit in the CPU cache.
CHUNK_SHINGLES = 65_536
# Maximum number of text-by-shingle matrix cells held in memory during a comparison.
MATRIX_CELLS = 2_000_000


@dataclass(frozen=True)
class Shingles:
    """The 64-bit shingle hashes of a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> Shingles:
        """Hash each window of ``width`` words. A shorter text with any words forms one shingle."""
        words = texts.lowered().words()
        # Zero-pad each text so that short ones still fill a shingle.
        starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
        padded = np.zeros(len(words.codes) + (width - 1) * len(texts), np.uint64)
        padded[concat_ranges(starts, words.sizes)] = words.vocabulary.hashes()[
            words.codes
        ]
        hashes = padded
        for offset in range(1, width):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + padded[offset:]
        counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
        return cls(
            splitmix64(hashes[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint of each text's multiset of shingles."""
        halves = self.hashes, splitmix64(self.hashes)
        return np.column_stack([sums(half, self.bounds) for half in halves])

    def digits(self, n_digits: int, seed: int) -> np.ndarray:
        """Return a MinHash signature of ``n_digits`` digits for each text.

        The probability that two texts agree on a digit equals their Jaccard similarity.
        """
        factors = (
            np.random.default_rng(seed).integers(2**32, size=n_digits, dtype=np.uint32)
            | 1
        )
        keys = self.hashes.astype(np.uint32) | 1
        text_idx = parent_indices(self.sizes)
        min_hashes = np.full((n_digits, len(self.sizes)), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), CHUNK_SHINGLES):
            chunk = slice(start, start + CHUNK_SHINGLES)
            text_starts = np.flatnonzero(change_mask(text_idx[chunk]))
            minima = [
                np.minimum.reduceat(keys[chunk] * factor, text_starts)
                for factor in factors
            ]
            chunk_text_idx = text_idx[chunk][text_starts]
            min_hashes[:, chunk_text_idx] = np.minimum(
                min_hashes[:, chunk_text_idx], minima
            )
        return splitmix64(min_hashes.T).astype(DIGIT, order="C")

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of the shingle sets for each pair of text indices."""
        n_texts = len(self.sizes)
        shingle = np.unique(self.hashes, return_inverse=True)[1]
        entries = np.sort(shingle * n_texts + parent_indices(self.sizes))
        shingle, row = np.divmod(entries[change_mask(entries)], n_texts)
        set_sizes = np.bincount(row, minlength=n_texts)

        # Only shingles present on both sides can intersect. Count them with a matrix product.
        left_rows, left_inverse = np.unique(left, return_inverse=True)
        right_rows, right_inverse = np.unique(right, return_inverse=True)
        is_shared = np.bincount(shingle) > 1
        for side in (left_rows, right_rows):
            is_shared &= np.bincount(shingle, np.isin(row, side, kind="table")) > 0
        row = row[is_shared[shingle]]
        column = (np.cumsum(is_shared) - 1)[shingle[is_shared[shingle]]]
        shared_counts = np.zeros((len(left_rows), len(right_rows)))
        chunk_size = max(1, min(MATRIX_CELLS // n_texts, is_shared.sum()))
        for start in range(0, is_shared.sum(), chunk_size):
            chunk = slice(*np.searchsorted(column, [start, start + chunk_size]))
            matrix = np.zeros((n_texts, chunk_size), np.float32)
            matrix[row[chunk], column[chunk] - start] = 1
            shared_counts += matrix[left_rows] @ matrix[right_rows].T
        intersection_sizes = shared_counts[left_inverse, right_inverse]
        return intersection_sizes / (
            set_sizes[left] + set_sizes[right] - intersection_sizes
        )
