"""Task-local suffix sorting: anchors (minimizers) for bucketing, and longest previous factors."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.arrays import change_mask, parent_indices, concat_ranges
from millrace.llm.texts import Texts
from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Only periodic text has longer runs. Splitting them at this length yields mostly identical pieces.
MAX_RUN = 256
# Number of windows hashed per chunk, small enough to fit in the CPU cache.
CHUNK_WINDOWS = 32_768
# During anchor selection, these hash bits are replaced by the candidate's offset in the chunk.
POSITION_MASK = np.uint64(2**24 - 1)
# An odd multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of consecutive suffixes that share an anchor; each field has one entry per run.

    Attributes:
        row: Index of the text containing the run.
        start: Offset of the run's first suffix in that text.
        count: Number of suffixes in the run.
        anchor: Hash of the run's anchor.
        recurs: Whether the anchor occurs more than once in this batch of texts.
    """

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def anchor_runs(texts: Texts, depth: int, anchor_bytes: int) -> Runs:
    """Group all suffixes of at least ``depth`` bytes into runs by anchor.

    A suffix's anchor is its minimizer: the substring of ``anchor_bytes`` bytes with the smallest
    hash in its first ``depth`` bytes. Suffixes sharing that prefix therefore have the same anchor.
    """
    offsets, anchors = _anchor_changes(texts, depth, anchor_bytes)
    row = np.searchsorted(texts.bounds, offsets, "right") - 1
    ends = np.minimum(
        np.append(offsets[1:], len(texts.data)), texts.bounds[row + 1] - depth + 1
    )
    row, offsets, ends, anchors = (
        values[ends > offsets] for values in (row, offsets, ends, anchors)
    )
    _, inverse, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )

    is_run_start = change_mask(anchors) | change_mask(row)
    run_starts = np.flatnonzero(is_run_start)
    sizes = ends[np.roll(is_run_start, -1)] - offsets[run_starts]
    split_counts = -(-sizes // MAX_RUN)
    run_indices = parent_indices(split_counts)
    split_offsets = concat_ranges(0, split_counts) * MAX_RUN
    run_starts = run_starts[run_indices]
    start = offsets[run_starts] + split_offsets - texts.bounds[row[run_starts]]
    count = np.minimum(sizes[run_indices] - split_offsets, MAX_RUN)
    return Runs(
        row[run_starts],
        start,
        count,
        anchors[run_starts].view(np.int64),
        anchor_counts[inverse[run_starts]] > 1,
    )


def _anchor_changes(
    texts: Texts, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and anchor hash wherever a text starts or the anchor position changes."""
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.bounds] = True
    offsets = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_position = -1
    for start in range(0, len(texts.data) - depth + 1, CHUNK_WINDOWS):
        chunk = texts.data[start : start + CHUNK_WINDOWS + depth - 1].astype(np.uint64)
        hashes = (
            _reduce_sliding_windows(chunk, anchor_bytes, _hash_pair) * HASH_MULTIPLIER
        )
        packed_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            _reduce_sliding_windows(packed_keys, depth - anchor_bytes + 1, np.minimum)
            & POSITION_MASK
        ).view(np.int64)
        is_change = change_mask(positions)
        is_change[0], prev_position = (
            start + positions[0] != prev_position,
            start + positions[-1],
        )
        change_indices = np.flatnonzero(
            is_change | is_text_start[start : start + len(positions)]
        )
        offsets.append(start + change_indices)
        anchors.append(hashes[positions[change_indices]])
    return np.concatenate(offsets), np.concatenate(anchors)


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values, doubling the covered length at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any earlier suffix.

    Lengths are capped at ``depth``. ``starts`` holds the suffix offsets in ``data``, ordered from
    earliest to latest. In the suffix array, the best earlier match is the nearest entry with a
    smaller position on either side (Crochemore and Ilie, "Computing Longest Previous Factor in
    linear time", 2008).
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel())
    sorted_prefixes = prefixes[suffix_array]
    mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
    lcp = mismatches.argmax(axis=1)
    lcp[~mismatches[np.arange(len(lcp)), lcp]] = depth

    prev_lcp = _match_previous_smaller(suffix_array, lcp)
    next_lcp = _match_previous_smaller(suffix_array[::-1], lcp[::-1])[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(prev_lcp, next_lcp)
    return factors


def _match_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP length with the nearest preceding entry that has a smaller position.

    This is the minimum of the adjacent-entry ``lcp`` values between the two. It is computed by
    vectorized pointer jumping, and an entry stops early once its match length reaches zero.
    """
    match_lengths = np.concatenate([[0], lcp])
    pointers = np.arange(len(positions)) - 1
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (match_lengths[active] > 0)
            & (positions[pointers[active]] > positions[active])
        ]
        predecessors = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[predecessors]
        )
        pointers[active] = pointers[predecessors]
    return match_lengths
