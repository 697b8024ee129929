"""Restore obfuscated words, such as "1d10t", "i d i o t" and "idiooot", with a noisy channel model.

Each input character has a few candidate decodings, each with a cost: keep it, substitute a letter
it resembles, or skip it if it is a repeat or a separator. The Viterbi algorithm finds the path
through this lattice that minimizes channel cost plus surprisal under a character language model.
The model is fitted on the whole corpus, so it covers the corpus's languages. All costs are in nats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    chunk_slices,
    parent_indices,
    concat_ranges,
    sums,
)
from millrace.llm.corpus import stored, text_or_empty
from millrace.llm.inference import predict_from_text
from millrace.llm.texts import (
    VISIBLE_BYTES,
    WORD_BYTES,
    Texts,
    Words,
    text_batches,
    text_slices,
)
from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = b" .-_*"

LEET_COST = 2.0
# Costs of keeping a digit, an exclamation mark after a word, and any other leetspeak sign as is.
DIGIT_COST = 2.3
EXCLAMATION_COST = 0.5
SIGN_COST = 4.0
# Costs of skipping a character when obfuscation is obvious (a tripled letter, or a word spelled out
# letter by letter), and when it could be ordinary spelling (a doubled letter or a hyphen).
EASY_SKIP_COST, HARD_SKIP_COST = 0.3, 7.0

# The model's alphabet: word boundary, a to z, any digit, and buckets of non-ASCII characters.
EDGE, DIGIT, SYMBOLS = 0, 27, 40
SKIPPED = -1
ORDER = 4
CONTEXTS = SYMBOLS ** (ORDER - 1)
# Lattice column indices of a character's candidate decodings.
KEEP, SKIP, FIRST_LETTER = 0, 1, 2

# Longer segments without whitespace are decoded in sections of this many characters.
SECTION_CHARACTERS = 128
DECODE_BATCH_BYTES = 96 * 1024

_BYTE_TO_SYMBOL = np.zeros(256, np.int64)
_BYTE_TO_SYMBOL[ord("a") : ord("z") + 1] = range(1, DIGIT)
_BYTE_TO_SYMBOL[ord("0") : ord("9") + 1] = DIGIT
_BYTE_TO_LETTERS = np.array(
    [
        list(LEETSPEAK.get(chr(byte), "").encode().ljust(2, b"\0"))
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram model: each symbol's surprisal given the previous three within a word."""

    surprisal: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build a model from n-gram counts using interpolated Witten-Bell smoothing."""
        probs = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
        for order in range(1, ORDER + 1):
            freqs = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0, dtype=np.float32)
            n_types = np.maximum(
                (freqs > 0).sum(axis=-1, keepdims=True, dtype=np.float32), 1
            )
            probs = (freqs + n_types * probs) / (
                freqs.sum(axis=-1, keepdims=True) + n_types
            )
        surprisal = -np.log(np.maximum(probs, 1e-12)).reshape(CONTEXTS, SYMBOLS)
        surprisal[0, EDGE] = 0
        return cls(surprisal)

    def restore(self, texts: Texts) -> Texts:
        """Return the most likely deobfuscated form of each text."""
        segments = Words.of(*texts.split(_mark_segment_ends(texts)))
        vocabulary = segments.vocabulary.to_arrow()
        restored = [
            self._decode(Texts.of(vocabulary[chunk])).to_arrow()
            for chunk in text_slices(vocabulary, DECODE_BATCH_BYTES)
        ]
        return segments.respelled(pa.concat_arrays([vocabulary[:0], *restored]))

    def _decode(self, segments: Texts) -> Texts:
        characters, bounds = segments.lowered().characters()
        symbols, costs = _build_lattice(characters, bounds)
        positions = concat_ranges(0, np.diff(bounds))
        sections = np.append(
            np.flatnonzero(positions % SECTION_CHARACTERS == 0), len(positions)
        )
        is_ambiguous = sums(
            np.isfinite(costs[:, SKIP : FIRST_LETTER + 1]), sections
        ).any(axis=1)
        starts = sections[:-1][is_ambiguous]
        sizes = np.diff(sections)[is_ambiguous]

        best_path = np.full(len(characters), KEEP)
        for chunk in chunk_slices(sizes, DECODE_BATCH_BYTES):
            idx = concat_ranges(starts[chunk], sizes[chunk])
            best_path[idx] = viterbi(
                symbols[idx], costs[idx], sizes[chunk], self.surprisal
            )

        data = segments.data.copy()
        replaced_idx = np.flatnonzero(best_path >= FIRST_LETTER)
        byte_idx = characters.bounds[replaced_idx]
        data[byte_idx] = _BYTE_TO_LETTERS[
            data[byte_idx], best_path[replaced_idx] - FIRST_LETTER
        ]
        keep_mask = np.repeat(best_path != SKIP, characters.sizes)
        return Texts(data[keep_mask], sizes_to_offsets(keep_mask)[segments.bounds])


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a model on the character 4-grams of every word in ``text``, using a fixed-size table."""
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_ngrams, "gram long, count double"
    )
    totals = stored(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    ).toArrow()
    counts = np.zeros(SYMBOLS**ORDER, np.float32)
    counts[np.asarray(totals["gram"])] = np.asarray(totals["count"])
    return CharacterModel.from_counts(counts)


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, output_col: str = "restored"
) -> DataFrame:
    """Add a column with each row's full ``text`` deobfuscated; null becomes the empty string."""

    def restore(texts: Texts) -> pa.Array:
        return model.restore(texts).to_arrow(pa.string())

    return docs.withColumn(
        output_col, predict_from_text(docs.sparkSession, restore, "string")
    )


def viterbi(
    symbols: np.ndarray, costs: np.ndarray, sizes: np.ndarray, surprisal: np.ndarray
) -> np.ndarray:
    """Decode a batch of lattices in lockstep and return the best candidate for each character.

    Args:
        symbols: The symbol emitted by each candidate (column) of each character (row).
        costs: The channel cost of each candidate; infinite if the candidate is unavailable.
        sizes: The number of characters in each lattice.
    """
    offsets = sizes_to_offsets(sizes)
    lattice = np.arange(len(sizes))
    context = np.zeros_like(lattice)
    cost = np.zeros(len(sizes))
    backpointers = []
    for step in range(sizes.max(initial=0)):
        active = np.flatnonzero(sizes[lattice] > step)
        path, candidate = np.nonzero(
            np.isfinite(costs[offsets[lattice[active]] + step])
        )
        parent = active[path]
        lattice = lattice[parent]
        context = context[parent]
        cost = cost[parent]
        char_idx = offsets[lattice] + step
        symbol = symbols[char_idx, candidate]
        emits = symbol != SKIPPED
        cost = cost + costs[char_idx, candidate] + emits * surprisal[context, symbol]
        context = np.where(
            emits, (symbol != EDGE) * (context * SYMBOLS + symbol) % CONTEXTS, context
        )
        is_final = sizes[lattice] == step + 1
        cost[is_final] += surprisal[context[is_final], EDGE]
        context[is_final] = 0

        # Keep only the lowest-cost path to each state, since no other can be optimal.
        state = lattice * CONTEXTS + context
        order = np.lexsort([cost, state])
        best = order[change_mask(state[order])]
        lattice = lattice[best]
        context = context[best]
        cost = cost[best]
        backpointers.append(
            (
                parent[best],
                char_idx[best],
                candidate[best],
                np.flatnonzero(is_final[best]),
            )
        )

    best_candidates = np.empty(len(costs), np.int64)
    paths = np.empty(0, np.int64)
    for parent, char_idx, candidate, finished_paths in reversed(backpointers):
        paths = np.append(paths, finished_paths)
        best_candidates[char_idx[paths]] = candidate[paths]
        paths = parent[paths]
    return best_candidates


def _encode_characters(characters: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's unique code (its ASCII value, if any) and its model symbol."""
    lead_byte = characters.data[characters.bounds[:-1]]
    code = lead_byte.astype(np.int64)
    for byte_offset in (1, 2, 3):
        idx = np.flatnonzero(characters.sizes > byte_offset)
        code[idx] = (
            code[idx] << 8 | characters.data[characters.bounds[idx] + byte_offset]
        )
    symbol = _BYTE_TO_SYMBOL[lead_byte]
    symbol[lead_byte > 127] = DIGIT + 1 + code[lead_byte > 127] % (SYMBOLS - DIGIT - 1)
    return code, symbol


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**ORDER)
    for _, texts in text_batches(batches):
        words = texts.lowered().words()
        characters, bounds = words.vocabulary.characters()
        symbol = np.insert(_encode_characters(characters)[1], bounds[1:], EDGE)
        lengths = np.diff(bounds) + 1
        positions = concat_ranges(0, lengths)
        ngrams = sum(
            (positions >= lag) * np.roll(symbol, lag) * SYMBOLS**lag
            for lag in range(ORDER)
        )
        np.add.at(counts, ngrams, np.repeat(words.frequencies.astype(float), lengths))
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed_ngrams, "count": counts[observed_ngrams]})


def _mark_segment_ends(texts: Texts) -> np.ndarray:
    """Mark the byte after each word, except within a run of three or more single characters."""
    starts, ends = texts.runs(texts.marked(VISIBLE_BYTES))
    is_letter_start = texts.marked(WORD_BYTES) & (texts.data & 0xC0 != 0x80)
    letter_counts = np.add.reduceat(is_letter_start, starts, dtype=np.int32)
    is_single_char = (ends - starts == 1) | (
        (letter_counts == 1) & (ends - starts <= 4)
    )
    is_pair_start = np.append(is_single_char[:-1] & is_single_char[1:], False)[
        : len(starts)
    ]
    is_spelled_out = is_pair_start & (
        np.roll(is_pair_start, 1) | np.roll(is_pair_start, -1)
    )
    split_mask = np.zeros(len(texts.data) + 1, bool)
    split_mask[ends[~is_spelled_out]] = True
    return split_mask[:-1]


def _build_lattice(
    characters: Texts, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol and channel cost of each candidate decoding of each character."""
    code, symbol = _encode_characters(characters)
    segment_idx = parent_indices(np.diff(bounds))
    char_idx = np.arange(len(code))
    start = bounds[segment_idx]
    stop = bounds[segment_idx + 1]
    substitutions = _BYTE_TO_LETTERS[np.minimum(code, 255)]
    is_letter = (symbol != EDGE) & (symbol != DIGIT)
    is_sign = (symbol == EDGE) & (substitutions[:, 0] > 0)
    cum_letters = sizes_to_offsets(is_letter)
    cum_word_chars = sizes_to_offsets((symbol != EDGE) | is_sign)

    costs = np.full((len(code), FIRST_LETTER + 2), np.inf, np.float32)
    is_exclamation = (code == ord("!")) & (cum_letters[stop] == cum_letters[char_idx])
    sign_cost = np.where(is_exclamation, EXCLAMATION_COST, SIGN_COST)
    costs[:, KEEP] = (symbol == DIGIT) * DIGIT_COST + is_sign * sign_cost
    costs[:, FIRST_LETTER:][substitutions > 0] = LEET_COST

    is_run_start = change_mask(code) | (char_idx == start)
    run_sizes = np.diff(np.append(np.flatnonzero(is_run_start), len(code)))
    repeat_idx = np.flatnonzero(~is_run_start & ((symbol != EDGE) | is_sign))
    is_long_run = np.repeat(run_sizes, run_sizes)[repeat_idx] > 2
    costs[repeat_idx, SKIP] = np.where(is_long_run, EASY_SKIP_COST, HARD_SKIP_COST)

    is_interior = (cum_word_chars[char_idx] > cum_word_chars[start]) & (
        cum_word_chars[stop] > cum_word_chars[char_idx]
    )
    sep_idx = np.flatnonzero(is_interior & np.isin(code, list(SEPARATORS)))
    n_nearby = (
        cum_word_chars[np.minimum(sep_idx + 3, stop[sep_idx])]
        - cum_word_chars[np.maximum(sep_idx - 2, start[sep_idx])]
    )
    costs[sep_idx, SKIP] = np.where(n_nearby <= 2, EASY_SKIP_COST, HARD_SKIP_COST)

    # Leave segments without letters, such as standalone numbers and signs, unchanged.
    costs[cum_letters[stop] == cum_letters[start], SKIP:] = np.inf
    return (
        np.column_stack(
            [symbol, np.full_like(symbol, SKIPPED), _BYTE_TO_SYMBOL[substitutions]]
        ),
        costs,
    )
