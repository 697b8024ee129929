"""Text batches stored as a single byte array for vectorized splitting and hashing within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    splitmix64,
    sums,
)
from millrace.llm.memory import BATCH_BYTES, release_memory
from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Lookup tables that map word bytes and non-whitespace bytes, respectively, to 1.
WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
VISIBLE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings; string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        offsets = pa.array(self.bounds, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            data_type, len(self), [None, offsets, pa.py_buffer(self.data)]
        )

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def marked(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that ``lookup_table`` maps to 1."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        return sums(
            splitmix64(concat_ranges(0, self.sizes) << 8 | self.data), self.bounds
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of True in ``mask`` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self, lookup_table: bytes = WORD_BYTES) -> Words:
        """Tokenize the texts into runs of bytes that ``lookup_table`` maps to 1."""
        mask = self.marked(lookup_table)
        starts, ends = self.runs(mask)
        tokens = Texts(self.data[mask], sizes_to_offsets(ends - starts))
        return Words.of(tokens, np.searchsorted(starts, self.bounds))

    def split(self, split_mask: np.ndarray) -> tuple[Texts, np.ndarray]:
        """Split before each byte set in ``split_mask``; return the pieces and per-text offsets."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return Texts(self.data, offsets), np.searchsorted(offsets, self.bounds)

    def characters(self) -> tuple[Texts, np.ndarray]:
        """Split into UTF-8 characters; return the characters and per-text offsets."""
        return self.split(self.data & 0xC0 != 0x80)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index the vocabulary and ``bounds`` delimit each text.

    Most words in a batch are duplicates, so expensive work is done once per vocabulary entry.
    """

    vocabulary: Texts
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: Texts, bounds: np.ndarray) -> Words:
        encoded = tokens.to_arrow().dictionary_encode()
        return cls(Texts.of(encoded.dictionary), np.asarray(encoded.indices), bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def frequencies(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def respelled(self, replacements: pa.Array) -> Texts:
        """Replace and concatenate each text's words, given one replacement per vocabulary entry."""
        tokens = Texts.of(replacements.take(self.codes))
        return Texts(tokens.data, tokens.bounds[self.bounds])


def text_slices(
    column: pa.Array | pa.ChunkedArray, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices that split a column into chunks of about ``batch_bytes`` bytes of text."""
    return chunk_slices(np.asarray(pc.binary_length(column).fill_null(0)), batch_bytes)


def text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split record batches by text size and yield each with its ``text`` column as `Texts`."""
    release_memory()
    for batch in batches:
        for batch_slice in text_slices(batch["text"], batch_bytes):
            yield batch[batch_slice], Texts.of(batch["text"][batch_slice])
    release_memory()
