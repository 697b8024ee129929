"""Batch tokenization using the tokenizers library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from millrace.llm.arrays import sizes_to_offsets, change_mask
from millrace.llm.texts import VISIBLE_BYTES, Texts, Words, text_slices
from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ID_DTYPE = np.dtype("<u4")
# A task clears its cache of encoded pieces when the cache exceeds this size.
MAX_CACHE_BYTES = 40 * 1024 * 1024
# The library allocates a large object per text, so limit the input size of each call. It is fastest
# on strings of a few hundred bytes.
CALL_BYTES = 128 * 1024
STRING_BYTES = 512

PUNCTUATION = b".,;:!?"
PUNCTUATION_BYTES = bytes(byte in PUNCTUATION for byte in range(256))
LETTER_BYTES = bytes(bytes([byte]).isalpha() for byte in range(256))


class Encoder:
    """A faster way to compute the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the start of whitespace, or between a letter and
    punctuation. Texts are split at those boundaries, and each distinct piece is encoded once and
    cached. For any other tokenizer type, texts are encoded without splitting.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        if isinstance(self.tokenizer.model, models.BPE):
            # Disable the library's word cache: it outlives its tokenizer, so a worker would leak
            # one cache per task.
            self.tokenizer.model._resize_cache(0)
        self.may_cut = _supports_piecewise_encoding(self.tokenizer)
        self.token_bytes = _token_bytes(self.tokenizer) if self.may_cut else None
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be valid UTF-8."""
        split_mask = (
            _safe_split_mask(texts) if self.may_cut else np.zeros(len(texts.data), bool)
        )
        pieces = Words.of(*texts.split(split_mask))
        encoded = pieces.respelled(self._ids_of(pieces.vocabulary.to_arrow()))
        return encoded.data.view(ID_DTYPE), encoded.bounds // ID_DTYPE.itemsize

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes, using the cache. Pieces must be distinct."""
        if sum(chunk.nbytes for chunk in self.known + self.known_ids) > MAX_CACHE_BYTES:
            self._forget()
        # Hashing the batch and probing with the cached pieces is cheaper than the reverse.
        batch_idx = np.asarray(
            pc.index_in(pa.chunked_array(self.known), pieces).fill_null(-1)
        )
        cache_idx = np.full(len(pieces), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        uncached = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(batch_idx) + np.arange(len(uncached))
        if len(uncached):
            batches = (
                Texts.of(uncached[chunk]) for chunk in text_slices(uncached, CALL_BYTES)
            )
            self.known.append(uncached)
            self.known_ids.append(
                pa.concat_arrays(list(map(self._call_library, batches)))
            )
        return pa.concat_arrays(self.known_ids).take(cache_idx)

    def _call_library(self, pieces: Texts) -> pa.Array:
        is_group_start = np.ones(len(pieces), bool)
        if self.may_cut:
            # Concatenate adjacent pieces when no token can span the boundary between them.
            starts = pieces.bounds[:-1]
            is_group_start = (
                change_mask(starts // STRING_BYTES) | ~_safe_split_mask(pieces)[starts]
            )
        strings = Texts(
            pieces.data, pieces.bounds[np.append(is_group_start, True)]
        ).to_arrow(pa.string())
        encodings = self.tokenizer.encode_batch_fast(
            strings.to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), ID_DTYPE)
        offsets = sizes_to_offsets(list(map(len, id_lists)))
        if self.may_cut:
            offsets = np.searchsorted(
                sizes_to_offsets(self.token_bytes[ids]), pieces.bounds
            )
        return Texts(ids.view(np.uint8), offsets * ID_DTYPE.itemsize).to_arrow()

    def _forget(self) -> None:
        self.known, self.known_ids = [pa.array([], pa.binary())], [
            pa.array([], pa.binary())
        ]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length by id. A byte-level vocabulary has one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = list(tokenizer.get_added_tokens_decoder().values())
    added_texts = Texts.of(
        pa.array([token.content for token in added_tokens], pa.string())
    )
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and bool(
            np.all(
                added_texts.marked(VISIBLE_BYTES)
                & ~added_texts.marked(PUNCTUATION_BYTES)
            )
        )
    )


def _safe_split_mask(texts: Texts) -> np.ndarray:
    """Return a mask of the byte positions that are guaranteed to start a token."""
    is_visible = texts.marked(VISIBLE_BYTES)
    split_mask = np.zeros(len(is_visible), bool)
    split_mask[1:] = is_visible[:-1] & ~is_visible[1:]
    # Characters with these UTF-8 lead bytes may be whitespace themselves, like the no-break space.
    split_mask[2:] &= texts.data[:-2] != 0xC2
    split_mask[3:] &= (texts.data[:-3] < 0xE1) | (texts.data[:-3] > 0xE3)
    split_mask[1:] |= (
        texts.marked(LETTER_BYTES)[:-1] & texts.marked(PUNCTUATION_BYTES)[1:]
    )
    return split_mask
