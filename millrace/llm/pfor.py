"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit ids.

The scheme is from Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Each block
stores 128 ids relative to their minimum, bit-packed at a width that fits most of them. All values
are little-endian:

    header       minimum (4 bytes), then one byte each for the id count, the bit width, the
                 exception count and the byte size of each exception's high bits
    low bits     128 values of ``width`` bits, packed LSB first; a partial block is padded
    exceptions   the position of each id that does not fit (one byte), then the high bits of each

An index of block start offsets allows random access to any block.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_IDS = 128
PERCENTILE = 90.0
HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("ids", "u1"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("high_bytes", "u1"),
    ]
)
# A group of this many values is aligned to 64-bit words at any bit width.
LANES = 64


def pack(
    ids: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``ids`` and return the payload bytes and the start offset of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its ids.
    """
    num_blocks = -(-len(ids) // BLOCK_IDS)
    id_counts = np.minimum(len(ids) - BLOCK_IDS * np.arange(num_blocks), BLOCK_IDS)
    blocks = np.empty((num_blocks, BLOCK_IDS), np.uint32)
    blocks.ravel()[: len(ids)] = ids
    if num_blocks:
        blocks[-1, id_counts[-1] :] = blocks[-1, : id_counts[-1]].min()

    sorted_ids = np.sort(blocks, axis=1)
    minimum = sorted_ids[:, 0]
    rank = BLOCK_IDS - id_counts + np.ceil(id_counts * percentile / 100).astype(int) - 1
    width = _bit_length(sorted_ids[np.arange(num_blocks), rank] - minimum)
    blocks -= minimum[:, None]
    low_mask = ((1 << width) - 1).astype(np.uint32)[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(blocks > low_mask), BLOCK_IDS)
    high = blocks[block_idx, positions] >> width[block_idx]
    blocks &= low_mask

    header = np.empty(num_blocks, HEADER_DTYPE)
    header["minimum"], header["ids"], header["width"] = minimum, id_counts, width
    header["exceptions"] = exceptions = np.bincount(block_idx, minlength=num_blocks)
    header["high_bytes"] = high_bytes = -(
        -(_bit_length(sorted_ids[:, -1] - minimum) - width) // 8
    )
    offsets = sizes_to_offsets(
        HEADER_DTYPE.itemsize + _low_bytes(width) + exceptions * (1 + high_bytes)
    )
    payload = np.empty(offsets[-1], np.uint8)
    starts = offsets[:-1]

    payload[_header_offsets(starts)] = header.view(np.uint8)
    for bits in np.unique(width[width > 0]).tolist():
        rows = sliding_window_view(payload, _low_bytes(bits), writeable=True)
        rows[starts[width == bits] + HEADER_DTYPE.itemsize] = _pack_bits(
            blocks[width == bits], bits
        )
    _, position_offsets, high_offsets, size = _exception_layout(header, starts)
    payload[position_offsets] = positions
    for byte in range(size.max(initial=0)):
        payload[high_offsets[size > byte] + byte] = high[size > byte] >> 8 * byte & 0xFF
    return payload, starts


def unpack(payload: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the ids in the blocks at ``starts``, which may be any subset of the block index."""
    header = payload[_header_offsets(starts)].view(HEADER_DTYPE)
    width = header["width"].astype(np.int64)
    blocks = np.zeros((len(starts), BLOCK_IDS), np.uint32)
    for bits in np.unique(width[width > 0]).tolist():
        rows = sliding_window_view(payload, _low_bytes(bits))
        blocks[width == bits] = _unpack_bits(
            rows[starts[width == bits] + HEADER_DTYPE.itemsize], bits
        )

    block_idx, position_offsets, high_offsets, size = _exception_layout(header, starts)
    high = np.zeros(len(block_idx), np.int64)
    for byte in range(size.max(initial=0)):
        high[size > byte] |= (
            payload[high_offsets[size > byte] + byte].astype(np.int64) << 8 * byte
        )
    blocks[block_idx, payload[position_offsets]] |= (high << width[block_idx]).astype(
        np.uint32
    )
    blocks += header["minimum"][:, None]
    return blocks[np.arange(BLOCK_IDS, dtype=np.uint8) < header["ids"][:, None]]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _low_bytes(width):
    return width * BLOCK_IDS // 8


def _header_offsets(starts: np.ndarray) -> np.ndarray:
    return (starts[:, None] + np.arange(HEADER_DTYPE.itemsize)).ravel()


def _exception_layout(header: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, position offset, and high-bits offset and byte size."""
    counts = header["exceptions"].astype(np.int64)
    block_idx = parent_indices(counts)
    exception_idx = concat_ranges(0, counts)
    base = (
        starts + HEADER_DTYPE.itemsize + _low_bytes(header["width"].astype(np.int64))
    )[block_idx]
    size = header["high_bytes"].astype(np.int64)[block_idx]
    return (
        block_idx,
        base + exception_idx,
        base + counts[block_idx] + exception_idx * size,
        size,
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    lanes = blocks.reshape(-1, LANES).T.astype(np.uint64, order="C")
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] = values >> 64 - shift
    return words.T.copy().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(rows: np.ndarray, width: int) -> np.ndarray:
    words = rows.view("<u8").reshape(-1, width).T.copy()
    lanes = np.empty((LANES, words.shape[1]), np.uint32)
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        values = words[word] >> shift
        if shift + width > 64:
            values |= words[word + 1] << 64 - shift
        lanes[lane] = values
    lanes &= np.uint32(2**width - 1)
    return lanes.T.reshape(len(rows), BLOCK_IDS)
