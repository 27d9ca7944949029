"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006) of unsigned 32-bit integers, in blocks of 128.

Each value is stored as a delta from its block's minimum, using the bit width needed for a given percentile of the
deltas. The high bits of larger deltas are stored in an exception list. Block layout (sizes in bytes, little-endian):

    4            block minimum
    1, 1, 1      bit width, number of exceptions, bytes per exception
    16 * width   bit planes, least significant first: one bit of each of the 128 values
    n            exception positions within the block
    n * bytes    exception high bits

Encoding and decoding are vectorized: each block is a matrix row, with every section padded to its largest size.
"""

from __future__ import annotations

import math

import numpy as np

from brandmood.llm.batches import expand_ranges

BLOCK_VALUES = 128
PLANE_BYTES = BLOCK_VALUES // 8
PERCENTILE = 90.0
HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the bytes and block sizes. The final block is padded with the last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    width = _bit_length(
        sorted_blocks[:, max(0, math.ceil(BLOCK_VALUES * percentile / 100) - 1)]
        - minimum
    )
    deltas = blocks - minimum[:, None]
    block_idx, positions = np.divmod(
        np.flatnonzero(deltas > ((1 << width) - 1).astype(np.uint32)[:, None]),
        BLOCK_VALUES,
    )

    headers = np.zeros(len(blocks), HEADER)
    headers["minimum"], headers["width"] = minimum, width
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - minimum) - width + 7
    ) // 8

    buffer = _BlockMatrix(headers)
    for bits in _bits_by_byte(width.max()):
        byte = (deltas >> bits.start).astype(np.uint8)
        for bit in bits:
            buffer.plane(bit)[:] = np.packbits(byte & (1 << bit % 8)).reshape(
                -1, PLANE_BYTES
            )
    exception_idx = expand_ranges(0, headers["exceptions"])
    buffer.places[block_idx, exception_idx] = positions
    high_bits = np.zeros(buffer.places.shape, "<u4")
    high_bits[block_idx, exception_idx] = (
        deltas[block_idx, positions] >> width[block_idx]
    )
    buffer.highs[:] = high_bits.view(np.uint8)
    return buffer.matrix[buffer.is_used], np.count_nonzero(buffer.is_used, axis=1)


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode all values from ``data``, which consists of contiguous blocks starting at ``block_offsets``."""
    headers = (
        data[block_offsets[:, None] + np.arange(HEADER.itemsize)].view(HEADER).ravel()
    )
    buffer = _BlockMatrix(headers)
    buffer.matrix[buffer.is_used] = data

    values = np.zeros((len(block_offsets), BLOCK_VALUES), "<u4")
    for bits in reversed(_bits_by_byte(headers["width"].max())):
        byte = np.zeros(values.size, np.uint8)
        for bit in reversed(bits):
            byte += byte
            byte |= np.unpackbits(buffer.plane(bit))
        values <<= 8
        values |= byte.reshape(values.shape)
    block_idx = np.repeat(np.arange(len(block_offsets)), headers["exceptions"])
    exception_idx = expand_ranges(0, headers["exceptions"])
    high_bits = np.ascontiguousarray(buffer.highs).view("<u4")
    values[block_idx, buffer.places[block_idx, exception_idx]] |= (
        high_bits[block_idx, exception_idx] << headers["width"][block_idx]
    )
    return (values + headers["minimum"][:, None]).ravel()


class _BlockMatrix:
    """A padded byte matrix with one row per block, views of each section, and a mask of the bytes in use."""

    def __init__(self, headers: np.ndarray):
        num_blocks = len(headers)
        has_plane = np.arange(headers["width"].max()) < headers["width"][:, None]
        has_exception = (
            np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
        )
        has_high_byte = has_exception[:, :, None] & (
            np.arange(4) < headers["high_bytes"][:, None, None]
        )
        section_masks = [
            np.ones((num_blocks, HEADER.itemsize), bool),
            np.repeat(has_plane, PLANE_BYTES, axis=1),
            has_exception,
            has_high_byte.reshape(num_blocks, -1),
        ]
        self.is_used = np.hstack(section_masks)
        self.matrix = np.zeros(self.is_used.shape, np.uint8)
        section_ends = np.cumsum([mask.shape[1] for mask in section_masks])
        header_bytes, self._planes, self.places, self.highs = np.hsplit(
            self.matrix, section_ends[:-1]
        )
        header_bytes[:] = headers.view(np.uint8).reshape(num_blocks, -1)

    def plane(self, bit: int) -> np.ndarray:
        """Return a view of the given bit plane across all blocks."""
        return self._planes[:, bit * PLANE_BYTES : (bit + 1) * PLANE_BYTES]


def _bits_by_byte(width: int) -> list[range]:
    """Group bit plane indices by byte. Processing one byte at a time reduces memory traffic to a quarter."""
    return [range(start, min(start + 8, width)) for start in range(0, width, 8)]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
