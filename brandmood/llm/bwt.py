"""Burrows-Wheeler transforms (BWTs) of shards, merged by refining their interleave (Holt and McMillan, 2014).

Each shard is treated as cyclic, so it has one suffix per byte. Suffixes are sorted by at least their first ``depth``
bytes, which is enough to find repeats of that length. The merge reads only the shards' BWTs, and also computes the
longest common prefix (LCP) of adjacent suffixes (Egidi and Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from brandmood.llm.batches import sizes_to_offsets

SHARD_BYTES = 32_000
KEY_BITS = 63


def min_doc_id_per_position(
    text: np.ndarray, doc_ids: np.ndarray, depth: int, shard_bytes: int = SHARD_BYTES
) -> np.ndarray:
    """For each position, return the minimum of ``doc_ids`` over all positions where the same ``depth`` bytes start."""
    suffixes, transforms, ownership_masks = [], [], []
    for start in range(0, len(text), shard_bytes):
        # Overlap with the next shard so that every suffix starting in this one has its full depth.
        shard = text[start : start + shard_bytes + depth - 1]
        suffix_array = build_suffix_array(shard, depth)
        suffixes.append(start + suffix_array)
        transforms.append(shard[suffix_array - 1])
        ownership_masks.append(suffix_array < shard_bytes)
    interleave, lcp = merge_transforms(transforms, depth)

    positions = np.where(
        np.concatenate(ownership_masks), np.concatenate(suffixes), len(text)
    )[interleave]
    doc_ids = np.append(doc_ids, np.iinfo(doc_ids.dtype).max)
    interval_starts = np.flatnonzero(lcp < depth)
    min_doc_ids = np.minimum.reduceat(doc_ids[positions], interval_starts)
    doc_ids[positions] = np.repeat(
        min_doc_ids, np.diff(interval_starts, append=len(positions))
    )
    return doc_ids[:-1]


def build_suffix_array(shard: np.ndarray, depth: int) -> np.ndarray:
    """Build a shard's suffix array by repeatedly sorting on as many prefix ranks as fit into one integer key."""
    size = len(shard)
    index_bits = size.bit_length()
    ranks = shard.astype(np.int64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        keys = np.zeros(size, np.int64)
        ranks_per_key = (KEY_BITS - index_bits) // rank_bits
        if ranks_per_key < 2:
            raise ValueError("A shard must be smaller than 2 MiB")
        for i in range(ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * sorted_depth)
        keys, order = _stable_sort(keys, index_bits)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        ranks[order] = sizes_to_offsets(keys[1:] != keys[:-1])
        rank_bits = max(1, int(ranks[order[-1]]).bit_length())


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the BWTs and return their interleave and the LCP array, capped at ``depth`` bytes.

    The interleave lists the rows of the concatenated BWTs in merged order. It starts as the plain concatenation, which
    is sorted for zero-length prefixes. Each pass stably sorts it by the bytes preceding the suffixes, extending the
    sorted prefix by that many bytes. Rows from the same shard keep their relative order. An LCP value grows with every
    pass that leaves two adjacent rows in the same block, so it is rounded down to a whole number of passes.
    """
    symbols = np.concatenate(transforms)
    shard_starts = sizes_to_offsets([len(bwt) for bwt in transforms])
    lf_mapping = np.concatenate(
        [start + _last_to_first(bwt) for start, bwt in zip(shard_starts, transforms)]
    )
    index_bits = len(symbols).bit_length()
    stride = (KEY_BITS - index_bits) // 8
    steps = [
        min(stride, depth - sorted_depth) for sorted_depth in range(0, depth, stride)
    ]
    extensions = {step: _extend_left(symbols, lf_mapping, step) for step in set(steps)}

    interleave = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(symbols), np.int32)
    for step in steps:
        prefixes, extended_rows = extensions[step]
        prefixes, order = _stable_sort(prefixes[interleave], index_bits)
        interleave = extended_rows[interleave[order]]
        block_ids = block_ids[order]
        is_boundary = (prefixes[1:] != prefixes[:-1]) | (
            block_ids[1:] != block_ids[:-1]
        )
        block_ids[0] = 0
        np.cumsum(is_boundary, out=block_ids[1:])
        lcp[1:] += np.int32(step) * ~is_boundary
    return interleave, lcp


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Return the LF mapping from each row to the row of the suffix that starts one byte earlier."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return lf_mapping


def _extend_left(
    symbols: np.ndarray, lf_mapping: np.ndarray, num_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``num_bytes`` bytes before each suffix, packed into an integer, and the row of the extended suffix."""
    prefixes = symbols.astype(np.int64)
    rows = lf_mapping
    for distance in range(1, num_bytes):
        prefixes |= symbols[rows].astype(np.int64) << 8 * distance
        rows = lf_mapping[rows]
    return prefixes, rows


def _stable_sort(keys: np.ndarray, index_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Sorting both as one integer is much faster than argsort."""
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1
