"""Content-defined anchors (winnowing fingerprints) for the sliding windows of a text.

A window's anchor is the minimum hash of its byte n-grams (Schleimer et al., 2003). Identical windows have the same
anchor regardless of position. About a dozen adjacent windows also share one, so anchors are far fewer than windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from brandmood.llm.batches import expand_ranges

WINDOWS_PER_BATCH = 2**15
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows with the same anchor. Each window of the input texts belongs to exactly one run.

    Attributes:
        starts, ends: the half-open range of window start offsets in each run.
        anchors: each run's anchor hash, uniformly distributed over 64 bits.
        sections: the index of the section containing each run. A section never spans multiple texts.
    """

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    sections: np.ndarray


def find_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    ngram_size: int,
    windows_per_section: int,
) -> AnchorRuns:
    """Find the anchor runs in the texts delimited by ``offsets``. ``window_size`` and ``ngram_size`` are in bytes."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    section_counts = -(-window_counts // windows_per_section)
    section_starts = (
        np.repeat(offsets[:-1], section_counts)
        + expand_ranges(0, section_counts) * windows_per_section
    )
    section_ends = np.minimum(
        section_starts + windows_per_section,
        np.repeat(offsets[:-1] + window_counts, section_counts),
    )
    if not len(section_starts):
        return AnchorRuns(
            section_starts, section_starts, np.zeros(0, np.uint64), section_starts
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[section_starts] = is_boundary[section_ends] = True
    run_hashes = []
    for start in range(section_starts[0], section_ends[-1], WINDOWS_PER_BATCH):
        end = min(start + WINDOWS_PER_BATCH, section_ends[-1])
        hashes = _sliding_reduce(
            data[start : end + window_size - 1].astype(np.uint64),
            ngram_size,
            _hash_pair,
        )
        min_hashes = _sliding_reduce(
            hashes,
            window_size - ngram_size + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        is_boundary[start] = True
        is_boundary[start + 1 : end] |= min_hashes[1:] != min_hashes[:-1]
        run_hashes.append(min_hashes[is_boundary[start:end]])

    bounds = np.flatnonzero(is_boundary)
    sections = np.searchsorted(section_starts, bounds[:-1], "right") - 1
    in_section = bounds[:-1] < section_ends[sections]
    anchors = mix64(np.concatenate(run_hashes)[in_section])
    return AnchorRuns(
        bounds[:-1][in_section], bounds[1:][in_section], anchors, sections[in_section]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ values >> 32) * HASH_MULTIPLIER
    return values ^ values >> 32


def _hash_pair(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    return left * pow(HASH_MULTIPLIER, width + 1, 2**64) + right * HASH_MULTIPLIER


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the width that each result covers."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:], current_width)
        current_width += shift
    return values
