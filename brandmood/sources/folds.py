"""Compaction planning: select a stream's small batch folders to compact and find the superseded ones.

A compacted folder's name encodes the range of batch IDs it covers, so publishing it is enough to supersede them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

# At this size the overhead of opening a folder is negligible, and compacting it again would stall the stream.
COMPACTION_TARGET_BYTES = 2**30

_BATCH_FOLDER_PATTERN = re.compile(r"(batch-\w+)-(\d{10})(?:_from_(\d{10}))?")


class BatchRange(NamedTuple):
    """A folder containing batch IDs ``first`` to ``last`` (inclusive) of one stream."""

    stream: str
    first: int
    last: int
    name: str


def parse_batch_ranges(names: Iterable[str]) -> list[BatchRange]:
    """Parse batch folder names, sorted by stream and batch ID. A compacted folder precedes the folders it covers."""
    matches = filter(None, map(_BATCH_FOLDER_PATTERN.fullmatch, names))
    ranges = (
        BatchRange(match[1], int(match[3] or match[2]), int(match[2]), match[0])
        for match in matches
    )
    return sorted(
        ranges,
        key=lambda batch_range: (
            batch_range.stream,
            batch_range.first,
            -batch_range.last,
        ),
    )


def get_latest_batch_ids(names: Iterable[str]) -> dict[str, int]:
    """Return the highest batch ID for each stream in the given folder names."""
    return dict(
        sorted(
            (batch_range.stream, batch_range.last)
            for batch_range in parse_batch_ranges(names)
        )
    )


def find_superseded_folders(
    names: Iterable[str], last_merged_ids: dict[str, int]
) -> set[str]:
    """Return the folders fully covered by a compacted folder or by their stream's last merged batch ID."""
    high_water_marks = dict(last_merged_ids)
    superseded = set()
    for batch_range in parse_batch_ranges(names):
        if batch_range.last <= high_water_marks.get(batch_range.stream, -1):
            superseded.add(batch_range.name)
        else:
            high_water_marks[batch_range.stream] = batch_range.last
    return superseded


def count_folders_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the most recent folders to compact.

    Starts with the last two and adds each preceding folder while it is at most twice their running total size.
    Folder sizes therefore grow geometrically with age, which limits write amplification.
    """
    count = 2
    while count < len(sizes) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
        count += 1
    return count


def compacted_folder_name(ranges: Sequence[BatchRange]) -> str:
    """Return the name of the compacted folder that covers the given consecutive batch ranges."""
    return f"{ranges[0].stream}-{ranges[-1].last:010d}_from_{ranges[0].first:010d}"
