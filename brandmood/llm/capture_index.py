"""An index of archived captures ordered by URL key and timestamp, built with an external merge sort.

Each task sorts its captures into bounded runs, which are written to shared storage. A sample of their keys partitions
the key space into evenly sized ranges. Every run is split at the range bounds, and one task per range merges its pieces
with a loser tree. The sort key ends with the record's location, so even a single URL can span many ranges.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lpad,
    regexp_extract,
    reverse,
    split,
    translate,
    when,
)

from brandmood.llm.batches import sizes_to_offsets
from brandmood.llm.loser_tree import merge_runs
from brandmood.llm.storage import shuffle_partitions, stored
from brandmood.llm.warc import CAPTURE_ARROW_SCHEMA, CAPTURE_DDL

ENTRY_SCHEMA = f"sort_key string, url_key string, {CAPTURE_DDL}"
RUN_SCHEMA = f"entries array<struct<{ENTRY_SCHEMA}>>"
URL_PARTS_PATTERN = r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)(?!\d))?([^/?#]*)/?([^#]*)"
SAMPLES_PER_RANGE = 16
MAX_RANGES = 2**16


@dataclass(frozen=True)
class IndexSettings:
    """Partition sizes for the external merge sort. They don't affect the order of the index.

    Attributes:
        run_entries: the maximum number of captures per sorted run.
        range_entries: the target number of captures per merge task.
    """

    run_entries: int = 10_000
    range_entries: int = 400_000


def url_key(url: Column) -> Column:
    """Convert a URL to the SURT form used by web archives, which sorts by site: ``com,example,blog)/post?id=1``.

    ASCII letters are lowercased. The scheme, user info, a leading ``www.``, ports 80 and 443 and the fragment are
    dropped. Values without a scheme and host are only lowercased.
    """
    lower_url = translate(url, string.ascii_uppercase, string.ascii_lowercase)
    host, port, path_and_query = (
        regexp_extract(lower_url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    key = concat(
        array_join(reverse(split(host, r"\.")), ","), port, lit(")/"), path_and_query
    )
    return when(lower_url.rlike(URL_PARTS_PATTERN), key).otherwise(lower_url)


def build_capture_index(
    captures: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Index the rows of ``warc.read_captures``, adding ``url_key``, ``range`` and ``position`` within the range.

    Ordering by range and position sorts captures by URL key, timestamp, file and offset, so each URL's history is
    contiguous. Duplicate rows are kept, nulls sort first, extra columns are dropped, and empty input returns no rows.
    """
    runs = stored(_sorted_runs(captures, settings.run_entries))
    bounds = runs.sparkSession.sparkContext.broadcast(
        _range_bounds(runs, settings.range_entries)
    )

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch["entries"]:
                keys = run.values.field("sort_key").to_pylist()
                range_ids, offsets = [], [0]
                while offsets[-1] < len(keys):
                    range_ids.append(bisect_right(bounds.value, keys[offsets[-1]]))
                    is_last = range_ids[-1] == len(bounds.value)
                    offsets.append(
                        len(keys)
                        if is_last
                        else bisect_left(keys, bounds.value[range_ids[-1]])
                    )
                yield pa.record_batch(
                    {
                        "range": range_ids,
                        "entries": pa.ListArray.from_arrays(offsets, run.values),
                    }
                )

    pieces = runs.select("entries").mapInArrow(
        split_runs, f"range bigint, {RUN_SCHEMA}"
    )
    merged = pieces.groupBy("range").applyInArrow(
        _merge_range, f"{ENTRY_SCHEMA}, range bigint, position bigint"
    )
    return merged.drop("sort_key")


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return all captures with the URL's key, oldest first. On a written index, only the matching section is read."""
    return index.filter(col("url_key") == url_key(lit(url))).orderBy(
        "range", "position"
    )


def _sorted_runs(captures: DataFrame, run_entries: int) -> DataFrame:
    key_parts = (
        col("url_key"),
        col("timestamp"),
        col("file"),
        lpad(F.hex("offset"), 16, "0"),
    )
    sort_key = concat_ws("\0", *(coalesce(part, lit("")) for part in key_parts)).alias(
        "sort_key"
    )
    entries = captures.withColumn("url_key", url_key(col("url"))).select(
        sort_key, "url_key", *CAPTURE_ARROW_SCHEMA.names
    )

    def sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), run_entries):
                run = (
                    batch[start : start + run_entries]
                    .sort_by("sort_key")
                    .to_struct_array()
                )
                yield pa.record_batch(
                    {
                        "size": [len(run)],
                        "entries": pa.ListArray.from_arrays([0, len(run)], run),
                    }
                )

    return entries.mapInArrow(sort_into_runs, f"size bigint, {RUN_SCHEMA}")


def _range_bounds(runs: DataFrame, range_entries: int) -> list[str]:
    """Return the keys at which a new range starts (fewer than ``MAX_RANGES``), estimated from a bounded sample."""
    total = runs.agg(F.sum("size")).first()[0] or 1
    num_ranges = min(
        MAX_RANGES,
        max(shuffle_partitions(runs.sparkSession), math.ceil(total / range_entries)),
    )
    keys = runs.select(explode("entries.sort_key")).sample(
        min(1.0, num_ranges * SAMPLES_PER_RANGE / total), seed=0
    )
    return sorted(key for (key,) in keys.collect())[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ][: MAX_RANGES - 1]


def _merge_range(pieces: pa.Table) -> pa.Table:
    runs = [piece.values for piece in pieces["entries"]]
    starts = sizes_to_offsets([len(run) for run in runs]).tolist()
    keyed = [
        zip(map(pa.StringScalar.as_py, run.field("sort_key")), count(start))
        for run, start in zip(runs, starts)
    ]
    order = np.fromiter((row_index for _, row_index in merge_runs(keyed)), np.int64)
    merged = pa.Table.from_struct_array(pa.concat_arrays(runs).take(order))
    merged = merged.append_column("range", pa.repeat(pieces["range"][0], len(order)))
    return merged.append_column("position", pa.array(np.arange(len(order))))
