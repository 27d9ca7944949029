"""Parquet tables with exactly-once streaming appends and atomic batch rewrites.

A table folder has one ``batch-*`` subfolder per append and one ``edition-*`` version subfolder per rewrite. A read
returns the latest version plus any batches not yet merged into it. Streams compact their older batches as they run,
which bounds the number of small folders that readers must open.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import lru_cache
from statistics import mean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from brandmood import schemas
from brandmood.scaling.frames import empty_frame, observe_sums, union_all
from brandmood.sources import folds
from brandmood.sources.editions import next_version_name, list_versions
from brandmood.sources.files import Folder

BATCH_PREFIX = "batch-"
MERGED_BATCHES_MARKER = "_batches_taken_in"
# Compacted rows store their original batch ID in this column.
BATCH_ID_COL = "_batch"
# Estimated fixed cost of opening a batch, expressed in bytes read.
MIN_BATCH_BYTES = 4 * 2**20

Transform = Callable[[DataFrame], DataFrame]


class TableListing(NamedTuple):
    """A snapshot of a table's subfolders. ``taken_in`` maps each stream to its last merged batch ID."""

    edition: str | None
    batches: list[str]
    old_editions: list[str]
    old_batches: list[str]
    taken_in: dict[str, int]


class Table:
    """A Parquet table that is appended to in named batches.

    Attributes:
        max_small_batches: Number of consecutive small folders in a stream that triggers compaction. None disables it.
        grace_seconds: How long a stream retains its superseded folders so that in-flight reads can finish.
    """

    max_small_batches: int | None = 16
    grace_seconds = 3600.0

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        # Versions are immutable, so cache the scan to avoid listing the same files in every micro-batch.
        self._scan_edition = lru_cache(maxsize=1)(self._scan)
        self._unused_since: dict[str, float] = {}

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._rows(self._list())

    def is_new(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        listing = self._list()
        return not listing.edition and not listing.batches

    def start_with(self, df: DataFrame) -> None:
        """Initialize a new table with ``df``. Does nothing if the table has already been written to."""
        if self.is_new():
            self._write_edition(df, TableListing(None, [], [], [], {}))

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append rows atomically. An existing ``batch_name`` is skipped, and empty batches are not committed."""
        if batch_name and self.has_batch(batch_name):
            return
        if batch_name and self.max_small_batches:
            self._fold_if_due(BATCH_PREFIX + batch_name.rpartition("-")[0])
        observed_df, get_sums = observe_sums(df, rows=lit(1))
        with self._folder.draft() as staging_name:
            observed_df.write.parquet(self._folder / staging_name)
            if get_sums()["rows"]:
                self._folder.publish(
                    staging_name, BATCH_PREFIX + (batch_name or uuid.uuid4().hex)
                )

    def rewrite(self, transform: Transform) -> DataFrame:
        """Rewrite the table by applying ``transform``, and return the written rows, including any added columns.

        Readers see the previous data until the rewrite commits. Concurrently appended batches are preserved.
        """
        listing = self._list()
        return self._write_edition(transform(self._rows(listing)), listing)

    def has_batch(self, batch_name: str) -> bool:
        """Return whether a batch was committed as ``batch_name``.

        For a stream, this is only reliable for the latest batch, which is the only one that can be replayed.
        """
        return self._folder.exists(BATCH_PREFIX + batch_name)

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the rows of a batch, or return an empty DataFrame if it doesn't exist."""
        return (
            self._scan(BATCH_PREFIX + batch_name)
            if self.has_batch(batch_name)
            else self._scan()
        )

    def appended_at(self, batch_name: str) -> datetime:
        """Return the commit time of a batch."""
        return self._folder.published_at(BATCH_PREFIX + batch_name)

    def foreign_names(self) -> list[str]:
        """List the non-hidden folder entries that don't belong to the table."""
        names = [
            name
            for name in self._folder.names()
            if not name.startswith(("_", ".", BATCH_PREFIX))
        ]
        return sorted(set(names) - set(list_versions(names)))

    def unused_paths(self) -> list[str]:
        """List the superseded subfolders that a retention job can delete."""
        return [
            self._folder / name for name in sorted(self._unused_names(self._list()))
        ]

    def _unused_names(self, listing: TableListing) -> set[str]:
        # Retain each stream's latest batch, which it needs to detect a replay after a restart.
        latest_by_stream = {
            name.rpartition("-")[0]: name
            for name in sorted(listing.old_batches + listing.batches)
        }
        return {*listing.old_editions, *listing.old_batches} - {
            *latest_by_stream.values()
        }

    def _list(self) -> TableListing:
        names = self._folder.names()
        *old_versions, version = list_versions(names) or [None]
        batches = {name for name in names if name.startswith(BATCH_PREFIX)}
        merged_batches = (
            self._folder.read_lines(f"{version}/{MERGED_BATCHES_MARKER}")
            if version
            else []
        )
        last_merged_ids = folds.get_latest_batch_ids(merged_batches)
        superseded = batches.intersection(
            merged_batches
        ) | folds.find_superseded_folders(batches, last_merged_ids)
        return TableListing(
            version,
            sorted(batches - superseded),
            old_versions,
            sorted(superseded),
            last_merged_ids,
        )

    def _rows(self, listing: TableListing) -> DataFrame:
        # A version may be partitioned, so it must be scanned separately from the batches.
        batches_df = self._scan_batches(listing)
        return (
            self._scan_edition(listing.edition).unionByName(batches_df)
            if listing.edition
            else batches_df
        )

    def _scan_batches(self, listing: TableListing) -> DataFrame:
        """Read the batch rows not yet merged into the current version.

        A folder compacted during a rewrite can overlap with the version, so its merged batches are filtered out.
        """
        filtered_scans = {
            r.name: self._scan_numbered(r.name)
            .filter(col(BATCH_ID_COL) > last_merged_id)
            .drop(BATCH_ID_COL)
            for r in folds.parse_batch_ranges(listing.batches)
            if r.first <= (last_merged_id := listing.taken_in.get(r.stream, -1))
        }
        unfiltered_scan = self._scan(
            *(name for name in listing.batches if name not in filtered_scans)
        )
        return union_all([unfiltered_scan, *filtered_scans.values()])

    def _scan_numbered(self, *names: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {BATCH_ID_COL} bigint")
        batch_id_from_path = regexp_extract(
            "_metadata.file_path", r"(\d+)/[^/]*$", 1
        ).cast("bigint")
        df = reader.parquet(*(self._folder / name for name in names))
        return df.withColumn(BATCH_ID_COL, coalesce(BATCH_ID_COL, batch_id_from_path))

    def _fold_if_due(self, stream: str) -> None:
        listing = self._list()
        ranges = [
            r for r in folds.parse_batch_ranges(listing.batches) if r.stream == stream
        ]
        if len(ranges) < self.max_small_batches:
            return
        sizes = [self._folder.size(r.name) for r in ranges[-self.max_small_batches :]]
        if max(sizes) >= folds.COMPACTION_TARGET_BYTES:
            return
        to_compact = ranges[-folds.count_folders_to_compact(sizes) :]
        with self._folder.draft() as staging_name:
            self._laid_out(
                self._scan_numbered(*(r.name for r in to_compact))
            ).write.parquet(self._folder / staging_name)
            self._folder.publish(staging_name, folds.compacted_folder_name(to_compact))
        now = time.monotonic()
        self._unused_since = {
            name: self._unused_since.get(name, now)
            for name in self._unused_names(listing)
        }
        self._folder.remove_own(
            name
            for name, since in self._unused_since.items()
            if now - since >= self.grace_seconds
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance partitions to produce reasonably sized output files."""
        return df.hint("rebalance")

    def _scan(self, *names: str, **options: str) -> DataFrame:
        if not names:
            return empty_frame(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*(self._folder / name for name in names))
        )
        return df.selectExpr(*schemas.column_names(self.schema))

    def _write_edition(self, df: DataFrame, base_listing: TableListing) -> DataFrame:
        with self._new_edition(base_listing) as staging_name:
            df.write.parquet(self._folder / staging_name)
        return self._as_written(df, next_version_name(base_listing.edition))

    @contextmanager
    def _new_edition(self, listing: TableListing) -> Iterator[str]:
        """Yield a staging name, then commit it as a new version that supersedes everything in ``listing``."""
        with self._folder.draft() as staging_name:
            yield staging_name
            self._folder.write_lines(
                f"{staging_name}/{MERGED_BATCHES_MARKER}",
                listing.old_batches + listing.batches,
            )
            self._folder.publish(staging_name, next_version_name(listing.edition))

    def _as_written(self, df: DataFrame, version: str) -> DataFrame:
        return (
            self.spark.read.schema(df.schema)
            .parquet(self._folder / version)
            .selectExpr(*df.columns)
        )


class UpsertTable(Table):
    """A merge-on-read table with one row per key.

    ``merge`` reduces rows of the table's schema to one per key and must be associative and commutative. An upsert
    writes only the incoming batch, which is merged with the existing data at read time. The table is compacted once
    its batches reach a quarter of the current version's size, so amortized upsert cost is independent of table size.
    """

    max_small_batches = None
    batches_between_checks = 64

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Transform):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._upserts = 0

    def read(self) -> DataFrame:
        listing = self._list()
        df = self._rows(listing)
        return (
            self._merge(df) if len(listing.batches) + bool(listing.edition) > 1 else df
        )

    def read_unmerged(self) -> DataFrame:
        """Read the unmerged rows (possibly several per key), so callers can filter or sum them without a shuffle."""
        return super().read()

    def start_with(self, df: DataFrame) -> None:
        super().start_with(self._merge(df))

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Upsert rows into the table. An existing ``batch_name`` is skipped."""
        super().append(self._merge(df), batch_name)
        if self._upserts % self.batches_between_checks == 0:
            self._compact_if_due()
        self._upserts += 1

    def _compact_if_due(self) -> None:
        listing = self._list()
        if len(listing.batches) < self.batches_between_checks:
            return
        recent_batches = listing.batches[-self.batches_between_checks :]
        batch_bytes = max(mean(map(self._folder.size, recent_batches)), MIN_BATCH_BYTES)
        if listing.edition and 4 * batch_bytes * len(
            listing.batches
        ) < self._folder.size(listing.edition):
            return
        self._write_edition(self._merge(self._rows(listing)), listing)
        # Folders superseded by this compaction are retained until the next one so that in-flight reads can finish.
        self._folder.remove_own(listing.old_editions + listing.old_batches)


class Quarantine(Table):
    """Dead-letter table of messages that are not valid posts, with the rejection reason for each."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.QUARANTINE)


class TopicWords(Table):
    """Table containing the word list of each stored topic."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.CLUSTER_TOPICS)
