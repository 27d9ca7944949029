"""Exact substring deduplication: remove long strings seen in an earlier document, using merged BWTs.

An index of the whole corpus would not fit in one task, so the work is partitioned without missing any duplicates:

1. Write the texts to shared storage in blocks. From here on a byte is addressed by block and offset, and whole
   documents are never shuffled.
2. Compute an anchor for every minimum-length window (see ``anchors``). A window can be a duplicate only if its anchor
   is. Each duplicated anchor is assigned a *home*: the id of one text section containing it, used as the partition key.
3. Extract consecutive windows with the same home as a passage, and shuffle the passages by home. This co-locates all
   occurrences of a window, and a copied text is shuffled as a few long passages.
4. In each task, concatenate the passages, build a Burrows-Wheeler transform (BWT) per shard and merge them (see
   ``bwt``). In each interval of suffixes sharing a full window, all but those of the earliest document are duplicates.
5. Salt any home too large for one merge into parts, then compare the unmatched windows across those parts.
6. Group the duplicate ranges by block, merge overlapping ranges and remove them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from brandmood.llm.anchors import AnchorRuns, find_anchor_runs, mix64
from brandmood.llm.batches import (
    SLICE_BYTES,
    bounded_ranges,
    flatten,
    select_id_and_bytes,
    sizes_to_offsets,
    release_memory,
    run_bounds,
    iter_text_slices,
    to_binary_array,
)
from brandmood.llm.bwt import SHARD_BYTES, min_doc_id_per_position
from brandmood.llm.groups import MAX_ID
from brandmood.llm.storage import (
    create_file,
    new_file_name,
    open_file,
    create_output_dir,
    create_scratch_dir,
    shuffle_partitions,
    stored,
)

ANCHOR_LISTS_SCHEMA = "bucket int, block int, entries binary"
PASSAGES_SCHEMA = "home bigint, holder bigint, block int, start bigint, text binary"
MATCHES_SCHEMA = "holder bigint, block int, start bigint, end bigint, undecided binary"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
LOW_32_MASK = 2**32 - 1


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Match length and partitioning settings. Only ``min_bytes`` affects the result.

    Attributes:
        min_bytes: window length, i.e. the shortest duplicate substring to remove.
        anchor_share: anchor length as a fraction of ``min_bytes``. Longer anchors are more numerous, but produce fewer
            chance matches.
        section_bytes: maximum number of windows in a section, the unit of text that can serve as a home.
        block_bytes: bytes of text a task loads at once; a longer document gets its own block.
        bucket_bytes: bytes of text per anchor bucket; one task assigns the homes for a bucket.
        merge_bytes: bytes of passages per merge, and the target part size when splitting a large home.
        shard_bytes: bytes of passages per suffix array and BWT.
    """

    min_bytes: int = 50
    anchor_share: float = 0.6
    section_bytes: int = 4096
    block_bytes: int = SLICE_BYTES
    bucket_bytes: int = 8 * 2**20
    merge_bytes: int = 2**18
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0 or self.anchor_share > 1:
            raise ValueError(
                "All settings must be positive, and anchor_share at most 1"
            )


def remove_duplicate_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes`` (UTF-8 length), the maximal removed ``spans`` (``start``
    inclusive, ``end`` exclusive) and the ``kept`` bytes, which may be cut mid-character. Matches never cross document
    boundaries and are evaluated against the original input. Null text is treated as empty. Duplicates within a
    document, or among rows with the same id, are not removed, and a null id is treated as the largest. Other columns
    are dropped; empty input produces empty output.
    """
    spark = docs.sparkSession
    blocks_dir = create_output_dir(spark, create_scratch_dir(spark, "blocks"))
    files = _write_blocks(docs, blocks_dir, settings.block_bytes)
    blocks = _number_blocks(files)
    total_bytes = files.agg(F.sum("bytes")).first()[0] or 0
    steps = _DedupSteps(
        blocks_dir,
        max(shuffle_partitions(spark), total_bytes // settings.bucket_bytes),
        settings,
    )

    anchors = _repartition_round_robin(blocks, "block").mapInArrow(
        steps.list_anchors, ANCHOR_LISTS_SCHEMA
    )
    homes = (
        _repartition_round_robin(anchors, "bucket")
        .groupBy("bucket")
        .applyInArrow(_assign_anchor_homes, ANCHOR_LISTS_SCHEMA)
    )
    passages = stored(_apply_per_block(blocks, homes, steps.cut_out, PASSAGES_SCHEMA))
    matches = stored(
        _partition_by_home(passages, settings.merge_bytes).mapInArrow(
            steps.merge, MATCHES_SCHEMA
        )
    )
    duplicates = matches.filter(isnull("undecided")).select("block", "start", "end")
    duplicates = duplicates.union(
        _find_cross_part_duplicates(
            matches.filter(isnotnull("undecided")), settings.min_bytes
        )
    )
    return _apply_per_block(blocks, duplicates, steps.remove, RESULT_SCHEMA)


def _write_blocks(docs: DataFrame, output_dir: str, block_bytes: int) -> DataFrame:
    """Write one Arrow file per task and return each ``file`` with its number of ``blocks`` and total ``bytes``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = iter_text_slices(batches, block_bytes)
        sizes = []
        if (first := next(slices, None)) is None:
            return
        name = new_file_name(".arrow")
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with create_file(output_dir, name) as file, pa.ipc.new_file(
            file, first.schema, options=options
        ) as writer:
            for batch in chain([first], slices):
                writer.write(batch)
                sizes.append(batch.nbytes)
        yield pa.record_batch(
            {"file": [name], "blocks": [len(sizes)], "bytes": [sum(sizes)]}
        )

    return stored(
        select_id_and_bytes(docs).mapInArrow(
            write_partition, "file string, blocks bigint, bytes bigint"
        )
    )


def _number_blocks(files: DataFrame) -> DataFrame:
    """Return one row per ``block``, numbered from 0, with its ``file`` and its index in that file (``place``)."""
    first_block = F.sum("blocks").over(Window.orderBy("file")) - col("blocks")
    blocks = files.withColumn("first", first_block).withColumn(
        "place", explode(sequence(lit(0), col("blocks") - 1))
    )
    return stored(
        blocks.select(
            (col("first") + col("place")).cast("int").alias("block"), "file", "place"
        )
    )


def _repartition_round_robin(df: DataFrame, id_col: str) -> DataFrame:
    """Assign consecutive ids to partitions round-robin. Hash partitioning would skew the load across tasks."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), id_col)


def _apply_per_block(
    blocks: DataFrame, df: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Cogroup by block and call ``func`` with each block's metadata and its rows from ``df``."""
    cogrouped = (
        _repartition_round_robin(blocks, "block")
        .groupBy("block")
        .cogroup(_repartition_round_robin(df, "block").groupBy("block"))
    )
    return cogrouped.applyInArrow(
        lambda metadata, block_rows: func(metadata.to_pylist()[0], block_rows), schema
    )


def _assign_anchor_homes(lists: pa.Table) -> pa.Table:
    """For one bucket, filter each block's list to the anchors found in multiple sections and assign their homes."""
    release_memory()
    data, offsets = flatten(lists["entries"])
    entries = data.view(np.uint64)
    sorted_entries = np.sort(entries)
    bounds = run_bounds(sorted_entries >> 32)
    homes = sorted_entries[bounds[:-1][np.diff(bounds) > 1]]
    is_shared, indices = _lookup_indices(homes >> 32, entries >> 32)
    assignments = to_binary_array(
        homes[indices[is_shared]], sizes_to_offsets(is_shared)[offsets // 8]
    )
    return lists.set_column(2, "entries", assignments)


def _partition_by_home(passages: DataFrame, merge_bytes: int) -> DataFrame:
    """Partition and sort passages by ``home`` and ``part``, a salt that is null unless the home is oversized."""
    part_counts = passages.groupBy("home").agg(
        ceil(F.sum(length("text")) / merge_bytes).alias("parts")
    )
    salted = passages.join(stored(part_counts.filter(col("parts") > 1)), "home", "left")
    salted = salted.withColumn("part", pmod(xxhash64("block", "start"), "parts")).drop(
        "parts"
    )
    return salted.repartition("home", "part").sortWithinPartitions("home", "part")


def _find_cross_part_duplicates(candidates: DataFrame, window_size: int) -> DataFrame:
    """Find windows that are the earliest in their part of a home but occur in an earlier document in another part."""
    offset = explode(sequence(lit(0), length("undecided") - window_size)).alias("skip")
    windows = candidates.select("*", offset).select(
        substring("undecided", col("skip") + 1, lit(window_size)).alias("window"),
        "holder",
        "block",
        "start",
        "skip",
    )
    id_ranges = windows.groupBy("window").agg(
        F.min("holder").alias("earliest"), F.max("holder").alias("latest")
    )
    shared_windows = stored(
        id_ranges.filter(col("earliest") < col("latest")).drop("latest")
    )
    duplicates = windows.join(shared_windows, "window").filter(
        col("holder") > col("earliest")
    )
    # Collapse consecutive windows into one range before shuffling by block; they are skewed to the earliest few blocks.
    run_id = col("skip") - row_number().over(
        Window.partitionBy("start", "block").orderBy("skip")
    )
    bounds = F.min("skip").alias("first"), F.max("skip").alias("last")
    runs = (
        duplicates.withColumn("run", run_id)
        .groupBy("block", "start", "run")
        .agg(*bounds)
    )
    return runs.selectExpr(
        "block", "start + first AS start", f"start + last + {window_size:d} AS end"
    )


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side steps. An anchor's high 32 bits select its bucket; an entry packs its low bits and a section id."""

    folder: str
    buckets: int
    settings: SubstringDedupSettings

    def list_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """List anchors with their minimum section id per block and bucket; those in multiple sections appear twice."""
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            runs = self._runs(*flatten(self._read(block)["text"]))
            keys = self._keys(runs)
            order = np.argsort(keys)
            bounds = run_bounds(keys[order])[:-1]
            keys = keys[order[bounds]]
            section_ids = _section_ids(block["block"], runs.sections[order])
            min_ids = np.minimum.reduceat(section_ids, bounds)
            counts = 1 + (np.maximum.reduceat(section_ids, bounds) > min_ids)
            buckets = np.repeat(keys >> 32, counts).astype(np.int32)
            entries = np.repeat(keys << 32 | min_ids, counts)
            bounds = run_bounds(buckets)
            block_ids = np.full(len(bounds) - 1, block["block"], np.int32)
            columns = [
                buckets[bounds[:-1]],
                block_ids,
                to_binary_array(entries, bounds),
            ]
            yield pa.record_batch(columns, ["bucket", "block", "entries"])

    def cut_out(self, block: dict, assignments: pa.Table) -> pa.Table:
        """Extract the passages of one block. ``holder`` is the id of a passage's source document."""
        docs = self._read(block)
        data, offsets = flatten(docs["text"])
        runs = self._runs(data, offsets)
        assignments = assignments.sort_by("bucket")
        entry_bytes, entry_offsets = flatten(assignments["entries"])
        entries = entry_bytes.view(np.uint64)
        buckets = np.repeat(
            assignments["bucket"].to_numpy().astype(np.uint64),
            np.diff(entry_offsets) // 8,
        )
        is_shared, indices = _lookup_indices(
            buckets << 32 | entries >> 32, self._keys(runs)
        )
        homes = np.full(len(is_shared), -1)
        homes[is_shared] = entries[indices[is_shared]] & LOW_32_MASK

        bounds = run_bounds(homes, runs.sections)
        has_home = is_shared[bounds[:-1]]
        first_run = bounds[:-1][has_home]
        last_run = bounds[1:][has_home] - 1
        starts = runs.starts[first_run]
        doc_ids = docs["doc_id"].fill_null(MAX_ID).to_numpy()
        return pa.table(
            {
                "home": homes[first_run],
                "holder": doc_ids[np.searchsorted(offsets, starts, "right") - 1],
                "block": np.full(len(starts), block["block"], np.int32),
                "start": starts,
                "text": _slice_bytes(
                    data, starts, runs.ends[last_run] + self.settings.min_bytes - 1
                ),
            }
        )

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate ranges in the passages and, for split homes, the unmatched ranges with their bytes."""
        for passages in _rebatch_by_home(batches, 8 * self.settings.merge_bytes):
            release_memory()
            doc_ids = passages["holder"].to_numpy()
            text_codes = passages["text"].dictionary_encode().indices.to_numpy()
            min_doc_ids = np.full(len(text_codes), MAX_ID)
            np.minimum.at(min_doc_ids, text_codes, doc_ids)
            # An exact copy of an earlier document's passage would add nothing to the BWTs, so report it directly.
            is_copy = doc_ids > min_doc_ids[text_codes]
            copies = passages.filter(is_copy)
            yield _build_match_batch(
                copies,
                0,
                np.diff(flatten(copies["text"])[1]),
                pa.nulls(len(copies), pa.binary()),
            )
            for deduped in _rebatch_by_home(
                [_drop_single_doc_homes(passages.filter(~is_copy))],
                self.settings.merge_bytes,
            ):
                yield self._merge_transforms(deduped)

    def _merge_transforms(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        window_size = self.settings.min_bytes
        text, offsets = flatten(passages["text"])
        sizes = np.diff(offsets)
        is_window = np.repeat(offsets[1:] - window_size, sizes) >= np.arange(len(text))
        doc_ids = np.where(
            is_window, np.repeat(passages["holder"].to_numpy(), sizes), MAX_ID
        )
        is_duplicate = is_window & (
            min_doc_id_per_position(
                text, doc_ids, window_size, self.settings.shard_bytes
            )
            < doc_ids
        )

        pos_to_row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        bounds = run_bounds(pos_to_row, is_window, is_duplicate)
        starts = bounds[:-1]
        ends = bounds[1:] + window_size - 1
        in_split_home = (
            passages["part"]
            .is_valid()
            .to_numpy(zero_copy_only=False)[pos_to_row[starts]]
        )
        should_emit = is_duplicate[starts] | (is_window[starts] & in_split_home)
        starts = starts[should_emit]
        ends = ends[should_emit]
        row_idx = pos_to_row[starts]
        is_decided = is_duplicate[starts]
        undecided = _slice_bytes(text, starts, np.where(is_decided, starts, ends))
        undecided = undecided.take(pa.array(np.arange(len(starts)), mask=is_decided))
        return _build_match_batch(
            passages.drop_columns("text").take(row_idx),
            starts - offsets[row_idx],
            ends - starts,
            undecided,
        )

    def remove(self, block: dict, duplicates: pa.Table) -> pa.Table:
        """Merge overlapping or adjacent duplicate ranges and remove them from one block's documents."""
        docs = self._read(block)
        data, offsets = flatten(docs["text"])
        starts = np.sort(duplicates["start"].to_numpy())
        ends = np.sort(duplicates["end"].to_numpy())
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        bounds = run_bounds(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[bounds[:-1]]
        ends = ends[bounds[1:] - 1]
        doc_idx = doc_idx[bounds[:-1]]

        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
        )
        segment_bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    data[keep_mask],
                    offsets - sizes_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _read(self, block: dict) -> pa.RecordBatch:
        release_memory()
        with open_file(self.folder, block["file"]) as file:
            reader = pa.ipc.open_file(
                file, options=pa.ipc.IpcReadOptions(use_threads=False)
            )
            return reader.get_batch(block["place"])

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        window_size = self.settings.min_bytes
        anchor_size = max(1, round(window_size * self.settings.anchor_share))
        return find_anchor_runs(
            data, offsets, window_size, anchor_size, self.settings.section_bytes
        )

    def _keys(self, runs: AnchorRuns) -> np.ndarray:
        """Pack each run's bucket and the low 32 bits of its anchor into a 64-bit key."""
        return (
            runs.anchors >> 32
        ) * self.buckets >> 32 << 32 | runs.anchors & LOW_32_MASK


def _section_ids(block_id: int, sections: np.ndarray) -> np.ndarray:
    """Hash sections to unordered 32-bit ids that are unique within a block. Collisions across blocks are harmless."""
    return (
        sections.astype(np.uint64) + mix64(np.array([block_id + 1], np.uint64))
    ) * 0x9E3779B1 & LOW_32_MASK


def _lookup_indices(
    unique_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values found in ``unique_keys``, and their indices there (-1 if missing)."""
    indices = pc.index_in(values, pa.array(unique_keys)).fill_null(-1).to_numpy()
    return indices >= 0, indices


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    # Avoid memoryview slices: pyarrow never releases them, which would leak the whole buffer.
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _home_bounds(passages: pa.RecordBatch) -> np.ndarray:
    return run_bounds(
        passages["home"].to_numpy(), passages["part"].fill_null(-1).to_numpy()
    )


def _rebatch_by_home(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted passages into batches of about ``max_bytes`` without splitting a (home, part) group."""
    pending = []
    for batch in filter(len, batches):
        passages = pa.concat_batches([*pending, batch])
        bounds = _home_bounds(passages)
        ranges = bounded_ranges(flatten(passages["text"])[1][bounds], max_bytes)
        *complete, last = (
            passages[bounds[start] : bounds[end]] for start, end in ranges
        )
        yield from complete
        pending = [last]
    yield from pending


def _drop_single_doc_homes(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Drop unsplit homes whose passages all come from one document, as they have no duplicates to remove."""
    bounds = _home_bounds(passages)
    doc_ids = passages["holder"].to_numpy()
    is_multi_doc = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    return passages.filter(
        np.repeat(is_multi_doc, np.diff(bounds))
        | passages["part"].is_valid().to_numpy(False)
    )


def _build_match_batch(
    passages: pa.RecordBatch,
    offsets: np.ndarray | int,
    sizes: np.ndarray,
    undecided: pa.Array,
) -> pa.RecordBatch:
    """Build one ``MATCHES_SCHEMA`` row per passage, covering ``sizes`` bytes from ``offsets`` within the passage."""
    starts = passages["start"].to_numpy() + offsets
    columns = [passages["holder"], passages["block"], starts, starts + sizes, undecided]
    return pa.record_batch(columns, ["holder", "block", "start", "end", "undecided"])
