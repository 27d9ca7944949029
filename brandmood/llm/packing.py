"""Pack documents into fixed-length training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into streams of bounded size, and each
stream is packed by one task, so the result doesn't depend on how the input is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from brandmood.llm.batches import (
    select_id_and_bytes,
    expand_ranges,
    iter_text_slices,
    to_binary_array,
)
from brandmood.llm.storage import stored
from brandmood.llm.tokenizing import shared_encoder

SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        open_bins: Maximum number of partially filled sequences kept open per stream.
        waves_per_stream: Number of waves (hash buckets of pieces) per stream. Each wave has about as many tokens as
            the open sequences can hold and is sorted by descending length, so that short pieces fill the gaps.
    """

    capacity: int = 4096
    open_bins: int = 512
    waves_per_stream: int = 4

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.waves_per_stream) < 1:
            raise ValueError(
                "capacity, open_bins and waves_per_stream must be at least 1"
            )


class BestFitPacker:
    """Online best-fit bin packer that closes the fullest bin when too many are open.

    Free space is tracked in a bitmask where bit ``n`` is set if an open bin has exactly ``n`` tokens free. The best
    fit is the lowest set bit at or above the item's size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._vacancies = open_bins
        self._free_bits = 0
        self._bins_by_free: dict[int, list[int]] = {}
        self._next_bin = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"A piece of {size} tokens doesn't suit sequences of {self._capacity}"
            )
        if self._free_bits >> size:
            free_space, bin_id = self._take_tightest(size)
        else:
            free_space = self._capacity
            bin_id = self._next_bin
            self._next_bin += 1
        if free_space > size:
            if not self._vacancies:
                self._take_tightest(0)
            self._bins_by_free.setdefault(free_space - size, []).append(bin_id)
            self._free_bits |= 1 << (free_space - size)
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, size: int) -> tuple[int, int]:
        candidate_bits = self._free_bits >> size
        free_space = size + (candidate_bits & -candidate_bits).bit_length() - 1
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self._vacancies += 1
        return free_space, bins.pop()


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (binary: little-endian uint32). A null or empty text yields one piece containing only ``end_id``. Each row is split
    independently, even if its id is null or duplicated. Other columns are dropped.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            token_ids, offsets = get_encoder().encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = expand_ranges(0, piece_counts)
            piece_offsets = np.append(
                offsets[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(token_ids, piece_offsets),
            }
            yield pa.record_batch(columns)

    return select_id_and_bytes(docs).mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to the output of ``split_into_pieces``.

    The packer only uses ``length``. Other columns are passed through, so drop ``ids`` if only the plan is needed.
    Empty input produces empty output.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    total_tokens = pieces.agg(F.sum("length")).first()[0] or 0
    num_waves = max(
        1, math.ceil(total_tokens / (settings.capacity * settings.open_bins))
    )
    row_hash = xxhash64(
        *(col("item")[name] for name, dtype in pieces.dtypes if "map<" not in dtype)
    )
    wave_id = pmod(row_hash, lit(num_waves))
    bucketed_df = pieces.select(struct("*").alias("item")).withColumn(
        "stream", floor(wave_id / settings.waves_per_stream)
    )
    sorted_df = bucketed_df.repartition("stream").sortWithinPartitions(
        "stream", wave_id, desc("item.length"), row_hash
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            placements = np.zeros((2, len(batch)), np.int64)
            streams = batch["stream"].to_numpy()
            lengths = batch["item"].field("length").to_pylist()
            for row_idx, (stream, length) in enumerate(zip(streams.tolist(), lengths)):
                if stream != current_stream:
                    current_stream = stream
                    packer = BestFitPacker(settings.capacity, settings.open_bins)
                placements[:, row_idx] = packer.place(length)
            sequence_ids = streams << SEQUENCE_BITS | placements[0]
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "sequence_id": sequence_ids,
                    "offset": placements[1],
                }
            )

    schema = (
        StructType()
        .add("item", bucketed_df.schema["item"].dataType)
        .add("sequence_id", LongType())
    )
    return sorted_df.mapInArrow(
        pack_partition, schema.add("offset", LongType())
    ).select("item.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``."""
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )
