"""Tasks for one training iteration. Only a few term count arrays per block are shuffled, never document data.

Between iterations, a block is a consecutive sequence of ``(block, (kind, indices, totals))`` records: one ``CHUNK``
record per chunk, with its per-document totals, followed by a ``COUNTS`` record with the block's term-topic counts. The
sentinel term ``ALL_TERMS`` holds the per-topic totals. Each vocabulary shard sends back a ``SUMS`` record with the
counts of those terms aggregated across all blocks.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Row

from brandmood.topics import em
from brandmood.topics.tasks import build_chunks

KEY_COLUMNS = ("group_id", "block", "num_blocks", "vocab_size")
# Block data that is constant across iterations: the key, term indices, chunks and each chunk's document length.
PACKED_BLOCK_SCHEMA = (
    "group_id bigint, block int, num_blocks int, vocab_size bigint, "
    "term_idx binary, chunks array<binary>, lengths array<int>"
)
TERM_TOTALS_SCHEMA = "group_id bigint, term_idx int, counts array<double>"
ALL_TERMS = -1
INDEX_DTYPE = "<i4"
CHUNK, COUNTS, SUMS = range(3)

BlockKey = tuple[int, int, int, int]
ShardKey = tuple[int, int]
BlockRecord = tuple[BlockKey, tuple[int, np.ndarray, np.ndarray]]
PartialCounts = tuple[BlockKey, np.ndarray, np.ndarray]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_block(documents: pa.Table, terms: pa.Table) -> pa.Table:
    """Serialize a block's training documents (where ``trains`` is true) into one ``PACKED_BLOCK_SCHEMA`` row."""
    terms = terms.sort_by("term_idx")
    chunks = [
        chunk
        for _, chunk in build_chunks(documents, terms, documents["trains"].to_numpy())
    ]
    return pa.table(
        {
            **{name: pa.repeat(documents[name][0], 1) for name in KEY_COLUMNS},
            "term_idx": [_indices_to_bytes(terms["term_idx"].to_numpy())],
            "chunks": pa.array(
                [list(map(_indices_to_bytes, chunks))], pa.list_(pa.binary())
            ),
            "lengths": pa.array([list(map(len, chunks))], pa.list_(pa.int32())),
        }
    )


def get_block_key(packed: Row) -> BlockKey:
    """Return the ``KEY_COLUMNS`` values of a ``PACKED_BLOCK_SCHEMA`` row."""
    return tuple(packed[name] for name in KEY_COLUMNS)


def run_first_iteration(
    blocks: Iterable[tuple[BlockKey, Row]], *, topic_counts: Sequence[int]
) -> Iterator[BlockRecord]:
    """Run the first iteration on packed blocks, starting from deterministic initial weights."""
    for block_key, packed in blocks:
        term_idx = np.frombuffer(packed.term_idx, INDEX_DTYPE)
        chunks = (
            np.frombuffer(data, INDEX_DTYPE).reshape(length, -1)
            for data, length in zip(packed.chunks, packed.lengths)
        )
        weights = em.initial_weights(term_idx, topic_counts)
        yield from _run_block_iteration(
            block_key,
            term_idx,
            ((chunk, None) for chunk in chunks),
            weights,
            topic_counts,
        )


def run_next_iteration(
    records: Iterable[BlockRecord], *, topic_counts: Sequence[int]
) -> Iterator[BlockRecord]:
    """Run the next iteration on a partition. All ``SUMS`` records must precede the previous iteration's records."""
    sums_by_block = defaultdict(list)
    for (block_key, is_sums), block_records in groupby(
        records, lambda record: (record[0], record[1][0] == SUMS)
    ):
        arrays = (
            (indices, totals)
            for _, (kind, indices, totals) in block_records
            if kind != COUNTS
        )
        if is_sums:
            sums_by_block[block_key].extend(arrays)
            continue
        *_, vocab_size = block_key
        terms, sums = map(np.concatenate, zip(*sums_by_block.pop(block_key)))
        order = np.argsort(terms)
        weights = em.compute_term_weights(
            sums[order[1:]].T.copy(), sums[order[0]], vocab_size
        )
        yield from _run_block_iteration(
            block_key, terms[order[1:]], arrays, weights, topic_counts
        )


def split_into_shards(record: BlockRecord) -> Iterator[tuple[ShardKey, PartialCounts]]:
    """Partition a block's ``COUNTS`` record by vocabulary shard, skipping empty shards."""
    block_key, (kind, terms, counts) = record
    if kind == COUNTS:
        group_id, _, num_blocks, _ = block_key
        term_shards = terms % num_blocks
        shards, sizes = np.unique(term_shards, return_counts=True)
        for shard, indices in zip(
            shards.tolist(),
            np.split(np.argsort(term_shards, kind="stable"), np.cumsum(sizes)),
        ):
            yield (group_id, shard), (block_key, terms[indices], counts[indices])


def reduce_shard(
    shard: tuple[ShardKey, Iterable[PartialCounts]],
) -> Iterator[BlockRecord]:
    """Aggregate a shard's partial counts and yield a ``SUMS`` record for each contributing block."""
    partial_counts = sorted(shard[1], key=itemgetter(0))
    unique_terms, sums = _sum_partial_counts(partial_counts)
    for block_key, terms, _ in partial_counts:
        yield block_key, (SUMS, terms, sums[np.searchsorted(unique_terms, terms)])


def compute_term_totals(
    shard: tuple[ShardKey, Iterable[PartialCounts]],
) -> Iterator[tuple[int, int, list[float]]]:
    """Aggregate a shard's partial counts into ``TERM_TOTALS_SCHEMA`` rows."""
    (group_id, _), partial_counts = shard
    for term_idx, counts in zip(
        *_sum_partial_counts(sorted(partial_counts, key=itemgetter(0)))
    ):
        yield group_id, int(term_idx), counts.tolist()


def _run_block_iteration(
    block_key: BlockKey,
    term_idx: np.ndarray,
    chunks: Iterable[tuple[np.ndarray, np.ndarray | None]],
    weights: np.ndarray,
    topic_counts: Sequence[int],
) -> Iterator[BlockRecord]:
    """Run one iteration on a block. Chunks are streamed, so only one chunk and the block's terms are in memory."""
    term_totals = np.zeros(weights.shape)
    for chunk, doc_totals in chunks:
        yield block_key, (
            CHUNK,
            chunk,
            em.update_responsibilities(
                chunk, doc_totals, term_totals, weights, topic_counts
            ),
        )
    yield block_key, (
        COUNTS,
        np.insert(term_idx, 0, ALL_TERMS),
        np.vstack([term_totals.sum(axis=1), term_totals.T]),
    )


def _sum_partial_counts(
    partial_counts: Sequence[PartialCounts],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct terms and their summed counts."""
    _, terms, counts = zip(*partial_counts)
    unique_terms, inverse = np.unique(np.concatenate(terms), return_inverse=True)
    return unique_terms, np.column_stack(
        [np.bincount(inverse, topic) for topic in np.concatenate(counts).T]
    )


def _indices_to_bytes(numbers: np.ndarray) -> bytes:
    return numbers.astype(INDEX_DTYPE).tobytes()
