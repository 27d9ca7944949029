import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from brandmood.llm import queries
from brandmood.llm.packing import (
    BestFitPacker,
    PackingSettings,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from brandmood.llm.queries import TRAINING_TOKENIZER
from tests.llm import plain
from tests.llm.corpus import collect_multiset, documents, make_edge_case_rows

pytestmark = pytest.mark.usefixtures("tokenizer_files")


def expected_pieces(rows, capacity, digest_fn):
    for doc_id, text in rows:
        token_ids = [*plain.encode_text(TRAINING_TOKENIZER, text), 1]
        for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_idx, start, len(piece), digest_fn(piece)


def validate_sequence_lengths(packed_rows, capacity) -> dict[int, int]:
    """Assert that pieces are contiguous and fit within ``capacity``, then return the token count per sequence."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_best_fit_matches_linear_search_of_open_bins(sizes, max_open_bins):
    packer, free_capacities, bin_loads = BestFitPacker(20, max_open_bins), [], Counter()
    for size in sizes:
        available = min(
            (available for available in free_capacities if available >= size),
            default=20,
        )
        if available < 20 or (size < 20 and len(free_capacities) == max_open_bins):
            free_capacities.remove(
                available if available < 20 else min(free_capacities)
            )
        free_capacities += [available - size] * (available > size)
        bin_id, offset = packer.place(size)
        assert offset == 20 - available == bin_loads[bin_id]
        bin_loads[bin_id] += size


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="11 tokens"):
        BestFitPacker(10, 2).place(11)


def test_packed_pieces_query_matches_tokenizer_and_is_near_optimal(
    spark, sample_dir, sample_texts
):
    packed_rows = queries.packed_pieces(spark, str(sample_dir)).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        expected_pieces(sample_texts.items(), 4096, plain.compute_crc32)
    )
    lengths = validate_sequence_lengths(packed_rows, 4096)
    assert len(lengths) <= math.ceil(sum(lengths.values()) / 4096) + 1


def test_packs_edge_case_rows_across_multiple_streams(odd_docs):
    packed_df = pack_pieces(
        split_into_pieces(odd_docs, TRAINING_TOKENIZER, 1, 500),
        PackingSettings(500, 8, 2),
    ).checkpoint()
    rows = packed_df.collect()
    expected = expected_pieces(make_edge_case_rows(), 500, plain.serialize_token_ids)
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(expected)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(row.ids) // 4 for sequence_id, row in sequences.items()
    } == validate_sequence_lengths(rows, 500)
    assert all(
        sequences[row.sequence_id].ids.startswith(row.ids, 4 * row.offset)
        for row in rows
    )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = documents(spark, [(doc_id, None) for doc_id in range(300)])
    pieces_df = pieces_df.withColumn(
        "length", pieces_df["doc_id"] % 37 + 1
    ).checkpoint()
    plans = [
        pack_pieces(pieces_df.repartition(num_partitions), PackingSettings(50, 4, 3))
        for num_partitions in (1, 5)
    ]
    assert collect_multiset(plans[0]) == collect_multiset(plans[1])
    assert collect_multiset(plans[0], "item", "stream") == {("item", "stream"): 300}


def test_handles_empty_input(no_docs):
    assert queries.build_packing_plan(no_docs).collect() == []
