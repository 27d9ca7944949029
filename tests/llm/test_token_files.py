from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandmood.llm import queries
from brandmood.llm.batches import sizes_to_offsets
from brandmood.llm.pfor import decode_blocks, encode_blocks
from brandmood.llm.queries import TRAINING_TOKENIZER
from brandmood.llm.token_files import (
    TokenReader,
    TokenWriter,
    read_token_files,
    write_token_files,
)
from tests.llm import plain
from tests.llm.corpus import collect_multiset, make_edge_case_rows

pytestmark = pytest.mark.usefixtures("tokenizer_files")

token_runs_strategy = st.lists(
    st.tuples(st.integers(0, 9) | st.integers(0, 2**32 - 1), st.integers(1, 70)),
    min_size=1,
    max_size=30,
)


@settings(deadline=None)
@given(token_runs_strategy, st.sampled_from([0, 50, 90, 100]))
def test_blocks_round_trip(token_runs, percentile):
    values = np.repeat(*zip(*token_runs))
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, sizes_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outlier_is_encoded_as_pfor_exception_without_widening_block():
    values = 70_000 + np.arange(128) % 8
    values[5] = 2**32 - 1
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 1 + 4
    assert encode_blocks(values)[1].tolist() == [
        header_bytes + bit_plane_bytes + exception_bytes
    ]


def test_reader_supports_range_reads_and_rejects_truncated_file():
    ids = np.random.default_rng(0).integers(0, 50_000, 1000, np.uint32)
    sink = pa.BufferOutputStream()
    writer = TokenWriter(sink)
    writer.add(pa.array([1, 2]), ids[:300], np.array([0, 1, 300]))
    writer.add(pa.array([3]), ids[300:], np.array([0, 700]))
    assert writer.finish() == 1000
    content = sink.getvalue()
    reader = TokenReader(pa.BufferReader(content))
    for start, stop in [(0, 1000), (127, 129), (128, 256), (999, 1000), (5, 5)]:
        assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.tokens(990, 1001)
    with pytest.raises(ValueError, match="complete"):
        TokenReader(pa.BufferReader(content[:-3]))


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    ids = {
        doc_id: [*plain.encode_text(TRAINING_TOKENIZER, sample_texts[doc_id]), 1]
        for doc_id in sorted(sample_texts)
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = Counter(
        (doc_id, start, len(ids[doc_id]), plain.compute_crc32(ids[doc_id]))
        for doc_id, start in zip(ids, starts)
    )
    assert (
        collect_multiset(queries.token_file_round_trip(spark, str(sample_dir)))
        == expected
    )


def test_edge_case_rows_round_trip_in_order_ignoring_orphan_files(
    spark, odd_docs, tmp_path
):
    output_dir = tmp_path / "my tökens"
    write_token_files(odd_docs, str(output_dir), TRAINING_TOKENIZER, end_id=7)
    (output_dir / "0000000-of-a-failed-attempt.tokens").write_bytes(b"unfinished")
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (
            doc_id,
            plain.serialize_token_ids(
                [*plain.encode_text(TRAINING_TOKENIZER, text), 7]
            ),
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        doc_id for doc_id, _ in expected if doc_id is not None
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(output_dir), TRAINING_TOKENIZER, end_id=7)


def test_empty_input(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), TRAINING_TOKENIZER, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
