import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandmood.llm import queries
from brandmood.llm.anchors import find_anchor_runs
from brandmood.llm.batches import sizes_to_offsets
from brandmood.llm.bwt import (
    min_doc_id_per_position,
    merge_transforms,
    build_suffix_array,
)
from brandmood.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from tests.llm import plain
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan

repetitive_bytes_strategy = st.lists(
    st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=80
).map(bytes)


def assert_matches_reference(docs_df, rows, dedup_settings):
    result_rows = remove_duplicate_substrings(docs_df, dedup_settings).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(plain.without_repeats(rows, dedup_settings.min_bytes))


@settings(deadline=None)
@given(st.lists(repetitive_bytes_strategy, min_size=1, max_size=4), st.integers(1, 20))
def test_bwt_merge_sorts_suffixes_and_computes_lcp(texts, depth):
    transforms, suffixes = [], []
    for text in texts:
        shard = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(shard, depth)
        transforms.append(shard[suffix_array - 1])
        suffixes += [
            (text * (depth + 1))[start : start + depth] for start in suffix_array
        ]
    interleave, lcp = merge_transforms(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    for prev_suffix, suffix, length in zip(merged, merged[1:], lcp[1:]):
        assert length <= len(commonprefix([prev_suffix, suffix])) < length + 8
        assert (length == depth) == (prev_suffix == suffix)


@settings(deadline=None)
@given(repetitive_bytes_strategy, st.integers(1, 9), st.integers(1, 30), st.randoms())
def test_finds_duplicates_across_shards(text, depth, shard_bytes, rng):
    starts = range(len(text) - depth + 1)
    doc_ids = np.array(
        [rng.randrange(9) if start in starts else 99 for start in range(len(text))]
    )
    min_doc_ids = min_doc_id_per_position(
        np.frombuffer(text, np.uint8), doc_ids, depth, shard_bytes
    )
    for start in starts:
        assert min_doc_ids[start] == min(
            doc_ids[pos]
            for pos in starts
            if text.startswith(text[start : start + depth], pos)
        )


@settings(deadline=None)
@given(
    st.lists(repetitive_bytes_strategy, min_size=1, max_size=4),
    st.integers(3, 12),
    st.integers(1, 3),
    st.integers(1, 20),
)
def test_each_window_has_one_content_defined_anchor(
    texts, window_size, ngram_size, section_size
):
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    runs = find_anchor_runs(
        np.frombuffer(data, np.uint8), offsets, window_size, ngram_size, section_size
    )
    window_anchors = [
        (pos, anchor)
        for *run, anchor in zip(runs.starts, runs.ends, runs.anchors)
        for pos in range(*run)
    ]
    assert [pos for pos, _ in window_anchors] == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window_size + 1)
    ]
    pairs = {(data[pos : pos + window_size], anchor) for pos, anchor in window_anchors}
    assert len(pairs) == len(dict(pairs))


def test_query_matches_brute_force_reference(spark, sample_dir, sample_texts):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in plain.without_repeats(
            sample_texts.items(), 50
        )
    )
    assert collect_multiset(queries.duplicate_spans(spark, str(sample_dir))) == expected


def test_edge_case_rows(odd_docs):
    assert_matches_reference(
        odd_docs, make_edge_case_rows(), SubstringDedupSettings(block_bytes=1000)
    )


def test_duplicate_span_boundaries(spark):
    text = "".join(map(chr, range(33, 127)))
    texts = [
        text,
        "-" + text[:49],
        text[:50],
        text[:25],
        text[25:50],
        text[:50] + text[44:],
        "é" * 30_000,
        "é" * 25,
    ]
    rows = list(enumerate([*texts, generate_text(1, 20) * 3]))
    assert_matches_reference(documents(spark, rows), rows, SubstringDedupSettings())


@pytest.mark.parametrize("min_bytes", [9, 50])
def test_splitting_skewed_passages_misses_no_duplicates(spark, min_bytes):
    rng, line = random.Random(0), generate_text(0, 30)
    texts = [
        f"{generate_text(rng.randrange(40), 2)} {line} {generate_text(rng.randrange(40), 2)}{i}"
        for i in range(150)
    ]
    rows = list(zip(rng.sample(range(1000), 200), texts + [line] * 50))
    small_settings = SubstringDedupSettings(
        min_bytes,
        0.6,
        64,
        block_bytes=5000,
        bucket_bytes=2000,
        merge_bytes=1500,
        shard_bytes=400,
    )
    assert_matches_reference(documents(spark, rows), rows, small_settings)


def test_empty_input(no_docs):
    assert remove_duplicate_substrings(no_docs).collect() == []


def test_plan_does_not_hash_partition_by_block(odd_docs):
    plan = get_physical_plan(remove_duplicate_substrings(odd_docs))
    assert "hashpartitioning(block" not in plan
