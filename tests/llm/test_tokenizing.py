import json
import tracemalloc
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brandmood.llm import queries
from brandmood.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from brandmood.llm.token_counts import (
    TokenCounter,
    count_merges,
    count_tokens,
    read_merges,
)
from brandmood.llm.tokenizing import ChunkCache, Encoder, read_tokenizer
from tests.llm import plain
from tests.llm.corpus import collect_multiset, make_edge_case_rows

pytestmark = pytest.mark.usefixtures("tokenizer_files")

FRAGMENTS = [
    *"  \n\n\t.,;!?'aZ7é×жΣ̸́ \x1c\x85<=",
    "'s",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]
edge_case_texts_strategy = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join),
    max_size=5,
)


@cache
def make_encoder(name):
    return Encoder(read_tokenizer(name), end_id=1)


@cache
def make_token_counter():
    return TokenCounter(*read_merges(COUNTING_TOKENIZER))


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(texts=edge_case_texts_strategy)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = make_encoder(name).encode(pa.array(texts, pa.binary()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*plain.encode_text(name, text), 1] for text in texts]


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_chunk_boundaries_preserve_tokens_for_common_characters(name):
    text = "".join(
        f"{char} {char}. a{char} \n{char},  {char}a {char}\n\n"
        for char in map(chr, range(0x900))
    )
    assert make_encoder(name).encode(pa.array([text.encode()]))[0].tolist() == [
        *plain.encode_text(name, text),
        1,
    ]


def test_skips_chunking_for_incompatible_tokenizer():
    config = json.loads(read_tokenizer(COUNTING_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(config), end_id=1).encode(
        pa.array([b"one, two.\nthree"])
    )
    assert (
        ids[:-1].tolist()
        == Tokenizer.from_str(json.dumps(config)).encode("one, two.\nthree").ids
    )


def test_chunk_cache_stops_adding_entries_at_limit():
    computed = []
    chunk_cache = ChunkCache(
        lambda chunks: computed.extend(chunks) or list(map(len, chunks)),
        pa.int64(),
        limit=2,
    )
    for _ in range(2):
        assert chunk_cache(pa.array([b"a", b"bb", b"a", b"ccc"])).to_pylist() == [
            1,
            2,
            1,
            3,
        ]
    assert computed == ["a", "bb", "ccc", "ccc"]


def test_cached_chunks_are_not_converted_to_python_objects():
    chunks = pa.array([f" word{i}".encode() for i in range(100_000)])
    chunk_cache = ChunkCache(lambda misses: list(map(len, misses)), pa.int64())
    expected = chunk_cache(chunks)
    tracemalloc.start()
    try:
        assert chunk_cache(chunks).equals(expected)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * len(chunks)


def test_simple_words_skip_offset_lookup_with_end_of_word_markers(monkeypatch):
    encoder = Encoder(read_tokenizer(TRAINING_TOKENIZER), end_id=1)
    text = " Unheardof überwords жук a"
    monkeypatch.setattr(
        encoder,
        "_encode_together",
        lambda chunks: pytest.fail(f"Offsets were read for {chunks}"),
    )
    assert encoder.encode(pa.array([text.encode()]))[0].tolist() == [
        *plain.encode_text(TRAINING_TOKENIZER, text),
        1,
    ]


def test_simple_words_split_by_pre_tokenizer_match_reference():
    config = json.loads(read_tokenizer(TRAINING_TOKENIZER))
    texts = [" camelCase", " plain", " twoMoreHumps"]
    config["normalizer"] = None
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"][
        "Regex"
    ] = r"\p{Lu}?\p{Ll}+|\S"
    ids, offsets = Encoder(json.dumps(config), end_id=1).encode(
        pa.array(texts, pa.binary())
    )
    expected = [
        [*encoding.ids, 1]
        for encoding in map(Tokenizer.from_str(json.dumps(config)).encode, texts)
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert count_merges("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges("", {}) == 0


@settings(deadline=None, max_examples=300)
@given(edge_case_texts_strategy)
def test_token_counts_match_reference_tokenizer(texts):
    expected = [len(plain.encode_text(COUNTING_TOKENIZER, text)) for text in texts]
    assert (
        make_token_counter().count(pa.array(texts, pa.binary())).to_pylist() == expected
    )


def test_counts_tokens_in_very_long_word():
    word = "=" * 50_000 + "ab" * 30_000
    assert make_token_counter().count(pa.array([word])).to_pylist() == [
        len(plain.encode_text(COUNTING_TOKENIZER, word))
    ]


def expected_counts(rows):
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(plain.encode_text(COUNTING_TOKENIZER, text)),
        )
        for doc_id, text in rows
    ]


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    expected = Counter(
        (*row, row[2] > 1024) for row in expected_counts(sample_texts.items())
    )
    assert collect_multiset(queries.token_counts(spark, str(sample_dir))) == expected


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    counts_df = count_tokens(odd_docs, COUNTING_TOKENIZER)
    assert collect_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        expected_counts(make_edge_case_rows())
    )
    assert count_tokens(no_docs, COUNTING_TOKENIZER).collect() == []


def test_read_merges_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_merges(TRAINING_TOKENIZER)
