"""Count tokens for a byte-level BPE tokenizer without producing token ids.

Each word starts as a linked list of bytes. The lowest-ranked adjacent pair is popped from a heap and merged until no
mergeable pair remains. A word's token count is its byte length minus the number of merges.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from tokenizers.pre_tokenizers import ByteLevel

from brandmood.llm.batches import (
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
    text_bytes,
)
from brandmood.llm.tokenizing import ChunkCache, split_into_chunks, read_tokenizer

MergeRanks = dict[tuple[str, str], int]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (token count under the given ``tokenizers`` file).

    No special tokens are added; one that appears literally in a text counts as one token. Both counts are 0 for null
    and empty texts. Rows are counted independently, regardless of id, and other columns are preserved.

    Raises:
        ValueError: if the file isn't a plain byte-level BPE tokenizer.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, TokenCounter, *read_merges(tokenizer_file)
    )
    n_tokens = map_texts(lambda texts: get_counter().count(texts), "bigint")
    return docs.withColumns(
        {"n_bytes": length(text_bytes()).cast("bigint"), "n_tokens": n_tokens}
    )


def read_merges(tokenizer_file: str) -> tuple[MergeRanks, list[str]]:
    """Return the tokenizer's BPE merge ranks and its special token strings."""
    config = json.loads(read_tokenizer(tokenizer_file))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    special_tokens = [token["content"] for token in added_tokens]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        len(split_into_chunks(pa.array(special_tokens, pa.string()))[0])
        > len(special_tokens),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        (left, right): rank for rank, (left, right) in enumerate(pairs)
    }, special_tokens


class TokenCounter:
    """Counts tokens per text, caching the count for each distinct chunk."""

    def __init__(self, ranks: MergeRanks, special_tokens: list[str]):
        self._ranks = ranks
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False, use_regex=True)
        self._memo = ChunkCache(
            lambda chunks: list(map(self._count_chunk, chunks)), pa.int64()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        chunks, offsets = split_into_chunks(texts)
        cumulative_counts = sizes_to_offsets(self._memo(chunks).to_numpy())[offsets]
        return pa.array(cumulative_counts[1:] - cumulative_counts[:-1])

    def _count_chunk(self, chunk: str) -> int:
        parts = self._special.split(chunk)
        count = len(parts) - 1
        for part in parts:
            for word, _ in self._splitter.pre_tokenize_str(part):
                count += len(word) - count_merges(word, self._ranks)
        return count


def count_merges(word: str, ranks: MergeRanks) -> int:
    """Count the BPE merges in a word with one character per symbol. Merges go lowest rank first, leftmost on ties."""
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(word, word[1:])))
        if rank is not None
    ]
    heapify(heap)
    # The empty symbol never merges. It is the sentinel at both ends of the list and the tombstone for merged symbols.
    symbols = [*word, ""]
    next_idx = list(range(1, len(word) + 1))
    prev_idx = list(range(-1, len(word)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        n_merges += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges
