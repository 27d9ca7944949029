"""Batch tokenization with a cache that avoids re-encoding repeated words.

Texts are split into chunks at boundaries where word-level BPE tokenizers split anyway, so a text's tokens are the
concatenation of its chunks' tokens. Each Python worker keeps a bounded cache of chunks.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from itertools import compress, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from brandmood.llm.batches import (
    flatten,
    sizes_to_offsets,
    cache_per_worker,
    to_binary_array,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_CACHE_SIZE = 600_000
CHUNKS_PER_CALL = 256

# Chunking is disabled for any tokenizer that encodes this text differently in chunks than as a whole.
PROBE_TEXT = (
    "It's 12 o'clock,  isn't it?\nYes. \n\n  New York: é è; a\tb   c!! of the (end) "
)


def _build_suffix_lookup(characters: str) -> np.ndarray:
    """Build a lookup table of whether a byte pair ends with one of the given one- or two-byte characters."""
    table = np.zeros((256, 256), bool)
    for character in characters:
        table[(..., *character.encode())] = True
    return table


# Rarer characters are excluded because tokenizers may classify them differently. The dotted capital I is also
# excluded, because its lowercase form ends in a combining mark.
LETTERS = "".join(
    letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()
)
LETTERS_AND_DIGITS = string.digits + LETTERS
PLAIN_WORD_PATTERN = f"^ [{LETTERS}]+$"
ENDS_WORD = _build_suffix_lookup(LETTERS_AND_DIGITS)
ENDS_WITH_VISIBLE_CHAR = _build_suffix_lookup(LETTERS_AND_DIGITS + string.punctuation)
# No whitespace character starts with one of these bytes.
STARTS_WORD = np.isin(
    np.arange(256),
    [*(string.ascii_letters + string.digits).encode(), *range(0xC3, 0xE1)],
)
MAY_START_CHUNK = np.isin(np.arange(256), list(b" \n.,;:!?"))


def read_tokenizer(path: str, base_dir: str | None = None) -> str:
    """Read a tokenizer's JSON. A relative ``path`` is resolved against ``base_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return the flattened chunks with each text's offset into them.

    A chunk starts at whitespace after a visible character, at a space before a word, or at punctuation after a word.
    """
    data, text_offsets = flatten(texts)
    positions = np.flatnonzero(MAY_START_CHUNK.take(data[1:-1])) + 1
    prev_bytes = (data[positions - 2], data[positions - 1])
    is_space = data[positions] == ord(" ")
    ends_chunk = np.where(
        is_space | (data[positions] == ord("\n")),
        ENDS_WITH_VISIBLE_CHAR[prev_bytes],
        ENDS_WORD[prev_bytes],
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = ends_chunk | (is_space & STARTS_WORD[data[positions + 1]])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


class ChunkCache:
    """Bounded cache that evaluates an expensive function once per distinct uncached chunk.

    Chunks and values are stored in Arrow arrays, so cache hits are never converted to Python objects.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list | pa.Array],
        value_type: pa.DataType,
        limit: int = CHUNK_CACHE_SIZE,
    ):
        self._compute = compute
        self._chunks = pa.array([], pa.binary())
        self._values = pa.array([], value_type)
        self._room = limit

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the value for each chunk, computing any cache misses."""
        encoded = chunks.dictionary_encode()
        values = self._values
        dict_indices = (
            pc.index_in(self._chunks, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        value_indices = np.full(len(encoded.dictionary), -1)
        value_indices[dict_indices[hits]] = hits
        if len(misses := np.flatnonzero(value_indices < 0)):
            new_chunks = encoded.dictionary.take(misses)
            value_indices[misses] = len(values) + np.arange(len(new_chunks))
            computed = self._compute(
                new_chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            values = pa.concat_arrays([values, pa.array(computed, values.type)])
            self._remember(new_chunks, values)
        return values.take(value_indices).take(encoded.indices)

    def _remember(self, new_chunks: pa.Array, values: pa.Array) -> None:
        """Cache new chunks while capacity remains. Nothing is evicted, since common chunks tend to appear first."""
        cumulative_costs = np.cumsum(1 + pc.binary_length(new_chunks).to_numpy() // 32)
        if count := int(np.searchsorted(cumulative_costs, self._room, "right")):
            self._room -= cumulative_costs[count - 1]
            self._chunks = pa.concat_arrays([self._chunks, new_chunks[:count]])
            self._values = values[: len(self._chunks)]


class Encoder:
    """Encodes texts using a ``tokenizers`` JSON definition, appending ``end_id`` but no other special tokens."""

    def __init__(self, tokenizer_json: str, end_id: int):
        config = json.loads(tokenizer_json) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._end_id = end_id
        self._ends_word = self._word_end_tokens(
            config["model"].get("end_of_word_suffix")
        )
        self._memo = ChunkCache(self._encode_each, pa.large_binary())
        self._may_cut = self._chunks_keep_tokens()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and each text's offset into them."""
        if self._may_cut:
            chunks, chunk_offsets = split_into_chunks(texts)
            data, byte_offsets = flatten(self._memo(chunks))
            byte_offsets = byte_offsets[chunk_offsets]
        else:
            data, byte_offsets = flatten(self._encode_whole(texts))
        offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _encode_each(self, chunks: list[str]) -> pa.Array:
        if self._ends_word is None:
            return self._encode_together(chunks)
        is_word = pc.match_substring_regex(
            pa.array(chunks), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        words, non_words = (
            list(compress(chunks, mask.tolist())) for mask in (is_word, ~is_word)
        )
        batches = (
            words[start : start + CHUNKS_PER_CALL]
            for start in range(0, len(words), CHUNKS_PER_CALL)
        )
        parts = [
            *map(self._encode_words, batches),
            *([self._encode_together(non_words)] if non_words else []),
        ]
        return pa.concat_arrays(parts).take(
            np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode plain words, skipping expensive offset tracking if each has exactly one end-of-word token."""
        ids = self._ids("".join(words))
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_binary_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode_together(words)
        )

    def _encode_together(self, chunks: list[str]) -> pa.Array:
        """Encode chunks in batches, concatenating them where safe: each extra input string costs as much as a word."""
        data, offsets = flatten(pa.array(chunks))
        first_byte, second_byte = np.pad(data, (0, 2))[[offsets[:-1], offsets[:-1] + 1]]
        starts_string = (first_byte != ord(" ")) | ~STARTS_WORD[second_byte]
        starts_string[::CHUNKS_PER_CALL] = True
        bounds = sizes_to_offsets(list(map(len, chunks)))
        ids = []
        token_positions = []
        for batch_start in range(0, len(chunks), CHUNKS_PER_CALL):
            batch_end = batch_start + CHUNKS_PER_CALL
            starts = batch_start + np.flatnonzero(starts_string[batch_start:batch_end])
            joined = [
                "".join(chunks[start:end])
                for start, end in pairwise([*starts.tolist(), batch_end])
            ]
            encoding = self._tokenizer.encode(
                joined, is_pretokenized=True, add_special_tokens=False
            )
            local_offsets = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            token_positions.append(
                bounds[starts][np.fromiter(encoding.word_ids, np.intp)] + local_offsets
            )
            ids.append(np.fromiter(encoding.ids, TOKEN_ID_DTYPE))
        chunk_idx = (
            np.searchsorted(bounds, np.concatenate(token_positions), "right") - 1
        )
        return to_binary_array(
            np.concatenate(ids),
            sizes_to_offsets(np.bincount(chunk_idx, minlength=len(chunks))),
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            (
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ),
            pa.large_binary(),
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.fromiter(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _word_end_tokens(self, suffix: str | None) -> np.ndarray | None:
        """Return a mask of end-of-word token ids, or None unless every possible final letter produces such a token."""
        if not suffix:
            return None
        vocabulary = self._tokenizer.get_vocab()
        word_end_ids = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        ends_word = np.isin(
            np.arange(max(vocabulary.values(), default=0) + 1), word_end_ids
        )
        return (
            ends_word
            if all(ends_word[self._ids(f" {letter}")[-1:]].any() for letter in LETTERS)
            else None
        )

    def _chunks_keep_tokens(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(["  ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT]).encode()])
        return np.array_equal(
            flatten(self._memo(split_into_chunks(probe)[0]))[0],
            flatten(self._encode_whole(probe))[0],
        )


def shared_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for the worker's cached ``Encoder``. Executors don't need access to the tokenizer file."""
    return cache_per_worker(spark, Encoder, read_tokenizer(tokenizer_file), end_id)
