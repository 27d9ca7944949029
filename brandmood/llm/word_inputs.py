"""Text preprocessing for model input: tokenization, sliding windows, and hashed word and character n-gram features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brandmood.llm.anchors import HASH_MULTIPLIER, mix64
from brandmood.llm.batches import flatten, expand_ranges, to_binary_array

GRAM_BYTES = (3, 5, 7)
IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
PADDING = -1


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as dictionary-encoded tokens: lowercased runs of ASCII alphanumerics and non-ASCII characters.

    Attributes:
        codes: token ids of all texts, concatenated in order.
        offsets: start offset of each text in ``codes``, followed by the end offset of the last.
        spellings: bytes of each distinct token, indexed by token id.
    """

    codes: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize UTF-8 texts into words."""
        data, text_offsets = flatten(pc.utf8_lower(texts.cast(pa.large_string())))
        in_word = IS_WORD_BYTE.take(data)
        is_boundary = np.diff(in_word, prepend=False, append=False)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts_word = in_word[boundaries[:-1]]
        encoded = (
            to_binary_array(data, boundaries).filter(starts_word).dictionary_encode()
        )
        return cls(
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries[:-1][starts_word], text_offsets),
            encoded.dictionary,
        )

    def window_starts(
        self, doc_ids: np.ndarray, size: int, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sliding windows' start and end offsets in ``codes``, and the window count per selected document.

        A document's last window ends at its last token. Documents without tokens have no windows.
        """
        doc_starts = self.offsets[doc_ids]
        doc_ends = self.offsets[doc_ids + 1]
        max_shifts = np.maximum(doc_ends - doc_starts - size, 0)
        counts = np.where(doc_ends > doc_starts, 1 - (-max_shifts // stride), 0)
        starts = np.repeat(doc_starts, counts) + np.minimum(
            expand_ranges(0, counts) * stride, np.repeat(max_shifts, counts)
        )
        return starts, np.minimum(starts + size, np.repeat(doc_ends, counts)), counts

    def windows(self, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
        """Return token ids with shape (step, window), right-padding short windows with ``PADDING``."""
        positions = starts + np.arange(size)[:, None]
        return np.where(
            positions < ends, self.codes.take(positions, mode="clip"), PADDING
        )


def word_features(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each token, and the token index of each hash."""
    data, offsets = flatten(spellings)
    positional_hashes = mix64(
        expand_ranges(1, np.diff(offsets)).astype(np.uint64) << 8 | data
    )
    return np.add.reduceat(mix64(positional_hashes), offsets[:-1]), np.arange(
        len(spellings)
    )


def character_features(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each space-padded token's UTF-8 byte n-grams and their token indices, in token order."""
    data, offsets = flatten(pc.binary_join_element_wise(b" ", spellings, b" ", b""))
    sizes = np.diff(offsets)
    remaining_bytes = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    masks = np.array([256**size - 1 for size in GRAM_BYTES], np.uint64)
    ngrams = (byte_windows[:, None] & masks)[remaining_bytes[:, None] >= GRAM_BYTES]
    counts = np.maximum(sizes[:, None] - GRAM_BYTES + 1, 0).sum(axis=1)
    return ngrams * HASH_MULTIPLIER, np.repeat(np.arange(len(sizes)), counts)
