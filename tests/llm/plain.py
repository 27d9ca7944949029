"""Plain Python reference implementations of the operators, independent of the library code."""

import os
import re
import struct
import zlib
from functools import cache

import xxhash
from tokenizers import Tokenizer


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def nulls_last_key(doc_id):
    return float("inf") if doc_id is None else doc_id


@cache
def load_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(name, text):
    return load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def compute_crc32(ids):
    return zlib.crc32(serialize_token_ids(ids))


def without_repeats(rows, window_size):
    """Deduplicate substrings, yielding each row's ID, byte length, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(texts, key=lambda row: nulls_last_key(row[0])):
        for start in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(
                text[start : start + window_size], nulls_last_key(doc_id)
            )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if min_id_by_window[text[start : start + window_size]] < nulls_last_key(
                doc_id
            ):
                removal_mask[start : start + window_size] = b"\1" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def tokenize_benchmark_text(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def find_benchmark_matches(texts, items, ngram_size):
    """Yield each text's word count, matched word positions and sorted IDs of matching benchmark items."""
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_benchmark_text(text)
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for words in map(tokenize_benchmark_text, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), matched_positions, sorted(map(str, matched_ids - {None}))


def simhash(text, shingle_size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size, 0) + 1 if words else 0)
    ]
    hashes = [
        format(xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest(), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {node: min(component) for node, component in component_by_node.items()}


def find_near_duplicate_components(fingerprints, max_distance):
    """Find connected components of IDs, linking those with fingerprints within Hamming distance ``max_distance``."""
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return components(fingerprints, edges)
