"""SimHash near-duplicate detection using deletion variants of fingerprint segments.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some segment differs in at
most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard. A self-join on the variants
yields candidate pairs, whose full distance is then verified. Fingerprints are deduplicated before matching.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    split,
)

from brandmood.llm.batches import map_texts
from brandmood.llm.components import find_connected_components
from brandmood.llm.groups import (
    mark_survivors,
    join_salted,
    filter_survivors,
    with_row_id,
    text_key,
)
from brandmood.llm.storage import shuffle_partitions, stored
from brandmood.scaling.sieve import with_bloom_filter_flag

BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**16 - 1


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        max_distance: Maximum Hamming distance (inclusive) at which two fingerprints match.
        bucket_limit: Maximum number of fingerprints per variant for the self-join, which takes quadratic time.
            Fingerprints in larger buckets are linked through midpoints instead, which yields the same components.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_limit: int = 32

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bucket_limit < 1:
            raise ValueError("shingle_words and bucket_limit must be at least 1")
        if not 0 <= self.max_distance <= 6:
            raise ValueError("max_distance must be from 0 to 6")


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings(), **extra_cols: Column
) -> DataFrame:
    """Group near-duplicate documents into connected components and mark one document per component to keep.

    Returns one row per document: ``doc_id``, ``fingerprint``, ``component_id``, ``group_size``, ``kept`` and any
    ``extra_cols``. Other columns are dropped. Empty input produces empty output.

    The component id is the smallest ``doc_id`` in the component, and that document is kept. A null id is used only if
    the component has no other, and only one copy of a duplicated row is kept. Texts without words, including nulls,
    have fingerprint 0 and are matched like any other.
    """
    fingerprinted_df = with_row_id(
        docs.select(
            col("doc_id").cast("bigint").alias("doc_id"),
            fingerprint("text", settings.shingle_words).alias("fingerprint"),
            *(column.alias(f"carried_{name}") for name, column in extra_cols.items()),
        )
    )
    roots = find_connected_components(
        link_fingerprints(fingerprinted_df, settings)
    ).withColumnRenamed("node", "fingerprint")
    components_df = stored(
        join_salted(fingerprinted_df, roots, "fingerprint").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    return mark_survivors(components_df, "root", largest_id_stays=False).select(
        "doc_id",
        "fingerprint",
        col("keep_id").alias("component_id"),
        "group_size",
        "kept",
        *(col(f"carried_{name}").alias(name) for name in extra_cols),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per component, as chosen by ``find_near_duplicates``, preserving all input columns."""
    return filter_survivors(
        docs, find_near_duplicates(docs, settings, text_key=text_key())
    )


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's 64-bit SimHash as a bigint. A bit is set if over half of the shingles' XXH64 hashes set it.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` forms one shingle.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        )

    return map_texts(
        lambda texts: pa.array(map(compute_simhash, texts.to_pylist()), pa.int64()),
        "bigint",
        text,
    )


def link_fingerprints(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return enough edges ``(a, b)`` to transitively connect every pair of fingerprints within ``max_distance``."""
    variants = _masked_variants(_distinct_fingerprints(df), settings.max_distance)
    buckets = stored(
        variants.groupBy("wildcard", "variant").count().filter(col("count") > 1)
    )
    # Nearly all variants are in singleton buckets, so prune them with a Bloom filter to avoid shuffling them again.
    candidates = with_bloom_filter_flag(variants, buckets.drop("count")).filter(
        "survives"
    )
    bucket_members = stored(candidates.join(buckets, ["wildcard", "variant"]))
    is_oversized = col("count") > settings.bucket_limit
    verified_edges = _verified_links(
        bucket_members.filter(~is_oversized), settings.max_distance
    )
    return verified_edges.union(
        _midpoint_links(
            _distinct_fingerprints(bucket_members.filter(is_oversized)),
            settings.max_distance,
        )
    )


def _distinct_fingerprints(df: DataFrame) -> DataFrame:
    """Deduplicate and repartition fingerprints, since Spark can't anticipate that each explodes into dozens of rows."""
    return (
        df.select("fingerprint")
        .distinct()
        .repartition(shuffle_partitions(df.sparkSession))
    )


def _segments(max_distance: int) -> list[range]:
    """Return the bit range of the segment containing each bit position."""
    num_segments = max_distance // 2 + 1
    segments = [
        range(BITS * i // num_segments, BITS * (i + 1) // num_segments)
        for i in range(num_segments)
    ]
    return [segment for segment in segments for _ in segment]


def _masked_variants(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    masks = _bit_masks(
        set(segment) - {bit} for bit, segment in enumerate(_segments(max_distance))
    )
    exploded_df = fingerprints.select(
        "fingerprint", posexplode(masks).alias("wildcard", "mask")
    )
    return exploded_df.select(
        "fingerprint",
        "wildcard",
        col("fingerprint").bitwiseAND(col("mask")).alias("variant"),
    )


def _verified_links(bucket_members: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        bucket_members.select("wildcard", "variant", col("fingerprint").alias(side))
        for side in "ab"
    )
    diff_bits = col("a").bitwiseXOR(col("b"))
    # Identical segments match at every wildcard position, so keep only the first to avoid duplicate edges.
    first_wildcards = sorted({segment.start for segment in _segments(max_distance)})
    is_canonical_match = (bit_get(diff_bits, col("wildcard")) == 1) | col(
        "wildcard"
    ).isin(first_wildcards)
    is_edge = (
        (col("a") < col("b"))
        & (bit_count(diff_bits) <= max_distance)
        & is_canonical_match
    )
    return left.join(right, ["wildcard", "variant"]).filter(is_edge).select("a", "b")


def _midpoint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints through shared Hamming midpoints, which exist if and only if they are within ``max_distance``.

    All fingerprints near a midpoint are linked to the smallest one, so the work per fingerprint is constant.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        flip_masks = _bit_masks(
            bits
            for num_flips in range(radius + 1)
            for bits in combinations(range(BITS), num_flips)
        )
        exploded_df = fingerprints.select(
            col("fingerprint").alias("a"), explode(flip_masks).alias("flip")
        )
        return exploded_df.select(
            "a", col("a").bitwiseXOR(col("flip")).alias("midpoint")
        )

    representatives = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("a").alias("b"))
    )
    edges = expand_hamming_ball(max_distance - max_distance // 2).join(
        representatives, "midpoint"
    )
    return edges.filter(col("a") != col("b")).select("a", "b")


def _bit_masks(bit_sets: Iterable[Iterable[int]]) -> Column:
    """Build a constant array column with one bigint mask for each set of bit positions."""
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
    return split(lit(",".join(map(str, masks))), ",").cast("array<bigint>")
