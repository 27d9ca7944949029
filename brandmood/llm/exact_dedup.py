"""Exact deduplication in stages: compare by length, then by prefix, then by SHA-256 of the full text.

The first scan records each text's length and prefix hash. Keys that are still duplicated after both groupings go into
a Bloom filter, and the second scan hashes a full text only if it passes that filter. No text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, sha2, substring, unhex, when, xxhash64

from brandmood.llm.batches import text_or_empty
from brandmood.llm.groups import mark_survivors, filter_survivors, with_row_id, text_key
from brandmood.llm.storage import stored
from brandmood.scaling.sieve import BLOOM_FILTER_BITS, with_bloom_filter_flag

PREFIX_BYTES = 128


def find_duplicates(
    docs: DataFrame,
    prefix_bytes: int = PREFIX_BYTES,
    sieve_bits: int = BLOOM_FILTER_BITS,
    **extra_cols: Column,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and any ``extra_cols``.

    Texts are compared byte for byte, with null treated as empty. In each duplicate group, the row with the largest id
    is kept. If that row is repeated, every copy is counted but only one is kept. Null ids have the lowest priority.
    Other columns are dropped, and empty input returns no rows.

    Args:
        prefix_bytes: the number of leading bytes of each text compared in the second grouping.
        sieve_bits: the size of the broadcast Bloom filters. Too few bits only affect performance, as false positives
            cause more texts to be hashed.
    """
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().cast("binary").alias("content"),
        *(column.alias(f"carried_{name}") for name, column in extra_cols.items()),
    ).withColumns(
        {
            "length": length("content"),
            "prefix": xxhash64(substring("content", 1, prefix_bytes)),
        }
    )

    signatures = stored(texts.select("length", "prefix"))
    same_length = with_bloom_filter_flag(
        signatures, _find_duplicate_keys(signatures, "length"), sieve_bits
    ).filter("survives")
    flagged = with_bloom_filter_flag(
        texts, _find_duplicate_keys(same_length, "length", "prefix"), sieve_bits
    )
    hashed = flagged.withColumn(
        "digest", when(col("survives"), unhex(sha2("content", 256)))
    )

    digests = with_row_id(hashed.drop("content", "length", "prefix", "survives"))
    return mark_survivors(digests, "digest", largest_id_stays=True).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        *(col(f"carried_{name}").alias(name) for name in extra_cols),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return the rows that ``find_duplicates`` marks as kept, with all columns unchanged."""
    return filter_survivors(
        docs, find_duplicates(docs, prefix_bytes, text_key=text_key())
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*keys).count().filter(col("count") > 1).drop("count")
