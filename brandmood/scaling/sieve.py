"""A fixed-size Bloom filter for testing rows against a key set of any size without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BLOOM_FILTER_BITS = 2**27


def with_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, bits: int = BLOOM_FILTER_BITS
) -> DataFrame:
    """Add a ``survives`` flag that is true for every row with a match in ``keys_df``. False positives are possible."""
    bit_index = pmod(xxhash64(*keys_df.columns), lit(bits))
    word_index = shiftright(bit_index, 6)
    offset = (bit_index % 64).cast("int")
    # The bitmap has at most bits / 64 rows, regardless of the number of keys.
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), offset)).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(broadcast(bitmap), "_word", "left")
    return joined.withColumn(
        "survives", bit_get(coalesce("_bits", lit(0)), offset) == 1
    ).drop("_word", "_bits")
