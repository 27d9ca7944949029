"""Deduplication and upserts by post id. Rows are selected by aggregation, which scales to any number of duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nvl2, struct, when

from brandmood.scaling.sieve import BLOOM_FILTER_BITS, with_bloom_filter_flag

ENGAGEMENT_COLUMNS = ("retweet_count", "fav_count")
ARRIVAL_ORDER_COLUMNS = ("ingest_ts", "msg_id")


def deduplicate_posts(
    posts: DataFrame, sieve_bits: int = BLOOM_FILTER_BITS
) -> DataFrame:
    """Keep the row with the highest engagement counts for each post, and add its original row count as ``copies``.

    Duplicates are rare, so they are detected by id alone and flagged with a Bloom filter of ``sieve_bits`` bits. Other
    rows are neither sorted nor shuffled. An undersized filter only costs time, as more false positives are compared.
    """
    duplicate_ids = (
        posts.groupBy("post_id").count().filter(col("count") > 1).select("post_id")
    )
    flagged = with_bloom_filter_flag(posts, duplicate_ids, sieve_bits)
    unique_posts = flagged.filter(~col("survives")).select(
        *posts.columns, lit(1).cast("bigint").alias("copies")
    )
    candidates = flagged.filter("survives").groupBy("post_id")
    deduplicated = candidates.agg(
        F.max(_sortable_row_struct(ENGAGEMENT_COLUMNS, posts)).alias("row"),
        count("*").alias("copies"),
    )
    return unique_posts.unionByName(deduplicated.select("post_id", "row.*", "copies"))


def upsert_posts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming posts, returning one row per post with its ``action``: ``inserted``, ``updated`` or ``kept``.

    If a post has several incoming rows, the last to arrive is used. For a stored post, only the engagement counts are
    updated, and only where the incoming value is not null.
    """
    old, new = col("old"), col("new")

    def merge_column(name: str) -> Column:
        return (
            coalesce(new[name], old[name])
            if name in ENGAGEMENT_COLUMNS
            else nvl2(old, old[name], new[name])
        ).alias(name)

    action = (
        when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    return (
        stored.select(
            "post_id", _sortable_row_struct(ENGAGEMENT_COLUMNS, stored).alias("old")
        )
        .unionByName(
            incoming.select(
                "post_id",
                _sortable_row_struct(ARRIVAL_ORDER_COLUMNS, stored).alias("new"),
            ),
            allowMissingColumns=True,
        )
        .groupBy("post_id")
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .select(
            "post_id",
            *(merge_column(name) for name in stored.columns if name != "post_id"),
            action.alias("action"),
        )
    )


def _sortable_row_struct(sort_cols: Sequence[str], posts: DataFrame) -> Column:
    """Pack a row into a struct that sorts by ``sort_cols``, with the other columns as deterministic tie-breakers."""
    return struct(
        *sort_cols,
        *(name for name in posts.columns if name not in ("post_id", *sort_cols)),
    )
