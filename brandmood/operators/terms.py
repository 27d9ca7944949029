"""Term frequency statistics for posts."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from brandmood.functions.labels import has_valid_label
from brandmood.functions.stemming import porter_stem
from brandmood.functions.text import topic_tokens
from brandmood.scaling.frames import compute_once
from brandmood.scaling.ranking import top_n_per_group

# The error of the frequent-items sketch is bounded by the token count divided by (MAX_TRACKED_TERMS / 3).
MAX_TRACKED_TERMS = 10_000
SKETCHES_PER_MERGE = 1_000


def count_terms(documents: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` in the ``tokens`` array column, per group."""
    tokens = documents.select(*group_cols, explode("tokens").alias("term"))
    return tokens.groupBy(*group_cols, "term").agg(count("*").alias("occurrences"))


def count_terms_and_posts(documents: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count terms as in ``count_terms``, adding each term's document frequency as ``num_posts``."""
    counts = count("*").alias("occurrences"), count_if("is_first_in_post").alias(
        "num_posts"
    )
    return explode_tokens(documents).groupBy(*group_cols, "term").agg(*counts)


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into ``term`` rows, flagging one row per document and term as ``is_first_in_post``.

    The flag allows document frequencies to be computed without shuffling post ids.
    """
    is_first_in_post = ~col("term").eqNullSafe(get("in_order", col("place") - 1))
    return (
        compute_once(documents, in_order=sort_array("tokens"))
        .select("*", posexplode("in_order").alias("place", "term"))
        .select(*documents.columns, "term", is_first_in_post.alias("is_first_in_post"))
    )


def count_stems(posts: DataFrame) -> DataFrame:
    """Return the token count, word form count and most frequent form per brand and stem. Each form is stemmed once."""
    form_counts = (
        _explode_brand_tokens(posts)
        .groupBy("brand", "term")
        .agg(count("*").alias("tokens"))
    )
    return form_counts.groupBy("brand", porter_stem(col("term")).alias("stem")).agg(
        F.sum("tokens").alias("occurrences"),
        count("*").alias("num_forms"),
        F.min(struct(-col("tokens"), "term"))["term"].alias("top_form"),
    )


def estimate_frequent_terms(posts: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the terms estimated to make up at least ``min_share`` of each brand's tokens.

    Each task keeps one fixed-size sketch per brand, so the long tail of rare words is never shuffled. Sketches are
    merged in two stages, because a single merge wouldn't scale to a million tasks.
    """
    sketch = expr(f"approx_top_k_accumulate(term, {MAX_TRACKED_TERMS})")
    top_terms = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_TERMS}), {ceil(2 / min_share)})"
    )
    return (
        _explode_brand_tokens(posts)
        .withColumn("merge", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("brand", "merge")
        .agg(sketch.alias("sketch"), count("*").alias("tokens"))
        .groupBy("brand")
        .agg(top_terms.alias("commonest"), F.sum("tokens").alias("total_tokens"))
        .select(
            "brand",
            inline("commonest").alias("term", "est_occurrences"),
            "total_tokens",
        )
        .filter(col("est_occurrences") >= min_share * col("total_tokens"))
    )


def rank_complaint_terms(posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each brand's top terms by ``lift``, the smoothed ratio of a term's rate in negative vs. other posts."""
    labelled = posts.filter(has_valid_label()).select(
        "brand", (col("result") == "neg").alias("is_neg"), "text"
    )
    counts = [
        count_if("is_neg").alias("neg_count"),
        count_if(~col("is_neg")).alias("other_count"),
    ]
    term_counts = (
        labelled.select(
            "brand",
            "is_neg",
            explode(array_distinct(topic_tokens("text"))).alias("term"),
        )
        .groupBy("brand", "term")
        .agg(*counts)
        .filter("neg_count > 0")
    )
    totals = (
        labelled.groupBy("brand").agg(*counts).toDF("brand", "neg_posts", "other_posts")
    )
    smoothed_neg = col("neg_count") + 1
    smoothed_other = col("other_count") + 1
    lift = (smoothed_neg / (col("neg_posts") + 2)) / (
        smoothed_other / (col("other_posts") + 2)
    )
    # Sort by a single ratio of integers so equal fractions tie exactly; lift's three divisions add rounding error.
    order_by = [(smoothed_neg / smoothed_other).desc(), desc("neg_count"), asc("term")]
    return (
        top_n_per_group(term_counts, ["brand"], order_by, top_n, "term_rank")
        .join(totals, "brand")
        .select(
            "brand", "term_rank", "term", "neg_count", "other_count", lift.alias("lift")
        )
    )


def _explode_brand_tokens(posts: DataFrame) -> DataFrame:
    return posts.select("brand", explode(topic_tokens("text")).alias("term"))
