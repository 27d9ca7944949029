"""Brand co-mentions and indirect mentions through quote chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    nvl2,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from brandmood.functions.labels import label_counts
from brandmood.operators.brands import BrandList
from brandmood.operators.deliveries import first_deliveries
from brandmood.operators.sentiment import Lexicon
from brandmood.scaling.frames import materialize
from brandmood.scaling.lookup import LookupTable

# Traversal state of a post's quote chain: the resolved brand or the next post to visit, and the hop count so far.
LINK_COLUMNS = ("post_id", "brand", "hops", "next_id")


def count_comentions(
    posts: DataFrame, brands: BrandList, lexicon: Lexicon
) -> DataFrame:
    """Compute post counts by label and the mean score for each pair of brands mentioned in the same text.

    ``brand_a`` is the one that comes first in the brand list. Redelivered posts are deduplicated to their first
    delivery. Only posts that mention multiple brands are scored, and only their texts are shuffled.
    """
    mentions = brands.named_in(posts, named="text")
    multi_brand_post = when(size("named") > 1, struct("named", "text"))
    deduplicated = first_deliveries(
        mentions.select("post_id", "msg_id", multi_brand_post.alias("post"))
    )
    later_brands = F.slice("named", col("place") + 2, size("named"))
    return (
        lexicon.score(deduplicated.filter("post IS NOT NULL").select("post.*"))
        .select("*", posexplode("named").alias("place", "brand_a"))
        .withColumn("brand_b", explode(later_brands))
        .groupBy("brand_a", "brand_b")
        .agg(
            count("*").alias("num_posts"),
            *label_counts(),
            avg("score").alias("avg_score"),
        )
    )


def resolve_quote_chain_brands(posts: DataFrame, brands: BrandList) -> DataFrame:
    """Return the first ``brand`` in each post's quote chain and the ``hops`` to it, or nulls if there is none.

    Chains are traversed by pointer jumping, which doubles the distance covered with each join. Only posts that
    have a quote but no brand are included in the iteration.
    """
    has_brand = isnotnull("brand")
    is_unresolved = isnotnull("next_id")
    links = brands.match(posts).select(
        "post_id",
        "msg_id",
        "brand",
        when(col("matched_in") == "text", 0).otherwise(1).alias("hops"),
        when(~has_brand, col("quoted_id")).alias("next_id"),
    )
    links = materialize(first_deliveries(links).drop("msg_id"))

    chains = _jump_pointers(
        links.filter(is_unresolved), _build_target_lookup(links.filter(has_brand))
    )
    prev_branded_count = 0
    while True:
        targets = _build_target_lookup(chains)
        chains = targets.rows.toDF(*LINK_COLUMNS)
        # Once an iteration resolves no more brands, the remaining chains end in cycles or dangling references.
        if not targets.sums["open"] or targets.sums["branded"] == prev_branded_count:
            break
        chains = _jump_pointers(chains, targets)
        prev_branded_count = targets.sums["branded"]

    all_links = links.filter(~is_unresolved).unionByName(chains)
    return all_links.select(
        "post_id", "brand", when(has_brand, col("hops")).alias("hops")
    )


def _build_target_lookup(links: DataFrame) -> LookupTable:
    """Build a lookup of link targets to join on ``next_id``, with counts of ``branded`` and ``open`` links."""
    targets = links.select(*LINK_COLUMNS).toDF(
        "next_id", "onward_brand", "onward_hops", "onward_id"
    )
    return LookupTable(
        targets,
        ["next_id"],
        branded=isnotnull("onward_brand"),
        open=isnotnull("onward_id"),
    )


def _jump_pointers(chains: DataFrame, targets: LookupTable) -> DataFrame:
    """Propagate each target's brand or next pointer to the posts that point to it, summing the hops."""
    return targets.join(chains, "left").select(
        "post_id",
        coalesce("brand", "onward_brand").alias("brand"),
        (col("hops") + zeroifnull("onward_hops")).alias("hops"),
        nvl2("onward_hops", "onward_id", "next_id").alias("next_id"),
    )
