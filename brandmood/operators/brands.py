"""Match tracked brands in post text."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
)

from brandmood.config import DEFAULT_LANGUAGE
from brandmood.operators.parsing import with_parsed_post
from brandmood.scaling.frames import compute_once
from brandmood.scaling.lookup import LookupDictionary, collect_if_small

SEARCHED_BRANDS = 2_000


class BrandList:
    """The tracked brands (``brand``, ``list_rank``), matched against text as literal substrings.

    Lists of up to ``SEARCHED_BRANDS`` names use a linear scan. For larger lists, every substring with the same length
    as a brand name is looked up in a dictionary, so the cost doesn't grow with the number of brands.
    """

    def __init__(self, brands: DataFrame):
        self.table = brands
        rows = collect_if_small(brands.select("list_rank", "brand"), SEARCHED_BRANDS)
        self._names = (
            None
            if rows is None
            else lit([row.brand for row in sorted(rows)]).cast("array<string>")
        )

    def named_in(
        self, df: DataFrame, ignore_case: bool = False, **text_cols: str
    ) -> DataFrame:
        """For each keyword argument, add an array of the brands mentioned in that text column, in list order.

        For example, ``named_in(posts, own="text")`` adds the column ``own``.
        """
        normalize_case = lower if ignore_case else lambda column: column
        normalized = {
            output_col: coalesce(normalize_case(F.col(col)), lit(""))
            for output_col, col in text_cols.items()
        }
        if self._names is None:
            index = self._caseless_index if ignore_case else self._exact_index
            for output_col, text in normalized.items():
                df = index.named_in(df, text, output_col)
            return df

        def find_brands(text: Column) -> Column:
            return F.filter(
                self._names, lambda name: text.contains(normalize_case(name))
            )

        # Stage the text in each output column first, so it is lowercased once rather than once per brand.
        return compute_once(df, **normalized).withColumns(
            {output_col: find_brands(F.col(output_col)) for output_col in text_cols}
        )

    def match(self, posts: DataFrame) -> DataFrame:
        """Add each post's ``brand`` (null if unmatched) and ``matched_in`` (text, quote or none).

        List order sets precedence, regardless of position in the text. The quote is used only if the text has no match.
        """
        mentions = self.named_in(posts, _own="text", _quoted="quoted_text")
        first_matches = compute_once(
            mentions, _in_text=get("_own", 0), _in_quote=get("_quoted", 0)
        )
        match_source = (
            when(isnotnull("_in_text"), "text")
            .when(isnotnull("_in_quote"), "quote")
            .otherwise("none")
        )
        brand = coalesce("_in_text", "_in_quote")
        return first_matches.select(
            *posts.columns, brand.alias("brand"), match_source.alias("matched_in")
        )

    def branded(self, posts: DataFrame) -> DataFrame:
        """Return the posts for which ``match`` finds a brand."""
        return self.match(posts).filter("brand IS NOT NULL").drop("matched_in")

    @cached_property
    def _exact_index(self) -> _SubstringIndex:
        return _SubstringIndex(self.table, F.col("brand"))

    @cached_property
    def _caseless_index(self) -> _SubstringIndex:
        return _SubstringIndex(self.table, lower("brand"))


class _SubstringIndex:
    """A lookup index for large brand lists, keyed by each name as it appears in the searched text."""

    def __init__(self, brands: DataFrame, lookup_key: Column):
        brands_per_key = collect_list(struct("list_rank", "brand"))
        entries = brands.groupBy(lookup_key.alias("key")).agg(
            brands_per_key.alias("value")
        )
        self._dictionary = LookupDictionary(entries)
        self._lengths = entries.agg(collect_set(F.length("key"))).first()[0]

    def named_in(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        substrings = [
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}})).?"), 1)
            for length in self._lengths
        ]
        matches = self._dictionary.look_up(
            df, array_distinct(flatten(array(*substrings))), output_col
        )
        return matches.withColumn(
            output_col, sort_array(flatten(array_compact(output_col)))["brand"]
        )


def filter_tracked_lines(
    feed: DataFrame, brands: BrandList, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Filter feed lines to posts in ``language`` whose text or quote mentions a brand (case-insensitive)."""
    posts = with_parsed_post(feed, "body").filter(F.col("post.lang") == language)
    mentions = brands.named_in(
        posts, ignore_case=True, own="post.text", quoted="post.quoted_status.text"
    )
    return mentions.filter((size("own") > 0) | (size("quoted") > 0)).select(
        *feed.columns
    )


def count_missed_matches(posts: DataFrame, brands: BrandList) -> DataFrame:
    """Count each brand's ``credited`` posts, and those attributed to another brand or missed due to a case mismatch."""
    mentions = brands.named_in(posts, own="text", quoted="quoted_text")
    mentions = brands.named_in(
        mentions, ignore_case=True, own_loosely="text", quoted_loosely="quoted_text"
    )
    is_exact = array_contains("exactly", F.col("brand"))
    is_credited = F.col("brand").eqNullSafe(get("exactly", 0))
    counts = (
        compute_once(
            mentions,
            exactly=concat("own", "quoted"),
            loosely=concat("own_loosely", "quoted_loosely"),
        )
        .select("exactly", explode(array_union("exactly", "loosely")).alias("brand"))
        .groupBy("brand")
        .agg(
            count_if(is_credited).alias("credited"),
            count_if(is_exact & ~is_credited).alias("lost_to_other"),
            count_if(~is_exact).alias("lost_to_case"),
        )
    )
    return brands.table.select("brand").join(counts, "brand", "left").fillna(0)
