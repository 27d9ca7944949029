"""Tests for matching posts to brands, directly and through quote chains."""

from brandmood import schemas
from brandmood.operators.brands import BrandList, filter_tracked_lines
from brandmood.operators.mentions import resolve_quote_chain_brands, count_comentions
from brandmood.operators.parsing import parse_valid_posts
from tests.support import (
    BRANDS,
    NOON,
    make_df,
    make_messages_df,
    make_post_json,
    to_sorted_tuples,
)


def make_quote_post_json(post_id, quoted_id, quoted_text="so true"):
    return make_post_json(
        post_id,
        "look at this",
        quoted_status={"id_str": str(quoted_id), "text": quoted_text},
    )


def test_match_follows_brand_priority_and_prefers_text_over_quote(
    spark, any_table_size
):
    cases = [
        ("Zed or Acme?", None, "Acme", "text"),
        ("my Zed Go", None, "Zed Go", "text"),
        ("@Acmeville", None, "Acme", "text"),
        ("Café+", "Acme", "Café+", "text"),
        ("acme", "Café+ and Zed", "Zed", "quote"),
        ("Cafe\u0301+ Caféé", "ZED", None, "none"),
        ("", None, None, "none"),
        ("x" * 30_000 + "Zed", None, "Zed", "text"),
    ]
    posts_df = make_df(
        spark,
        [(n, *case[:2]) for n, case in enumerate(cases)],
        "id int, text string, quoted_text string",
    )
    matched_df = BrandList(make_df(spark, BRANDS[::-1], schemas.BRANDS)).match(posts_df)
    assert [row[1:] for row in to_sorted_tuples(matched_df)] == cases


def test_filter_tracked_lines_ignores_case_and_skips_post_validation(spark, classifier):
    bodies = [
        make_post_json(text="aCME", lang="de", id_str=None),
        make_post_json(text=None, lang="de", quoted_status={"text": "CAFÉ+"}),
        make_post_json(text="Acme", lang="en"),
        make_post_json(text="nothing", lang="de", user={"location": "Acme"}),
        "Acme",
    ]
    feed_df = make_df(
        spark,
        [(line_id, body, NOON) for line_id, body in enumerate(bodies)],
        schemas.FEED_LINES,
    )
    assert to_sorted_tuples(
        filter_tracked_lines(feed_df, classifier.brands, "de"), "line_id", "body"
    ) == list(enumerate(bodies[:2]))


def test_post_mentioning_three_brands_counts_once_per_pair(spark, classifier):
    bodies = [
        make_post_json(1, "Zed Acme Café+ Acme good"),
        make_post_json(1, "Zed Acme bad"),
        make_post_json(2, "Acme"),
    ]
    pairs_df = count_comentions(
        parse_valid_posts(make_messages_df(spark, bodies)),
        classifier.brands,
        classifier.lexicon,
    )
    assert to_sorted_tuples(pairs_df, "brand_a", "brand_b", "num_posts", "pos") == [
        ("Acme", "Café+", 1, 1),
        ("Acme", "Zed", 1, 1),
        ("Zed", "Café+", 1, 1),
    ]


def test_resolves_long_quote_chains_and_terminates_on_cycles(spark, classifier):
    chain = [make_quote_post_json(0, 999, "Zed")] + [
        make_quote_post_json(post_id, post_id - 1) for post_id in range(1, 150)
    ]
    cycles = [
        make_quote_post_json(200, 201),
        make_quote_post_json(201, 202),
        make_quote_post_json(202, 200),
        make_quote_post_json(203, 200),
        make_quote_post_json(204, 204),
    ]
    dangling_quotes = [
        make_quote_post_json(205, 998),
        make_quote_post_json(206, 205),
        make_quote_post_json(207, "n/a"),
    ]
    resolved_df = resolve_quote_chain_brands(
        parse_valid_posts(make_messages_df(spark, chain + cycles + dangling_quotes)),
        classifier.brands,
    )
    unmatched_rows = [(post_id, None, None) for post_id in range(200, 208)]
    assert (
        to_sorted_tuples(resolved_df)
        == [(post_id, "Zed", post_id + 1) for post_id in range(150)] + unmatched_rows
    )
