"""Tests for parsing and serializing the platform's JSON. The malformed messages are synthetic."""

import json
from datetime import UTC, date, datetime

from brandmood.operators.parsing import (
    parse_messages,
    posts_to_messages,
    filter_rejected_messages,
    parse_valid_posts,
)
from brandmood.sources.catalog import Catalog
from tests.support import (
    ABSENT,
    assert_same_rows,
    collect_column_by_key,
    make_messages_df,
    make_post_json,
    to_sorted_tuples,
)

REJECTION_CASES = [
    (None, "empty"),
    (" \t\r\n\x0b\x0c", "empty"),
    ("\u00a0", "not_json"),
    ("rate limit exceeded", "not_json"),
    ("12", "not_json"),
    ("null", "not_json"),
    ('"text"', "not_json"),
    (f"[{make_post_json()}]", "not_json"),
    (make_post_json()[:-1], "not_json"),
    (make_post_json() + "}", "not_json"),
    (make_post_json() + make_post_json(), "not_json"),
    (make_post_json() + "," + make_post_json(), "not_json"),
    (make_post_json() + ',{"_hash":1}]}', "not_json"),
    (make_post_json().replace('"', "'"), "not_json"),
    (make_post_json(retweet_count=float("nan")), "not_json"),
    (make_post_json(retweet_count="100+") + " and more", "not_json"),
    ("{}", "bad_id"),
    ('{"delete": {"status": {"id_str": "5"}}}', "bad_id"),
    (make_post_json(id_str="-1"), "bad_id"),
    (make_post_json(id_str=" 1"), "bad_id"),
    (make_post_json(id_str="١٢"), "bad_id"),
    (make_post_json(id_str=str(2**63)), "bad_id"),
    (make_post_json(id_str=None, created_at=None, text=None), "bad_id"),
    (make_post_json(created_at="Wed Feb 29 12:00:00 +0000 2023"), "bad_time"),
    (make_post_json(created_at="Thu Feb 29 24:00:00 +0000 2024"), "bad_time"),
    (make_post_json(created_at="Thu Feb 29 12:00:60 +0000 2024"), "bad_time"),
    (make_post_json(created_at="Thu Feb 29 12:00:00 +9900 2024"), "bad_time"),
    (make_post_json(created_at="Thu Feb 29 12:00:00 +0000 2024\n"), "bad_time"),
    (make_post_json(created_at=ABSENT, text=ABSENT), "bad_time"),
    (make_post_json(text=None, user=None), "no_text"),
    (make_post_json(user=ABSENT), "no_user"),
    (make_post_json(user="someone"), "no_user"),
    (make_post_json(user=""), "no_user"),
    (make_post_json(user=[{"id_str": "7"}]), "no_user"),
    (make_post_json(text="", user={}), None),
    (f" \n{make_post_json(id_str=str(2**63 - 1))}\r\n", None),
    (
        make_post_json(
            created_at="Sun Feb 29 12:00:00 +0000 2024", lang="fr", extra={"a": [1, {}]}
        ),
        None,
    ),
    (make_post_json(quoted_status=[1, {"text": "x"}], retweet_count={"n": 1}), None),
]


def test_assigns_first_matching_rejection_reason(spark):
    parsed = parse_messages(
        make_messages_df(spark, [body for body, _ in REJECTION_CASES])
    )
    assert (
        list(
            zip(
                (body for body, _ in REJECTION_CASES),
                collect_column_by_key(parsed, "reason", "msg_id"),
            )
        )
        == REJECTION_CASES
    )
    assert collect_column_by_key(
        filter_rejected_messages(parsed), "msg_value", "msg_id"
    ) == [body for body, reason in REJECTION_CASES if reason]


def test_created_date_uses_author_offset_and_created_at_is_utc(far_spark):
    timestamps = [
        "Thu Feb 29 23:08:45 -0700 2024",
        "Fri Mar 01 00:10:00 +1300 2024",
        "Wed Dec 31 23:59:59 -0030 1969",
    ]
    posts = parse_valid_posts(
        make_messages_df(
            far_spark,
            [make_post_json(created_at=timestamp) for timestamp in timestamps],
        )
    )
    assert to_sorted_tuples(posts, "msg_id", "created_date", "created_at") == [
        (1, date(2024, 2, 29), datetime(2024, 3, 1, 6, 8, 45, tzinfo=UTC)),
        (2, date(2024, 3, 1), datetime(2024, 2, 29, 11, 10, tzinfo=UTC)),
        (3, date(1969, 12, 31), datetime(1970, 1, 1, 0, 29, 59, tzinfo=UTC)),
    ]


def test_invalid_count_does_not_affect_other_fields(spark):
    counts = [12, "100+", "3", "", 1.5, 2**63, True, [1], {"n": 1}]
    bodies = [
        make_post_json(
            retweet_count=count, favorite_count=4, quoted_status={"text": "after"}
        )
        for count in counts
    ]
    posts = parse_valid_posts(make_messages_df(spark, bodies))
    assert to_sorted_tuples(posts, "retweet_count", "fav_count", "quoted_text") == [
        (None, 4, "after")
    ] * 8 + [(12, 4, "after")]


def test_long_text_is_not_truncated(spark):
    text = '😀 é "quoted"\n' * 5_000 + "the end"
    assert to_sorted_tuples(
        parse_valid_posts(make_messages_df(spark, [make_post_json(text=text)])), "text"
    ) == [(text,)]


def test_posts_round_trip_through_messages(far_spark, awkward_dir):
    posts = Catalog(far_spark, awkward_dir).read("posts")
    columns = (
        "post_id",
        "text",
        "user_id",
        "retweet_count",
        "fav_count",
        "unix_seconds(created_at) AS second",
    )
    assert_same_rows(
        parse_valid_posts(posts_to_messages(posts)).selectExpr(*columns),
        posts.filter("text IS NOT NULL AND created_at IS NOT NULL").selectExpr(
            *columns
        ),
    )
