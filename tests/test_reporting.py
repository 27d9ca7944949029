"""Tests for date range reports, brand profiles and stemmed term counts."""

import json
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from brandmood.operators.range_reports import count_labels_in_range
from brandmood.queries import clusters, clusters_sql, words
from tests.plain_stemmer import reference_stem
from tests.support import (
    assert_same_rows,
    make_df,
    reference_tokenize,
    make_post_row,
    make_posts_df,
    records,
    run_sql,
    to_sorted_tuples,
)


def test_counts_only_posts_within_each_date_range(spark):
    rng = random.Random(2)
    days = [date(1969, 12, 10) + timedelta(days=offset) for offset in range(45)]
    post_dates = rng.choices(days, k=200)
    ranges = [
        (start, end)
        for start in [date.min, *days]
        for end in [*days, date.max]
        if start <= end
    ]
    requests = make_df(
        spark,
        [(request_id, "Acme", *bounds) for request_id, bounds in enumerate(ranges)],
        "request_id bigint, brand string, from_day date, to_day date",
    )
    counts = count_labels_in_range(
        requests,
        make_posts_df(spark, [make_post_row(created_date=day) for day in post_dates]),
    )
    expected = [sum(start <= day <= end for day in post_dates) for start, end in ranges]
    assert to_sorted_tuples(counts, "request_id", "neg") == list(enumerate(expected))


def test_dashboard_json_matches_brand_profiles(spark, awkward_dir):
    profile_keys = {
        "brand": "brand",
        "total_posts": "total_num_tweets",
        "total_retweets": "total_retweet_cnt",
        "total_favs": "total_fav_cnt",
        "avg_score": "total_avg_sentiment_score",
        "neg_count": "neg_tweets_cnt",
        "neg_avg": "neg_sentiment_avg",
        "neu_count": "neutral_tweets_cnt",
        "neu_avg": "neu_sentiment_avg",
        "pos_count": "pos_tweet_count",
        "pos_avg": "pos_sentiment_avg",
    }
    cluster_keys = {
        "cluster_id": "id",
        "num_posts": "num_tweets",
        "num_users": "num_users",
        "retweets": "num_retweet",
        "favs": "favorite_count",
        "avg_score": "senti_score",
        "words": "topics",
    }

    def rename_fields(record, json_keys):
        return {column: record[key] for column, key in json_keys.items()}

    profiles = []
    for row in records(clusters.brand_profile_json(spark, str(awkward_dir))):
        document = json.loads(row["document"])
        cluster_docs = document["clusters"]
        assert list(row.values())[:3] == [
            document["brand"],
            document["total_num_tweets"],
            len(cluster_docs),
        ]
        profiles.append(
            rename_fields(document, profile_keys)
            | {
                "clusters": [
                    rename_fields(cluster, cluster_keys) for cluster in cluster_docs
                ]
            }
            | {"sample_ids": [cluster["tweet_ids"] for cluster in cluster_docs]}
        )
    assert_same_rows(profiles, run_sql(awkward_dir, clusters_sql.BRAND_PROFILE))


def test_words_are_counted_by_stem(spark, sample_dir):
    posts = run_sql(sample_dir, "SELECT brand, text FROM posts")
    token_counts = Counter(
        (post["brand"], token)
        for post in posts
        for token in reference_tokenize(post["text"])
    )
    forms_by_stem = {}
    for (brand, token), count in sorted(token_counts.items()):
        forms_by_stem.setdefault(
            (brand, reference_stem(token) if token.isascii() else token), {}
        )[token] = count
    expected = [
        (*key, sum(forms.values()), len(forms), max(forms, key=forms.get))
        for key, forms in forms_by_stem.items()
    ]
    assert to_sorted_tuples(
        words.stemmed_term_counts(spark, str(sample_dir))
    ) == sorted(expected)
