"""Validate topic job outputs against topic weights computed independently in DuckDB."""

import math
from collections import Counter
from pathlib import Path

import pytest

from brandmood.config import TopicSettings
from brandmood.plans import topic_jobs
from brandmood.queries import learning_sql, streams_sql, words_sql
from brandmood.queries.clusters_sql import STORED_TOPIC_WORDS
from brandmood.sources.catalog import Catalog
from brandmood.sources.editions import current_version_path
from tests.support import (
    group_rows,
    reference_tokenize,
    make_post_row,
    make_posts_df,
    run_sql,
    to_sorted_tuples,
)

JOBS = (
    "brand_topic_model",
    "topic_report_file",
    "publish_post_topics",
    "refresh_brand_profiles",
    "publish_topic_words",
    "topic_drift",
    "new_post_topic_mix",
    "topic_count_selection",
    "typical_topic_posts",
    "stream_topic_refresh",
)
LABELS = {"NEGATIVE": "neg", "NEUTRAL": "neu", "POSITIVE": "pos"}
ALL_BRANDS_SETTINGS = TopicSettings(num_topics=2, iterations=2, min_brand_posts=1)


def get_group_key(row: dict) -> tuple[str, str]:
    """Return the row's brand and normalized label, taken from its sentiment or result column."""
    label = LABELS[row["sentiment"]] if "sentiment" in row else row["result"]
    return row["brand"], label if label in ("neu", "pos") else "neg"


@pytest.fixture(scope="module")
def results(start_queries, spark, awkward_dir):
    return start_queries(spark, awkward_dir, JOBS)


@pytest.fixture(scope="module")
def weights(awkward_dir) -> dict[tuple, dict[str, float]]:
    """Return the expected term weights, keyed by brand, label and topic."""
    weights_by_topic = {}
    for row in run_sql(awkward_dir, learning_sql.REPRODUCIBLE_TOPICS):
        weights_by_topic.setdefault((*get_group_key(row), row["topic"]), {})[
            row["term"]
        ] = row["weight"]
    return weights_by_topic


def assert_top_weighted_words(
    words: list[str], topic_weights: dict[str, float]
) -> None:
    assert len(set(words)) == len(words)
    assert [topic_weights[word] for word in words] == pytest.approx(
        sorted(topic_weights.values(), reverse=True)[:10]
    )


def known_tokens(post: dict, weights: dict) -> list[str]:
    return [
        token
        for token in reference_tokenize(post["text"])
        if token in weights.get((*get_group_key(post), 0), ())
    ]


def test_each_topic_lists_its_top_weighted_terms(results, weights, awkward_dir):
    doc_counts = {
        get_group_key(row): row["num_docs"]
        for row in run_sql(awkward_dir, words_sql.TOPIC_GROUPS)
    }
    topics = group_rows(
        results["brand_topic_model"].result(), "brand", "sentiment", "topic"
    )
    assert len(topics) == len(weights)
    for (_, _, topic), rows in topics.items():
        rows.sort(key=lambda row: row["term_rank"])
        expected = weights[*get_group_key(rows[0]), topic]
        assert_top_weighted_words([row["term"] for row in rows], expected)
        for rank, row in enumerate(rows, 1):
            assert (row["term_rank"], row["weight"]) == (
                rank,
                pytest.approx(expected[row["term"]]),
            )
            assert (row["num_docs"], row["vocab_size"]) == (
                doc_counts[get_group_key(row)],
                len(expected),
            )


def test_report_has_one_section_per_fitted_group(results, weights):
    sections = group_rows(results["topic_report_file"].result(), "brand", "sentiment")
    assert 3 * len(sections) == len(weights)
    for lines in sections.values():
        topic_kinds = [
            "topic",
            *["term"] * min(10, len(weights[*get_group_key(lines[0]), 0])),
            "blank",
        ]
        section_kinds = ["header", *topic_kinds * 3, "summary", "rule"]
        assert sorted((line["line_no"], line["kind"]) for line in lines) == list(
            enumerate(section_kinds, 1)
        )


def test_report_file_matches_expected_format(spark, tmp_path):
    posts_df = make_posts_df(
        spark,
        [
            make_post_row(brand="Zed", text="slow"),
            make_post_row(brand="Café+", text="crème", result="pos"),
        ],
    )
    topic_jobs.TopicRun.train(posts_df, ALL_BRANDS_SETTINGS).publish_report(
        str(tmp_path)
    )
    files = sorted(Path(current_version_path(spark, str(tmp_path))).glob("part-*"))
    section_template = (
        "*************  {0}  {1}  ****************\nTopic #1\n{2}\t1.0\n\nTopic #2\n{2}\t1.0\n\n"
        "2 topics distributed over 1 documents and 1 unique words\n" + "-" * 67 + "\n"
    )
    assert "".join(file.read_text("utf-8") for file in files) == (
        "----------CLUSTER ANALYSIS------------\n"
        + section_template.format("Café+", "POSITIVE", "crème")
        + section_template.format("Zed", "NEGATIVE", "slow")
    )


def test_every_post_of_a_fitted_group_is_published(results, weights, awkward_dir):
    def get_copied_values(row):
        return *get_group_key(row), *(row[name] for name in topic_jobs.COPIED_COLUMNS)

    posts = [
        post
        for post in run_sql(awkward_dir, "FROM posts")
        if (*get_group_key(post), 0) in weights
    ]
    rows = results["publish_post_topics"].result()
    expected = Counter(
        (*get_copied_values(post), bool(known_tokens(post, weights))) for post in posts
    )
    assert (
        Counter((*get_copied_values(row), row["has_terms"]) for row in rows) == expected
    )
    for row in rows:
        if row["has_terms"]:
            assert row["topic"] in range(3) and 1 / 3 <= row["topic_share"] <= 1
        else:
            assert row["topic"] is None and row["topic_share"] is None


def test_refreshed_profiles_summarise_the_published_posts(results, weights):
    def compute_metrics(posts):
        return {
            "num_users": len({post["user_id"] for post in posts} - {None}),
            "retweets": sum(post["retweet_count"] or 0 for post in posts),
            "favs": sum(post["fav_count"] or 0 for post in posts),
        }

    published = group_rows(results["publish_post_topics"].result(), "brand", "result")
    rows = results["refresh_brand_profiles"].result()
    assert sorted(map(get_group_key, rows)) == sorted(published)
    for row in rows:
        assigned = [post for post in published[get_group_key(row)] if post["has_terms"]]
        assert (row["assigned"], row["unassigned"]) == (
            len(assigned),
            len(published[get_group_key(row)]) - len(assigned),
        )
        assert compute_metrics(assigned).items() <= row.items()
        for cluster, ((topic,), posts) in zip(
            row["clusters"], sorted(group_rows(assigned, "topic").items()), strict=True
        ):
            assert cluster == {
                "topic": topic,
                "num_posts": len(posts),
                **compute_metrics(posts),
                "words": cluster["words"],
            }
            assert_top_weighted_words(
                cluster["words"], weights[*get_group_key(row), topic]
            )


def test_topic_words_are_overwritten_only_for_refreshed_groups(
    results, weights, awkward_dir
):
    stored = run_sql(
        awkward_dir,
        "SELECT brand, result, topic, min(topic_words) AS t FROM cluster_topics GROUP BY ALL",
    )
    unchanged_words = {
        (*get_group_key(row), row["topic"]): row["t"]
        for row in stored
        if (*get_group_key(row), 0) not in weights
    }
    rows = group_rows(
        results["publish_topic_words"].result(), "brand", "result", "topic"
    )
    assert unchanged_words and rows.keys() == weights.keys() | unchanged_words.keys()
    for key, [row] in rows.items():
        assert (row["refreshed"], row["num_words"]) == (
            key in weights,
            (row["topic_words"] or "").count("|"),
        )
        if row["refreshed"]:
            assert_top_weighted_words(row["topic_words"].split("|")[:-1], weights[key])
        else:
            assert row["topic_words"] == unchanged_words[key]


def test_each_new_topic_is_matched_to_the_most_similar_old_topic(
    results, weights, awkward_dir
):
    stored = group_rows(
        run_sql(awkward_dir, f"{STORED_TOPIC_WORDS} ORDER BY topic"), "brand", "result"
    )
    rows = results["topic_drift"].result()
    assert len(rows) == len(weights)
    for row in rows:
        assert_top_weighted_words(
            row["words"], weights[*get_group_key(row), row["topic"]]
        )
        new_words, old_topics = set(row["words"]), {
            old_row["topic"]: set(old_row["words"]) - {""}
            for old_row in stored.get(get_group_key(row), [])
        }
        similarities = {None: 0} | {
            topic: len(new_words & old_words) / len(new_words | old_words)
            for topic, old_words in old_topics.items()
        }
        closest_topic = max(similarities, key=similarities.get)
        assert (row["num_words"], row["old_topics"]) == (
            len(new_words),
            len(old_topics),
        )
        assert (row["old_topic"], row["similarity"]) == (
            closest_topic,
            similarities[closest_topic],
        )


def test_new_posts_get_a_mixture_if_they_have_known_tokens(
    results, weights, awkward_dir
):
    streamed_posts = run_sql(awkward_dir, streams_sql.STREAM_CLASSIFY_STORE)
    rows = group_rows(results["new_post_topic_mix"].result(), "msg_id")
    mixtures = {}
    assert len(rows) == len(streamed_posts)
    for post in streamed_posts:
        [row], tokens = rows[(post["msg_id"],)], known_tokens(post, weights)
        assert (row["post_id"], get_group_key(row), row["known_tokens"]) == (
            post["post_id"],
            get_group_key(post),
            len(tokens),
        )
        assert row["mixture"] == mixtures.setdefault(
            (*get_group_key(post), *sorted(tokens)), row["mixture"]
        )
        if tokens:
            assert sum(row["mixture"]) == pytest.approx(1) and min(row["mixture"]) > 0
            assert row["topic"] == row["mixture"].index(max(row["mixture"]))
        else:
            assert row["mixture"] is None and row["topic"] is None


def test_every_group_with_train_and_test_posts_has_one_best_topic_count(
    results, awkward_dir
):
    split_sizes_sql = f"""
        SELECT brand, sentiment, count(*) FILTER (post_id % 5 <> 0) AS train_docs,
               count(*) FILTER (post_id % 5 = 0) AS test_docs,
               (sum(list_sum(counts)) FILTER (post_id % 5 = 0))::BIGINT AS test_tokens
        FROM ({words_sql.POST_TERM_VECTORS}) WHERE counts <> [] GROUP BY ALL HAVING train_docs > 0 AND test_docs > 0
    """
    expected = group_rows(run_sql(awkward_dir, split_sizes_sql), "brand", "sentiment")
    groups = group_rows(results["topic_count_selection"].result(), "brand", "sentiment")
    assert groups.keys() == expected.keys()
    for group, rows in groups.items():
        rows.sort(key=lambda row: (row["perplexity"], row["num_topics"]))
        assert sorted(row["num_topics"] for row in rows) == [2, 3, 4, 5]
        assert [row["is_best"] for row in rows] == [True, False, False, False]
        assert all(
            expected[group][0].items() <= row.items()
            and 1 <= row["perplexity"] < math.inf
            for row in rows
        )


def test_typical_posts_belong_to_their_topic(results, weights):
    key_columns = ("brand", "result", "topic", "post_id")
    published = group_rows(results["publish_post_topics"].result(), *key_columns)
    typical = group_rows(results["typical_topic_posts"].result(), *key_columns)
    assert {key[:3] for key in typical} == {
        key[:3] for key in published if key[2] is not None
    }
    for key, [row] in typical.items():
        assert row["topic_share"] == pytest.approx(
            max(post["topic_share"] for post in published[key])
        )
        assert_top_weighted_words(row["words"], weights[key[:3]])


def test_refreshed_models_keep_existing_terms_and_count_streamed_tokens(
    results, weights, awkward_dir
):
    streamed_posts = run_sql(awkward_dir, streams_sql.STREAM_CLASSIFY_STORE)
    token_counts = Counter(
        (*get_group_key(post), token)
        for post in streamed_posts
        for token in reference_tokenize(post["text"])
    )
    topics = group_rows(
        results["stream_topic_refresh"].result(), "brand", "sentiment", "topic"
    )
    brand_post_counts = Counter(
        post["brand"] for post in streamed_posts + run_sql(awkward_dir, "FROM posts")
    )
    eligible_groups = {
        get_group_key(post)
        for post in streamed_posts
        if brand_post_counts[post["brand"]] >= 62
    }
    assert len(topics) == 3 * len(eligible_groups.union(key[:2] for key in weights))
    for rows in topics.values():
        assert {row["term"] for row in rows if not row["is_new"]} == weights.get(
            (*get_group_key(rows[0]), 0), {}
        ).keys()
        assert all(
            row["stream_tokens"] == token_counts[*get_group_key(row), row["term"]]
            for row in rows
        )
        assert math.fsum(row["weight"] for row in rows) == pytest.approx(1)


def test_interrupted_refresh_keeps_tables_and_profiles_consistent(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    topic_jobs.refresh_profiles(
        make_posts_df(spark, [make_post_row(1, text="older")]),
        str(tmp_path),
        ALL_BRANDS_SETTINGS,
    )
    monkeypatch.setattr(topic_jobs, "read_profiles", raise_interrupted)
    with pytest.raises(InterruptedError):
        topic_jobs.refresh_profiles(
            make_posts_df(spark, [make_post_row(2, text="newer")]),
            str(tmp_path),
            ALL_BRANDS_SETTINGS,
        )

    catalog = Catalog(spark, current_version_path(spark, str(tmp_path)))
    assert to_sorted_tuples(catalog.read("neg_posts"), "post_id", "topic") == [(1, "0")]
    assert (
        to_sorted_tuples(catalog.read("cluster_topics"), "topic_words")
        == [("older|",)] * 2
    )
    profiles_df = spark.read.parquet(catalog.path("brand_profiles"))
    assert to_sorted_tuples(profiles_df, "clusters.words", "sample_ids") == [
        ([["older"]], [[1]])
    ]
