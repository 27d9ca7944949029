"""Test topic model training, inference and incremental updates on synthetic posts with known topics."""

import math
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from brandmood import schemas
from brandmood.config import DRAIN_TRIGGER, TopicSettings
from brandmood.queries import learning_sql
from brandmood.sources.catalog import Catalog
from brandmood.sources.channels import FolderChannel
from brandmood.sources.files import Folder
from brandmood.streaming.live_topics import LiveTopics
from brandmood.topics.corpus import Corpus
from brandmood.topics.em import INFERENCE_PASSES, TOPIC_PRIOR
from brandmood.topics.evaluation import compare_topic_counts
from brandmood.topics.model import TopicModels
from tests.support import (
    assert_same_rows,
    group_rows,
    make_message_rows,
    make_post_json,
    make_post_row,
    make_posts_df,
    records,
    run_sql,
    to_sorted_tuples,
    write_parquet_file,
)

TOPIC_VOCABULARIES = [
    "battery charger cable plug socket power drain voltage".split(),
    "parcel courier delay depot label route truck stamp".split(),
    "screen pixel glass bright colour crack touch panel".split(),
]
FULL_VOCABULARY_SETTINGS = TopicSettings(
    stop_word_limit=0, min_brand_posts=1, words_per_topic=8
)


def get_topic_vocabulary(post_id: int) -> list[str]:
    return TOPIC_VOCABULARIES[post_id % len(TOPIC_VOCABULARIES)]


@pytest.fixture(scope="module")
def themed_posts(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(get_topic_vocabulary(post_id), range(9, 1, -1), k=12))
        for post_id in range(300)
    ]
    return make_posts_df(
        spark, [make_post_row(post_id, text=text) for post_id, text in enumerate(texts)]
    )


@pytest.fixture(scope="module")
def corpus(themed_posts):
    return Corpus(themed_posts, FULL_VOCABULARY_SETTINGS, carry=["post_id"])


@pytest.fixture(scope="module")
def models(corpus):
    return TopicModels.train(corpus)


def test_recovers_ground_truth_topics_and_post_assignments(corpus, models):
    words = dict(to_sorted_tuples(models.topic_words(8), "topic", "words"))
    assert sorted(map(sorted, words.values())) == sorted(
        map(sorted, TOPIC_VOCABULARIES)
    )
    assignments = to_sorted_tuples(models.assign(corpus), "post_id", "topic")
    assert len(assignments) == 300
    assert all(
        set(words[topic]) == set(get_topic_vocabulary(post_id))
        for post_id, topic in assignments
    )


def test_typical_posts_have_the_highest_topic_shares(corpus, models):
    expected = [
        (topic, rank, post_id)
        for (topic,), posts in group_rows(
            records(models.assign(corpus)), "topic"
        ).items()
        for rank, (_, post_id) in enumerate(
            sorted((post["topic_share"], post["post_id"]) for post in posts)[:-4:-1], 1
        )
    ]
    assert to_sorted_tuples(
        models.typical_posts(corpus), "topic", "post_rank", "post_id"
    ) == sorted(expected)


def test_saved_models_infer_the_mixtures_of_new_posts(spark, models, tmp_path):
    models.save(str(tmp_path))
    texts = [
        "battery plug parcel battery",
        "Parcel novel battery battery plug",
        "novel words only",
        None,
    ]
    posts = [make_post_row(post_id, text=text) for post_id, text in enumerate(texts)]
    posts += [
        make_post_row(4, text="battery", result="pos"),
        make_post_row(5, text="battery", brand="Zed"),
    ]
    inferred_df = TopicModels.load(spark, str(tmp_path)).infer(
        make_posts_df(spark, posts), carry=["post_id"]
    )
    first, reordered, *unknown = [
        row[1:]
        for row in to_sorted_tuples(
            inferred_df, "post_id", "known_tokens", "mixture", "topic"
        )
    ]
    assert first == reordered
    assert unknown == [(0, None, None)] * 4

    weights, totals = (
        dict(to_sorted_tuples(models.terms, "term", "weights")),
        [TOPIC_PRIOR] * 3,
    )
    for _ in range(INFERENCE_PASSES):
        token_scores = [
            [weight * total for weight, total in zip(weights[token], totals)]
            for token in texts[0].split()
        ]
        totals = [
            TOPIC_PRIOR + sum(scores[topic] / sum(scores) for scores in token_scores)
            for topic in range(3)
        ]
    assert first == (
        4,
        pytest.approx([total / sum(totals) for total in totals]),
        totals.index(max(totals)),
    )


def test_training_is_independent_of_partitioning(spark, awkward_dir):
    settings = TopicSettings(iterations=7, stop_word_limit=5)
    posts_df = Catalog(spark, awkward_dir).read("posts")
    baseline_corpus = Corpus(posts_df, settings, carry=["post_id"])
    split_corpus = Corpus(
        posts_df.repartition(3), replace(settings, block_tokens=200), carry=["post_id"]
    )
    baseline_models = TopicModels.train(baseline_corpus)
    split_models = TopicModels.train(split_corpus)
    assert_same_rows(split_models.terms, baseline_models.terms)
    columns = ("brand", "sentiment", "post_id", "known_tokens", "topic_share")
    assert_same_rows(
        split_models.assign(split_corpus).select(*columns),
        baseline_models.assign(baseline_corpus).select(*columns),
    )


def test_multi_block_training_matches_reference_weights(spark, awkward_dir):
    corpus = Corpus(
        Catalog(spark, awkward_dir).read("posts"), TopicSettings(block_tokens=150)
    )
    corpus.blocks.partitions = 4
    assert_same_rows(
        TopicModels.train(corpus).weights(),
        run_sql(awkward_dir, learning_sql.REPRODUCIBLE_TOPICS),
    )


def test_blocks_without_documents_or_terms_do_not_affect_training(spark):
    posts_df = make_posts_df(
        spark,
        [
            make_post_row(text=" ".join(vocabulary * 375))
            for vocabulary in TOPIC_VOCABULARIES
        ]
        + [make_post_row(text=None)] * 2,
    )
    settings = replace(FULL_VOCABULARY_SETTINGS, iterations=2)
    split_models = TopicModels.train(
        Corpus(posts_df, replace(settings, block_tokens=1_000))
    )
    assert_same_rows(
        split_models.terms, TopicModels.train(Corpus(posts_df, settings)).terms
    )


def test_duplicate_posts_are_distributed_across_blocks_without_skew(spark):
    posts_df = make_posts_df(spark, [make_post_row(text="same words always")] * 2_000)
    corpus = Corpus(posts_df, replace(FULL_VOCABULARY_SETTINGS, block_tokens=1_000))
    vocabulary_df = corpus.terms.vocabulary()
    blocks_df = corpus.blocks.apply(
        lambda documents, _: documents.select(["block"]), [], vocabulary_df, "block int"
    )
    block_sizes = Counter(to_sorted_tuples(blocks_df))
    assert (
        len(block_sizes) == 8
        and sum(block_sizes.values()) == 2_000
        and max(block_sizes.values()) < 300
    )


def test_held_out_perplexity_selects_the_true_topic_count(themed_posts):
    rows = records(
        compare_topic_counts(themed_posts, FULL_VOCABULARY_SETTINGS).orderBy(
            "num_topics"
        )
    )
    assert [row["is_best"] for row in rows] == [False, True, False, False]
    assert {
        (row["train_docs"], row["test_docs"], row["test_tokens"]) for row in rows
    } == {(240, 60, 720)}


def test_held_out_posts_are_excluded_from_training(spark):
    posts_df = make_posts_df(
        spark,
        [
            make_post_row(1, text="seen seen seen"),
            make_post_row(5, text="unseen"),
            make_post_row(6, text=None),
        ],
    )
    [row] = records(
        compare_topic_counts(posts_df, FULL_VOCABULARY_SETTINGS, topic_counts=[1])
    )
    assert (row["train_docs"], row["test_docs"]) == (1, 1)
    assert row["perplexity"] == pytest.approx((3 + 2 * 0.1) / 0.1)


def test_models_learn_new_words_from_the_stream(
    spark, themed_posts, classifier, tmp_path
):
    posts_df = themed_posts.union(
        make_posts_df(spark, [make_post_row(text="about " * 5)] * 100)
    )
    channel = FolderChannel(str(tmp_path / "channel"))

    def process_batch(filename, texts):
        write_parquet_file(
            tmp_path / "channel" / filename,
            make_message_rows(make_post_json(text=text) for text in texts),
            schemas.MESSAGES,
        )
        topics = LiveTopics(
            spark,
            str(tmp_path / "topics"),
            replace(FULL_VOCABULARY_SETTINGS, stop_word_limit=1),
        )
        topics.start_with(posts_df)
        topics.start(
            channel.stream(spark),
            classifier,
            str(tmp_path / "checkpoint"),
            DRAIN_TRIGGER,
        )
        return topics

    process_batch("1.parquet", ["Acme: bad battery charger dongle about"] * 20)
    rows = records(
        process_batch(
            "2.parquet", ["Acme: bad parcel courier drone", "Acme: bad dongle"] * 20
        ).read()
    )

    rows_by_term = {
        term: term_rows for (term,), term_rows in group_rows(rows, "term").items()
    }
    main_topic = {
        term: max(term_rows, key=lambda row: row["weight"])["topic"]
        for term, term_rows in rows_by_term.items()
    }
    assert rows_by_term.keys() == {"dongle", "drone"}.union(*TOPIC_VOCABULARIES)
    assert (
        main_topic["dongle"]
        == main_topic["battery"]
        != main_topic["parcel"]
        == main_topic["drone"]
    )
    assert {(row["term"], row["stream_tokens"]) for row in rows if row["is_new"]} == {
        ("dongle", 40),
        ("drone", 20),
    }
    for topic_rows in group_rows(rows, "brand", "sentiment", "topic").values():
        assert math.fsum(row["weight"] for row in topic_rows) == pytest.approx(1)


def test_brand_model_is_trained_at_min_post_count_despite_interruption(
    spark, classifier, tmp_path, monkeypatch
):
    settings = TopicSettings(iterations=3, stop_word_limit=1)
    original_publish = Folder.publish
    texts = [
        f"Zed: bad about {' '.join(get_topic_vocabulary(index)[: 1 + index % 8])}"
        for index in range(62)
    ]
    posts = [make_post_row(brand="Zed", text=text) for text in texts]

    def process_batch(filename, texts):
        write_parquet_file(
            tmp_path / "channel" / filename,
            make_message_rows(make_post_json(text=text) for text in texts),
            schemas.MESSAGES,
        )
        topics = LiveTopics(spark, str(tmp_path / "topics"), settings)
        topics.start_with(make_posts_df(spark, posts[:40]))
        topics.start(
            FolderChannel(f"{tmp_path}/channel").stream(spark),
            classifier,
            f"{tmp_path}/checkpoint",
            DRAIN_TRIGGER,
        )
        return topics.read()

    def fail_after_publishing_terms(folder, staging_dir, name):
        original_publish(folder, staging_dir, name)
        if folder.path.endswith("terms"):
            raise InterruptedError("the job is stopped")

    assert process_batch("1.parquet", texts[40:61]).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the job is stopped"
    ):
        patch.setattr(Folder, "publish", fail_after_publishing_terms)
        process_batch("2.parquet", texts[61:])
    actual_df = process_batch("3.parquet", [])

    expected_df = TopicModels.train(
        Corpus(make_posts_df(spark, posts), settings)
    ).weights()
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
    stream_token_counts = Counter(
        word for text in texts[40:] for word in text.split()[3:]
    )
    assert (
        Counter(dict(to_sorted_tuples(actual_df, "term", "stream_tokens")))
        == stream_token_counts
    )


def test_stop_word_only_group_is_deferred_without_double_counting_tokens(
    spark, classifier, tmp_path
):
    topics = LiveTopics(
        spark, str(tmp_path / "topics"), TopicSettings(iterations=1, min_brand_posts=1)
    )
    for batch_id, text in enumerate(["Zed: alpha beta gamma", "Zed: alpha"]):
        write_parquet_file(
            tmp_path / "channel" / f"{batch_id}.parquet",
            make_message_rows([make_post_json(text=text)]),
            schemas.MESSAGES,
        )
        topics.start(
            FolderChannel(f"{tmp_path}/channel").stream(spark),
            classifier,
            f"{tmp_path}/checkpoint",
            DRAIN_TRIGGER,
        )
    assert set(to_sorted_tuples(topics.read(), "term", "stream_tokens")) == {
        ("beta", 1),
        ("gamma", 1),
    }
