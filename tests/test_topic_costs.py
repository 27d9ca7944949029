"""Check per-iteration shuffle size and task memory usage of the topic jobs. All posts are synthetic."""

import random
import tracemalloc
import uuid
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from brandmood.config import TopicSettings
from brandmood.plans import topic_jobs
from brandmood.sources.tables import TopicWords
from brandmood.streaming.live_topics import LiveTopics
from brandmood.topics import tasks
from brandmood.topics.corpus import Corpus
from brandmood.topics.evaluation import compare_topic_counts
from brandmood.topics.model import TopicModels
from tests.support import make_post_row, make_posts_df

NUM_POSTS = 10_000
WORDS = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]
FULL_VOCABULARY_SETTINGS = TopicSettings(stop_word_limit=0, min_brand_posts=1)


@pytest.fixture(scope="module")
def posts(spark):
    rng = random.Random(0)
    return make_posts_df(
        spark,
        [
            make_post_row(post_id, text=" ".join(rng.choices(WORDS, k=8)))
            for post_id in range(NUM_POSTS)
        ],
    )


def measure_shuffle_bytes(spark, job, settings: TopicSettings) -> int:
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        job(settings)
    finally:
        context.removeJobTag(tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = context._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in context.statusTracker().getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(context.statusTracker().getStageInfo, stage_ids)
    return sum(
        context._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in tracked_stage_ids
    )


def assert_iteration_shuffle_under_one_byte_per_post(spark, job) -> None:
    one_iter_bytes, three_iter_bytes = (
        measure_shuffle_bytes(
            spark, job, replace(FULL_VOCABULARY_SETTINGS, iterations=count)
        )
        for count in (1, 3)
    )
    assert one_iter_bytes > NUM_POSTS
    assert (three_iter_bytes - one_iter_bytes) / 2 < NUM_POSTS


def test_comparing_topic_counts_does_not_reshuffle_documents(spark, posts):
    assert_iteration_shuffle_under_one_byte_per_post(
        spark, lambda settings: compare_topic_counts(posts, settings).collect()
    )


def test_tokenizing_a_full_block_has_bounded_peak_memory():
    documents = pa.table({"tokens": [" ".join(WORDS)] * 200_000})
    terms = pa.table({"term": WORDS})
    tracemalloc.start()
    try:
        chunks = tasks.build_chunks(documents, terms, np.True_)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert all((chunk.T == np.arange(len(WORDS))).all() for _, chunk in chunks)
    assert sum(chunk.size for _, chunk in chunks) == 4_000_000
    assert peak_bytes < 12 * 4_000_000


def test_worker_releases_unused_memory_after_each_block(monkeypatch):
    calls, block = [], pa.table({"tokens": WORDS})
    for pool in ("default_memory_pool", "system_memory_pool"):
        monkeypatch.setattr(
            pa,
            pool,
            partial(SimpleNamespace, release_unused=partial(calls.append, pool)),
        )
    assert (
        tasks.run_and_release_memory(
            block, block, task=lambda documents, _: calls.append("task") or documents
        )
        is block
    )
    assert calls == ["task", "default_memory_pool", "system_memory_pool"]


def test_refreshing_profiles_does_not_reshuffle_documents(spark, posts, tmp_path):
    assert_iteration_shuffle_under_one_byte_per_post(
        spark, partial(topic_jobs.refresh_profiles, posts, str(tmp_path))
    )


def test_publishing_clusters_does_not_reshuffle_documents(spark, posts, tmp_path):
    assert_iteration_shuffle_under_one_byte_per_post(
        spark, partial(topic_jobs.publish_clusters, posts, str(tmp_path))
    )


def test_finding_typical_posts_does_not_reshuffle_documents(spark, posts):
    def job(settings):
        corpus = Corpus(posts, settings, carry=["post_id"])
        assert TopicModels.train(corpus).typical_posts(corpus).count() == 9

    assert_iteration_shuffle_under_one_byte_per_post(spark, job)


def test_starting_live_topics_does_not_reshuffle_documents(spark, posts, tmp_path):
    def job(settings):
        LiveTopics(spark, f"{tmp_path}/{settings.iterations}", settings).start_with(
            posts
        )

    assert_iteration_shuffle_under_one_byte_per_post(spark, job)


def test_saving_models_does_not_reshuffle_documents(spark, posts, tmp_path):
    def job(settings):
        TopicModels.train(Corpus(posts, settings)).save(str(tmp_path))

    assert_iteration_shuffle_under_one_byte_per_post(spark, job)


def test_listing_all_weights_does_not_reshuffle_documents(spark, posts):
    def job(settings):
        assert TopicModels.train(Corpus(posts, settings)).weights().count() == 3 * len(
            WORDS
        )

    assert_iteration_shuffle_under_one_byte_per_post(spark, job)


def test_publishing_top_terms_does_not_reshuffle_documents(spark, posts, tmp_path):
    def job(settings):
        topic_jobs.TopicRun.train(posts, settings).publish_terms(str(tmp_path))

    assert_iteration_shuffle_under_one_byte_per_post(spark, job)


def test_merging_topic_words_does_not_reshuffle_documents(spark, posts, tmp_path):
    def job(settings):
        topic_jobs.TopicRun.train(posts, settings).merge_words(
            TopicWords(spark, str(tmp_path))
        )

    assert_iteration_shuffle_under_one_byte_per_post(spark, job)
