"""Fault tolerance tests: results are unchanged when tasks fail and are retried, e.g. after executor loss."""

import pytest
from pyspark import TaskContext

from brandmood.config import TopicSettings
from brandmood.plans import store_upkeep
from brandmood.plans.corpus_staging import (
    compute_document_stats,
    read_staged_files,
    stage_documents,
)
from brandmood.queries import words_sql
from brandmood.scaling.frames import materialize
from brandmood.scaling.lookup import LookupTable
from brandmood.sources.catalog import Catalog
from brandmood.sources.channels import FolderChannel
from brandmood.topics import lda
from brandmood.topics.corpus import Corpus
from brandmood.topics.model import TopicModels
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def posts(spark, awkward_dir):
    return Catalog(spark, awkward_dir).read("posts")


@pytest.fixture(scope="module")
def flaky_posts(posts):
    """Return the posts as a DataFrame whose tasks fail at the end of their first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is lost")

    return posts.mapInArrow(fail_first_attempt, posts.schema)


def test_task_retries_do_not_inflate_size_metrics(posts, flaky_posts):
    assert (
        LookupTable(flaky_posts, ["post_id"]).sums
        == LookupTable(posts, ["post_id"]).sums
    )


def test_messages_are_published_exactly_once(spark, posts, flaky_posts, tmp_path):
    channel = FolderChannel(str(tmp_path))
    store_upkeep.replay(flaky_posts, channel)
    ids = to_sorted_tuples(channel.read(spark), "msg_id")
    assert (
        len(ids) == len(set(ids)) == posts.dropna(subset=["text", "created_at"]).count()
    )


def test_texts_are_staged_exactly_once(spark, flaky_posts, awkward_dir, tmp_path):
    stage_documents(flaky_posts, str(tmp_path), max_file_bytes=2_000)
    expected = run_sql(awkward_dir, words_sql.STAGED_CORPUS_DOCUMENTS)
    assert_same_rows(
        compute_document_stats(read_staged_files(spark, str(tmp_path))), expected
    )


def test_training_recovers_from_task_failures_and_cache_eviction(
    spark, posts, flaky_posts, monkeypatch
):
    def clear_cache_and_materialize(df):
        spark.catalog.clearCache()
        return materialize(df)

    expected = TopicModels.train(Corpus(posts, TopicSettings(iterations=2)))
    monkeypatch.setattr("brandmood.topics.lda.PASSES_PER_CHECKPOINT", 1)
    monkeypatch.setattr("brandmood.topics.lda.materialize", clear_cache_and_materialize)
    trained = TopicModels.train(
        Corpus(flaky_posts, TopicSettings(iterations=2, block_tokens=500))
    )
    assert_same_rows(trained.terms, expected.terms)


def test_blocks_evicted_between_iterations_are_recomputed(spark, posts, monkeypatch):
    original_by_shard = lda._by_shard

    def unpersist_previous_iterations(state):
        for rdd_id, rdd in spark.sparkContext._jsc.getPersistentRDDs().items():
            if rdd_id != state.id():
                rdd.unpersist(True)
        return original_by_shard(state)

    corpus = Corpus(posts, TopicSettings(iterations=5, block_tokens=500))
    expected = TopicModels.train(corpus)
    monkeypatch.setattr(lda, "PASSES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(lda, "_by_shard", unpersist_previous_iterations)
    assert_same_rows(TopicModels.train(corpus).terms, expected.terms)
