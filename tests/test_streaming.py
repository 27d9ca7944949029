"""Tests that streaming output is independent of micro-batch boundaries, arrival order, interruptions and restarts."""

import os
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from brandmood.config import DRAIN_TRIGGER
from brandmood.plans.feed_chain import run_feed_pipeline
from brandmood.queries import streams, streams_sql
from brandmood.sources.catalog import TABLE_SCHEMAS, Catalog
from brandmood.sources.channels import stream_parquet
from brandmood.sources.files import Folder
from brandmood.sources.tables import Quarantine
from brandmood.streaming import live_tables, traffic
from brandmood.streaming.clustering import LiveClusters
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    to_sorted_tuples,
    write_parquet_file,
)


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Return a runner that streams an edge-case table as two files, failing and restarting the job after its first write."""

    def run(start_job, table="messages"):
        rows = generate_edge_case_tables()[table]
        schema = TABLE_SCHEMAS[table]
        original_publish = Folder.publish

        def publish_and_interrupt(folder, staged, name):
            original_publish(folder, staged, name)
            raise InterruptedError("the job is stopped")

        def start_or_resume():
            return start_job(
                stream_parquet(spark, str(tmp_path / "arrived"), schema),
                str(tmp_path / "checkpoint"),
            )

        write_parquet_file(tmp_path / "arrived" / "1.parquet", rows[::2], schema)
        expect_interruption = pytest.raises(
            (InterruptedError, StreamingQueryException), match="the job is stopped"
        )
        with monkeypatch.context() as patch, expect_interruption:
            patch.setattr(Folder, "publish", publish_and_interrupt)
            start_or_resume()
        write_parquet_file(tmp_path / "arrived" / "2.parquet", rows[1::2], schema)
        return start_or_resume()

    return run


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


def test_tables_too_large_to_inline_are_joined_per_batch(
    spark, awkward_dir, large_tables
):
    expected = run_sql(awkward_dir, streams_sql.STREAM_CLASSIFY_STORE)
    assert_same_rows(streams.stream_classify_store(spark, str(awkward_dir)), expected)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(
            live_tables.Engagement,
            streams_sql.STREAM_UPSERT_ENGAGEMENT,
            id="engagement",
        ),
        pytest.param(
            live_tables.SlidingSentiment,
            streams_sql.STREAM_SLIDING_SENTIMENT,
            id="sliding",
        ),
        pytest.param(
            live_tables.LatestPosts, streams_sql.STREAM_LATEST_POSTS, id="latest"
        ),
        pytest.param(
            live_tables.TermCounts, streams_sql.STREAM_TERM_COUNTS, id="terms"
        ),
    ],
)
def test_live_tables_recover_after_restart(
    spark, run_with_stops, awkward_dir, tmp_path, classifier, kind, statement
):
    path = str(tmp_path / "table")
    run_with_stops(
        lambda stream, checkpoint: kind(spark, path).start(
            stream, classifier, checkpoint, DRAIN_TRIGGER
        )
    )
    assert_same_rows(kind(spark, path).read(), run_sql(awkward_dir, statement))


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(
            traffic.PostsPerMinute, streams_sql.STREAM_POSTS_PER_MINUTE, id="posts"
        ),
        pytest.param(traffic.ArrivalLatency, streams_sql.STREAM_LATENCY, id="latency"),
    ],
)
def test_traffic_tables_recover_after_restart(
    spark, run_with_stops, awkward_dir, tmp_path, kind, statement
):
    path = str(tmp_path / "table")
    run_with_stops(
        lambda stream, checkpoint: kind(spark, path).start(
            stream, checkpoint, DRAIN_TRIGGER
        )
    )
    assert_same_rows(kind(spark, path).read(), run_sql(awkward_dir, statement))


def test_daily_summary_bootstraps_from_store_only_once(
    spark, run_with_stops, awkward_dir, tmp_path, classifier
):
    def start_job(stream, checkpoint):
        daily_sentiment = live_tables.DailySentiment(spark, str(tmp_path / "table"))
        daily_sentiment.start_with(Catalog(spark, awkward_dir).read("posts"))
        daily_sentiment.start(stream, classifier, checkpoint, DRAIN_TRIGGER)
        return daily_sentiment.read()

    assert_same_rows(
        run_with_stops(start_job),
        run_sql(awkward_dir, streams_sql.STREAM_DAILY_SENTIMENT),
    )


def test_each_post_is_written_to_one_cluster_table_exactly_once(
    spark, run_with_stops, awkward_dir, tmp_path, classifier
):
    clusters = LiveClusters(spark, str(tmp_path / "clusters"))
    clusters.start_with(Catalog(spark, awkward_dir).topic_words())
    run_with_stops(
        lambda stream, checkpoint: clusters.start(
            stream, classifier, checkpoint, DRAIN_TRIGGER
        )
    )
    expected = run_sql(awkward_dir, streams_sql.STREAM_TOPIC_ASSIGN)
    assert_same_rows(clusters.read().select(*expected[0]), expected)


def test_feed_pipeline_recovers_after_restart(
    spark, run_with_stops, awkward_dir, classifier
):
    requests = Catalog(spark, awkward_dir).read("report_requests")
    counts = run_with_stops(
        lambda feed, work_dir: run_feed_pipeline(feed, classifier, requests, work_dir),
        "feed_lines",
    )
    assert_same_rows(
        counts.drop("from_day", "to_day"),
        run_sql(awkward_dir, streams_sql.FEED_TO_RANGE_COUNTS),
    )


def test_replay_records_one_delay_per_stored_post(spark, awkward_dir):
    rows = records(streams.stream_end_to_end_delay(spark, str(awkward_dir)))
    stored_posts = run_sql(awkward_dir, streams_sql.STREAM_CLASSIFY_STORE)
    assert sorted(row["msg_id"] for row in rows) == sorted(
        row["msg_id"] for row in stored_posts
    )
    assert len({row["arrived_at"] for row in rows}) == 3
    posts_per_minute = Counter(row["minute_start"] for row in rows)
    assert all(
        row["delay_ms"] > 0
        and row["minute_posts"] == posts_per_minute[row["minute_start"]]
        for row in rows
    )
