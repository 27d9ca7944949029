"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from brandmood.config import DEFAULT_CHANNEL, DRAIN_TRIGGER
from brandmood.operators.classifier import Classifier
from brandmood.plans.feed_chain import run_feed_pipeline
from brandmood.plans.load_trial import run_load_trial
from brandmood.plans.reporting import answer_forms, database_report, read_profiles
from brandmood.queries.store import copy_of_store
from brandmood.scaling.frames import materialize
from brandmood.scaling.lookup import join_lookup
from brandmood.session import new_work_dir
from brandmood.sources.catalog import Catalog
from brandmood.sources.channels import FolderChannel
from brandmood.sources.database import PostTable, in_process_database
from brandmood.sources.store import PostStore
from brandmood.sources.tables import Quarantine
from brandmood.streaming.clustering import LiveClusters
from brandmood.streaming.collector import start_collector
from brandmood.streaming.dashboard import LiveDashboard
from brandmood.streaming.delay import throughput
from brandmood.streaming.ingest import IngestJob
from brandmood.streaming.live_tables import (
    DailySentiment,
    Engagement,
    LatestPosts,
    LiveTable,
    SlidingSentiment,
    TermCounts,
)
from brandmood.streaming.live_topics import LiveTopics
from brandmood.streaming.traffic import ArrivalLatency, MinuteTable, PostsPerMinute
from brandmood.streaming.withdrawals import Withdrawals


def _run_ingest_job(tables: Catalog, store: PostStore, **options: object) -> None:
    spark = tables.spark
    job = IngestJob(
        Classifier(tables),
        store,
        Quarantine(spark, new_work_dir(spark, "quarantine")),
        **options,
    )
    job.start(
        tables.stream("messages"), new_work_dir(spark, "checkpoint"), DRAIN_TRIGGER
    )


def _run_minute_table(tables: Catalog, table: MinuteTable) -> DataFrame:
    table.start(
        tables.stream("messages"),
        new_work_dir(tables.spark, "checkpoint"),
        DRAIN_TRIGGER,
    )
    return table.read()


def _run_live_table(
    tables: Catalog, table: LiveTable | LiveClusters | LiveTopics
) -> DataFrame:
    messages = tables.stream("messages")
    table.start(
        messages,
        Classifier(tables),
        new_work_dir(tables.spark, "checkpoint"),
        DRAIN_TRIGGER,
    )
    return table.read()


def collect_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines published by the collector: English posts that mention a tracked brand."""
    tables = Catalog(spark, data_dir)
    work_dir = new_work_dir(spark, "collector")
    feed = tables.stream("feed_lines")
    channel = FolderChannel(f"{work_dir}/{DEFAULT_CHANNEL}")
    start_collector(
        feed,
        Classifier(tables).brands,
        channel,
        f"{work_dir}/checkpoint",
        pace=DRAIN_TRIGGER,
    )
    published = channel.read(spark).withColumnRenamed("msg_id", "line_id")
    return published.select(
        "line_id", lit(DEFAULT_CHANNEL).alias("channel"), "msg_value"
    )


def stream_classify_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages into an empty store and return the classified posts."""
    store = PostStore(spark, new_work_dir(spark, "store"))
    _run_ingest_job(Catalog(spark, data_dir), store)
    post_cols = (
        "post_id",
        "brand",
        "text",
        "result",
        "created_date",
        "created_at",
        "sentiment_score AS score",
    )
    return store.read().selectExpr(
        "msg_id", *post_cols, "user_id", "user_location", "retweet_count", "fav_count"
    )


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that the ingest job adds to the existing store when deduplicating by post ID."""
    tables = Catalog(spark, data_dir)
    store = copy_of_store(tables)
    _run_ingest_job(tables, store, skip_known_posts=True)
    new_posts = store.read().filter("msg_id IS NOT NULL")
    return new_posts.select(
        "post_id", "msg_id", "brand", "text", "result", "created_date"
    )


def stream_end_to_end_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-to-end ingest latency of each replayed post, with the throughput for that minute."""
    tables = Catalog(spark, data_dir)
    work_dir = new_work_dir(spark, "load-trial")
    delays = run_load_trial(tables.read("messages"), Classifier(tables), work_dir)
    with_throughput = join_lookup(delays, throughput(delays), ["minute_start"])
    return with_throughput.select(
        *delays.columns, "minute_posts", "minute_avg_ms", "minute_max_ms"
    )


def feed_to_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a store from the raw feed and return post counts by label for each valid report request."""
    tables = Catalog(spark, data_dir)
    feed = tables.stream("feed_lines")
    requests = tables.read("report_requests")
    counts = run_feed_pipeline(
        feed, Classifier(tables), requests, new_work_dir(spark, "feed-chain")
    )
    return counts.drop("from_day", "to_day")


def stream_posts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and late arrivals per minute of event time."""
    return _run_minute_table(
        Catalog(spark, data_dir),
        PostsPerMinute(spark, new_work_dir(spark, "posts-per-minute")),
    )


def stream_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and arrival latency per minute of ingestion time."""
    return _run_minute_table(
        Catalog(spark, data_dir), ArrivalLatency(spark, new_work_dir(spark, "latency"))
    )


def stream_upsert_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post with its latest share and like counts."""
    return _run_live_table(
        Catalog(spark, data_dir), Engagement(spark, new_work_dir(spark, "engagement"))
    )


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts by brand and label, bootstrapped from the store and updated from the stream."""
    tables = Catalog(spark, data_dir)
    daily = DailySentiment(spark, new_work_dir(spark, "daily-sentiment"))
    daily.start_with(tables.read("posts"))
    return _run_live_table(tables, daily)


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per brand over a one-hour window that slides every ten minutes."""
    return _run_live_table(
        Catalog(spark, data_dir),
        SlidingSentiment(spark, new_work_dir(spark, "sliding-sentiment")),
    )


def stream_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest streamed posts for each brand and label."""
    return _run_live_table(
        Catalog(spark, data_dir),
        LatestPosts(spark, new_work_dir(spark, "latest-posts")),
    )


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms in streamed posts by brand and label."""
    return _run_live_table(
        Catalog(spark, data_dir), TermCounts(spark, new_work_dir(spark, "term-counts"))
    )


def stream_topic_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed post to the stored topic that matches the most of its tokens."""
    tables = Catalog(spark, data_dir)
    clusters = LiveClusters(spark, new_work_dir(spark, "clusters"))
    clusters.start_with(tables.topic_words())
    return _run_live_table(tables, clusters).select(
        "msg_id", "post_id", "brand", "result", "topic", "hits"
    )


def stream_topic_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train topic models on the store, update them incrementally from the stream and return their weights."""
    tables = Catalog(spark, data_dir)
    topics = LiveTopics(spark, new_work_dir(spark, "live-topics"))
    topics.start_with(tables.read("posts"))
    return _run_live_table(tables, topics)


def live_brand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's profile after ingesting the stream into the store and the cluster tables."""
    tables = Catalog(spark, data_dir)
    clusters = LiveClusters(spark, new_work_dir(spark, "clusters"))
    store = copy_of_store(tables)
    clusters.start_with(tables.topic_words(), tables.cluster_tables())
    _run_ingest_job(tables, store, clusters=clusters)
    profiles = clusters.streamed_counts().join(
        read_profiles(store.read(), clusters), "brand", "right"
    )
    return profiles.fillna(0, ["from_stream", "unclustered"])


def live_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report per valid request, using summaries bootstrapped from the store and updated from the stream."""
    tables = Catalog(spark, data_dir)
    dashboard = LiveDashboard(spark, new_work_dir(spark, "dashboard"))
    dashboard.start_with(tables.read("posts"))
    dashboard.start(
        tables.stream("messages"),
        Classifier(tables),
        new_work_dir(spark, "checkpoint"),
        DRAIN_TRIGGER,
    )
    return answer_forms(
        tables.read("report_requests"),
        dashboard.summaries(),
        new_work_dir(spark, "answers"),
    )


def relational_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror ingested posts to an in-process relational database and return metrics by brand and label."""
    tables = Catalog(spark, data_dir)
    with in_process_database(spark) as database:
        mirror = PostTable(spark, database, "posts")
        mirror.create()
        _run_ingest_job(
            tables, PostStore(spark, new_work_dir(spark, "store")), mirror=mirror
        )
        return materialize(database_report(mirror, tables.read("brands")))


def stream_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's rows in the store and the cluster tables after applying delete events."""
    tables = Catalog(spark, data_dir)
    clusters = LiveClusters(spark, new_work_dir(spark, "clusters"))
    store = copy_of_store(tables)
    for label, posts in tables.cluster_tables().items():
        clusters.tables[label].start_with(posts)
    deletes = Withdrawals(
        spark, new_work_dir(spark, "withdrawals"), list(clusters.tables.values())
    )
    _run_ingest_job(tables, store, withdrawals=deletes)
    post_records = (
        store.read()
        .selectExpr("post_id", "1 AS in_store")
        .unionByName(
            clusters.read().selectExpr("post_id", "1 AS in_clusters"),
            allowMissingColumns=True,
        )
        .unionByName(deletes.read(), allowMissingColumns=True)
    )
    return post_records.groupBy("post_id").agg(
        count("in_store").alias("store_rows"),
        count("in_clusters").alias("cluster_rows"),
        F.min("deleted_at").alias("deleted_at"),
    )
