"""Commands that run the streaming jobs or read their output tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from brandmood import schemas
from brandmood.cli.options import (
    CHANNEL_OPTION,
    CLASSIFIER_OPTIONS,
    OUT_OPTION,
    POSTS_OPTION,
    QUARANTINE_OPTION,
    REQUESTS_OPTION,
    STORE_OPTION,
    TOPIC_OPTIONS,
    Commands,
    build_classifier,
    database_options,
    optional,
    build_post_table,
    load_posts,
    load_requests,
    required,
    build_topic_settings,
)
from brandmood.config import DEFAULT_LANGUAGE, TriggerSettings
from brandmood.operators.brands import BrandList
from brandmood.plans.feed_chain import run_feed_pipeline
from brandmood.sources.catalog import Catalog
from brandmood.sources.channels import open_channel, stream_feed
from brandmood.sources.editions import current_version_path, publish_table
from brandmood.sources.reading import read_table
from brandmood.sources.store import PostStore
from brandmood.sources.tables import Quarantine
from brandmood.streaming import live_tables, traffic
from brandmood.streaming.clustering import LiveClusters
from brandmood.streaming.collector import start_collector
from brandmood.streaming.dashboard import LiveDashboard
from brandmood.streaming.delay import DelayLog, throughput
from brandmood.streaming.ingest import IngestJob
from brandmood.streaming.live_topics import LiveTopics
from brandmood.streaming.withdrawals import Withdrawals

FEED_OPTIONS = (
    required("--feed", "folder in which the feed's files appear"),
    optional(
        "--text",
        "the files are text with one post per line, and not Parquet",
        action="store_true",
    ),
    optional(
        "--language", "language of the posts to collect", default=DEFAULT_LANGUAGE
    ),
)
STREAMING_OPTIONS = (
    required("--checkpoint", "folder in which the stream notes its progress"),
    optional(
        "--interval", "time between micro-batches", default=TriggerSettings().interval
    ),
    optional(
        "--drain", "stop when everything that has arrived is done", action="store_true"
    ),
    optional("--batch-limit", "most files or Kafka messages per micro-batch", type=int),
)
TRAFFIC_TABLES = {
    "posts-per-minute": traffic.PostsPerMinute,
    "latency": traffic.ArrivalLatency,
}
LIVE_TABLES = {
    "engagement": live_tables.Engagement,
    "sliding-sentiment": live_tables.SlidingSentiment,
    "latest-posts": live_tables.LatestPosts,
    "term-counts": live_tables.TermCounts,
}
STREAMED_TABLES = {
    **TRAFFIC_TABLES,
    **LIVE_TABLES,
    "daily-sentiment": live_tables.DailySentiment,
    "topics": LiveTopics,
    "clusters": LiveClusters,
}

StreamingSink = live_tables.LiveTable | LiveClusters | LiveDashboard | LiveTopics

commands = Commands()


@commands.add(
    "collect",
    *FEED_OPTIONS,
    CHANNEL_OPTION,
    required("--tables", "folder with brands.parquet"),
    *STREAMING_OPTIONS,
)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Publish the feed's posts that mention a tracked brand."""
    feed = stream_feed(spark, args.feed, args.text, args.batch_limit)
    brands = BrandList(Catalog(spark, args.tables).read("brands"))
    channel = open_channel(args.channel)
    start_collector(
        feed,
        brands,
        channel,
        args.checkpoint,
        args.language,
        _build_trigger_settings(args),
    ).awaitTermination()


@commands.add(
    "ingest",
    CHANNEL_OPTION,
    STORE_OPTION,
    QUARANTINE_OPTION,
    *CLASSIFIER_OPTIONS,
    optional("--skip-known-posts", "never store a post id twice", action="store_true"),
    optional("--delay-log", "folder in which to record when each post became readable"),
    optional(
        "--clusters",
        "folder of cluster tables that get each stored post with its topic",
    ),
    optional(
        "--earlier-clusters",
        "output of refresh-profiles, whose topics and posts new --clusters begin with",
    ),
    optional(
        "--withdrawals",
        "folder in which to keep delete notices; their posts then leave the tables",
    ),
    *database_options(optional),
    *STREAMING_OPTIONS,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Classify a channel's messages and append them to the store, mirroring to a database if --url is set."""
    clusters = _prepare_live_clusters(spark, args) if args.clusters else None
    cluster_tables = list(clusters.tables.values()) if clusters else []
    job = IngestJob(
        build_classifier(spark, args),
        PostStore(spark, args.store),
        Quarantine(spark, args.quarantine),
        args.skip_known_posts,
        delay_log=DelayLog(spark, args.delay_log) if args.delay_log else None,
        mirror=build_post_table(spark, args) if args.url else None,
        clusters=clusters,
        withdrawals=(
            Withdrawals(spark, args.withdrawals, cluster_tables)
            if args.withdrawals
            else None
        ),
    )
    job.start(
        _read_message_stream(spark, args),
        args.checkpoint,
        _build_trigger_settings(args),
    ).awaitTermination()


@commands.add(
    "feed-to-report", *FEED_OPTIONS, *CLASSIFIER_OPTIONS, REQUESTS_OPTION, OUT_OPTION
)
def feed_to_report(spark: SparkSession, args: Namespace) -> None:
    """Collect, classify and store the available feed data, then count the posts for each report request."""
    feed = stream_feed(spark, args.feed, args.text)
    counts = run_feed_pipeline(
        feed,
        build_classifier(spark, args),
        load_requests(spark, args),
        args.out,
        args.language,
    )
    publish_table(counts, f"{args.out}/counts")


@commands.add(
    "throughput",
    required("--delay-log", "folder in which the ingest job records its delays"),
    OUT_OPTION,
)
def ingest_throughput(spark: SparkSession, args: Namespace) -> None:
    """Write the ingest job's per-minute throughput and arrival-to-storage latency."""
    publish_table(throughput(DelayLog(spark, args.delay_log).delays()), args.out)


@commands.add(
    "watch",
    required("--table", "what to count", choices=TRAFFIC_TABLES),
    CHANNEL_OPTION,
    OUT_OPTION,
    *STREAMING_OPTIONS,
)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table of the channel's per-minute traffic metrics."""
    table = TRAFFIC_TABLES[args.table](spark, args.out)
    table.start(
        _read_message_stream(spark, args),
        args.checkpoint,
        _build_trigger_settings(args),
    ).awaitTermination()


@commands.add(
    "follow",
    required("--table", "what to keep", choices=LIVE_TABLES),
    CHANNEL_OPTION,
    *CLASSIFIER_OPTIONS,
    OUT_OPTION,
    *STREAMING_OPTIONS,
)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a dashboard table from the channel."""
    _run_stream(LIVE_TABLES[args.table](spark, args.out), spark, args)


@commands.add(
    "follow-daily",
    POSTS_OPTION,
    CHANNEL_OPTION,
    *CLASSIFIER_OPTIONS,
    OUT_OPTION,
    *STREAMING_OPTIONS,
)
def follow_daily(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap the daily sentiment summary from stored posts, then update it incrementally from the channel."""
    daily_sentiment = live_tables.DailySentiment(spark, args.out)
    daily_sentiment.start_with(load_posts(spark, args))
    _run_stream(daily_sentiment, spark, args)


@commands.add(
    "follow-dashboard",
    POSTS_OPTION,
    CHANNEL_OPTION,
    *CLASSIFIER_OPTIONS,
    OUT_OPTION,
    *STREAMING_OPTIONS,
)
def follow_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap the report summaries from stored posts, then update them incrementally from the channel."""
    dashboard = LiveDashboard(spark, args.out)
    dashboard.start_with(load_posts(spark, args))
    _run_stream(dashboard, spark, args)


@commands.add(
    "follow-topics",
    POSTS_OPTION,
    CHANNEL_OPTION,
    *CLASSIFIER_OPTIONS,
    OUT_OPTION,
    *STREAMING_OPTIONS,
    *TOPIC_OPTIONS,
)
def follow_topics(spark: SparkSession, args: Namespace) -> None:
    """Train initial topic models on stored posts, then update them incrementally from the channel."""
    topics = LiveTopics(spark, args.out, build_topic_settings(args))
    topics.start_with(load_posts(spark, args))
    _run_stream(topics, spark, args)


@commands.add(
    "assign-topics",
    required("--words", "table of topic words"),
    CHANNEL_OPTION,
    *CLASSIFIER_OPTIONS,
    OUT_OPTION,
    *STREAMING_OPTIONS,
)
def assign_topics(spark: SparkSession, args: Namespace) -> None:
    """Assign incoming posts to stored topics by word overlap. Changing the topics requires a new --out."""
    clusters = LiveClusters(spark, args.out)
    clusters.start_with(read_table(spark, args.words, schemas.CLUSTER_TOPICS))
    _run_stream(clusters, spark, args)


@commands.add(
    "snapshot",
    required("--table", "what the stream keeps", choices=STREAMED_TABLES),
    required("--folder", "folder that the stream writes to"),
    OUT_OPTION,
)
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Export a snapshot of a streaming output table as plain Parquet for other tools."""
    publish_table(STREAMED_TABLES[args.table](spark, args.folder).read(), args.out)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_channel(args.channel, args.batch_limit).stream(spark)


def _build_trigger_settings(args: Namespace) -> TriggerSettings:
    return TriggerSettings(args.interval, args.drain)


def _prepare_live_clusters(spark: SparkSession, args: Namespace) -> LiveClusters:
    clusters = LiveClusters(spark, args.clusters)
    if args.earlier_clusters:
        seed_catalog = Catalog(
            spark, current_version_path(spark, args.earlier_clusters)
        )
        clusters.start_with(seed_catalog.topic_words(), seed_catalog.cluster_tables())
    if clusters.is_new():
        raise SystemExit(f"{args.clusters} has no topics yet; give --earlier-clusters")
    return clusters


def _run_stream(sink: StreamingSink, spark: SparkSession, args: Namespace) -> None:
    sink.start(
        _read_message_stream(spark, args),
        build_classifier(spark, args),
        args.checkpoint,
        _build_trigger_settings(args),
    ).awaitTermination()
