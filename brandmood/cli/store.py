"""Commands that set up the tables, maintain the post store, and copy it to and from a database."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from brandmood import schemas
from brandmood.cli.options import (
    CHANNEL_OPTION,
    CLASSIFIER_OPTIONS,
    OUT_OPTION,
    POSTS_OPTION,
    QUARANTINE_OPTION,
    STORE_OPTION,
    Commands,
    build_classifier,
    database_options,
    optional,
    build_post_table,
    load_posts,
    required,
)
from brandmood.plans import store_upkeep
from brandmood.sources import starter_tables
from brandmood.sources.catalog import Catalog
from brandmood.sources.channels import open_channel
from brandmood.sources.editions import publish_table
from brandmood.sources.reading import open_table
from brandmood.sources.store import PostStore
from brandmood.sources.tables import Quarantine

ARCHIVE_OPTION = required("--archive", "archived messages: a folder, or a Kafka topic")

commands = Commands()


@commands.add(
    "init-tables",
    required(
        "--brands",
        "the brands to track; one named earlier wins a post that names several",
        nargs="+",
    ),
    optional(
        "--word-list",
        "text file of sentiment words, each with a tab and its valence (default: a short list)",
    ),
    OUT_OPTION,
)
def init_tables(spark: SparkSession, args: Namespace) -> None:
    """Write the brand list, lexicon and ASCII map that other jobs read from --tables."""
    catalog = Catalog(spark, args.out)
    catalog.write("brands", starter_tables.build_brand_table(spark, args.brands))
    catalog.write(
        "lexicon", starter_tables.lexicon_from_word_list(spark, args.word_list)
    )
    catalog.write("ascii_map", starter_tables.build_ascii_map(spark))


@commands.add("import-posts", POSTS_OPTION, STORE_OPTION)
def import_posts(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a new store from existing posts."""
    store = PostStore(spark, args.store)
    if not store.is_new():
        raise SystemExit(f"{args.store} holds posts already")
    store.start_with(load_posts(spark, args))


@commands.add(
    "backfill", ARCHIVE_OPTION, STORE_OPTION, QUARANTINE_OPTION, *CLASSIFIER_OPTIONS
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Classify archived messages and upsert them into the store."""
    store = PostStore(spark, args.store)
    quarantine = Quarantine(spark, args.quarantine)
    store_upkeep.backfill(
        open_channel(args.archive).read(spark),
        build_classifier(spark, args),
        store,
        quarantine,
    )


@commands.add("compact", STORE_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the stored posts, partition them by day, and print the directories that are no longer needed."""
    store = PostStore(spark, args.store)
    store_upkeep.compact(store)
    print(*store.unused_paths(), sep="\n")


@commands.add(
    "list-unused",
    required("--folder", "folder of the store, or of any one table that a job writes"),
)
def list_unused(spark: SparkSession, args: Namespace) -> None:
    """Print a table's unused subdirectories, such as those superseded just before a stream stopped."""
    print(
        *open_table(spark, args.folder, schemas.STORED_POSTS).unused_paths(), sep="\n"
    )


@commands.add("rescore", STORE_OPTION, *CLASSIFIER_OPTIONS)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore all stored posts and print the counts by old and new label."""
    rescored = store_upkeep.rescore_store(
        PostStore(spark, args.store), build_classifier(spark, args).lexicon
    )
    rescored.groupBy("old_result", "result").count().orderBy(
        "count", ascending=False
    ).show()


@commands.add("replay", POSTS_OPTION, CHANNEL_OPTION)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Republish stored posts to a message channel."""
    store_upkeep.replay(load_posts(spark, args), open_channel(args.channel))


@commands.add("to-database", POSTS_OPTION, *database_options(required))
def to_database(spark: SparkSession, args: Namespace) -> None:
    """Append posts to a database table."""
    build_post_table(spark, args).append(load_posts(spark, args))


@commands.add("from-database", OUT_OPTION, *database_options(required))
def from_database(spark: SparkSession, args: Namespace) -> None:
    """Load posts from a database into a Parquet table that batch jobs can read with --posts."""
    publish_table(build_post_table(spark, args).load(), args.out)
