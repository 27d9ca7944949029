"""Maintenance jobs for the post store. Store updates are atomic, so each job is safe to interrupt and rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandmood.operators.classifier import Classifier, select_store_columns
from brandmood.operators.parsing import (
    filter_valid_posts,
    posts_to_messages,
    filter_rejected_messages,
)
from brandmood.operators.sentiment import Lexicon, rescore
from brandmood.operators.versions import deduplicate_posts, upsert_posts
from brandmood.scaling.frames import materialize
from brandmood.sources.channels import Channel
from brandmood.sources.store import PostStore
from brandmood.sources.tables import Quarantine


def compact(store: PostStore) -> DataFrame:
    """Deduplicate the store and partition it by day. Returns the rewritten rows with their ``copies`` count."""
    return store.merge_posts(deduplicate_posts)


def rescore_store(store: PostStore, lexicon: Lexicon) -> DataFrame:
    """Recompute the score and label of every stored post. Returns the store's rows with their ``old_result``."""
    return store.update_rows(lambda posts: rescore(posts, lexicon))


def backfill(
    archive: DataFrame, classifier: Classifier, store: PostStore, quarantine: Quarantine
) -> DataFrame:
    """Classify archived messages and upsert them into the store. Returns the rewritten rows with the ``action``."""
    triaged = materialize(classifier.triage(archive))
    quarantine_messages(triaged, quarantine)
    incoming = select_store_columns(filter_valid_posts(triaged))
    return store.merge_posts(lambda stored: upsert_posts(stored, incoming), incoming)


def quarantine_messages(parsed: DataFrame, quarantine: Quarantine) -> None:
    """Append rejected messages to the quarantine, skipping any that are already quarantined."""
    quarantine.append(
        filter_rejected_messages(parsed).join(
            quarantine.read(), ["msg_id", "ingest_ts"], "anti"
        )
    )


def replay(posts: DataFrame, channel: Channel) -> None:
    """Publish stored posts as platform messages so that the classifier reprocesses them."""
    channel.publish(posts_to_messages(posts))
