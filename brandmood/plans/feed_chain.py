"""End-to-end pipeline from the platform feed to the results of report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandmood.config import DEFAULT_LANGUAGE, DRAIN_TRIGGER
from brandmood.operators.classifier import Classifier
from brandmood.operators.range_reports import count_labels_in_range
from brandmood.operators.requests import filter_valid_requests
from brandmood.sources.channels import FolderChannel
from brandmood.sources.store import PostStore
from brandmood.sources.tables import Quarantine
from brandmood.streaming.collector import start_collector
from brandmood.streaming.ingest import IngestJob


def run_feed_pipeline(
    feed: DataFrame,
    classifier: Classifier,
    requests: DataFrame,
    work_dir: str,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Ingest all available data from the feed stream, then count the stored posts for each valid report request.

    The channel, store, quarantine and per-stage checkpoints are kept under ``work_dir``. When rerun with the same
    directory, each stage resumes from its checkpoint.
    """
    spark = feed.sparkSession
    channel = FolderChannel(f"{work_dir}/channel")
    store = PostStore(spark, f"{work_dir}/store")
    start_collector(
        feed,
        classifier.brands,
        channel,
        f"{work_dir}/checkpoints/collector",
        language,
        DRAIN_TRIGGER,
    )
    ingest = IngestJob(classifier, store, Quarantine(spark, f"{work_dir}/quarantine"))
    ingest.start(channel.stream(spark), f"{work_dir}/checkpoints/ingest", DRAIN_TRIGGER)
    return count_labels_in_range(filter_valid_requests(requests), store.read())
