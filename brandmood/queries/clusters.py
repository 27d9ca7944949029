"""Queries on the published clusters, and the brand profiles built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandmood.operators import cluster_words, clusters
from brandmood.plans.reporting import export_profiles, read_profiles
from brandmood.session import new_work_dir
from brandmood.sources.catalog import Catalog
from brandmood.sources.editions import publish_table


def _load_cluster_posts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    tables = Catalog(spark, data_dir)
    return clusters.union_cluster_tables(tables.cluster_tables()), tables


def cluster_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the union of the three cluster tables, with integer topic ids."""
    cluster_posts, _ = _load_cluster_posts(spark, data_dir)
    return publish_table(cluster_posts, new_work_dir(spark, "cluster-posts"))


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count, distinct author count, engagement and mean score of each cluster."""
    cluster_posts, _ = _load_cluster_posts(spark, data_dir)
    return clusters.compute_cluster_metrics(cluster_posts)


def approx_cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per cluster, per brand and label, and per brand."""
    cluster_posts, _ = _load_cluster_posts(spark, data_dir)
    return clusters.estimate_distinct_authors(cluster_posts)


def cluster_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each brand's clusters, numbered and ordered as in its profile, with topic words and three sample posts."""
    cluster_posts, tables = _load_cluster_posts(spark, data_dir)
    return clusters.list_clusters(cluster_posts, tables.read("cluster_topics"))


def cluster_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cluster tables with the store, returning unassigned, orphaned, mismatched or duplicated posts."""
    cluster_posts, tables = _load_cluster_posts(spark, data_dir)
    return clusters.audit_cluster_assignments(cluster_posts, tables.read("posts"))


def topic_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly size of each cluster."""
    cluster_posts, tables = _load_cluster_posts(spark, data_dir)
    return clusters.weekly_cluster_sizes(cluster_posts, tables.read("posts"))


def topic_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in each cluster that contain each of its topic words."""
    cluster_posts, tables = _load_cluster_posts(spark, data_dir)
    return cluster_words.word_usage(
        cluster_posts, tables.read("cluster_topics"), tables.read("posts")
    )


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored topic's coherence from word co-occurrence in the posts of its brand and label."""
    tables = Catalog(spark, data_dir)
    return cluster_words.coherence(tables.read("cluster_topics"), tables.read("posts"))


def brand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's totals, count and mean score per label, and clusters with topic words and sample posts."""
    tables = Catalog(spark, data_dir)
    return read_profiles(tables.read("posts"), tables)


def brand_profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each brand's profile as the JSON document that the dashboard reads."""
    documents = export_profiles(
        brand_profile(spark, data_dir), new_work_dir(spark, "profiles")
    )
    summary_schema = (
        "brand string, total_num_tweets bigint, clusters array<struct<id: int>>"
    )
    return documents.selectExpr(
        f"from_json(document, '{summary_schema}') AS outline", "document"
    ).selectExpr(
        "outline.brand",
        "outline.total_num_tweets AS total_posts",
        "size(outline.clusters) AS num_clusters",
        "document",
    )
