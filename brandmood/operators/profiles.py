"""Build brand profiles and serialize them as JSON documents for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, struct, to_json

from brandmood.operators.clusters import list_clusters
from brandmood.operators.summaries import compute_brand_totals
from brandmood.scaling.ranking import collect_ordered_list

CLUSTER_FIELDS = (
    "cluster_id",
    "num_posts",
    "num_users",
    "retweets",
    "favs",
    "avg_score",
    "words",
)

# Maps profile columns to the dashboard's field names.
DASHBOARD_DOCUMENT = """
    struct(
        brand,
        total_posts AS total_num_tweets,
        total_retweets AS total_retweet_cnt,
        total_favs AS total_fav_cnt,
        avg_score AS total_avg_sentiment_score,
        pos_count AS pos_tweet_count,
        pos_avg AS pos_sentiment_avg,
        neu_count AS neutral_tweets_cnt,
        neu_avg AS neu_sentiment_avg,
        neg_count AS neg_tweets_cnt,
        neg_avg AS neg_sentiment_avg,
        zip_with(clusters, sample_ids, (cluster, ids) -> struct(
            cluster.cluster_id AS id,
            cluster.num_posts AS num_tweets,
            cluster.num_users AS num_users,
            cluster.retweets AS num_retweet,
            cluster.favs AS favorite_count,
            cluster.avg_score AS senti_score,
            ids AS tweet_ids,
            cluster.words AS topics
        )) AS clusters
    )
"""


def build_profiles(
    posts: DataFrame, cluster_posts: DataFrame, cluster_topics: DataFrame
) -> DataFrame:
    """Join ``compute_brand_totals`` with each brand's ``clusters`` and their ``sample_ids``, both in listing order."""
    totals = compute_brand_totals(posts)
    clusters = (
        list_clusters(cluster_posts, cluster_topics)
        .groupBy("brand")
        .agg(
            collect_ordered_list("list_pos", struct(*CLUSTER_FIELDS)).alias("clusters"),
            collect_ordered_list("list_pos", col("sample_ids")).alias("sample_ids"),
        )
    )
    array_columns = [
        coalesce(name, array()).alias(name) for name in ("clusters", "sample_ids")
    ]
    return totals.join(clusters, "brand", "left").select(
        *totals.columns, *array_columns
    )


def profiles_to_json(profiles: DataFrame) -> DataFrame:
    """Serialize each profile as a single-line JSON ``document``, including null fields."""
    return profiles.select(
        to_json(expr(DASHBOARD_DOCUMENT), {"ignoreNullFields": "false"}).alias(
            "document"
        )
    )
