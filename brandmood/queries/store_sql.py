"""DuckDB SQL equivalents of the queries in ``brandmood.queries.store``."""

from brandmood.queries.ingest_sql import TEXT_SCORES
from brandmood.queries.streams_sql import CLASSIFIED_MESSAGES

COMPACT_POST_STORE = """
    SELECT *, count(*) OVER (PARTITION BY post_id) AS copies FROM posts
    QUALIFY row_number() OVER (
        PARTITION BY post_id
        ORDER BY retweet_count DESC NULLS LAST, fav_count DESC NULLS LAST, brand DESC, text DESC NULLS LAST,
                 result DESC NULLS LAST, created_date DESC, sentiment_score DESC NULLS LAST, user_id DESC NULLS LAST,
                 user_location DESC NULLS LAST, created_at DESC NULLS LAST
    ) = 1
"""

BACKFILL_MERGE_POSTS = f"""
    WITH stored AS ({COMPACT_POST_STORE}), incoming AS (
        FROM ({CLASSIFIED_MESSAGES})
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingest_ts DESC, msg_id DESC) = 1
    )
    SELECT post_id, IF(msg_id IS NULL, 'kept', 'updated') AS action, stored.brand, stored.text, stored.result,
           stored.created_date, sentiment_score AS score,
           coalesce(incoming.retweet_count, stored.retweet_count) AS retweet_count,
           coalesce(incoming.fav_count, stored.fav_count) AS fav_count
    FROM stored LEFT JOIN incoming USING (post_id)
    UNION ALL
    SELECT post_id, 'inserted', brand, text, result, created_date, score, retweet_count, fav_count
    FROM incoming ANTI JOIN stored USING (post_id)
"""

RESCORE_STORED_POSTS = f"""
    WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM posts), rescored AS (
        SELECT post_id, brand, texts.result AS old_result, IF(text IS NULL, sentiment_score, fresh.score) AS score,
               IF(text IS NULL, texts.result, fresh.result) AS result
        FROM texts JOIN ({TEXT_SCORES}) fresh USING (id)
    )
    SELECT *, result IS DISTINCT FROM old_result AS changed FROM rescored
"""

RELATIONAL_STORE_LOAD = "SELECT post_id, brand, text, result, created_date FROM posts"
