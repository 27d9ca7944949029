"""DuckDB SQL equivalents of the final output tables of ``brandmood.queries.streams``."""

from brandmood.queries.clusters_sql import (
    BRAND_PROFILE,
    CLUSTER_UNION,
    STORED_TOPIC_WORDS,
)
from brandmood.queries.ingest_sql import (
    ASCII_TEXT,
    MATCHED_POSTS,
    POST_SENTIMENT,
    VALID_POSTS,
)
from brandmood.queries.reports_sql import RANGE_COUNTS, RANGE_REPORT
from brandmood.queries.words_sql import TOKENS

LABELLED_MESSAGES = f"""
    SELECT * FROM ({MATCHED_POSTS}) JOIN ({POST_SENTIMENT}) USING (msg_id, post_id) WHERE brand IS NOT NULL
"""

CLASSIFIED_MESSAGES = f"""
    SELECT post.* REPLACE (ascii_text AS text) FROM ({LABELLED_MESSAGES}) post JOIN ({ASCII_TEXT}) USING (msg_id)
"""

COLLECT_AND_PUBLISH = """
    SELECT line_id, 'Brands' AS channel, body AS msg_value
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS post FROM feed_lines)
    WHERE (post ->> '$.lang') = 'en' AND EXISTS (
        FROM brands
        WHERE contains(lower(post ->> '$.text'), lower(brand))
           OR contains(lower(post ->> '$.quoted_status.text'), lower(brand))
    )
"""

STREAM_CLASSIFY_STORE = f"""
    SELECT msg_id, post_id, brand, text, result, created_date, created_at, score, user_id, user_location,
           retweet_count, fav_count
    FROM ({CLASSIFIED_MESSAGES})
"""

STREAM_DEDUP_POSTS = f"""
    SELECT post_id, msg_id, brand, text, result, created_date
    FROM ({CLASSIFIED_MESSAGES}) ANTI JOIN posts USING (post_id)
    QUALIFY msg_id = min(msg_id) OVER (PARTITION BY post_id)
"""

FEED_TO_RANGE_COUNTS = f"""
    WITH messages AS (SELECT line_id AS msg_id, msg_value, NULL AS ingest_ts FROM ({COLLECT_AND_PUBLISH})),
    stored AS ({LABELLED_MESSAGES})
    SELECT * EXCLUDE (from_day, to_day) FROM ({RANGE_COUNTS})
"""

STREAM_POSTS_PER_MINUTE = f"""
    SELECT date_trunc('minute', created_at) AS minute_start, count(*) AS deliveries,
           count(*) FILTER (epoch_us(ingest_ts) - epoch_us(created_at) > 60000000) AS late
    FROM ({VALID_POSTS}) GROUP BY ALL
"""

STREAM_LATENCY = f"""
    WITH delays AS (
        SELECT msg_id, floor((epoch_us(ingest_ts) - epoch_us(created_at)) / 1000)::BIGINT AS ms FROM ({VALID_POSTS})
    )
    SELECT date_trunc('minute', ingest_ts) AS minute_start, count(*) AS received, count(ms) AS valid, min(ms) AS min_ms,
           max(ms) AS max_ms, avg(ms) AS avg_ms
    FROM messages LEFT JOIN delays USING (msg_id) GROUP BY ALL
"""

STREAM_UPSERT_ENGAGEMENT = f"""
    SELECT post_id, brand, retweet_count, fav_count, count(*) OVER post AS deliveries,
           min(ingest_ts) OVER post AS first_seen, max(ingest_ts) OVER post AS last_seen
    FROM ({MATCHED_POSTS}) WHERE brand IS NOT NULL WINDOW post AS (PARTITION BY post_id)
    QUALIFY row_number() OVER (post ORDER BY ingest_ts DESC, msg_id DESC) = 1
"""

STREAM_DAILY_SENTIMENT = f"""
    SELECT brand, created_date, result, count(*) AS num_posts, count(msg_id) AS from_stream, avg(score) AS avg_score
    FROM (
        SELECT brand, created_date, result, score, msg_id FROM ({LABELLED_MESSAGES})
        UNION ALL SELECT brand, created_date, result, sentiment_score, NULL FROM posts
    )
    WHERE result IN ('neg', 'neu', 'pos') GROUP BY ALL
"""

STREAM_SLIDING_SENTIMENT = f"""
    SELECT brand, to_timestamp((floor(epoch(created_at) / 600) - steps_back) * 600) AS window_start,
           count(*) AS num_posts, count(*) FILTER (result = 'neg') AS neg, count(*) FILTER (result = 'pos') AS pos,
           neg / num_posts AS neg_share, avg(score) AS avg_score
    FROM (SELECT *, unnest(range(6)) AS steps_back FROM ({LABELLED_MESSAGES})) GROUP BY brand, window_start
"""

STREAM_LATEST_POSTS = f"""
    SELECT brand, result, (row_number() OVER (PARTITION BY brand, result ORDER BY post_id DESC))::INTEGER AS recency,
           post_id, arg_min(text, msg_id) AS text
    FROM ({LABELLED_MESSAGES}) GROUP BY brand, result, post_id QUALIFY recency <= 3
"""

STREAM_TERM_COUNTS = f"""
    SELECT brand, result, term, count(*) AS occurrences, count(DISTINCT msg_id) AS num_posts,
           min(ingest_ts) AS first_seen
    FROM (SELECT *, unnest({TOKENS}) AS term FROM ({CLASSIFIED_MESSAGES})) GROUP BY ALL
"""

STREAM_TOPIC_ASSIGN = f"""
    WITH candidates AS (
        SELECT msg_id, post_id, brand, result, topic,
               len(list_filter({TOKENS}, lambda token: list_contains(words, token)))::INTEGER AS hits
        FROM ({CLASSIFIED_MESSAGES}) LEFT JOIN ({STORED_TOPIC_WORDS}) USING (brand, result)
    )
    SELECT msg_id, post_id, brand, result, IF(hits > 0, topic, NULL) AS topic, hits
    FROM candidates QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY hits DESC, candidates.topic) = 1
"""

# Table names are schema-qualified so that a query can shadow them with CTEs that hold the updated tables.
UPDATED_STORE = f"""
    FROM main.posts UNION ALL BY NAME SELECT * EXCLUDE (score), score AS sentiment_score FROM ({STREAM_CLASSIFY_STORE})
"""
UPDATED_CLUSTER_TABLES = ", ".join(
    f"{label}_posts AS (FROM main.{label}_posts UNION ALL BY NAME"
    f" SELECT * EXCLUDE (result) FROM assigned WHERE result = '{label}')"
    for label in ("neg", "neu", "pos")
)

LIVE_BRAND_PROFILES = f"""
    WITH posts AS MATERIALIZED ({UPDATED_STORE}), assigned AS MATERIALIZED (
        SELECT post_id, brand, result, topic::VARCHAR AS topic, user_id, retweet_count, fav_count, sentiment_score
        FROM posts JOIN ({STREAM_TOPIC_ASSIGN}) USING (msg_id, post_id, brand, result)
    ), {UPDATED_CLUSTER_TABLES}
    SELECT brand, (SELECT count(*) FROM assigned WHERE brand = profile.brand) AS from_stream,
           (SELECT count(*) FROM assigned WHERE brand = profile.brand AND topic IS NULL) AS unclustered,
           * EXCLUDE (brand)
    FROM ({BRAND_PROFILE}) profile
"""

LIVE_RANGE_REPORT = f"""
    WITH posts AS MATERIALIZED ({UPDATED_STORE})
    SELECT request_id, brand, from_day, to_day, neg, neu, pos,
           (SELECT count(msg_id) FROM posts WHERE brand = answer.brand AND created_date BETWEEN from_day AND to_day)
               AS from_stream,
           latest_neg, latest_neu, latest_pos
    FROM ({RANGE_REPORT}) answer
"""

RELATIONAL_BRAND_REPORT = f"""
    SELECT brand, result, count(post_id) AS num_posts, coalesce(sum(length(text)), 0)::BIGINT AS text_chars,
           min(created_date) AS first_date, max(created_date) AS last_date, max(post_id) AS latest_id
    FROM (SELECT brand, unnest(['neg', 'neu', 'pos']) AS result FROM brands)
    LEFT JOIN ({STREAM_CLASSIFY_STORE}) USING (brand, result) GROUP BY ALL
"""

STREAM_APPLY_DELETES = f"""
    WITH named AS (
        SELECT ingest_ts, CASE WHEN json_valid(msg_value) THEN msg_value END -> '$.delete.status.id_str' AS id
        FROM messages
    ), notices AS (
        SELECT try_cast(id ->> '$' AS BIGINT) AS post_id, min(ingest_ts) AS deleted_at FROM named
        WHERE json_type(id) = 'VARCHAR' AND regexp_full_match(id ->> '$', '[0-9]+') AND post_id IS NOT NULL GROUP BY ALL
    ), held AS (
        SELECT post_id, true AS in_store FROM ({UPDATED_STORE}) UNION ALL SELECT post_id, false FROM ({CLUSTER_UNION})
    )
    SELECT post_id, count(*) FILTER (in_store AND deleted_at IS NULL) AS store_rows,
           count(*) FILTER (NOT in_store AND deleted_at IS NULL) AS cluster_rows, deleted_at
    FROM held FULL JOIN notices USING (post_id) GROUP BY post_id, deleted_at
"""
