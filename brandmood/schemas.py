"""Declared schemas of the tables that the jobs read and write."""

FEED_LINES = "line_id bigint, body string, received_ts timestamp"
MESSAGES = "msg_id bigint, msg_key string, msg_value string, ingest_ts timestamp"
QUARANTINE = "msg_id bigint, reason string, msg_value string, ingest_ts timestamp"

POSTS = (
    "post_id bigint, brand string, text string, result string, created_date date, sentiment_score double, "
    "retweet_count bigint, fav_count bigint, user_id bigint, user_location string, created_at timestamp"
)
# The store also records each post's source message; both columns are null for imported posts.
STORED_POSTS = f"{POSTS}, msg_id bigint, ingest_ts timestamp"

CLUSTER_POSTS = (
    "post_id bigint, brand string, topic string, user_id bigint, retweet_count bigint, fav_count bigint, "
    "sentiment_score double"
)
CLUSTER_TOPICS = "brand string, result string, topic int, topic_words string"
REPORT_REQUESTS = (
    "request_id bigint, brand_txt string, from_date string, to_date string"
)

BRANDS = "brand string, list_rank int"
LEXICON = "term string, valence double, kind string"
ASCII_MAP = "glyph string, replacement string"

# The fields of a post's JSON that the jobs use.
POST_JSON = (
    "id_str string, created_at string, text string, lang string, retweet_count bigint, favorite_count bigint, "
    "user struct<id_str string, location string>, quoted_status struct<id_str string, text string>"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string, in order. Nested structs are not supported."""
    return [column.split()[0] for column in schema.split(",")]
