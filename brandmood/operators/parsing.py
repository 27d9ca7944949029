"""Parse raw messages into typed posts, and serialize posts back into messages."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    from_json,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from brandmood import schemas
from brandmood.functions.dates import (
    platform_local_date,
    parse_platform_timestamp,
    format_platform_timestamp,
)
from brandmood.functions.text import NO_LOCATION, parse_decimal_id
from brandmood.scaling.frames import compute_once

_ENVELOPE_SCHEMA = (
    f"_values array<struct<{schemas.POST_JSON}, _hash bigint>>, _flawed string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}


def with_parsed_post(df: DataFrame, body: str) -> DataFrame:
    """Parse the JSON in ``body`` into a ``post`` struct, which is null unless the JSON is exactly one well-formed object.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the body is wrapped in an array
    that ends with the body's own hash, which is parsed as the second element only if there is nothing in between.
    """
    parsed = df.select("*", _parse_as_json_array(body))
    return compute_once(parsed, post=_extract_single_value(body)).drop(
        "_values", "_flawed"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages into typed post fields, with a rejection ``reason`` for invalid ones.

    A valid post is one JSON object with a numeric id, a valid timestamp, a text and a user. JSON null counts as missing.
    An unparseable counter or user id becomes null without affecting other fields. Only rejected messages keep ``msg_value``.
    """
    return compute_once(
        with_parsed_post(messages, "msg_value"), **_id_and_timestamp_columns()
    ).select(*_parsed_columns())


def filter_valid_posts(parsed: DataFrame) -> DataFrame:
    """Filter parsed messages to valid posts."""
    return parsed.filter("reason IS NULL").drop("reason", "msg_value")


def filter_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages in the quarantine table's schema."""
    return parsed.filter("reason IS NOT NULL").select(
        *schemas.column_names(schemas.QUARANTINE)
    )


def parse_valid_posts(messages: DataFrame) -> DataFrame:
    """Return one typed row per message that contains a valid post, without deduplicating redeliveries."""
    return filter_valid_posts(parse_messages(messages))


def extract_deleted_post_id() -> Column:
    """Extract the deleted post's id from a rejected message, or null if the message is not a delete notice."""
    raw_id = try_variant_get(
        try_parse_json("msg_value"), "$.delete.status.id_str", "variant"
    )
    is_delete_notice = (col("reason") != "not_json") & (
        schema_of_variant(raw_id) == "STRING"
    )
    return when(is_delete_notice, parse_decimal_id(raw_id.cast("string")))


def posts_to_messages(posts: DataFrame) -> DataFrame:
    """Serialize stored posts that have a text and timestamp as platform JSON messages, ingested at the current time."""
    user = struct(
        col("user_id").cast("string").alias("id_str"),
        nullif("user_location", lit(NO_LOCATION)).alias("location"),
    )
    post = struct(
        col("post_id").cast("string").alias("id_str"),
        format_platform_timestamp("created_at").alias("created_at"),
        "text",
        "retweet_count",
        col("fav_count").alias("favorite_count"),
        user.alias("user"),
    )
    return posts.filter("text IS NOT NULL AND created_at IS NOT NULL").select(
        monotonically_increasing_id().alias("msg_id"),
        lit(None).cast("string").alias("msg_key"),
        to_json(post, {"ignoreNullFields": "true"}).alias("msg_value"),
        current_timestamp().alias("ingest_ts"),
    )


@cache
def _parse_as_json_array(body: str) -> Column:
    body_hash = xxhash64(body).cast("string")
    envelope = concat(
        lit('{"_values":['), body, lit(',{"_hash":'), body_hash, lit("}]}")
    )
    return inline(array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)))


@cache
def _extract_single_value(body: str) -> Column:
    is_single_value = (size("_values") == 2) & (
        get("_values", 1)["_hash"] == xxhash64(body)
    )
    # The parser marks a record as corrupt for both syntax errors and type mismatches, such as a count of "100+". A type
    # mismatch only nulls that field, so the few corrupt records are parsed again to check the syntax alone.
    is_well_formed = col("_flawed").isNull() | try_parse_json("_flawed").isNotNull()
    return when(is_single_value & is_well_formed, get("_values", 0))


@cache
def _id_and_timestamp_columns() -> dict[str, Column]:
    return {
        "post_id": parse_decimal_id(col("post.id_str")),
        "created_at": parse_platform_timestamp(col("post.created_at")),
    }


@cache
def _parsed_columns() -> tuple[Column | str, ...]:
    body = col("msg_value")
    reason = (
        when(isnull("post"), when(body.rlike(r"\S"), "not_json").otherwise("empty"))
        .when(isnull("post_id"), "bad_id")
        .when(isnull("created_at"), "bad_time")
        .when(isnull("post.text"), "no_text")
        .when(isnull("post.user"), "no_user")
    )
    return (
        "msg_id",
        "ingest_ts",
        when(reason.isNotNull(), body).alias("msg_value"),
        reason.alias("reason"),
        "post_id",
        "created_at",
        platform_local_date(col("post.created_at"), col("created_at")).alias(
            "created_date"
        ),
        "post.text",
        parse_decimal_id(col("post.quoted_status.id_str")).alias("quoted_id"),
        col("post.quoted_status.text").alias("quoted_text"),
        parse_decimal_id(col("post.user.id_str")).alias("user_id"),
        coalesce("post.user.location", lit(NO_LOCATION)).alias("user_location"),
        "post.retweet_count",
        col("post.favorite_count").alias("fav_count"),
    )
