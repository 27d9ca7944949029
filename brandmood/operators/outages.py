"""Outage detection for the message channel: gaps with no new posts, and the backlog delivered afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from brandmood.scaling.frames import materialize, materialize_with_sums
from brandmood.scaling.lookup import LookupTable, join_lookup
from brandmood.scaling.ranking import with_row_number

MICROS_PER_SECOND = 1_000_000
# Timestamps are equi-joined to gaps on time slots this many minimum gaps wide, so each slot overlaps only a few gaps.
GAPS_PER_SLOT = 10


def find_outages(parsed: DataFrame, min_gap_seconds: int = 60) -> DataFrame:
    """Return one row per gap longer than ``min_gap_seconds`` between first deliveries of posts.

    ``stray_messages`` counts the invalid and redelivered messages within the gap. ``backlog`` counts the posts
    created during the gap and delivered after it, and is reported with their lower median and maximum delay.
    """
    valid_id = when(isnull("reason"), col("post_id")).alias("post_id")
    timestamps = unix_micros("ingest_ts").alias("arrival"), unix_micros(
        "created_at"
    ).alias("written")
    messages = materialize(parsed.select("msg_id", valid_id, *timestamps))
    first_delivery = F.min(struct("arrival", "msg_id", "written")).alias("first")
    posts = materialize(
        messages.dropna(subset="post_id")
        .groupBy("post_id")
        .agg(first_delivery)
        .select("first.*")
    )

    gaps = materialize(_find_gaps(posts, min_gap_seconds * MICROS_PER_SECOND))
    slot_micros = GAPS_PER_SLOT * min_gap_seconds * MICROS_PER_SECOND
    gap_lookup = LookupTable(_gaps_by_slot(gaps, messages, slot_micros), ["slot"])
    gap_messages = gap_lookup.join(
        messages.withColumn("slot", _floor_to_units("arrival", slot_micros))
    )
    gap_messages = (
        gap_messages.filter("start < arrival AND arrival < end")
        .groupBy("start")
        .agg(count("*").alias("strays"))
    )
    late_posts = gap_lookup.join(
        posts.withColumn("slot", _floor_to_units("written", slot_micros))
    )
    late_posts = late_posts.filter(
        "start <= written AND written < end AND end <= arrival"
    )
    backlogs = _compute_delay_stats(
        late_posts.select(
            "start", _floor_to_units("arrival - written", 1000).alias("delay_ms")
        )
    )
    return (
        gaps.join(gap_messages, "start", "left")
        .join(backlogs, "start", "left")
        .select(
            timestamp_micros("start").alias("gap_start"),
            timestamp_micros("end").alias("gap_end"),
            _floor_to_units("end - start", 1000).alias("gap_ms"),
            zeroifnull("strays").alias("stray_messages"),
            zeroifnull("backlog").alias("backlog"),
            "median_ms",
            "max_ms",
        )
    )


def _find_gaps(posts: DataFrame, min_micros: int) -> DataFrame:
    """Find gaps longer than ``min_micros`` between consecutive arrivals.

    No such gap fits inside a time bucket of that width, so only each bucket's first and last arrival are sorted.
    """
    buckets = posts.groupBy(_floor_to_units("arrival", min_micros)).agg(
        F.min("arrival").alias("end"), F.max("arrival")
    )
    start = lag("max(arrival)").over(Window.orderBy("end"))
    return buckets.select(start.alias("start"), "end").filter(
        col("end") - col("start") > min_micros
    )


def _gaps_by_slot(gaps: DataFrame, messages: DataFrame, slot_micros: int) -> DataFrame:
    """Return candidate gaps for each ``slot`` with a message: those starting in it, plus the latest earlier gap."""
    gap_starts = gaps.select(
        _floor_to_units("start", slot_micros).alias("slot"),
        struct("start", "end").alias("gap"),
    )
    message_slots = array(
        _floor_to_units("arrival", slot_micros), _floor_to_units("written", slot_micros)
    )
    slots = messages.select(explode(message_slots).alias("slot")).dropna().distinct()
    prev_gap = F.max("gap").over(
        Window.orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        gap_starts.unionByName(slots, allowMissingColumns=True)
        .withColumn("earlier", prev_gap)
        .filter("gap IS NULL")
    )
    return gap_starts.union(forward_filled.select("slot", "earlier")).select(
        "slot", "gap.*"
    )


def _compute_delay_stats(delays: DataFrame) -> DataFrame:
    """Compute exact delay statistics per gap. Ranking is distributed, as one backlog may hold a large share of all posts."""
    delays, sums = materialize_with_sums(delays, rows=lit(1))
    gap_stats = delays.groupBy("start").agg(
        count("*").alias("backlog"), F.max("delay_ms").alias("max_ms")
    )
    ranked = with_row_number(
        delays, ["start"], [asc("delay_ms")], "place", sums["rows"]
    )
    medians = join_lookup(ranked, gap_stats, ["start"]).filter(
        "place = (backlog + 1) div 2"
    )
    return medians.selectExpr("start", "backlog", "delay_ms AS median_ms", "max_ms")


def _floor_to_units(micros: str, unit: int) -> Column:
    """Floor-divide the SQL expression ``micros`` by ``unit``, both in microseconds."""
    return expr(f"(({micros}) - pmod({micros}, {unit:d})) div {unit:d}")
