"""Parse and validate report requests, and aggregate daily metrics over their date ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, col, explode, floor, lit, unix_date, when

from brandmood.functions.dates import parse_form_date
from brandmood.scaling.lookup import join_lookup

RANGE_KEYS = ("brand", "from_day", "to_day")
SPAN_KEYS = ("brand", "length", "span")
# Dates are bucketed into spans of 1, 2, 4, ... days; two of the longest reach from 1970 to the min or max supported date.
SPAN_LENGTHS = [2**level for level in range(22)]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's raw ``brand``, parsed ``from_day`` and ``to_day``, and ``status`` (``ok`` or an error code)."""
    brand, from_day, to_day = map(col, RANGE_KEYS)
    status = (
        when(brand.isNull() | (brand == ""), "no_brand")
        .when(from_day.isNull(), "bad_from")
        .when(to_day.isNull(), "bad_to")
        .when(from_day > to_day, "reversed")
        .otherwise("ok")
    )
    return requests.select(
        "request_id",
        col("brand_txt").alias("brand"),
        parse_form_date(col("from_date")).alias("from_day"),
        parse_form_date(col("to_date")).alias("to_day"),
    ).withColumn("status", status)


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass validation."""
    return validate_requests(requests).filter("status = 'ok'").drop("status")


def aggregate_date_ranges(
    requests: DataFrame,
    daily_metrics: DataFrame,
    combine: Sequence[Column],
    finish: Sequence[Column | str],
) -> DataFrame:
    """Aggregate metrics for each request's brand over its inclusive date range, or return nulls if there is no data.

    A range join would pair every request with every day in its range. Instead, days are pre-aggregated into
    power-of-two spans (dyadic intervals), each distinct range is split into a few such spans, and the two are
    equi-joined. A century-long range then costs about as much as a month-long one.

    Args:
        requests: rows with the ``RANGE_KEYS`` columns.
        daily_metrics: one row of metrics per ``brand`` and ``created_date``.
        combine: aggregate expressions that merge those metrics, preserving their column names.
        finish: output columns to select from the merged metrics.
    """
    span_index = floor(unix_date("created_date") / col("length"))
    span_metrics = (
        _explode_span_lengths(daily_metrics)
        .withColumn("span", span_index)
        .groupBy(*SPAN_KEYS)
        .agg(*combine)
    )
    requested_spans = _split_into_spans(requests.select(*RANGE_KEYS).distinct())
    range_metrics = (
        join_lookup(requested_spans, span_metrics, SPAN_KEYS)
        .groupBy(*RANGE_KEYS)
        .agg(*combine)
    )
    return join_lookup(
        requests, range_metrics.select(*RANGE_KEYS, *finish), RANGE_KEYS, "left"
    )


def _split_into_spans(ranges: DataFrame) -> DataFrame:
    """Split each date range into non-overlapping spans, one row per span.

    For a given length, spans ``first`` through ``last`` are fully contained in the range. The next length covers
    them in pairs starting at an even index, which leaves at most one span at either end.
    """
    bounds = {
        "first": ceil(unix_date("from_day") / col("length")),
        "last": floor((unix_date("to_day") + 1) / col("length")) - 1,
    }
    first, last = map(col, bounds)
    boundary_spans = array(when(first % 2 != 0, first), when(last % 2 == 0, last))
    contained = _explode_span_lengths(ranges).withColumns(bounds).filter(first <= last)
    return contained.select(
        *RANGE_KEYS, "length", explode(boundary_spans).alias("span")
    ).filter("span IS NOT NULL")


def _explode_span_lengths(df: DataFrame) -> DataFrame:
    return df.withColumn("length", explode(lit(SPAN_LENGTHS)))
