"""Date and timestamp helpers for the platform and report form formats, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    struct,
    substring,
    timestamp_add,
    timestamp_seconds,
    to_csv,
    trunc,
    try_to_date,
    try_to_timestamp,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Platform format: 'Thu Feb 29 23:08:45 -0700 2024'. Report form format: '02/29/2024 4:05 PM'.
PLATFORM_TIME_PATTERN = (
    r"\A[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} (?!0000)\d{4}\z"
)
FORM_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}"


def parse_platform_timestamp(timestamp_str: Column) -> Column:
    """Parse a platform timestamp string, returning null if it is invalid. The weekday is not validated."""
    timestamp = try_to_timestamp(
        substring(timestamp_str, 5, 26), lit("MMM dd HH:mm:ss Z yyyy")
    )
    return when(timestamp_str.rlike(PLATFORM_TIME_PATTERN), timestamp)


def platform_local_date(timestamp_str: Column, timestamp: Column) -> Column:
    """Return the author's local date for ``timestamp``, using the UTC offset in the platform's ``timestamp_str``."""
    offset = substring(timestamp_str, 21, 5).try_cast("int")
    local_seconds = (
        unix_seconds(timestamp)
        + (offset / 100).cast("int") * HOUR
        + offset % 100 * MINUTE
    )
    return date_from_unix_date(floor(local_seconds / DAY).cast("int"))


def format_platform_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a platform string in UTC, truncated to whole seconds."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    csv_options = {"timestampNTZFormat": "EEE MMM dd HH:mm:ss '+0000' yyyy"}
    # date_format would convert through the session time zone and shift times that fall in a daylight-saving gap.
    return to_csv(struct(utc_ntz), csv_options)


def parse_form_date(date_str: Column) -> Column:
    """Parse the leading ``MM/DD/YYYY`` date of a form field, returning null if it is invalid."""
    return when(
        date_str.rlike(FORM_DATE_PATTERN),
        try_to_date(substring(date_str, 1, 10), "MM/dd/yyyy"),
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its UTC period of length ``period_seconds``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(period_seconds)))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in milliseconds, flooring each timestamp to the millisecond."""
    return unix_millis(end) - unix_millis(start)
