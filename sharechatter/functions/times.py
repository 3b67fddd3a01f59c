"""Timestamp parsing, formatting and bucketing. All functions are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    regexp_replace,
    substr,
    substring_index,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

EXCHANGE_ZONE = "Australia/Sydney"

_CREATED_AT_PATTERN = (
    r"^[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}\z"
)
_ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_UTC_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_LOCAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"

# Valid range of epoch seconds: the start of year 1 to the end of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def parse_created_at(text: Column) -> Column:
    """Read ``Mon Jun 27 01:02:03 +0000 2022``. The weekday is ignored; any other form gives null."""
    without_weekday = substr(text, lit(5))
    return when(
        text.rlike(_CREATED_AT_PATTERN),
        try_to_timestamp(without_weekday, lit("MMM dd HH:mm:ss Z yyyy")),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset. Values with neither are ambiguous and return null."""
    with_seconds = regexp_replace(
        translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    return when(text.rlike(_ISO_TIME_PATTERN), with_seconds.try_cast("timestamp"))


def parse_utc_time(text: Column) -> Column:
    """Read ``2022-06-27 01:02:03`` as UTC; any other form or an impossible date gives null."""
    return when(
        text.rlike(_UTC_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_local_time(text: Column, zone: str) -> Column:
    """Read ``2022-06-28 10:00:00.25`` as a clock in ``zone`` showed it.

    Any other form gives null, and so does a time that the clock never showed or showed twice.
    """
    timestamp = when(
        text.rlike(_LOCAL_TIME_PATTERN),
        concat(text, lit(f" {zone}")).try_cast("timestamp"),
    )
    local_time = to_local_time(timestamp, zone)

    def local_time_after(micros: Column | int) -> Column:
        return to_local_time(timestamp_micros(unix_micros(timestamp) + micros), zone)

    # Spark resolves an ambiguous time to its first occurrence. The second is later by that day's drop in UTC offset.
    micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
    overlap_micros = micros_per_day - timestamp_diff(
        "MICROSECOND", local_time, local_time_after(micros_per_day)
    )
    is_ambiguous = (overlap_micros > 0) & (
        local_time_after(overlap_micros) == local_time
    )
    return when(
        (local_time == text.try_cast("timestamp_ntz")) & ~is_ambiguous, timestamp
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Returns null outside the years 1 to 9999."""
    return timestamp_seconds(
        when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    )


def to_local_time(timestamp: Column, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    utc_time = expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
        "INTERVAL '0.000001' SECOND"
    ) * unix_micros(timestamp)
    return (
        utc_time if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc_time)
    )


def format_utc_time(timestamp: Column, fraction: bool = False) -> Column:
    """Write ``2022-06-27 01:02:03`` in UTC, with six fraction digits if asked."""
    without_fraction = substring_index(to_local_time(timestamp).cast("string"), ".", 1)
    if not fraction:
        return without_fraction
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    return concat(without_fraction, lit("."), lpad(micros.cast("string"), 6, "0"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division without casting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``bucket_seconds`` that contains the timestamp."""
    return floor_div(unix_seconds(timestamp), bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_div(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)
