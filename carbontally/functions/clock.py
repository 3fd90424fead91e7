"""Column expressions for timestamps, time buckets and months.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert a ``TIMESTAMP_NTZ`` through the session time zone,
which shifts it around daylight saving transitions. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timestamp,
    expr,
    lit,
    lpad,
    rpad,
    substring,
    timestamp_add,
    trunc,
    unix_micros,
    unix_millis,
    when,
)

from carbontally.functions.numbers import as_column, floor_div

# Durations, in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MONTH_KEY_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
_ISO_MILLIS_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def duration(micros: int) -> Column:
    """Return an interval literal of ``micros`` microseconds."""
    return expr(f"INTERVAL {micros} MICROSECONDS")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", as_column(timestamp) - _epoch(), duration(1))


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor_div(epoch_micros(timestamp), width_micros)


def time_bucket_start(bucket: Column | str, width_micros: int) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return from_epoch_micros(as_column(bucket) * width_micros)


def as_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp, such as Kafka's, to a ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch_micros(unix_micros(timestamp))


def utc_now() -> Column:
    """Return the current UTC time at millisecond precision.

    In a streaming query this is the micro-batch timestamp, which is preserved when the batch is replayed.
    """
    return from_epoch_micros(unix_millis(current_timestamp()) * MILLISECOND)


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, which is much cheaper to group by than :func:`month_key`."""
    return trunc(day_of(timestamp), "month")


def month_key(timestamp: Column | str) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return substring(day_of(timestamp).cast("string"), 1, 7)


def is_month_key(text: Column | str) -> Column:
    """Check whether the entire string is a valid ``YYYY-MM`` month key."""
    return as_column(text).rlike(_MONTH_KEY_PATTERN)


def month_number(key: Column | str) -> Column:
    """Convert a valid month key to the number of months since January of year 0."""
    return (
        substring(key, 1, 4).try_cast("int") * 12
        + substring(key, 6, 2).try_cast("int")
        - 1
    )


def year_of(month_index: Column | str) -> Column:
    """Return the year of a :func:`month_number`."""
    return floor_div(month_index, 12).cast("int")


def format_month_number(month_index: Column | str) -> Column:
    """Format a month number as ``YYYY-MM``; the inverse of :func:`month_number`."""
    year = year_of(month_index).cast("string")
    month = (as_column(month_index) % 12 + 1).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))


def format_iso_millis(timestamp: Column | str) -> Column:
    """A time as ``2024-05-06T07:08:09.120Z``, cut down to milliseconds."""
    text = as_column(timestamp).cast("string")
    millis = rpad(substring(text, 21, 3), 3, "0")
    date_part = substring(text, 1, 10)
    time_part = substring(text, 12, 8)
    return concat(date_part, lit("T"), time_part, lit("."), millis, lit("Z"))


def parse_iso_millis(text: Column | str) -> Column:
    """Parse the output of :func:`format_iso_millis`, returning null for other formats and invalid dates."""
    return when(
        as_column(text).rlike(_ISO_MILLIS_PATTERN),
        substring(text, 1, 23).try_cast("timestamp_ntz"),
    )
