"""UTC calendar values computed from epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    unix_micros,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
END_OF_2099 = 4_102_444_799


def period_number(seconds: Column, period_length: int) -> Column:
    """Compute ``floor(seconds / period_length)`` in integer arithmetic, which is exact for every 64-bit value."""
    truncated = call_function("div", seconds, lit(period_length))
    return truncated - (seconds % period_length < 0).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch seconds, rounding down."""
    return period_number(unix_micros(timestamp), 1_000_000)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_number(seconds, SECONDS_PER_DAY).cast("int"))


def plausible_year(seconds: Column) -> Column:
    """Return the UTC year, or null for values outside 1970 to 2099, such as timestamps in milliseconds."""
    return when(seconds.between(0, END_OF_2099), year(utc_date(seconds)))
