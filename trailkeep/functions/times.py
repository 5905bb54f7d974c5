"""Expressions on ``timestamp_ntz`` columns that are independent of the session time zone.

Spark's ``date_format``, ``unix_seconds`` and ``timestampdiff`` convert wall-clock times through
the session time zone, which shifts times inside a daylight-saving gap. These helpers avoid that.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = str | datetime

# Sentinel end timestamp for a version that is still current.
OPEN_END = "9999-12-31 23:59:59.999999"


def parse_instant(text: str) -> datetime:
    """Parse an ISO string or a date like '1 Jan 2010'; the time defaults to midnight."""
    try:
        return datetime.strptime(text, "%d %b %Y")
    except ValueError:
        return datetime.fromisoformat(text)


def timestamp_literal(instant: Instant) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime or a ``parse_instant`` string."""
    timestamp = instant if isinstance(instant, datetime) else parse_instant(instant)
    if timestamp.tzinfo is not None:
        raise ValueError(f"stored times carry no zone, but {instant!r} does")
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def time_text(time: Column) -> Column:
    """Format a timestamp as a string with exactly six fractional digits."""
    text = time.cast("string")
    return F.rpad(
        F.rpad(text, F.greatest(F.length(text), F.lit(20)), F.lit(".")), 26, "0"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to a later ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def to_ordinal_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01."""
    return seconds_between(timestamp_literal(datetime.min), time)


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return a timestamp's fixed-width bucket index; ``width`` is truncated to whole seconds."""
    seconds = width // timedelta(seconds=1)
    if seconds < 1:
        raise ValueError("a time bucket must be at least one second wide")
    return F.floor(to_ordinal_seconds(time) / seconds)
