"""Arithmetic on timezone-naive timestamps.

CRM timestamps are wall-clock times. These expressions never convert to a timezone-aware type, so results do not
depend on the session time zone or its daylight saving rules. Arguments are SQL expressions, usually column names.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(timestamp: datetime) -> str:
    """Format ``timestamp`` as a ``TIMESTAMP_NTZ`` literal, discarding any time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"


def seconds_between(start: str, end: str) -> Column:
    """Return elapsed seconds, including the fractional part."""
    return F.expr(f"cast(cast({end} - {start} AS decimal(20,6)) AS double)")


def whole_seconds_between(start: str, end: str) -> Column:
    """Return elapsed seconds, truncated toward zero."""
    return F.expr(f"cast({end} - {start} AS bigint)")


def whole_days_between(start: str, end: str) -> Column:
    """Return elapsed 24-hour days, truncated toward zero: 26 hours spanning two midnights count as one day."""
    return F.expr(f"extract(DAY FROM {end} - {start})")


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"cast(cast({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.expr(f"trunc(cast({timestamp} AS date), 'week')")


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(cast({timestamp} AS date), 'month')")
