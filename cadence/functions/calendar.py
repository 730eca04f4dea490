"""Calendar expressions over zone-less timestamps.

All helpers return native Spark expressions so they stay inside whole-stage
code generation. Truncations are cast back to ``timestamp_ntz`` because
``date_trunc`` returns a zoned timestamp even for a zone-less input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col(ts))


def hour_start(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its clock hour, zone-less."""
    return F.date_trunc("hour", col(ts)).cast("timestamp_ntz")


def day_start(d: str | Column) -> Column:
    """Midnight starting a date or timestamp, as a zone-less timestamp."""
    return F.to_date(col(d)).cast("timestamp_ntz")


def monday_of(d: str | Column) -> Column:
    """The Monday on or before a date (Monday-based weeks)."""
    return F.trunc(F.to_date(col(d)), "week")


def weekday0(d: str | Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(col(d))


def iso_week(d: str | Column) -> Column:
    """ISO 8601 week number (1..53). Pair it with the calendar year on purpose:
    2023-01-01 is (2023, 52) in the reports."""
    return F.weekofyear(col(d))


def date_lit(d: str | dt.date) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def ts_lit(t: str | dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    return F.lit(t).cast("timestamp_ntz") if t.tzinfo else F.lit(t)


def as_date(d: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def as_datetime(t: str | dt.datetime) -> dt.datetime:
    return dt.datetime.fromisoformat(t) if isinstance(t, str) else t


def trailing_days(ts: str | Column, as_of: str | dt.date, days: int) -> Column:
    """Rows dated ``as_of - days`` to ``as_of - 1`` inclusive.

    This alone reads every file; ``operators.product.recent_days`` also names
    the days of tables that are stored by day.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    t = col(ts)
    return (t >= ts_lit(dt.datetime.combine(start, dt.time()))) & (
        t < ts_lit(dt.datetime.combine(end, dt.time()))
    )


def since_yesterday_bounds(now: str | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Midnight starting the day before ``now``'s date, and ``now`` itself."""
    n = as_datetime(now)
    start = dt.datetime.combine(n.date() - dt.timedelta(days=1), dt.time())
    return start, n
