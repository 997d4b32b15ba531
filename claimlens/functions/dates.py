"""Date and time predicates and expressions.

Bounds are built as typed literals (``timestamp_ntz`` for service times, ``date``
for months and spans) so that Catalyst folds them and pushes the comparison into
the Parquet scan. ``year(col) = y`` would not be pushed, so year filters are
half-open ranges instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.config import Period


def ts_lit(value: dt.date | dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; a date means midnight starting that day."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def in_period(col: Column | str, period: Period) -> Column:
    """Timestamp test: ``start 00:00 <= col <= end 00:00``, both ends inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(ts_lit(period.start), ts_lit(period.end))


def in_period_dates(col: Column | str, period: Period) -> Column:
    """Date test: ``start <= col <= end``, both ends inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(date_lit(period.start), date_lit(period.end))


def in_range(col: Column | str, start: dt.date, end: dt.date) -> Column:
    """Timestamp test between two days' midnights, both inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(ts_lit(start), ts_lit(end))


def in_year(col: Column | str, year: int, dates: bool = False) -> Column:
    """``year(col) = year`` written as a pushable half-open range."""
    c = F.col(col) if isinstance(col, str) else col
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    if dates:
        return (c >= date_lit(lo)) & (c < date_lit(hi))
    return (c >= ts_lit(lo)) & (c < ts_lit(hi))


def in_own_year_period(col: Column | str) -> Column:
    """Timestamp test against its own calendar year as a study period.

    The yearly period runs from 1 January 00:00 to 31 December 00:00, like
    ``in_period`` for ``Period.year``, so a time later on 31 December belongs
    to no year. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    last_midnight = F.make_timestamp_ntz(
        F.year(c), F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0)
    )
    return c <= last_midnight


def overlaps(begin: Column | str, end: Column | str, period: Period) -> Column:
    """A closed span overlaps the period; a NULL end never overlaps."""
    b = F.col(begin) if isinstance(begin, str) else begin
    e = F.col(end) if isinstance(end, str) else end
    return (b <= date_lit(period.end)) & (e >= date_lit(period.start))


def day_gap(start: Column | str, stop: Column | str) -> Column:
    """Signed count of calendar-day boundaries from ``start`` to ``stop`` (stop - start)."""
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(stop) if isinstance(stop, str) else stop
    return F.datediff(b.cast("date"), a.cast("date"))


def years_before(ts: Column | str, years: int) -> Column:
    """The timestamp moved back by whole years, keeping the time of day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("YEAR", F.lit(-years), c)


def year_of(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c)


def month_of(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.month(c)
