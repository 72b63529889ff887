"""UTC calendar periods and whole epoch seconds.

Every period key is computed in the session time zone, which the jobs pin
to UTC (see :mod:`forumlake.session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def utc_month(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def utc_week(ts: Column | str) -> Column:
    """The Monday that starts the ISO week, as a date."""
    return F.trunc(F.to_date(_c(ts)), "week")


def utc_year(ts: Column | str) -> Column:
    return F.year(_c(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds; the fraction is dropped before any subtraction."""
    return F.unix_seconds(_c(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions dropped first."""
    return epoch_seconds(end) - epoch_seconds(start)
