"""Date expressions used by the monthly and weekly reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date the node register uses for an assignment that is still open.
OPEN_END = dt.date(9999, 12, 31)


def year_month(c: Column) -> Column:
    """Month label 'yyyy-MM' of a date."""
    return F.date_format(c, "yyyy-MM")


def month_start(c: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(c, "month")


def padded_weekday(c: Column) -> Column:
    """Lower-case English weekday name padded with spaces to 9 characters ('friday   ')."""
    return F.rpad(F.lower(F.date_format(c, "EEEE")), 9, " ")


def month_index(c: Column) -> Column:
    """Months since year 0 (year x 12 + month - 1), for month arithmetic on whole months."""
    return F.year(c) * 12 + F.month(c) - 1


def months_between_whole(later: Column, earlier: Column) -> Column:
    """Calendar-month difference between the months of two dates, ignoring days."""
    return month_index(later) - month_index(earlier)


def date_lit(value: str | dt.date) -> Column:
    """A DATE literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zoneless timestamps)."""
    return F.timestamp_diff("SECOND", start, end)
