"""Calendar expressions: strict ISO date parsing and trailing windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed date: YYYY-MM-DD, alone or followed by a space or T and a
# HH:MM:SS time with an optional fraction.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def parse_iso_date(text: Column) -> Column:
    """The calendar date of an ISO date text, or NULL.

    The pattern is checked first because a plain cast also accepts ``2024``
    and ``2024-01-02 junk``; the cast then rejects impossible days.
    """
    return F.when(text.rlike(ISO_DATE_TEXT), F.substring(text, 1, 10).try_cast("date"))


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def years_before(as_of: str | dt.date, years: int) -> Column:
    """``as_of`` minus whole years, same month and day; 29 February gives 28."""
    return F.add_months(F.lit(as_date(as_of)), -12 * years)


def month_start(day: Column) -> Column:
    """First day of the day's calendar month, as a date."""
    return F.trunc(day, "month")
