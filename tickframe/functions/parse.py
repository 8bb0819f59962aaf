"""Parsing of landed vendor text into typed bar columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A daily bar date: the text begins with a calendar date; anything after it
# (a time and an offset) is the vendor's local midnight and is ignored.
DAILY_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}"
# An intraday bar start: date, time and a numeric offset, with 'T' or a space.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def nan_to_null(c: Column) -> Column:
    """NaN (the vendor's marker for a halted or missing value) becomes NULL."""
    return F.when(~F.isnan(c), c)


def whole_volume(c: Column) -> Column:
    """A share count as BIGINT; NaN and non-finite values become NULL."""
    finite = ~F.isnan(c) & (F.abs(c) < F.lit(9.2e18))
    return F.when(finite, c.cast("bigint"))


def local_date(text: Column) -> Column:
    """The bar's own calendar date from the first ten characters.

    Never converted through UTC: '2026-12-09T00:00:00+09:00' is 2026-12-09.
    NULL when the text does not begin with a valid date.
    """
    head = F.substring(text, 1, 10)
    return F.when(text.rlike(DAILY_DATE_PATTERN), head.try_cast("date"))


def offset_instant(text: Column) -> Column:
    """The instant a 'YYYY-MM-DD[T ]HH:MM:SS+hh:mm' text names; NULL otherwise.

    Both spellings of one instant give equal values, so later comparisons are
    between instants, never between strings in different offsets. The pattern
    admits exactly the two vendor forms; Spark's own string-to-timestamp cast
    then reads either separator and the offset.
    """
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def months_back(day: dt.date | Column, months: int) -> Column:
    """``day`` minus ``months`` calendar months; a day past the month's end clamps to its last day."""
    day = F.lit(day) if isinstance(day, dt.date) else day
    return F.add_months(day, -int(months))
