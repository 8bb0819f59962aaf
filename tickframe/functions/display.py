"""Display rules of the screener and sector views, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded(c: Column, places: int) -> Column:
    """Round half away from zero on the shortest decimal text of the double.

    Spark's ``round`` on a double goes through its shortest decimal form, so
    1.005 rounds to 1.01 (``bround`` would round half to even).
    """
    return F.round(c, places)


def percent(c: Column, places: int = 2) -> Column:
    """A fraction as a rounded percentage."""
    return rounded(c * F.lit(100.0), places)


def gain_loss(value: Column, zero_is_gain: bool = False) -> Column:
    """'gain' above zero, 'loss' below; zero follows ``zero_is_gain``; NULL stays NULL."""
    zero = F.lit("gain" if zero_is_gain else "loss")
    return (F.when(value > 0, F.lit("gain"))
            .when(value < 0, F.lit("loss"))
            .when(value == 0, zero))


def candle_direction(open_: Column, close: Column) -> Column:
    """'up' when the close is at or above the open, 'down' below it, NULL if either is missing."""
    return F.when(close >= open_, F.lit("up")).when(close < open_, F.lit("down"))


def gauge(position: Column) -> Column:
    """A range position truncated toward zero and clamped to 0..100; NULL stays NULL."""
    whole = position.try_cast("int")
    return F.when(whole.isNotNull(), F.least(F.greatest(whole, F.lit(0)), F.lit(100)))


def fixed(c: Column, places: int, prefix: str = "", suffix: str = "") -> Column:
    """An already rounded number as text with exactly ``places`` decimals.

    No grouping, a '-' before the digits only below zero (a rounded -0.0
    prints without a sign), and '-' for NULL. The prefix comes first, as a
    format template such as '${:.2f}' writes it.
    """
    text = F.format_number(F.abs(c), places)
    plain = F.regexp_replace(text, ",", "")
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNull(), F.lit("-")).otherwise(
        F.concat(F.lit(prefix), sign, plain, F.lit(suffix)))


def period_label(name: Column) -> Column:
    """'OneWeek_pct' -> '1 Week': drop '_pct' and write 'One' as '1 '."""
    return F.replace(F.replace(name, F.lit("_pct"), F.lit("")), F.lit("One"), F.lit("1 "))
