"""Column expressions over price bars.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def simple_return(close: ColumnLike, prev_close: ColumnLike) -> Column:
    """(close - prev) / prev; NULL when either is NULL or the base is 0."""
    close, prev_close = _col(close), _col(prev_close)
    return F.try_divide(close - prev_close, prev_close)


def true_range(high: ColumnLike, low: ColumnLike, prev_close: ColumnLike) -> Column:
    """Largest of the bar's range and its two distances from the previous close.

    NULL unless all three inputs are present: Spark's ``greatest`` skips
    NULLs, which would give the first bar of a series a true range of
    ``High - Low`` instead of none.
    """
    high, low, prev_close = _col(high), _col(low), _col(prev_close)
    present = high.isNotNull() & low.isNotNull() & prev_close.isNotNull()
    return F.when(present, F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)))


def position_in(value: ColumnLike, low: ColumnLike, high: ColumnLike) -> Column:
    """Place of ``value`` between ``low`` and ``high`` in percent; NULL if the span is 0 or NULL."""
    value, low, high = _col(value), _col(low), _col(high)
    return F.try_divide(value - low, high - low) * F.lit(100.0)


def band(center: ColumnLike, width: ColumnLike, multiple: float) -> Column:
    """``center + multiple * width``; a negative multiple gives the lower band."""
    return _col(center) + F.lit(float(multiple)) * _col(width)


def compounded(returns: Column) -> Column:
    """Aggregate: product of (1 + r) over the non-NULL returns, minus 1.

    A plain product rather than ``exp(sum(ln(1 + r)))``: a return of -1 (a
    zero close) then compounds to -1 instead of vanishing into ``ln(0)``.
    """
    return F.product(F.lit(1.0) + returns) - F.lit(1.0)
