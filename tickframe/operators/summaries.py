"""Per-ticker summaries of a ranked daily series.

Each takes the output of :func:`tickframe.operators.series.daily_series`
(which carries ``BarRank`` and ``ReturnRank``, newest = 1) and groups by
``Ticker``. The series is already hash partitioned by ``Ticker``, so these
aggregates add no exchange, and every collected array is bounded by its
configured length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe import config
from tickframe.functions.prices import compounded


def latest_rows(series: DataFrame) -> DataFrame:
    """The newest row of each ticker, however old."""
    return series.where(F.col("BarRank") == 1)


def recent_closes(series: DataFrame, month: int = config.MONTH_CLOSES,
                  quarter: int = config.QUARTER_CLOSES) -> DataFrame:
    """OneMonthPrices and OneQuarterPrices: the latest closes, newest first.

    Closes are collected as (rank, close) pairs, because ``collect_list``
    drops bare NULLs and a missing close must keep its place in the array.
    """
    longest = max(month, quarter)
    pairs = (series.where(F.col("BarRank") <= longest)
             .groupBy("Ticker")
             .agg(F.sort_array(F.collect_list(F.struct("BarRank", "Close"))).alias("_pairs")))
    closes = F.transform("_pairs", lambda p: p["Close"])
    return pairs.select(
        "Ticker",
        F.slice(closes, 1, month).alias("OneMonthPrices"),
        F.slice(closes, 1, quarter).alias("OneQuarterPrices"),
    )


def compounded_returns(series: DataFrame,
                       week: int = config.WEEK_RETURNS, month: int = config.MONTH_RETURNS,
                       quarter: int = config.QUARTER_RETURNS, year: int = config.YEAR_RETURNS) -> DataFrame:
    """Total and trailing compounded returns over the newest non-NULL daily returns.

    One conditional aggregate computes all five spans in a single pass. A
    ticker with no non-NULL return has no row.
    """
    r = F.col("Return")
    rank = F.col("ReturnRank")

    def span(n: int):
        return compounded(F.when(rank <= n, r))

    return (series.where(r.isNotNull())
            .groupBy("Ticker")
            .agg(compounded(r).alias("TotalReturn"),
                 span(week).alias("OneWeekReturn"),
                 span(month).alias("OneMonthReturn"),
                 span(quarter).alias("OneQuarterReturn"),
                 span(year).alias("OneYearReturn")))
