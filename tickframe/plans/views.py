"""Read views over the analytics: screener, histories, sector returns and their refinements.

Each view takes already computed DataFrames (snapshot, returns, indicators,
bars) and returns a lazy DataFrame; nothing is collected, and the sector,
ticker and sort refinements of the dashboard are part of the plan instead of
client-side steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import config
from tickframe.functions.display import candle_direction, gauge, percent, rounded
from tickframe.functions.parse import months_back
from tickframe.functions.prices import compounded, position_in
from tickframe.plans.daily import attributes, constituents

SCREENER_COLUMNS = [
    "Ticker", "Security", "GICS_Sector", "Price", "DayReturn_pct", "OneWeek_pct",
    "OneMonth_pct", "OneQuarter_pct", "OneYear_pct", "ATR", "Position_52W_pct",
]
RETURN_COLUMNS = ["DayReturn_pct", "OneWeek_pct", "OneMonth_pct", "OneQuarter_pct", "OneYear_pct"]
PERIOD_COLUMNS = ["OneWeek_pct", "OneMonth_pct", "OneQuarter_pct", "OneYear_pct"]
SORTABLE = ["OneMonth_pct", "OneWeek_pct", "OneQuarter_pct", "OneYear_pct", "Price", "ATR"]
ALL_SECTORS = "All"


def screener(snapshot: DataFrame, agg_returns: DataFrame) -> DataFrame:
    """One display row per snapshot ticker, rounded, ordered by Ticker.

    Percentages are the fractions times 100 rounded to 2 places, Price and
    ATR to 2 places and the 52-week position to 1.
    """
    periods = agg_returns.select("Ticker", "OneWeekReturn", "OneMonthReturn",
                                 "OneQuarterReturn", "OneYearReturn")
    return _display(snapshot.join(periods, "Ticker", "left"))


def _display(df: DataFrame) -> DataFrame:
    return df.select(
        "Ticker", "Security", "GICS_Sector",
        rounded(F.col("Close"), 2).alias("Price"),
        percent(F.col("Return")).alias("DayReturn_pct"),
        percent(F.col("OneWeekReturn")).alias("OneWeek_pct"),
        percent(F.col("OneMonthReturn")).alias("OneMonth_pct"),
        percent(F.col("OneQuarterReturn")).alias("OneQuarter_pct"),
        percent(F.col("OneYearReturn")).alias("OneYear_pct"),
        rounded(F.col("ATR"), 2).alias("ATR"),
        rounded(F.col("C52W_Range"), 1).alias("Position_52W_pct"),
    ).orderBy("Ticker")


def screener_of_series(series: DataFrame, tickers: DataFrame) -> DataFrame:
    """The screener straight from a ranked daily series, in one aggregate.

    Equal to :func:`screener` over the snapshot and the compounded returns
    built from the same series, but the newest bar's values and the period
    returns come out of a single ``groupBy("Ticker")`` over the already
    ticker-partitioned series: no join between two branches, no second
    shuffle of the bars.
    """
    newest = F.col("BarRank") == 1
    rank, r = F.col("ReturnRank"), F.col("Return")

    def latest(c) -> F.Column:
        c = F.col(c) if isinstance(c, str) else c
        return F.max(F.when(newest, c))

    def span(n: int) -> F.Column:
        return compounded(F.when(rank <= n, r))

    per_ticker = series.groupBy("Ticker").agg(
        latest("Close").alias("Close"),
        latest("Return").alias("Return"),
        latest("ATR").alias("ATR"),
        latest(position_in("Close", "Low_52W", "High_52W")).alias("C52W_Range"),
        span(config.WEEK_RETURNS).alias("OneWeekReturn"),
        span(config.MONTH_RETURNS).alias("OneMonthReturn"),
        span(config.QUARTER_RETURNS).alias("OneQuarterReturn"),
        span(config.YEAR_RETURNS).alias("OneYearReturn"),
    )
    snapshot = per_ticker.join(attributes(tickers, "Security", "GICS_Sector"), "Ticker", "left")
    return _display(snapshot)


def for_tickers(df: DataFrame, tickers: Iterable[str] | None) -> DataFrame:
    if tickers is None:
        return df
    symbols = sorted(set(tickers))
    return df.where(F.col("Ticker").isin(symbols)) if symbols else df.where(F.lit(False))


def _recent(df: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    return df.where(F.col("Date") >= months_back(as_of, months))


def price_history(bars: DataFrame, as_of: dt.date, tickers: Iterable[str] | None = None,
                  months: int = config.HISTORY_MONTHS) -> DataFrame:
    """The last ``months`` calendar months of bars of the chosen tickers, oldest first.

    Both filters sit directly over the bar scan, so Parquet skips other
    tickers' row groups and older dates.
    """
    df = _recent(for_tickers(bars, tickers), as_of, months)
    return (df.select("Ticker", "Date", "Open", "High", "Low", "Close", "Volume")
            .orderBy("Ticker", "Date"))


def indicator_history(indicators: DataFrame, as_of: dt.date, tickers: Iterable[str] | None = None,
                      months: int = config.HISTORY_MONTHS) -> DataFrame:
    """Indicator rows of the last ``months`` months, computed over each ticker's whole history.

    The ticker filter may pass below the windows (they are partitioned by
    ticker); the date filter applies to their output, so it never shortens
    the 251- and 21-bar frames.
    """
    df = _recent(for_tickers(indicators, tickers), as_of, months)
    return (df.select("Ticker", "Date", "Close", "KCUpper", "KCLower", "ATR", "High_52W", "Low_52W")
            .orderBy("Ticker", "Date"))


def stock_detail(bars: DataFrame, indicators: DataFrame, as_of: dt.date,
                 tickers: Iterable[str] | None = None, months: int = config.HISTORY_MONTHS) -> DataFrame:
    """Recent bars with the same day's channel bands and each candle's direction."""
    prices = price_history(bars, as_of, tickers, months)
    bands = _recent(for_tickers(indicators, tickers), as_of, months).select("Ticker", "Date", "KCUpper", "KCLower")
    df = prices.join(bands, ["Ticker", "Date"], "left")
    return (df.select("Ticker", "Date", "Open", "High", "Low", "Close", "Volume", "KCUpper", "KCLower",
                      candle_direction(F.col("Open"), F.col("Close")).alias("Direction"))
            .orderBy("Ticker", "Date"))


def sector_returns(agg_returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """Equal-weighted mean period returns of the listed tickers of each sector, in percent.

    Each ticker joins one dimension row, so a repeated listing never counts
    twice; means are taken before rounding. Best month first.
    """
    sectors = constituents(tickers).select("Ticker", "GICS_Sector").where(F.col("GICS_Sector").isNotNull())
    df = agg_returns.join(sectors, "Ticker", "inner")
    out = df.groupBy(F.col("GICS_Sector").alias("Sector")).agg(
        percent(F.avg("OneWeekReturn")).alias("OneWeek_pct"),
        percent(F.avg("OneMonthReturn")).alias("OneMonth_pct"),
        percent(F.avg("OneQuarterReturn")).alias("OneQuarter_pct"),
        percent(F.avg("OneYearReturn")).alias("OneYear_pct"),
    )
    return out.orderBy(F.desc_nulls_last("OneMonth_pct"), F.asc("Sector"))


def ticker_list(snapshot: DataFrame) -> DataFrame:
    """Distinct snapshot tickers in code point order."""
    return snapshot.select("Ticker").distinct().orderBy("Ticker")


def sector_list(screener_rows: DataFrame) -> DataFrame:
    """Distinct non-NULL sectors of the screener, in code point order."""
    return (screener_rows.select(F.col("GICS_Sector").alias("Sector"))
            .where(F.col("Sector").isNotNull()).distinct().orderBy("Sector"))


def screener_by_sector(screener_rows: DataFrame, sector: str = ALL_SECTORS) -> DataFrame:
    """The screener rows of one sector; 'All' keeps every row, NULL sectors included."""
    if sector == ALL_SECTORS:
        return screener_rows
    return screener_rows.where(F.col("GICS_Sector") == F.lit(sector))


def ranked_by(rows: DataFrame, value: str, tie: str) -> DataFrame:
    """Adds Rank: 1 for the largest ``value``, NULLs last, ties by ``tie``.

    A row's rank is the number of rows with a larger value, plus its place
    among those with the same one. So only the distinct values are put in
    order in one task, and both steps read the rows from one shuffle.
    """
    spread = rows.repartition(value)
    larger = Window.orderBy(F.desc_nulls_last("_value")).rowsBetween(Window.unboundedPreceding, -1)
    before = (spread.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_value", F.coalesce(F.sum("_n").over(larger), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(value).orderBy(tie))
    numbered = spread.withColumn("_place", place)
    return (numbered.join(before, F.col(value).eqNullSafe(F.col("_value")))
            .select((F.col("_before") + F.col("_place")).cast("int").alias("Rank"), *rows.columns))


def rank_screener(screener_rows: DataFrame, sector: str = ALL_SECTORS,
                  sort_by: str = "OneMonth_pct") -> DataFrame:
    """The sector's screener rows numbered by ``sort_by``, largest first, NULLs last, ties by Ticker."""
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {SORTABLE}, not {sort_by!r}")
    rows = screener_by_sector(screener_rows, sector)
    return ranked_by(rows, sort_by, "Ticker").select("Rank", *SCREENER_COLUMNS).orderBy("Rank")


def sectors_by_period(sector_rows: DataFrame, period: str = "OneWeek_pct") -> DataFrame:
    """Sector returns numbered by one period, smallest first, NULLs last, ties by Sector.

    There are few sectors, so one ordered window numbers them all.
    """
    if period not in PERIOD_COLUMNS:
        raise ValueError(f"period must be one of {PERIOD_COLUMNS}, not {period!r}")
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last(period), F.asc("Sector")))
    return sector_rows.select("Sector", rank.alias("Rank"), F.col(period).alias("Value"), *PERIOD_COLUMNS).orderBy("Rank")


def ticker_metrics(screener_rows: DataFrame, tickers: Iterable[str] | None = None) -> DataFrame:
    """Headline metrics of the chosen tickers, from their screener rows."""
    return for_tickers(screener_rows, tickers).select(
        "Ticker", "Price", *RETURN_COLUMNS, "ATR", "Position_52W_pct")


def position_gauge(screener_rows: DataFrame) -> DataFrame:
    """Each ticker's 52-week position as a whole-number gauge from 0 to 100."""
    return screener_rows.select("Ticker", "Position_52W_pct",
                                gauge(F.col("Position_52W_pct")).alias("Gauge"))


def history_coverage(indicators: DataFrame, tickers: DataFrame, as_of: dt.date,
                     months: int = config.HISTORY_MONTHS) -> DataFrame:
    """For each listed ticker, how many recent bars and recent bands it has to show.

    The indicators hold exactly one row per deduplicated bar, so one pass
    over them counts both the recent bars and those with a band.
    """
    recent = _recent(indicators, as_of, months)
    counts = recent.groupBy("Ticker").agg(F.count(F.lit(1)).alias("RecentBars"),
                                          F.count("KCUpper").alias("RecentBands"))
    listed = tickers.select("Ticker").distinct()
    df = listed.join(counts, "Ticker", "left").fillna(0, ["RecentBars", "RecentBands"])
    return df.select("Ticker", "RecentBars", "RecentBands",
                     (F.col("RecentBars") > 0).alias("HasPrices"),
                     (F.col("RecentBands") > 0).alias("HasBands"))
