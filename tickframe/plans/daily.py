"""The daily analytics: returns, indicators, snapshot and per-ticker aggregates.

Each function maps input DataFrames to a result DataFrame and performs no
I/O; the table-level jobs in :mod:`tickframe.plans.jobs` read and write.
All bars pass through :func:`bars` first: one bar per ticker and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions.prices import position_in
from tickframe.operators.dedupe import BAR_TIE_ORDER, dedupe_bars, one_per_ticker, pick_max
from tickframe.operators.series import (
    daily_series,
    with_indicators,
    with_newest_rank,
    with_returns,
    with_true_range,
)
from tickframe.operators.summaries import compounded_returns, latest_rows, recent_closes

BAR_COLUMNS = [f.name for f in schemas.DAILY_BARS.fields]
INDICATOR_COLUMNS = [f.name for f in schemas.INDICATORS.fields]
INDICATOR_VALUES = ["High_52W", "Low_52W", "ATR", "KCUpper", "KCLower"]
SNAPSHOT_BAR = ["Ticker", "Date", "Open", "High", "Low", "Close", "Volume", "Return"]


def bars(daily_bars: DataFrame) -> DataFrame:
    """The stored daily bars reduced to one per (Ticker, Date), all columns as stored.

    They are shuffled once, by ticker. The per-ticker windows that follow use
    the same partitions; a ticker has at most one bar per trading day, and few copies.
    """
    return dedupe_bars(daily_bars.select(*BAR_COLUMNS).repartition("Ticker"), "Date")


def prices_with_returns(daily_bars: DataFrame) -> DataFrame:
    """Every bar with its simple return against the ticker's previous stored bar."""
    return with_returns(bars(daily_bars)).select(*BAR_COLUMNS, "Return")


def true_range(daily_bars: DataFrame) -> DataFrame:
    """Every bar's previous close and true range."""
    return with_true_range(bars(daily_bars)).select("Ticker", "Date", "PrevClose", "TrueRange")


def _stamp(now: dt.datetime) -> F.Column:
    return F.lit(now).cast("timestamp")


def indicators(daily_bars: DataFrame, now: dt.datetime, **frames) -> DataFrame:
    """52-week closing range, ATR and channel bands of every bar, stamped ``now``."""
    df = with_indicators(bars(daily_bars), **frames)
    return df.withColumn("Updated", _stamp(now)).select(*INDICATOR_COLUMNS)


def latest_bar(daily_bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Each ticker's newest bar dated on or before ``as_of``, with its age in days.

    The newest deduplicated bar is the maximum over (Date, then the
    deduplication order), so one aggregate over the stored rows does both
    steps. It combines map side: each task sends one row per ticker.
    """
    upto = daily_bars.select(*BAR_COLUMNS).where(F.col("Date") <= F.lit(as_of))
    newest = pick_max(upto, ["Ticker"], ["Date", *BAR_TIE_ORDER])
    return newest.select(*BAR_COLUMNS, F.datediff(F.lit(as_of), F.col("Date")).alias("Age"))


def constituents(tickers: DataFrame) -> DataFrame:
    """One attribute row per listed ticker (see :func:`one_per_ticker`)."""
    return one_per_ticker(tickers.select("Ticker", *schemas.TICKER_ATTRIBUTES, "Updated"))


def attributes(tickers: DataFrame, *names: str) -> DataFrame:
    return constituents(tickers).select("Ticker", *names)


def snapshot_of(latest: DataFrame, tickers: DataFrame, now: dt.datetime) -> DataFrame:
    """Shape the latest bar of each ticker (with returns and indicators) into the snapshot."""
    attrs = attributes(tickers, *schemas.TICKER_ATTRIBUTES)
    df = latest.select(*SNAPSHOT_BAR, *INDICATOR_VALUES).join(attrs, "Ticker", "left")
    return df.select(
        *SNAPSHOT_BAR,
        *schemas.TICKER_ATTRIBUTES,
        *INDICATOR_VALUES,
        position_in("Close", "Low_52W", "High_52W").alias("C52W_Range"),
        position_in("Close", "KCLower", "KCUpper").alias("KCPos"),
        _stamp(now).alias("Updated"),
    )


def today_snapshot(daily_bars: DataFrame, tickers: DataFrame, now: dt.datetime) -> DataFrame:
    """Newest bar of every ticker with any bar, with attributes, indicators and range positions.

    KCPos is the close's place in a channel centred on the close, so it is
    50 (up to rounding) or NULL when the ATR is 0 or missing.
    """
    return snapshot_of(latest_rows(daily_series(bars(daily_bars))), tickers, now)


def snapshot_from_tables(returns: DataFrame, indicator_table: DataFrame, tickers: DataFrame,
                         now: dt.datetime) -> DataFrame:
    """The snapshot from stored returns and indicators tables.

    Each table is reduced to its newest row per ticker by an aggregate that
    combines map side (each task sends one row per ticker), and the two are
    matched on (Ticker, Date), so the join runs on one row per ticker.
    """
    latest = pick_max(returns.select(*SNAPSHOT_BAR), ["Ticker"], ["Date"])
    ind = pick_max(indicator_table.select("Ticker", "Date", *INDICATOR_VALUES), ["Ticker"], ["Date"])
    joined = latest.select(*SNAPSHOT_BAR).join(
        ind.select("Ticker", "Date", *INDICATOR_VALUES), ["Ticker", "Date"], "left")
    return snapshot_of(joined, tickers, now)


def agg_prices_of(series: DataFrame, tickers: DataFrame) -> DataFrame:
    closes = recent_closes(series)
    return (closes.join(attributes(tickers, "Security"), "Ticker", "left")
            .select("Ticker", "Security", "OneMonthPrices", "OneQuarterPrices"))


def agg_prices(daily_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """The closes of each ticker's latest 21 and 63 bars, newest first, with its name."""
    ranked = with_newest_rank(bars(daily_bars), "BarRank")
    return agg_prices_of(ranked, tickers)


def agg_returns_of(series: DataFrame, tickers: DataFrame) -> DataFrame:
    sums = compounded_returns(series)
    return (sums.join(attributes(tickers, "Security"), "Ticker", "left")
            .select("Ticker", "Security", "TotalReturn", "OneWeekReturn", "OneMonthReturn",
                    "OneQuarterReturn", "OneYearReturn"))


def agg_returns(daily_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compounded total, week, month, quarter and year returns of each ticker.

    Grouped by the bars' own ticker, so an unlisted ticker keeps its own row
    with a NULL name rather than pooling into one NULL key.
    """
    ranked = with_newest_rank(with_returns(bars(daily_bars)), "ReturnRank", counted="Return")
    return agg_returns_of(ranked, tickers)


def agg_prices_from_table(returns: DataFrame, tickers: DataFrame) -> DataFrame:
    return agg_prices_of(with_newest_rank(returns, "BarRank"), tickers)


def agg_returns_from_table(returns: DataFrame, tickers: DataFrame) -> DataFrame:
    return agg_returns_of(with_newest_rank(returns, "ReturnRank", counted="Return"), tickers)


def indicators_from_table(returns: DataFrame, now: dt.datetime) -> DataFrame:
    df = with_indicators(returns.select(*BAR_COLUMNS))
    return df.withColumn("Updated", _stamp(now)).select(*INDICATOR_COLUMNS)

