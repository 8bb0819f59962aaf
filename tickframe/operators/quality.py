"""Data checks over the stored daily bars.

The counts are built bottom-up in three aggregates: exact rows (which folds
repeated copies map side), then ticker-days (which sees the distinct
versions of a bar), then tickers. Each level is smaller than the one below,
so no level ever holds a whole ticker's raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _flag(cond) -> F.Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def validate_daily_bars(daily_bars: DataFrame) -> DataFrame:
    """Per ticker: rows, repeated copies, conflicting dates and suspicious prices.

    OutsideRange counts rows whose High is below the larger of Open and
    Close, or whose Low is above the smaller; a comparison involving NULL
    never counts.
    """
    o, h, lo, c = F.col("Open"), F.col("High"), F.col("Low"), F.col("Close")
    columns = daily_bars.columns
    exact = daily_bars.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    top = F.when(o.isNotNull() & c.isNotNull(), F.greatest(o, c))
    bottom = F.when(o.isNotNull() & c.isNotNull(), F.least(o, c))
    n = F.col("n")
    flagged = exact.select(
        "Ticker", "Date", "n",
        (n * _flag(c.isNull())).alias("null_close"),
        (n * _flag(c == 0)).alias("zero_close"),
        (n * _flag(h < lo)).alias("inverted"),
        (n * _flag((h < top) | (lo > bottom))).alias("outside"),
    )
    days = flagged.groupBy("Ticker", "Date").agg(
        F.sum("n").alias("rows"),
        F.sum(n - 1).alias("repeated"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("null_close").alias("null_close"),
        F.sum("zero_close").alias("zero_close"),
        F.sum("inverted").alias("inverted"),
        F.sum("outside").alias("outside"),
    )
    return days.groupBy("Ticker").agg(
        F.sum("rows").cast("bigint").alias("Rows"),
        F.sum("repeated").cast("bigint").alias("RepeatedRows"),
        F.sum(_flag(F.col("versions") >= 2)).cast("bigint").alias("ConflictingDates"),
        F.sum("null_close").cast("bigint").alias("NullCloses"),
        F.sum("zero_close").cast("bigint").alias("ZeroCloses"),
        F.sum("inverted").cast("bigint").alias("InvertedRanges"),
        F.sum("outside").cast("bigint").alias("OutsideRange"),
        F.min("Date").alias("FirstDate"),
        F.max("Date").alias("LastDate"),
    )


def unlisted_tickers(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Tickers with bars but no constituent row of exactly the same text."""
    listed = tickers.select("Ticker").distinct()
    counts = bars.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("Bars"), F.min("Date").alias("FirstDate"), F.max("Date").alias("LastDate"))
    return counts.join(listed, "Ticker", "left_anti").select("Ticker", "Bars", "FirstDate", "LastDate")


def bar_agreement(daily: DataFrame, from_intraday: DataFrame) -> DataFrame:
    """Stored daily bars beside the daily bars built from intraday bars, with their gaps.

    One row per (Ticker, Date) present in both. The gaps are intraday minus
    daily; ``Agrees`` is true when open, high, low and close match to a
    cent. Volumes are shown, but the feeds count them differently. NULL on
    either side gives a NULL gap and never agrees.
    """
    d = daily.select("Ticker", "Date", *[F.col(c).alias(f"Daily{c}") for c in ("Open", "High", "Low", "Close", "Volume")])
    i = from_intraday.select("Ticker", "Date", "Bars",
                             *[F.col(c).alias(f"Intraday{c}") for c in ("Open", "High", "Low", "Close", "Volume")])
    df = d.join(i, ["Ticker", "Date"], "inner")
    gaps = {c: F.col(f"Intraday{c}") - F.col(f"Daily{c}") for c in ("Open", "High", "Low", "Close")}
    cents = [F.coalesce(F.abs(g) < F.lit(0.005), F.lit(False)) for g in gaps.values()]
    agrees = cents[0] & cents[1] & cents[2] & cents[3]
    return df.select(
        "Ticker", "Date", "Bars", "DailyClose", "IntradayClose",
        gaps["Open"].alias("OpenGap"), gaps["High"].alias("HighGap"), gaps["Low"].alias("LowGap"),
        gaps["Close"].alias("CloseGap"), "DailyVolume", "IntradayVolume", agrees.alias("Agrees"))


def rejects_summary(rejects: DataFrame) -> DataFrame:
    """Quarantined feed rows counted per source, batch or fetch, and reason."""
    return (rejects.groupBy("source", "source_id", "reason")
            .agg(F.count(F.lit(1)).alias("Rows"), F.countDistinct("Ticker").alias("Tickers")))
