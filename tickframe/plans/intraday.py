"""Intraday analytics over stored 5-minute bars.

The intraday table is the largest one, and one index tracker is polled
through every session, so a single ticker can hold a large share of all
rows. Nothing here partitions by ticker alone: bars are grouped by
(ticker, bucket) or (ticker, day), and the one computation that needs the
previous bar across days stitches days together from a per-day summary
that is tiny next to the bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import config, schemas
from tickframe.functions.prices import band, position_in, simple_return, true_range
from tickframe.operators.dedupe import dedupe_bars, pick_max
from tickframe.operators.series import with_indicators, with_newest_rank
from tickframe.plans.daily import attributes
from tickframe.plans.daily import bars as daily_bars_of

INTRADAY_COLUMNS = [f.name for f in schemas.INTRADAY_BARS.fields]
# Exchange time of the session; bar dates are trading dates in this zone.
EXCHANGE_TIME_ZONE = "America/New_York"


def intraday_bars(stored: DataFrame) -> DataFrame:
    """One stored bar per (Ticker, Datetime): latest Updated, then the largest measures."""
    return dedupe_bars(stored.select(*INTRADAY_COLUMNS), "Datetime")


def _combine(df: DataFrame, keys: list) -> DataFrame:
    """OHLCV of a group of bars: first open, last close, extreme high and low, summed volume."""
    t = F.col("Datetime")
    return df.groupBy(*keys).agg(
        F.min_by("Open", t).alias("Open"),
        F.max("High").alias("High"),
        F.min("Low").alias("Low"),
        F.max_by("Close", t).alias("Close"),
        F.sum("Volume").cast("bigint").alias("Volume"),
        F.count(F.lit(1)).alias("Bars"),
    )


def resample(bars: DataFrame, width_minutes: int = 15) -> DataFrame:
    """Bars of ``width_minutes`` (a divisor of a day), buckets aligned to 00:00 UTC."""
    seconds = int(width_minutes) * 60
    if seconds <= 0 or 86400 % seconds:
        raise ValueError("width must be a positive divisor of a day in minutes")
    start = F.timestamp_seconds(F.floor(F.unix_seconds("Datetime") / seconds) * seconds)
    out = _combine(bars.withColumn("Bucket", start), ["Ticker", "Bucket"])
    return out.select("Ticker", F.col("Bucket").alias("Datetime"), "Open", "High", "Low", "Close", "Volume", "Bars")


def trading_date(ts: F.Column, zone: str = EXCHANGE_TIME_ZONE) -> F.Column:
    """The exchange-local calendar date of an instant, whatever the session time zone.

    The instant is first written as wall time in the session's zone, then
    moved to the exchange's zone, so the date is read from the exchange
    clock (daylight saving time included).
    """
    wall = F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))
    return F.to_date(wall)


def intraday_to_daily(bars: DataFrame, zone: str = EXCHANGE_TIME_ZONE) -> DataFrame:
    """Daily bars per exchange trading date built from intraday bars."""
    out = _combine(bars.withColumn("Date", trading_date(F.col("Datetime"), zone)), ["Ticker", "Date"])
    return out.select("Ticker", "Date", "Open", "High", "Low", "Close", "Volume", "Bars")


def intraday_returns(bars: DataFrame) -> DataFrame:
    """Each bar's return against the ticker's previous bar, across days and gaps.

    The previous close is found within (ticker, UTC day) windows; the first
    bar of a day takes the last close of the ticker's previous day with
    bars, read from a per-day summary (one row per ticker and day), so no
    task ever holds a whole ticker's history.
    """
    day = F.to_date(F.col("Datetime"))
    # Both branches below start from this one frame; the explicit key filter
    # keeps their plans identical so Spark shuffles the bars once and reuses it.
    b = bars.select("Ticker", "Datetime", "Close").where(F.col("Ticker").isNotNull()).withColumn("Day", day)
    within = Window.partitionBy("Ticker", "Day").orderBy("Datetime")
    b = b.withColumn("PrevInDay", F.lag("Close").over(within)).withColumn("Pos", F.row_number().over(within))
    last = b.groupBy("Ticker", "Day").agg(F.max_by("Close", "Datetime").alias("DayClose"))
    days = Window.partitionBy("Ticker").orderBy("Day")
    carried = last.select("Ticker", "Day", F.lag("DayClose").over(days).alias("PrevDayClose"))
    joined = b.join(carried, ["Ticker", "Day"], "left")
    prev = F.when(F.col("Pos") == 1, F.col("PrevDayClose")).otherwise(F.col("PrevInDay"))
    return joined.select("Ticker", "Datetime", "Close", prev.alias("PrevClose")).withColumn(
        "Return", simple_return("Close", "PrevClose"))


def intraday_snapshot(stored: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each ticker's newest stored bar with its company name and sector.

    Takes the stored rows as they are: the newest instant's deduplicated bar
    is the maximum over (Datetime, then the deduplication order), so one
    aggregate does both steps. It combines map side, so a hot ticker is
    reduced to one candidate per input partition before it is shuffled.
    """
    order = ["Datetime", "Updated", "Close", "Open", "High", "Low", "Volume"]
    newest = pick_max(stored.select(*INTRADAY_COLUMNS), ["Ticker"], order)
    attrs = attributes(tickers, "Security", "GICS_Sector")
    return newest.join(attrs, "Ticker", "left").select(
        "Ticker", "Datetime", "Open", "High", "Low", "Close", "Volume", "Security", "GICS_Sector")


def intraday_indicators(bars: DataFrame, atr_bars: int = config.ATR_BARS, band_atrs: float = config.BAND_ATRS,
                        zone: str = EXCHANGE_TIME_ZONE) -> DataFrame:
    """Each bar's session high and low so far, average true range and channel bands.

    Nothing carries over from another session, so the windows run per ticker
    and session, and later bars never change earlier rows.
    """
    session = Window.partitionBy("Ticker", "Session").orderBy("Datetime")
    so_far = session.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (bars.withColumn("Session", trading_date(F.col("Datetime"), zone))
          .withColumn("PrevClose", F.lag("Close").over(session))
          .withColumn("TrueRange", true_range("High", "Low", "PrevClose"))
          .withColumn("High_Session", F.max("Close").over(so_far))
          .withColumn("Low_Session", F.min("Close").over(so_far))
          .withColumn("ATR", F.avg("TrueRange").over(session.rowsBetween(1 - atr_bars, Window.currentRow))))
    return df.select("Ticker", "Session", "Datetime", "Close", "High_Session", "Low_Session", "ATR",
                     band("Close", "ATR", band_atrs).alias("KCUpper"), band("Close", "ATR", -band_atrs).alias("KCLower"))


def live_screener(stored: DataFrame, daily_bars: DataFrame, tickers: DataFrame,
                  zone: str = EXCHANGE_TIME_ZONE) -> DataFrame:
    """Each ticker's newest intraday price set against its last earlier daily bar.

    The daily bar is the latest one dated before the price's exchange date.
    Its 52-week range is widened by the live price, so the position lies from
    0 to 100. Bars from that date on are left out before the windows; frames
    look back only, so the bar's indicators are the same.
    """
    live = (intraday_snapshot(stored, tickers).withColumnRenamed("Close", "LivePrice")
            .select("Ticker", "Security", "GICS_Sector", "Datetime", "LivePrice"))
    sessions = live.select("Ticker", trading_date(F.col("Datetime"), zone).alias("_session"))
    earlier = daily_bars_of(daily_bars).join(sessions, "Ticker").where(F.col("Date") < F.col("_session"))
    base = (with_newest_rank(with_indicators(earlier), "_rank").where("_rank = 1")
            .select("Ticker", F.col("Date").alias("BaseDate"), F.col("Close").alias("BaseClose"),
                    "High_52W", "Low_52W", "KCUpper", "KCLower"))
    price = F.col("LivePrice")
    known = price.isNotNull() & F.col("High_52W").isNotNull()
    channel = (F.when(price > F.col("KCUpper"), "above").when(price < F.col("KCLower"), "below")
               .when(price.isNotNull() & F.col("KCUpper").isNotNull(), "inside"))
    return live.join(base, "Ticker", "left").select(
        "Ticker", "Security", "GICS_Sector", "Datetime", "LivePrice", "BaseDate", "BaseClose",
        (simple_return("LivePrice", "BaseClose") * 100).alias("Change_pct"),
        F.when(known, position_in(price, F.least("Low_52W", "LivePrice"), F.greatest("High_52W", "LivePrice")))
        .alias("Position_52W_pct"),
        channel.alias("Channel"))
