"""Per-ticker time-series windows: previous close, returns, true range, rolling ranges.

Every window here is partitioned by ``Ticker`` and ordered by the bar time,
so all of them share one hash exchange and one sort; frames count rows, not
days, and include the current bar. Newest-first numbering is derived from
counts over the same ascending order (total minus running count), which
avoids a second sort in the opposite direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe import config
from tickframe.functions.prices import band, simple_return, true_range


def by_ticker(time_col: str = "Date") -> WindowSpec:
    return Window.partitionBy("Ticker").orderBy(time_col)


def _whole(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_previous_close(bars: DataFrame, time_col: str = "Date") -> DataFrame:
    """Adds PrevClose: the Close of the ticker's previous bar, whatever the gap; NULL on the first."""
    return bars.withColumn("PrevClose", F.lag("Close").over(by_ticker(time_col)))


def with_returns(bars: DataFrame, time_col: str = "Date") -> DataFrame:
    """Adds PrevClose and the simple close-to-close Return."""
    df = with_previous_close(bars, time_col)
    return df.withColumn("Return", simple_return("Close", "PrevClose"))


def with_true_range(bars: DataFrame, time_col: str = "Date") -> DataFrame:
    """Adds PrevClose and TrueRange (NULL on a ticker's first bar)."""
    if "PrevClose" not in bars.columns:
        bars = with_previous_close(bars, time_col)
    return bars.withColumn("TrueRange", true_range("High", "Low", "PrevClose"))


def with_rolling_extremes(df: DataFrame, value: str, bars: int, high: str, low: str,
                          time_col: str = "Date") -> DataFrame:
    """Adds the largest and smallest non-NULL ``value`` of the last ``bars`` rows.

    A sliding ``max``/``min`` frame is recomputed over the whole frame for
    every row, so a 251-bar range costs 251 steps a row. Here the extremes
    are built by doubling instead: the extreme of the last 2k rows is the
    extreme of the last k and of the k before them, read with one ``lag``.
    After about log2(bars) such steps, two overlapping spans of the largest
    power of two cover exactly ``bars`` rows. Every step is an O(1) ``lag``
    over the same ticker window, so the whole range costs a handful of steps
    per row and no extra shuffle or sort. ``greatest``/``least`` skip NULLs,
    which is the frame aggregate's rule, and a lag before the first bar is
    NULL, so short histories use what they have.
    """
    if bars < 1:
        raise ValueError("bars must be at least 1")
    w = by_ticker(time_col)
    hi, lo = f"_{high}_span", f"_{low}_span"
    out = df.withColumn(hi, F.col(value)).withColumn(lo, F.col(value))
    span = 1
    while span * 2 <= bars:
        out = (out.withColumn(hi, F.greatest(F.col(hi), F.lag(hi, span).over(w)))
                  .withColumn(lo, F.least(F.col(lo), F.lag(lo, span).over(w))))
        span *= 2
    rest = bars - span
    if rest:
        out = (out.withColumn(hi, F.greatest(F.col(hi), F.lag(hi, rest).over(w)))
                  .withColumn(lo, F.least(F.col(lo), F.lag(lo, rest).over(w))))
    return out.withColumnRenamed(hi, high).withColumnRenamed(lo, low)


def with_indicators(
    bars: DataFrame,
    *,
    time_col: str = "Date",
    high_low_bars: int = config.HIGH_LOW_BARS,
    atr_bars: int = config.ATR_BARS,
    band_atrs: float = config.BAND_ATRS,
) -> DataFrame:
    """Adds the 52-week closing range, the average true range and the channel bands.

    High_52W and Low_52W are the largest and smallest non-NULL Close of the
    last ``high_low_bars`` bars, ATR the plain mean of the non-NULL true
    ranges of the last ``atr_bars`` bars, and the bands lie ``band_atrs``
    ATRs above and below the Close. Because the channel is centred on the
    Close itself, the Close sits at 50% of it whenever the ATR is non-zero.
    """
    w = by_ticker(time_col)
    df = with_true_range(bars, time_col)
    ranges = w.rowsBetween(-(atr_bars - 1), Window.currentRow)
    df = with_rolling_extremes(df, "Close", high_low_bars, "High_52W", "Low_52W", time_col)
    df = df.withColumn("ATR", F.avg("TrueRange").over(ranges))
    return (df
            .withColumn("KCUpper", band("Close", "ATR", band_atrs))
            .withColumn("KCLower", band("Close", "ATR", -band_atrs)))


def with_newest_rank(df: DataFrame, name: str, counted: str | None = None,
                     time_col: str = "Date") -> DataFrame:
    """Adds ``name``: 1 for the ticker's newest row, 2 for the one before, ...

    With ``counted``, only rows where that column is non-NULL are numbered
    (others get NULL), as when ranking the non-NULL returns.
    """
    w = by_ticker(time_col)
    value = F.col(counted) if counted else F.lit(1)
    rank = F.count(value).over(_whole(w)) - F.count(value).over(_running(w)) + F.lit(1)
    if counted:
        rank = F.when(F.col(counted).isNotNull(), rank)
    return df.withColumn(name, rank.cast("int"))


def daily_series(bars: DataFrame, **frames) -> DataFrame:
    """Returns and indicators of every bar in one pass over the ticker windows."""
    df = with_returns(bars)
    df = with_indicators(df, **frames)
    df = with_newest_rank(df, "BarRank")
    return with_newest_rank(df, "ReturnRank", counted="Return")
