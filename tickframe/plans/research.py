"""Studies over the whole stored history: sector indexes, risk, and a test of the screener's ranking."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import config
from tickframe.functions.display import percent
from tickframe.functions.prices import compounded
from tickframe.operators.series import by_ticker, with_newest_rank
from tickframe.plans import daily

MEASURES = {"OneWeek": config.WEEK_RETURNS, "OneMonth": config.MONTH_RETURNS,
            "OneQuarter": config.QUARTER_RETURNS, "OneYear": config.YEAR_RETURNS}
GROUPS = 5
INDEX_START = 100.0


def _returns(daily_bars: DataFrame) -> DataFrame:
    return daily.prices_with_returns(daily_bars).where("Return is not null").select("Ticker", "Date", "Return")


def sector_history(daily_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each sector's equal-weighted daily return and the index level it compounds to.

    A ticker counts in its present sector for its whole history, once a day
    however often it is listed or stored. Days without returns have no row and
    leave the level as it was. The running product covers one row per sector
    and day.
    """
    sectors = daily.attributes(tickers, "GICS_Sector").where("GICS_Sector is not null")
    days = (_returns(daily_bars).join(sectors, "Ticker").groupBy(F.col("GICS_Sector").alias("Sector"), "Date")
            .agg(F.count(F.lit(1)).alias("Members"), F.avg("Return").alias("Return")))
    so_far = Window.partitionBy("Sector").orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("Level", INDEX_START * F.product(1 + F.col("Return")).over(so_far))


def risk_report(daily_bars: DataFrame, tickers: DataFrame, days: int = config.YEAR_RETURNS) -> DataFrame:
    """Each ticker's volatility, beta and deepest fall over its latest ``days`` returns.

    The market's return on a day is the mean over all listed tickers with a
    return that day. The fall is measured from the highest value so far, the
    start included.
    """
    returns = _returns(daily_bars)
    listed = tickers.select("Ticker").where("Ticker is not null").distinct()
    market = returns.join(listed, "Ticker", "left_semi").groupBy("Date").agg(F.avg("Return").alias("Market"))
    latest = with_newest_rank(returns, "_rank").where(F.col("_rank") <= days)
    so_far = by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = latest.withColumn("_value", F.product(1 + F.col("Return")).over(so_far))
    peak = F.greatest(F.lit(1.0), F.max("_value").over(so_far))
    rated = valued.withColumn("_fall", 1 - F.col("_value") / peak).join(market, "Date", "left")
    both = F.when(F.col("Market").isNotNull(), F.col("Return"))
    spread = F.var_samp("Market")
    return rated.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("Days"),
        (F.stddev_samp("Return") * math.sqrt(config.YEAR_RETURNS)).alias("Volatility"),
        F.when(spread > 0, F.covar_samp(both, "Market") / spread).alias("Beta"),
        F.greatest(F.max("_fall"), F.lit(0.0)).alias("MaxDrawdown"))


def screener_backtest(daily_bars: DataFrame, measure: str = "OneMonth", groups: int = GROUPS) -> DataFrame:
    """What the stocks that the screener ranks highest each month earn in the next, and the others.

    At each month's end the tickers are ranked by ``measure``, which compounds
    their latest returns, and dealt into ``groups`` equal parts, the highest
    first. NextReturn is the mean of their returns over the next calendar
    month. Later returns never change a score.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {list(MEASURES)}, not {measure!r}")
    span = MEASURES[measure]
    returns = _returns(daily_bars).withColumn("Month", F.trunc("Date", "month"))
    latest = by_ticker().rowsBetween(1 - span, Window.currentRow)
    scored = returns.withColumn("_score", percent(F.product(1 + F.col("Return")).over(latest) - 1))
    months = scored.groupBy("Ticker", "Month").agg(F.max_by("_score", "Date").alias("Score"),
                                                   compounded(F.col("Return")).alias("_earned"))
    ahead = Window.partitionBy("Ticker").orderBy("Month")
    following = F.when(F.lead("Month").over(ahead) == F.add_months("Month", 1), F.lead("_earned").over(ahead))
    taking_part = months.withColumn("NextReturn", following).where("NextReturn is not null")
    ranks = Window.partitionBy("Month").orderBy(F.desc("Score"), F.asc("Ticker"))
    size = F.count(F.lit(1)).over(Window.partitionBy("Month"))
    group = 1 + F.floor(groups * (F.row_number().over(ranks) - 1) / size)
    return (taking_part.withColumn("Group", group.cast("int")).groupBy("Month", "Group")
            .agg(F.count(F.lit(1)).alias("Stocks"), F.avg("NextReturn").alias("NextReturn")))
