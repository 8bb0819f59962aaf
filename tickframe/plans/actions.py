"""Stored daily bars restated for later splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parse import local_date, nan_to_null
from tickframe.plans import daily

PRICES = ["Open", "High", "Low", "Close"]


def corporate_actions(feed: DataFrame) -> DataFrame:
    """(Ticker, ActionDate, Split, Dividend) per ticker and day on which the feed reports either.

    Repeated deliveries count once, with the largest value; 1 and 0 stand for none.
    """
    split, dividend = nan_to_null(F.col("Stock_Splits")), nan_to_null(F.col("Dividends"))
    days = feed.select("Ticker", local_date(F.col("Date")).alias("ActionDate"), F.when(split > 0, split).alias("Split"),
                       F.when(dividend > 0, dividend).alias("Dividend"))
    return (days.where("ActionDate is not null and (Split is not null or Dividend is not null)")
            .groupBy("Ticker", "ActionDate")
            .agg(F.coalesce(F.max("Split"), F.lit(1.0)).alias("Split"),
                 F.coalesce(F.max("Dividend"), F.lit(0.0)).alias("Dividend")))


def priced_actions(actions: DataFrame, bars: DataFrame) -> DataFrame:
    """The actions with the Factor by which each restates earlier prices.

    A dividend is set against the ticker's latest earlier close that exceeds
    it; without one it counts as none. Only bars of tickers that paid a
    dividend are looked at, once for each of their few dividends.
    """
    paid = actions.where("Dividend > 0").select("Ticker", "ActionDate", F.col("Dividend").alias("_paid"))
    base = (bars.select("Ticker", "Date", "Close").join(paid, "Ticker")
            .where((F.col("Date") < F.col("ActionDate")) & (F.col("Close") > F.col("_paid")))
            .groupBy("Ticker", "ActionDate").agg(F.max_by("Close", "Date").alias("_base")))
    share = F.coalesce(F.col("Dividend") / F.col("_base"), F.lit(0.0))
    return (actions.join(base, ["Ticker", "ActionDate"], "left")
            .select("Ticker", "ActionDate", "Split", ((1 - share) / F.col("Split")).alias("Factor")))


def restated_for_actions(daily_bars: DataFrame, feed: DataFrame) -> DataFrame:
    """One bar per (Ticker, Date) in the prices that the vendor would deliver today.

    Delivered prices reflect all actions before their delivery. So an action
    restates each bar of its ticker that was stored on an earlier UTC day. A
    ticker's actions, at most one a day, travel with its bars as one short list.
    """
    bars = daily.bars(daily_bars)
    action = F.struct("ActionDate", "Split", "Factor")
    listed = priced_actions(corporate_actions(feed), bars).groupBy("Ticker").agg(
        F.array_sort(F.collect_list(action)).alias("_actions"))
    stored = F.date_from_unix_date(F.floor(F.unix_seconds("Updated") / 86400).cast("int"))
    joined = bars.join(listed, "Ticker", "left").withColumn("_stored", stored)

    def product(field: str) -> F.Column:
        later = F.filter("_actions", lambda a: a["ActionDate"] > F.col("_stored"))
        return F.coalesce(F.aggregate(later, F.lit(1.0), lambda total, a: total * a[field]), F.lit(1.0))

    joined = joined.withColumn("Factor", product("Factor"))
    volume = F.round(F.col("Volume") * product("Split")).cast("bigint")
    return joined.select("Ticker", "Date", *[(F.col(c) * F.col("Factor")).alias(c) for c in PRICES],
                         volume.alias("Volume"), "Factor")
