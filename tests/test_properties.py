"""Invariants over the stored tables: ranges hold the close, arrays nest, layout does not matter."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from tickframe import config, schemas
from tickframe.plans import daily, views

NOW = dt.datetime(2026, 12, 12, tzinfo=dt.timezone.utc)


def _bars(spark, folder):
    return spark.read.schema(schemas.DAILY_BARS).parquet(f"{folder}/daily_bars.parquet")


def _tickers(spark, folder):
    return spark.read.schema(schemas.TICKERS).parquet(f"{folder}/tickers.parquet")


def test_the_52_week_range_holds_the_close(spark, odd):
    ind = daily.indicators(_bars(spark, odd), NOW)
    bad = ind.where(F.col("Close").isNotNull() & ((F.col("Low_52W") > F.col("Close")) | (F.col("Close") > F.col("High_52W"))))
    assert bad.count() == 0


def test_the_monthly_array_is_a_prefix_of_the_quarterly_one(spark, odd):
    for r in daily.agg_prices(_bars(spark, odd), _tickers(spark, odd)).collect():
        month, quarter = r["OneMonthPrices"], r["OneQuarterPrices"]
        assert len(month) <= 21 and len(quarter) <= 63 and quarter[: len(month)] == month


def test_input_order_and_partitioning_do_not_change_results(spark, odd):
    bars, tickers = _bars(spark, odd), _tickers(spark, odd)
    shuffled = bars.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    for a, b in [
        (views.screener_of_series(daily.daily_series(daily.bars(bars)), tickers),
         views.screener_of_series(daily.daily_series(daily.bars(shuffled)), tickers.repartition(3))),
        (daily.indicators(bars, NOW), daily.indicators(shuffled, NOW)),
    ]:
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_positive_closes_compound_to_last_over_first(spark, sf001):
    bars = daily.bars(_bars(spark, sf001))
    ends = bars.groupBy("Ticker").agg(F.min_by("Close", "Date").alias("first"), F.max_by("Close", "Date").alias("last"),
                                      F.min("Close").alias("low"), F.count("Close").alias("n"), F.count("*").alias("all"))
    clean = {r["Ticker"]: r["last"] / r["first"] - 1 for r in ends.collect() if r["low"] and r["low"] > 0 and r["n"] == r["all"]}
    got = {r["Ticker"]: r["TotalReturn"] for r in daily.agg_returns(_bars(spark, sf001), _tickers(spark, sf001)).collect()}
    assert clean and all(abs(got[t] - v) < 1e-9 * max(1.0, abs(v)) for t, v in clean.items())
