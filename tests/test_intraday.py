"""Intraday bars: returns across days, resampling, trading dates and the newest bar."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.plans import intraday

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 10, 29, 13, 30, tzinfo=UTC)


def _walk(spark, seed=11):
    # A made-up walk: three tickers, sessions on several days, gaps, NULL and zero closes, repeats.
    rnd = random.Random(seed)
    rows = []
    for ticker in ("A", "B", "HOT"):
        t = T0
        for day in range(6):
            start = T0 + dt.timedelta(days=day)
            for k in range(rnd.randint(0, 30) if ticker != "HOT" else 78):
                t = start + dt.timedelta(minutes=5 * k)
                c = rnd.choice([None, 0.0] + [round(10 + rnd.random(), 2)] * 8)
                rows.append((ticker, t, c, c, c, c, rnd.choice([None, 100]), T0))
    rows += rows[:15]
    return spark.createDataFrame(rows, schemas.INTRADAY_BARS), rows


def test_returns_match_a_lag_over_each_whole_series(spark):
    df, rows = _walk(spark)
    got = {(r["Ticker"], r["Datetime"]): r for r in intraday.intraday_returns(intraday.intraday_bars(df)).collect()}
    series = {}
    for t, ts, _, _, _, c, _, _ in sorted(set(rows), key=lambda r: (r[0], r[1])):
        series.setdefault(t, {})[ts] = c
    n = 0
    for t, bars in series.items():
        prev = None
        for ts in sorted(bars):
            r = got[(t, ts.replace(tzinfo=None))]
            assert r["PrevClose"] == prev
            c = bars[ts]
            want = None if c is None or prev in (None, 0.0) else (c - prev) / prev
            assert (r["Return"] is None and want is None) or abs(r["Return"] - want) < 1e-12
            prev, n = c, n + 1
    assert n == len(got)


def test_resampled_bars_match_a_direct_grouping(spark):
    df, _ = _walk(spark, seed=3)
    bars = intraday.intraday_bars(df)
    got = {(r["Ticker"], r["Datetime"]): r for r in intraday.resample(bars, 15).collect()}
    rows = bars.orderBy("Ticker", "Datetime").collect()
    groups = {}
    for r in rows:
        start = r["Datetime"].replace(minute=r["Datetime"].minute - r["Datetime"].minute % 15)
        groups.setdefault((r["Ticker"], start), []).append(r)
    assert got.keys() == groups.keys()
    for key, members in groups.items():
        g = got[key]
        assert g["Open"] == members[0]["Open"] and g["Close"] == members[-1]["Close"]
        highs = [m["High"] for m in members if m["High"] is not None]
        assert g["High"] == (max(highs) if highs else None) and g["Bars"] == len(members)
        vols = [m["Volume"] for m in members if m["Volume"] is not None]
        assert g["Volume"] == (sum(vols) if vols else None)


def test_trading_dates_follow_the_exchange_clock_in_any_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 10, 30, 23, 30, tzinfo=UTC),),
                                (dt.datetime(2026, 11, 2, 3, 30, tzinfo=UTC),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = [r[0] for r in df.select(intraday.trading_date(F.col("t"))).collect()]
            assert got == [dt.date(2026, 10, 30), dt.date(2026, 11, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_newest_bar_picks_the_latest_delivery(spark):
    later = T0 + dt.timedelta(days=1)
    df = spark.createDataFrame([
        ("A", T0, 1.0, 1.0, 1.0, 1.0, 1, T0),
        ("A", T0 + dt.timedelta(minutes=5), 1.0, 1.0, 1.0, 2.0, 1, T0),
        ("A", T0 + dt.timedelta(minutes=5), 1.0, 1.0, 1.0, 3.0, 1, later),
    ], schemas.INTRADAY_BARS)
    tickers = spark.createDataFrame([], schemas.TICKERS)
    row = intraday.intraday_snapshot(df, tickers).collect()[0]
    assert row["Close"] == 3.0 and row["Security"] is None
