"""Hand-worked cases for returns, indicators, snapshot, arrays, compounded returns and the screener."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tickframe import config, schemas
from tickframe.plans import daily, views

NOW = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bars_df(spark, rows):
    """rows: (Ticker, Date, Open, High, Low, Close[, Volume[, Updated]])"""
    full = []
    for r in rows:
        r = list(r) + [None] * (8 - len(r))
        if r[6] is None:
            r[6] = 1000
        if r[7] is None:
            r[7] = T0
        full.append(tuple(r))
    return spark.createDataFrame(full, schemas.DAILY_BARS)


def tickers_df(spark, rows):
    full = [(t, s, sec, None, None, None, None, None, u or T0) for t, s, sec, *rest in rows
            for u in [rest[0] if rest else None]]
    return spark.createDataFrame(full, schemas.TICKERS)


D = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 8)]
G1 = [("AAA", D[0], 99, 101, 98, 100), ("AAA", D[1], 100, 112, 99, 110), ("AAA", D[2], 104, 105, 95, 99),
      ("AAA", D[3], 104, 119, 103, 118.8), ("AAA", D[4], 118.8, 120, 112, 112.86)]


def by_date(df, key="Date"):
    return {r[key]: r for r in df.collect()}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_five_bars_returns_true_range_and_indicators(spark):
    b = bars_df(spark, [tuple(float(x) if isinstance(x, int) else x for x in r) for r in G1])
    ret = by_date(daily.prices_with_returns(b))
    tr = by_date(daily.true_range(b))
    ind = by_date(daily.indicators(b, NOW))
    expected = [
        (None, None, None, 100, 100, None, None),
        (0.1, 13, 13, 110, 100, 136, 84),
        (-0.1, 15, 14, 110, 99, 127, 71),
        (0.2, 20, 16, 118.8, 99, 150.8, 86.8),
        (-0.05, 8, 14, 118.8, 99, 140.86, 84.86),
    ]
    for d, (r, t, atr, hi, lo, up, dn) in zip(D, expected):
        assert close(ret[d]["Return"], r)
        assert close(tr[d]["TrueRange"], t)
        i = ind[d]
        assert close(i["ATR"], atr) and close(i["High_52W"], hi) and close(i["Low_52W"], lo)
        assert close(i["KCUpper"], up) and close(i["KCLower"], dn)
        assert i["Updated"] is not None


def test_five_bars_snapshot_arrays_returns_and_screener(spark):
    b = bars_df(spark, [tuple(float(x) if isinstance(x, int) else x for x in r) for r in G1])
    t = tickers_df(spark, [("AAA", "Alpha", "Tech")])
    snap = daily.today_snapshot(b, t, NOW).collect()[0]
    assert snap["Date"] == D[4] and close(snap["C52W_Range"], 70.0) and close(snap["KCPos"], 50.0)
    arrays = daily.agg_prices(b, t).collect()[0]
    assert arrays["OneMonthPrices"] == arrays["OneQuarterPrices"] == [112.86, 118.8, 99.0, 110.0, 100.0]
    ret = daily.agg_returns(b, t).collect()[0]
    assert close(ret["OneWeekReturn"], 0.026) and close(ret["TotalReturn"], 0.1286)
    assert close(ret["OneYearReturn"], 0.1286) and ret["Security"] == "Alpha"
    scr = views.screener(daily.today_snapshot(b, t, NOW), daily.agg_returns(b, t)).collect()[0]
    assert (scr["Price"], scr["DayReturn_pct"], scr["OneWeek_pct"], scr["OneMonth_pct"]) == (112.86, -5.0, 2.6, 12.86)
    assert (scr["ATR"], scr["Position_52W_pct"]) == (14.0, 70.0)


def test_ramp_pins_every_frame_length(spark):
    start = dt.date(2020, 1, 1)
    rows = [("RMP", start + dt.timedelta(days=i), float(i), 2.0 * i, float(i), float(i)) for i in range(1, 301)]
    b = bars_df(spark, rows)
    last = start + dt.timedelta(days=300)
    ind = by_date(daily.indicators(b, NOW))[last]
    assert (ind["High_52W"], ind["Low_52W"]) == (300.0, 50.0)
    assert close(ind["ATR"], 291.0)
    ret = daily.agg_returns(b, tickers_df(spark, [])).collect()[0]
    assert close(ret["OneWeekReturn"], 300 / 297 - 1) and close(ret["OneMonthReturn"], 300 / 281 - 1)
    assert close(ret["OneQuarterReturn"], 300 / 239 - 1) and close(ret["OneYearReturn"], 5.0)
    assert close(ret["TotalReturn"], 299.0, 1e-7)
    arr = daily.agg_prices(b, tickers_df(spark, [])).collect()[0]
    assert arr["OneMonthPrices"] == [float(x) for x in range(300, 279, -1)]
    assert arr["OneQuarterPrices"] == [float(x) for x in range(300, 237, -1)]


def test_rolling_range_matches_a_brute_force_frame(spark):
    # A made-up walk with NULL closes and gaps, checked against a direct 251-row frame.
    import random

    rnd = random.Random(7)
    rows, day = [], dt.date(2019, 1, 1)
    for i in range(700):
        day += dt.timedelta(days=rnd.choice([1, 1, 1, 3]))
        c = None if rnd.random() < 0.05 else round(50 + rnd.random() * 50, 2)
        rows.append(("W", day, c, c, c, c))
    got = by_date(daily.indicators(bars_df(spark, rows), NOW))
    closes = [r[5] for r in rows]
    for i, r in enumerate(rows):
        frame = [c for c in closes[max(0, i - 250): i + 1] if c is not None]
        hi = max(frame) if frame else None
        lo = min(frame) if frame else None
        assert got[r[1]]["High_52W"] == hi and got[r[1]]["Low_52W"] == lo


def test_one_bar_flat_and_missing_closes(spark):
    one = bars_df(spark, [("ONE", D[0], 10.0, 10.0, 10.0, 10.0)])
    t = tickers_df(spark, [])
    snap = daily.today_snapshot(one, t, NOW).collect()[0]
    assert snap["Return"] is None and snap["ATR"] is None and snap["C52W_Range"] is None and snap["KCPos"] is None
    assert daily.agg_returns(one, t).count() == 0
    flat = bars_df(spark, [("F", d, 10.0, 10.0, 10.0, 10.0) for d in D[:3]])
    fs = daily.today_snapshot(flat, t, NOW).collect()[0]
    assert fs["ATR"] == 0.0 and fs["C52W_Range"] is None and fs["KCPos"] is None
    missing = bars_df(spark, [("M", d, 10.0, 10.0, 10.0, c) for d, c in zip(D[:4], [10.0, None, 12.0, 15.0])])
    rets = [r["Return"] for r in daily.prices_with_returns(missing).orderBy("Date").collect()]
    assert rets[:3] == [None, None, None] and close(rets[3], 0.25)
    assert close(daily.agg_returns(missing, t).collect()[0]["TotalReturn"], 0.25)
    assert daily.agg_prices(missing, t).collect()[0]["OneMonthPrices"] == [15.0, 12.0, None, 10.0]


def test_zero_close_compounds_to_minus_one(spark):
    z = bars_df(spark, [("Z", d, 1.0, 1.0, 1.0, c) for d, c in zip(D[:3], [10.0, 0.0, 5.0])])
    rets = [r["Return"] for r in daily.prices_with_returns(z).orderBy("Date").collect()]
    assert rets == [None, -1.0, None]
    assert daily.agg_returns(z, tickers_df(spark, [])).collect()[0]["TotalReturn"] == -1.0


def test_duplicates_and_revisions_do_not_change_results(spark):
    base = [tuple(float(x) if isinstance(x, int) else x for x in r) for r in G1]
    later = T0 + dt.timedelta(days=3)
    noisy = base + base[1:3] + [("AAA", D[4], 1.0, 1.0, 1.0, 1.0, 5, T0 - dt.timedelta(days=1))]
    revised = noisy + [("AAA", D[2], 104.0, 105.0, 95.0, 99.5, 1000, later)]
    t = tickers_df(spark, [("AAA", "Alpha", "Tech"), ("AAA", "Alpha", "Tech")])
    clean = daily.agg_returns(bars_df(spark, base), t).collect()
    assert daily.agg_returns(bars_df(spark, noisy), t).collect() == clean
    picked = by_date(daily.bars(bars_df(spark, revised)))
    assert picked[D[2]]["Close"] == 99.5 and picked[D[4]]["Close"] == 112.86
    assert daily.bars(bars_df(spark, revised)).count() == 5


def test_unlisted_tickers_keep_their_own_rows(spark):
    rows = [("U1", d, 1.0, 1.0, 1.0, float(i + 1)) for i, d in enumerate(D)]
    rows += [("U2", d, 1.0, 1.0, 1.0, float(i + 2)) for i, d in enumerate(D)]
    out = {r["Ticker"]: r for r in daily.agg_returns(bars_df(spark, rows), tickers_df(spark, [("X", "x", "s")])).collect()}
    assert set(out) == {"U1", "U2"} and out["U1"]["Security"] is None


def test_latest_attribute_row_wins(spark):
    old, new = T0, T0 + dt.timedelta(days=1)
    t = tickers_df(spark, [("A", "Old Name", "Energy", old), ("A", "ZED", "Tech", new), ("A", "Alpha", None, new),
                           ("A", "Alpha", "Tech", new)])
    row = daily.constituents(t).collect()[0]
    assert (row["Security"], row["GICS_Sector"]) == ("Alpha", "Tech")


@pytest.mark.parametrize("as_of, kept, dropped", [
    (dt.date(2024, 8, 31), dt.date(2024, 2, 29), dt.date(2024, 2, 28)),
])
def test_six_months_back_clamps_to_month_end(spark, as_of, kept, dropped):
    b = bars_df(spark, [("A", kept, 1.0, 1.0, 1.0, 1.0), ("A", dropped, 1.0, 1.0, 1.0, 1.0)])
    dates = [r["Date"] for r in views.price_history(b, as_of).collect()]
    assert dates == [kept]


def test_screener_rounds_half_away_from_zero(spark):
    from pyspark.sql import functions as F
    from tickframe.functions.display import rounded

    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(rounded(F.col("x"), 2)).collect()]
    assert got == [1.01, -1.01, 2.68, 0.0]


def test_defaults_come_from_session_settings(spark):
    assert config.as_of_date(spark, "2024-01-05") == dt.date(2024, 1, 5)
    assert config.now_instant(spark, "2024-01-05T10:00:00Z").hour == 10


@pytest.mark.parametrize("bars", [1, 2, 3, 5, 21, 64, 100, 251])
def test_doubling_range_equals_the_frame_aggregate_for_any_length(spark, bars):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tickframe.operators.series import by_ticker, with_rolling_extremes

    # Made-up closes for two tickers, with NULLs, in random insert order.
    rnd = random.Random(bars)
    rows = [(t, dt.date(2020, 1, 1) + dt.timedelta(days=i), None if rnd.random() < 0.1 else rnd.random())
            for t in ("X", "Y") for i in range(320)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "Ticker string, Date date, Close double")
    frame = by_ticker("Date").rowsBetween(-(bars - 1), Window.currentRow)
    got = with_rolling_extremes(df, "Close", bars, "Hi", "Lo").select(
        "Ticker", "Date", "Hi", "Lo", F.max("Close").over(frame).alias("MaxHi"), F.min("Close").over(frame).alias("MinLo"))
    bad = got.where(~F.col("Hi").eqNullSafe(F.col("MaxHi")) | ~F.col("Lo").eqNullSafe(F.col("MinLo")))
    assert bad.count() == 0
