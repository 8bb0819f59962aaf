"""Hand-worked rows for the sector views, rankings, reports and per-ticker histories."""

from __future__ import annotations

import datetime as dt

import pytest

from tickframe.plans import daily, reports, views
from tickframe.operators.series import daily_series

from test_daily_golden import NOW, bars_df, close, tickers_df

DAYS = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8)]
# Closes whose compounded gain is 10 % for UP, 5 % for MID, -20 % for LOW and nothing for FLAT.
CLOSES = {"UP": [100, 100, 100, 105, 110], "MID": [100, 100, 100, 100, 105], "LOW": [100, 110, 120, 90, 80],
          "FLAT": [50, 50, 50, 50, 50], "LONE": [1, 2, 3, 4, 5]}


@pytest.fixture(scope="module")
def bars(spark):
    return bars_df(spark, [(t, d, float(c), float(c), float(c), float(c)) for t, cs in CLOSES.items() for d, c in zip(DAYS, cs)])


@pytest.fixture(scope="module")
def tickers(spark):
    return tickers_df(spark, [("UP", "Up Inc", "Tech"), ("UP", "Up Inc", "Tech"), ("MID", "Mid", "Tech"), ("LOW", "Low", "Energy"),
                              ("FLAT", "Flat", None), ("GONE", "Gone", "Tech")])


@pytest.fixture(scope="module")
def screener(bars, tickers):
    return views.screener_of_series(daily_series(daily.bars(bars)), tickers)


@pytest.fixture(scope="module")
def sectors(bars, tickers):
    return views.sector_returns(daily.agg_returns(bars, tickers), tickers)


def test_sector_means_count_each_listed_ticker_once(sectors):
    rows = [tuple(r) for r in sectors.collect()]
    # The last three returns: UP 0, 5 and 4.76 %; MID 0, 0 and 5 %; LOW 9.09, -25 and -11.11 %.
    assert rows == [("Tech", 7.5, 7.5, 7.5, 7.5), ("Energy", -27.27, -20.0, -20.0, -20.0)]
    ordered = [tuple(r)[:3] for r in views.sectors_by_period(sectors).collect()]
    assert ordered == [("Energy", 1, -27.27), ("Tech", 2, 7.5)]


def test_sectors_filter_the_screener(screener):
    assert [r.Sector for r in views.sector_list(screener).collect()] == ["Energy", "Tech"]
    assert [r.Ticker for r in views.screener_by_sector(screener, "Tech").collect()] == ["MID", "UP"]
    assert views.screener_by_sector(screener).count() == 5
    ranked = [(r.Rank, r.Ticker) for r in views.rank_screener(screener, "Tech").collect()]
    assert ranked == [(1, "UP"), (2, "MID")]
    assert [r.Ticker for r in views.rank_screener(screener).collect()] == ["LONE", "UP", "MID", "FLAT", "LOW"]


def test_headline_metrics_and_gauge(screener):
    rows = [tuple(r) for r in views.ticker_metrics(screener, ["UP", "NONE"]).collect()]
    assert rows == [("UP", 110.0, 4.76, 10.0, 10.0, 10.0, 10.0, 2.5, 100.0)]
    gauge = {r.Ticker: (r.Position_52W_pct, r.Gauge) for r in views.position_gauge(screener).collect()}
    assert gauge == {"UP": (100.0, 100), "MID": (100.0, 100), "LOW": (0.0, 0), "FLAT": (None, None), "LONE": (100.0, 100)}


def test_returns_are_classed_and_written_out(screener, sectors):
    classed = {tuple(r)[:2]: tuple(r)[2:] for r in reports.return_direction(screener).where("Ticker in ('LOW', 'FLAT')").collect()}
    assert classed["LOW", "DayReturn_pct"] == (-11.11, "loss") and classed["FLAT", "OneWeek_pct"] == (0.0, "loss")
    text = {r.Ticker: r for r in reports.screener_report(screener).collect()}
    assert tuple(text["LOW"])[3:6] == ("$80.00", "-11.11%", "-27.27%") and tuple(text["FLAT"])[-1] == "-"
    lines = {tuple(r)[:2]: tuple(r)[2:] for r in reports.sector_report(sectors).collect()}
    assert lines["Energy", "1 Week"][-2:] == ("-27.27%", "loss") and lines["Tech", "1 Year"][-2:] == ("7.50%", "gain")


def test_histories_keep_six_months_over_full_frames(spark, bars, tickers):
    old = bars_df(spark, [("UP", dt.date(2023, 6, 30), 300.0, 300.0, 300.0, 300.0)])
    indicators = daily.indicators(bars.unionByName(old), NOW)
    rows = views.indicator_history(indicators, dt.date(2024, 1, 8), ["UP"]).collect()
    assert [r.Date for r in rows] == DAYS and {r.High_52W for r in rows} == {300.0}
    assert close(rows[-1].ATR, 42.0) and close(rows[-1].KCUpper, 194.0)
    covered = {r.Ticker: tuple(r)[1:] for r in views.history_coverage(indicators, tickers, dt.date(2024, 7, 5)).collect()}
    assert covered["UP"] == (2, 2, True, True) and covered["GONE"] == (0, 0, False, False) and "LONE" not in covered
    detail = views.stock_detail(daily.bars(bars), indicators, dt.date(2024, 1, 8), ["LOW"]).collect()
    assert [r.Direction for r in detail] == ["up"] * 5 and detail[0].KCUpper is None


def test_snapshot_joins_attributes_and_positions(bars, tickers):
    rows = {r.Ticker: r for r in daily.today_snapshot(bars, tickers, NOW).collect()}
    low = rows["LOW"]
    assert (low.Date, low.Close, low.Security, low.GICS_Sector, low.High_52W, low.Low_52W) == (DAYS[4], 80.0, "Low", "Energy", 120.0, 80.0)
    assert close(low.Return, -1 / 9) and close(low.ATR, 15.0) and (low.C52W_Range, low.KCPos) == (0.0, 50.0)
    assert rows["LONE"].Security is None and rows["FLAT"].KCPos is None


def test_ranks_equal_a_full_sort(spark):
    # Made-up measures with many ties and missing values.
    import random

    rnd = random.Random(4)
    rows = [(f"T{i:03d}", rnd.choice([None, -0.5, 0.0, 1.25, float(i % 7)])) for i in range(400)]
    rnd.shuffle(rows)
    ranked = views.ranked_by(spark.createDataFrame(rows, "Ticker string, Value double").repartition(5), "Value", "Ticker")
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert [tuple(r) for r in ranked.orderBy("Rank").collect()] == [(i + 1, *r) for i, r in enumerate(want)]
