"""Hand-worked rows for restated bars, company versions, sector indexes, risk, backtest and the live views."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import quality
from tickframe.plans import actions, constituents, intraday, research

from test_daily_golden import bars_df, tickers_df

NAN = float("nan")


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _at(n: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def _closes(spark, closes: dict[str, dict[int, float]]):
    return bars_df(spark, [(t, _day(d), c, c, c, c) for t, days in closes.items() for d, c in days.items()])


def test_bars_are_restated_for_later_actions(spark):
    bars = bars_df(spark, [("A", _day(1), 10.0, 12.0, 8.0, 10.0, 101, _at(1.9)), ("A", _day(2), 20.0, 20.0, 20.0, 20.0, None, _at(2.9)),
                           ("A", _day(4), 6.0, 6.0, 6.0, None, 7, _at(5.5)), ("B", _day(1), 1.0, 1.0, 1.0, 1.0, 3, _at(1))])
    # Made-up deliveries: a 1.5 for 1 split on day 3, delivered twice, a dividend on day 5, and one no close exceeds.
    feed = spark.createDataFrame([(t, text, 1.0, 1.0, 1.0, 1.0, 1.0, dividend, split, 1, _at(9)) for t, text, dividend, split in [
        ("A", f"{_day(3)}T00:00:00-05:00", 0.0, 1.5), ("A", str(_day(3)), NAN, 1.5), ("A", str(_day(5)), 5.0, 0.0),
        ("A", "", 9.0, 9.0), ("B", str(_day(9)), 2.0, None)]], schemas.DAILY_FEED)
    rows = {(r["Ticker"], r["Date"]): r for r in actions.restated_for_actions(bars, feed).collect()}
    first, second, third, other = rows["A", _day(1)], rows["A", _day(2)], rows["A", _day(4)], rows["B", _day(1)]
    assert math.isclose(first["Factor"], 0.75 / 1.5) and math.isclose(first["High"], 6.0) and first["Volume"] == 152
    assert math.isclose(second["Close"], 10.0) and second["Volume"] == 1500
    assert (third["Factor"], third["Open"], third["Close"], third["Volume"]) == (1.0, 6.0, None, 7)
    assert (other["Factor"], other["Volume"]) == (1.0, 3)


def _page(*rows: tuple[str, str]) -> str:
    cells = "".join(f"<tr><td>{symbol}</td><td>{name}</td></tr>" for symbol, name in rows)
    return f"<table><tr><th>Symbol</th><th>Security</th></tr>{cells}</table>"


def test_company_versions_have_their_spans(spark):
    pages = spark.createDataFrame([
        (1, "u", _at(1), 200, _page(("A", "Alpha"), ("A", "Alpha"), ("B", "Beta"))),
        (2, "u", _at(2), 503, "<p>down</p>"),
        (3, "u", _at(3), 200, _page(("A", "Alpha"))),
        (4, "u", _at(4), 200, _page(("A", "ALPHA"), ("B", "Beta"))),
        (5, "v", _at(2), 200, _page(("A", "Alpha")))], schemas.LISTING_PAGES)
    rows = constituents.constituent_history(pages).collect()
    days = {None: None} | {_at(n).replace(tzinfo=None): n for n in range(9)}
    found = sorted((r["url"], r["Security"], days[r["ValidFrom"]], days[r["ValidTo"]] or 0) for r in rows)
    assert found == [("u", "ALPHA", 4, 0), ("u", "Alpha", 1, 4), ("u", "Beta", 1, 3), ("u", "Beta", 4, 0), ("v", "Alpha", 2, 0)]


def test_sector_index_compounds_daily_means(spark):
    bars = _closes(spark, {"A": {0: 10.0, 1: 11.0, 2: 0.0, 5: 3.0}, "B": {0: 10.0, 1: 13.0}, "C": {0: 1.0, 1: 2.0}, "D": {0: 1.0, 1: 9.0}})
    tickers = tickers_df(spark, [("A", "a", "Tech"), ("A", "a", "Tech"), ("B", "b", "Tech"), ("C", "c", None)])
    rows = [tuple(r) for r in research.sector_history(bars, tickers).sort("Date").collect()]
    assert [(r[0], r[1], r[2]) for r in rows] == [("Tech", _day(1), 2), ("Tech", _day(2), 1)]
    assert math.isclose(rows[0][3], 0.2) and math.isclose(rows[0][4], 120.0) and rows[1][3:] == (-1.0, 0.0)


def test_risk_of_a_stock_against_the_market(spark):
    bars = _closes(spark, {"A": {0: 100.0, 1: 110.0, 2: 99.0, 3: 108.9}, "B": {0: 100.0, 1: 105.0, 2: 99.75, 3: 104.7375},
                           "X": {0: 100.0, 1: 90.0, 7: 99.0}, "Y": {0: 1.0, 1: 1.5}})
    rows = {r["Ticker"]: r for r in research.risk_report(bars, tickers_df(spark, [("B", "b", "s"), ("B", "b", "s")])).collect()}
    a, x, y = rows["A"], rows["X"], rows["Y"]
    assert a["Days"] == 3 and math.isclose(a["Beta"], 2.0) and math.isclose(a["MaxDrawdown"], 0.1)
    assert math.isclose(a["Volatility"], math.sqrt(0.04 / 3) * math.sqrt(250))
    assert math.isclose(rows["B"]["Beta"], 1.0) and x["Beta"] is None and math.isclose(x["MaxDrawdown"], 0.1)
    assert (y["Days"], y["Volatility"], y["Beta"], y["MaxDrawdown"]) == (1, None, None, 0.0)


def test_backtest_deals_ranked_stocks_into_groups(spark):
    # Made-up stocks: the k-th gains k percent in January and loses k percent in February.
    bars = bars_df(spark, [(f"S{k}", d, c, c, c, c) for k in range(7)
                           for d, c in [(dt.date(2024, 1, 2), 100.0), (dt.date(2024, 1, 30), 100.0 + k),
                                        (dt.date(2024, 2, 9), (100.0 + k) * (100 - k) / 100)]])
    rows = research.screener_backtest(bars).sort("Group").collect()
    assert [(r["Month"], r["Group"], r["Stocks"]) for r in rows] == [(dt.date(2024, 1, 1), g, n) for g, n in zip(range(1, 6), [2, 1, 2, 1, 1])]
    assert [round(r["NextReturn"], 9) for r in rows] == [-0.055, -0.04, -0.025, -0.01, 0.0]
    with pytest.raises(ValueError):
        research.screener_backtest(bars, "Price")


def _intraday(spark, rows):
    return spark.createDataFrame([(t, at, o, h, low, c, 1, at) for t, at, o, h, low, c in rows], schemas.INTRADAY_BARS)


def test_session_indicators_start_anew_each_day(spark):
    first, minutes = dt.datetime(2024, 1, 2, 15, tzinfo=dt.timezone.utc), dt.timedelta(minutes=5)
    bars = _intraday(spark, [("A", first, 1.0, 12.0, 9.0, 10.0), ("A", first + minutes, 1.0, 15.0, 11.0, None),
                             ("A", first + 2 * minutes, 1.0, 15.0, 13.0, 14.0), ("A", first + 4 * minutes, 1.0, 15.0, 13.0, 8.0),
                             ("A", first + dt.timedelta(days=1), 1.0, 2.0, 1.0, 2.0)])
    rows = [tuple(r)[3:] for r in intraday.intraday_indicators(bars).sort("Datetime").collect()]
    assert rows == [(10.0, 10.0, 10.0, None, None, None), (None, 10.0, 10.0, 5.0, None, None), (14.0, 14.0, 10.0, 5.0, 24.0, 4.0),
                    (8.0, 14.0, 8.0, 3.5, 15.0, 1.0), (2.0, 2.0, 2.0, None, None, None)]


def test_live_price_against_the_last_earlier_day(spark):
    day = dt.date(2024, 1, 3)
    late = dt.datetime(2024, 1, 4, 1, tzinfo=dt.timezone.utc)        # still the 3rd at the exchange
    live = _intraday(spark, [(t, late, c, c, c, c) for t, c in [("A", 30.0), ("B", 10.5), ("C", 5.0)]])
    bars = bars_df(spark, [(t, day - dt.timedelta(days=2 - n), c, c + 1, c - 1, c) for t in ("A", "B") for n, c in enumerate([10.0, 11.0, 99.0])])
    rows = {r["Ticker"]: r for r in intraday.live_screener(live, bars, tickers_df(spark, [("A", "Alpha", "Tech")])).collect()}
    a, b, c = rows["A"], rows["B"], rows["C"]
    assert (a["BaseDate"], a["BaseClose"], a["Channel"], a["Position_52W_pct"]) == (dt.date(2024, 1, 2), 11.0, "above", 100.0)
    assert math.isclose(a["Change_pct"], 1900 / 11) and a["GICS_Sector"] == "Tech"
    assert (b["Channel"], b["Position_52W_pct"], c["BaseDate"], c["Channel"], c["LivePrice"]) == ("inside", 50.0, None, None, 5.0)


def test_daily_bars_agree_to_a_cent(spark):
    daily_rows = bars_df(spark, [("A", _day(n), 1.0, 2.0, 0.5, c) for n, c in enumerate([1.5, 1.5, None])])
    built = bars_df(spark, [("A", _day(n), 1.004, 2.0, 0.5, c, 7) for n, c in enumerate([1.499, 1.51, 1.5])]).withColumn("Bars", F.lit(3))
    rows = quality.bar_agreement(daily_rows, built).sort("Date").collect()
    assert [r["Agrees"] for r in rows] == [True, False, False] and rows[2]["CloseGap"] is None
