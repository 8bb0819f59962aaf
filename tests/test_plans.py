"""Plan shape: shuffles per ticker, partitioned windows, pushed filters, no Python in core paths."""

from __future__ import annotations

import contextlib
import io
import re

from tickframe.plans import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_indicators_shuffle_bars_by_ticker_once_and_stay_in_the_jvm(spark, sf001):
    text = plan(jobs._indicators(spark, sf001))
    by_ticker = re.findall(r"Exchange hashpartitioning\(Ticker#\d+, \d+\)", text)
    assert len(by_ticker) == 1
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "Window [" in text and not re.search(r"Window \[.*\], \[\], ", text)


def test_screener_needs_no_join_between_bar_branches(spark, sf001):
    text = plan(jobs.screener(spark, sf001))
    assert text.count("daily_bars.parquet") == 1
    assert "EvalPython" not in text


def test_price_history_filters_reach_the_scan(spark, sf001):
    text = plan(jobs.price_history(spark, sf001, tickers=["QQZ"]))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "QQZ" in scan and "Date" in scan.split("PushedFilters")[1]


def test_indicator_history_filters_tickers_before_the_windows_but_not_dates(spark, sf001):
    text = plan(jobs.indicator_history(spark, sf001, tickers=["QQZ"]))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    pushed = scan.split("PushedFilters")[1]
    assert "QQZ" in pushed and "GreaterThanOrEqual(Date" not in pushed


def test_intraday_dedupe_is_spread_over_ticker_and_instant(spark, sf001):
    text = plan(jobs.intraday_returns(spark, sf001))
    assert re.search(r"hashpartitioning\(Ticker#\d+, Datetime#\d+", text)
    assert not re.search(r"Exchange hashpartitioning\(Ticker#\d+, \d+\).*\n.*Window \[lag\(Close", text)


def test_ranking_puts_only_distinct_values_in_order(spark, sf001):
    lines = plan(jobs.rank_screener(spark, sf001)).splitlines()
    together = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(together) == 1 and any("Window [sum(_n#" in line for line in lines[together[0] - 3:together[0]])
