"""The nightly refresh and the incremental indicators upkeep."""

from __future__ import annotations

import datetime as dt
import tempfile

from tickframe.plans import daily, jobs, refresh, upkeep
from tickframe.sources.store import Store

AS_OF = dt.date(2026, 12, 11)
NOW = dt.datetime(2026, 12, 12, tzinfo=dt.timezone.utc)


def test_refresh_runs_every_step_and_publishes_readable_tables(spark, sf001):
    store = Store(spark, tempfile.mkdtemp(prefix="refresh-"), sf001)
    report = refresh.refresh(store, AS_OF, NOW)
    assert [s for s, _, _ in report] == ["tickers", "daily_prices", "returns", "indicators", "snapshot_today",
                                         "agg_prices", "agg_returns"]
    assert all(status == "ok" for _, status, _ in report)
    loaded = dict((s, n) for s, _, n in report)
    assert loaded["tickers"] == store.read("tickers").count() > 0
    assert loaded["daily_prices"] > 0 and loaded["returns"] is None
    # The derived tables equal the same analytics computed directly over the refreshed inputs.
    bars, tickers = store.read("daily_bars"), store.read("tickers")
    direct = daily.today_snapshot(bars, tickers, NOW).collect()
    assert sorted(map(tuple, store.read("today_snapshot").collect())) == sorted(map(tuple, direct))
    direct_returns = daily.agg_returns(bars, tickers)
    got = {r["Ticker"]: r for r in store.read("agg_returns").collect()}
    for r in direct_returns.collect():
        assert abs(got[r["Ticker"]]["TotalReturn"] - r["TotalReturn"]) < 1e-9


def test_failed_derived_step_skips_its_dependants(spark, sf001):
    store = Store(spark, tempfile.mkdtemp(prefix="refresh-"), sf001)
    original = daily.prices_with_returns

    def broken(_):
        raise RuntimeError("made-up failure for the test")

    daily.prices_with_returns = broken
    try:
        report = dict((s, st) for s, st, _ in refresh.refresh(store, AS_OF, NOW))
    finally:
        daily.prices_with_returns = original
    assert report["returns"] == "error"
    assert report["indicators"] == report["snapshot_today"] == report["agg_prices"] == "skipped"
    assert report["tickers"] == report["daily_prices"] == "ok"


def test_incremental_indicators_equal_a_full_rebuild(spark, sf001, odd):
    for folder in (sf001, odd):
        store = Store(spark, tempfile.mkdtemp(prefix="incremental-"), folder)
        jobs.run_ingest_daily(store, AS_OF, NOW)
        want = daily.indicators(store.read("daily_bars"), NOW)
        key, columns = ["Ticker", "Date"], ["Close", *daily.INDICATOR_VALUES, "Updated"]
        found = upkeep.incremental_indicators(spark, folder)
        both = found.alias("a").join(want.alias("b"), key, "full")
        same = " and ".join(f"(a.{c} <=> b.{c} or abs(a.{c} - b.{c}) <= 1e-9)" for c in columns[:-1])
        assert found.count() == want.count() and both.where(f"not ({same} and a.Updated <=> b.Updated)").isEmpty()


def test_second_ingest_leaves_indicators_unchanged(spark, sf001):
    store = Store(spark, tempfile.mkdtemp(prefix="incremental-"), sf001)
    added = jobs.run_ingest_daily(store, AS_OF, NOW)
    assert upkeep.catch_up_indicators(store, NOW).count() == store.read("daily_bars").select("Ticker", "Date").distinct().count()
    assert added > 0 and jobs.run_ingest_daily(store, AS_OF, NOW) == 0
    before = store.read("indicators").count()
    assert upkeep.catch_up_indicators(store, NOW).isEmpty() and store.read("indicators").count() == before
