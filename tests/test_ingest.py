"""Incremental ingestion: marks, fetch plan, feed typing, idempotent appends and quarantine."""

from __future__ import annotations

import datetime as dt
import tempfile

from tickframe import schemas
from tickframe.plans import ingest, jobs
from tickframe.sources import feeds
from tickframe.sources.store import Store

NOW = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2024, 1, 9)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NAN = float("nan")


def _tickers(spark, symbols):
    return spark.createDataFrame([(s, s, "Tech", None, None, None, None, None, T0) for s in symbols], schemas.TICKERS)


def _bars(spark, rows):
    return spark.createDataFrame([(t, d, 1.0, 1.0, 1.0, 1.0, 1, T0) for t, d in rows], schemas.DAILY_BARS)


def _daily_feed(spark, rows):
    # rows: (Ticker, Date text, Close, Volume, batch_id, landed_at)
    full = [(t, d, c, c, c, c, v, 0.0, 0.0, b, la) for t, d, c, v, b, la in rows]
    return spark.createDataFrame(full, schemas.DAILY_FEED)


def test_feed_dates_are_local_and_bad_ones_are_quarantined(spark):
    la = T0
    feed = _daily_feed(spark, [
        ("A", "2024-01-05T00:00:00+09:00", 1.0, 5.0, 1, la),
        ("A", "2024-01-06", NAN, NAN, 1, la),
        ("A", "", 1.0, 1.0, 1, la),
        ("A", "NaT", 1.0, 1.0, 2, la),
        ("A", "2024-02-30", 1.0, 1.0, 2, la),
    ])
    typed = {r["Date"]: r for r in feeds.normalize_daily_feed(feed).collect()}
    assert set(typed) == {dt.date(2024, 1, 5), dt.date(2024, 1, 6)}
    assert typed[dt.date(2024, 1, 6)]["Close"] is None and typed[dt.date(2024, 1, 6)]["Volume"] is None
    assert typed[dt.date(2024, 1, 5)]["Volume"] == 5
    rejects = sorted((r["raw"], r["source_id"]) for r in feeds.daily_rejects(feed).collect())
    assert rejects == [("", 1), ("2024-02-30", 2), ("NaT", 2)]


def test_intraday_instants_compare_across_offsets(spark):
    rows = [(1, "A", "2024-01-05T09:30:00-05:00"), (1, "A", "2024-01-05 14:35:00+00:00"), (2, "A", "junk"),
            (3, "A", "2024-01-05T09:30:00")]
    full = [(f, t, d, 1.0, 1.0, 1.0, 1.0, NAN, "5m", "1d", T0) for f, t, d in rows]
    feed = spark.createDataFrame(full, schemas.INTRADAY_FEED)
    times = sorted(r["Datetime"] for r in feeds.normalize_intraday_feed(feed).collect())
    assert [t.strftime("%H:%M") for t in times] == ["14:30", "14:35"]
    marks = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 5, 14, 30, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, 1.0, 1, T0)],
        schemas.INTRADAY_BARS)
    newer = ingest.newer_than_mark(feed, marks).collect()
    assert len(newer) == 1 and newer[0]["Volume"] is None


def test_fetch_plan_continues_from_the_mark_or_backfills(spark):
    t = _tickers(spark, ["OLD", "NEW"])
    b = _bars(spark, [("OLD", dt.date(2024, 1, 4)), ("OLD", dt.date(2024, 1, 2)), ("GONE", dt.date(2024, 1, 3))])
    plan = {r["Ticker"]: r for r in ingest.fetch_plan(t, b, dt.date(2024, 8, 31)).collect()}
    assert plan["OLD"]["Start"] == dt.date(2024, 1, 5) and not plan["OLD"]["IsNew"]
    assert plan["NEW"]["Start"] == dt.date(2019, 8, 31) and plan["NEW"]["IsNew"]
    assert "GONE" not in plan


def test_daily_ingest_appends_only_after_the_mark_and_a_rerun_adds_nothing(spark):
    tables = tempfile.mkdtemp(prefix="ingest-")
    _tickers(spark, ["A"]).write.parquet(f"{tables}/tickers.parquet")
    _bars(spark, [("A", dt.date(2024, 1, 4))]).write.parquet(f"{tables}/daily_bars.parquet")
    la1, la2 = T0, T0 + dt.timedelta(hours=1)
    _daily_feed(spark, [
        ("A", f"2024-01-0{d}", float(d), 10.0, 1, la1) for d in range(3, 9)
    ] + [("A", "2024-01-06", 66.0, 10.0, 2, la2), ("B", "2024-01-06", 1.0, 1.0, 2, la2)]).write.parquet(
        f"{tables}/daily_feed.parquet")
    store = Store(spark, tempfile.mkdtemp(prefix="store-"), tables)
    assert jobs.run_ingest_daily(store, AS_OF, NOW) == 4
    got = {r["Date"]: r["Close"] for r in store.read("daily_bars").collect()}
    assert sorted(got) == [dt.date(2024, 1, d) for d in (4, 5, 6, 7, 8)] and got[dt.date(2024, 1, 6)] == 66.0
    assert jobs.run_ingest_daily(store, AS_OF, NOW) == 0
    assert store.read("rejects").count() == 0


def test_intraday_ingest_respects_each_tickers_mark(spark):
    tables = tempfile.mkdtemp(prefix="intraday-")
    utc = dt.timezone.utc
    _tickers(spark, ["A", "B"]).write.parquet(f"{tables}/tickers.parquet")
    spark.createDataFrame([
        ("A", dt.datetime(2024, 1, 9, 15, 0, tzinfo=utc), 1.0, 1.0, 1.0, 1.0, 1, T0),
        ("B", dt.datetime(2024, 1, 9, 10, 0, tzinfo=utc), 1.0, 1.0, 1.0, 1.0, 1, T0),
    ], schemas.INTRADAY_BARS).write.parquet(f"{tables}/intraday_bars.parquet")
    feed = [(1, "A", "2024-01-09 11:00:00+00:00", 2.0), (2, "B", "2024-01-09 11:00:00+00:00", 2.0),
            (3, "B", "2024-01-09T06:00:00-05:00", 3.0), (4, "B", "2024-01-09 11:00:00+00:00", 2.5)]
    spark.createDataFrame(
        [(f, t, d, c, c, c, c, 100.0, "5m", "1d", T0 + dt.timedelta(minutes=f)) for f, t, d, c in feed],
        schemas.INTRADAY_FEED).write.parquet(f"{tables}/intraday_feed.parquet")
    store = Store(spark, tempfile.mkdtemp(prefix="store-"), tables)
    assert jobs.run_ingest_intraday(store, NOW) == 1
    stamp = NOW.replace(tzinfo=None)
    rows = [r for r in store.read("intraday_bars").collect() if r["Updated"] == stamp]
    assert [(r["Ticker"], r["Close"]) for r in rows] == [("B", 2.5)]
    assert jobs.run_ingest_intraday(store, NOW) == 0


def test_capped_universe_takes_the_first_symbols(spark):
    t = _tickers(spark, ["b", "A", "a", "B", "A"])
    assert [r[0] for r in ingest.capped_universe(t, 3).collect()] == ["A", "B", "a"]
