"""A store that lasts: nights in a row, corrected bars, caught-up indicators, merged batches."""

from __future__ import annotations

import datetime as dt
import tempfile
import threading

import pytest

from tickframe import schemas
from tickframe.plans import daily, jobs, refresh, upkeep
from tickframe.sources.store import Store

NOW = dt.datetime(2026, 12, 12, tzinfo=dt.timezone.utc)
NIGHT = dt.timedelta(days=1)


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _at(n: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def _store(spark, folder: str) -> Store:
    return Store(spark, tempfile.mkdtemp(prefix="store-"), folder)


def _indicators(df) -> dict:
    return {(r["Ticker"], r["Date"]): tuple(None if r[c] is None else round(r[c], 6) for c in upkeep.COMPARED)
            for r in df.collect()}


@pytest.fixture(scope="module")
def small() -> str:
    from conftest import data_dir
    return str(data_dir() / "sf0.001")


def test_nights_run_in_order_and_again_without_change(spark, small):
    store = _store(spark, small)
    nights = refresh.landed_nights(store)
    assert len(nights) == 3 and nights == sorted(nights)
    counts = [refresh.run_night(store, night) for night in nights]
    for before, after in zip(counts, counts[1:]):
        assert after[3] == before[3] + after[2] and after[6] >= before[6]
    assert all(c[3] == c[4] for c in counts) and sum(c[2] for c in counts) > 0
    again = refresh.run_night(store, nights[-1])
    assert again[2] == 0 and (again[1], *again[3:]) == (counts[-1][1], *counts[-1][3:])


def test_a_night_sees_only_what_had_arrived(spark, small):
    store = _store(spark, small)
    first = refresh.landed_nights(store)[0]
    end = dt.datetime.combine(first + NIGHT, dt.time(), dt.timezone.utc)
    seen = store.at(end).read("daily_feed").selectExpr("max(landed_at) as m", "count(*) as n").first()
    assert seen.m.date() == first and 0 < seen.n < store.read("daily_feed").count()


def test_indicators_catch_up_after_a_run_that_stopped(spark, small):
    store = _store(spark, small)
    for n, night in enumerate(refresh.landed_nights(store)):
        now = dt.datetime.combine(night + NIGHT, dt.time(), dt.timezone.utc)
        jobs.run_ingest_daily(store.at(now), night, now)
        if n != 1:                   # the second night ends right after its ingest
            upkeep.catch_up_indicators(store, now)
    assert _indicators(store.read("indicators")) == _indicators(daily.indicators(store.read("daily_bars"), NOW))
    assert upkeep.catch_up_indicators(store, NOW).count() == 0


def test_indicators_follow_corrected_and_filled_bars(spark, small):
    store = _store(spark, small)
    upkeep.catch_up_indicators(store, NOW)
    before = _indicators(store.read("indicators"))
    upkeep.run_repair_daily_bars(store, NOW)
    changes = {(r["Ticker"], r["Date"]): r["Change"] for r in upkeep.catch_up_indicators(store, NOW).collect()}
    after = _indicators(store.read("indicators"))
    assert after == _indicators(daily.indicators(store.read("daily_bars"), NOW))
    assert {k for k, c in changes.items() if c == "added"} == set(after) - set(before)
    assert {k for k, c in changes.items() if c == "changed"} == {k for k in before if before[k] != after[k]}
    assert upkeep.catch_up_indicators(store, NOW).count() == 0


def _bars(spark, rows):
    return spark.createDataFrame([(t, _day(d), c, c, c, c, v, _at(u)) for t, d, c, v, u in rows], schemas.DAILY_BARS)


def _feed(spark, rows):
    return spark.createDataFrame([(t, str(d if isinstance(d, str) else _day(d)), c, c, c, c, v, 0.0, 0.0, 1, _at(u))
                                  for t, d, c, v, u in rows], schemas.DAILY_FEED)


def test_repair_restates_fills_and_keeps(spark):
    stored = _bars(spark, [("A", 1, 10.0, 5, 1.5), ("A", 1, 10.0, 5, 1.5), ("A", 2, 11.0, None, 2.5), ("A", 4, 12.0, 7, 4.5),
                           ("A", 5, 13.0, 8, 5.5)])
    feed = _feed(spark, [("A", 1, 10.5, 5.0, 6), ("A", 1, 99.0, 5.0, 5), ("A", 2, 11.0, float("nan"), 6), ("A", 3, 11.5, 6.0, 6),
                         ("A", 4, 1.0, 7.0, 3), ("A", 5, float("nan"), 8.0, 6), ("A", 6, 14.0, 9.0, 6), ("B", 1, 1.0, 1.0, 6), ("A", "", 1.0, 1.0, 6)])
    fixed = upkeep.repaired_daily_bars(feed, stored, NOW)
    rows = [(r["Date"], r["Close"], r["Volume"], r["Change"]) for r in fixed.sort("Date").collect()]
    assert rows == [(_day(1), 10.5, 5, "restated"), (_day(2), 11.0, None, "kept"), (_day(3), 11.5, 6, "filled"),
                    (_day(4), 12.0, 7, "kept"), (_day(5), 13.0, 8, "kept")]
    again = upkeep.repaired_daily_bars(feed, fixed.select(*daily.BAR_COLUMNS), NOW)
    assert {r["Change"] for r in again.collect()} == {"kept"}


def test_a_failed_repair_keeps_the_table(spark, small):
    store = _store(spark, small)
    before = store.read("daily_bars").count()
    with pytest.raises(Exception):
        store.replace("daily_bars", store.read("daily_bars").selectExpr("raise_error('made up for the test') as x"))
    assert store.read("daily_bars").count() == before


def test_rebuilding_one_table_leaves_the_others(spark, small):
    rows = {r["table"]: (r["rebuilt"], r["rows"]) for r in refresh.rebuild_derived_table(spark, small).collect()}
    assert [n for n, (rebuilt, _) in rows.items() if rebuilt] == ["returns"]
    assert rows["returns"][1] > rows["indicators"][1] > rows["snapshot_today"][1] > 0
    with pytest.raises(ValueError):
        refresh.rebuild_derived_table(spark, small, "prices")


def test_serving_needs_the_published_tables(spark, small):
    store = _store(spark, small)
    with pytest.raises(FileNotFoundError):
        refresh.served_screener(store)
    served = refresh.published_screener(spark, small).collect()
    assert [r["Ticker"] for r in served] == sorted(r["Ticker"] for r in served) and served


def test_a_batch_committed_while_a_merge_lists_batches_stays(spark, monkeypatch):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    store.append("t", spark.range(3))
    parts, listed = store.parts("t"), store.batches

    def batches(name):
        monkeypatch.undo()
        found = listed(name)
        store.append(name, spark.range(20, 21))
        return found

    monkeypatch.setattr(store, "batches", batches)
    store.replace("t", store.read("t", parts=parts), over=parts)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 20]


def test_merging_keeps_rows_and_later_batches(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    for start in (0, 10, 10):
        store.append("t", spark.range(start, start + 3))
    parts = store.parts("t")
    late = threading.Thread(target=store.append, args=("t", spark.range(20, 21)))
    late.start()
    store.replace("t", store.read("t", parts=parts), over=parts)
    late.join()
    want = [0, 1, 2, 10, 10, 11, 11, 12, 12, 20]
    assert sorted(r.id for r in store.read("t").collect()) == want
    assert store.merge("t") == 10 and sorted(r.id for r in store.read("t").collect()) == want
    assert store.remove_replaced("t") == []                  # replaced just now: readers may still hold it
    assert len(store.remove_replaced("t", dt.timedelta(0))) == 5
    assert sorted(r.id for r in store.read("t").collect()) == want


def test_merged_bars_equal_the_appended_ones(spark, small):
    from tickframe.streaming.ingest import stream_ingest_daily
    merged = upkeep.compact_daily_bars(spark, small)
    want = jobs._read(spark, small, "daily_bars").unionByName(stream_ingest_daily(spark, small))
    assert merged.exceptAll(want).isEmpty() and want.exceptAll(merged).isEmpty()


def test_intraday_bars_take_the_last_delivery_with_a_close(spark):
    start = dt.datetime(2024, 1, 2, 15, tzinfo=dt.timezone.utc)
    minute = dt.timedelta(minutes=1)
    nan = float("nan")

    def held(k, close, after):
        return "A", start + 5 * k * minute, close, close, close, close, 1, start + (5 * k + after) * minute

    def fed(k, close, after, interval="5m", text=None):
        return (1, "A", text or (start + 5 * k * minute).strftime("%Y-%m-%dT%H:%M:%S+00:00"), close, close, close, close, 2.0,
                interval, "1d", start + (5 * k + after) * minute)

    stored = spark.createDataFrame([held(0, 1.0, 3), held(0, 1.0, 3), held(1, 5.0, 9), held(2, nan, 6)], schemas.INTRADAY_BARS)
    feed = spark.createDataFrame([fed(0, 2.0, 5), fed(0, nan, 60), fed(1, 4.0, 4), fed(1, 9.0, 99, "15m"), fed(3, 7.0, 4),
                                  fed(3, 8.0, 4), fed(4, 1.0, 9, text="junk")], schemas.INTRADAY_FEED)
    rows = upkeep.rebuilt_intraday_bars(stored, feed)
    found = [(int((r["Datetime"].replace(tzinfo=dt.timezone.utc) - start) / minute) // 5, r["Close"], r["Complete"]) for r in rows.sort("Datetime").collect()]
    assert found == [(0, 2.0, True), (1, 5.0, True), (2, None, True), (3, 8.0, False)]
    again = upkeep.rebuilt_intraday_bars(rows.drop("Complete"), feed)
    assert again.exceptAll(rows).isEmpty() and again.count() == 4
