"""The nightly refresh of a store: loads, derived tables, and the views served from them.

A store lasts from night to night. Each derived table is named by its refresh
step and can also be rebuilt alone.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from tickframe import config
from tickframe.plans import daily, jobs, views
from tickframe.sources.store import Store

log = logging.getLogger(__name__)

REPORT = StructType([
    StructField("step", StringType()),
    StructField("status", StringType()),
    StructField("rows", LongType()),
])
REBUILD_REPORT = StructType([
    StructField("table", StringType()),
    StructField("rebuilt", BooleanType()),
    StructField("rows", LongType()),
])
NIGHT_REPORT = StructType([StructField("Night", DateType())] + [
    StructField(name, LongType())
    for name in ("Listed", "Appended", "StoredBars", "IndicatorRows", "SnapshotRows", "Rejected")])


class Derived(NamedTuple):
    """A table built from others: its name in the store, the derived tables it reads, and how it is built."""

    table: str
    needs: tuple[str, ...]
    build: Callable[[Store, dt.datetime], DataFrame]


DERIVED = {
    "returns": Derived("prices_with_returns", (), lambda store, now: daily.prices_with_returns(
        store.read("daily_bars"))),
    "indicators": Derived("indicators", ("returns",), lambda store, now: daily.indicators_from_table(
        store.read("prices_with_returns"), now)),
    "snapshot_today": Derived("today_snapshot", ("returns", "indicators"), lambda store, now: daily.snapshot_from_tables(
        store.read("prices_with_returns"), store.read("indicators"), store.read("tickers"), now)),
    "agg_prices": Derived("agg_prices", ("returns",), lambda store, now: daily.agg_prices_from_table(
        store.read("prices_with_returns"), store.read("tickers"))),
    "agg_returns": Derived("agg_returns", ("returns",), lambda store, now: daily.agg_returns_from_table(
        store.read("prices_with_returns"), store.read("tickers"))),
}


def rebuild(store: Store, name: str, now: dt.datetime) -> int:
    """Replaces one derived table whole from what is stored now; returns its row count.

    Sources that are out of date are used as they stand, no other table
    changes, and if the rebuild fails the old table stays. The table notes
    which bars it has taken in: those stored now for the returns, and for the
    others those that the stored returns have taken in.
    """
    if name not in DERIVED:
        raise ValueError(f"no derived table {name!r}; there are {', '.join(DERIVED)}")
    step = DERIVED[name]
    bars = store.parts("daily_bars") if name == "returns" else store.taken("prices_with_returns")
    return store.replace(step.table, step.build(store, now), taken=bars)


def refresh(store: Store, as_of: dt.date, now: dt.datetime) -> list[tuple[str, str, int | None]]:
    """Run the nightly steps in order and report each.

    Loads the dimension, appends the due daily bars, then rebuilds the
    returns, indicators, snapshot and both aggregate tables, each step
    reading what the earlier ones published. A failed load does not stop the
    run (later steps use the tables as they stand); a step whose derived
    input failed in this run is skipped.
    """
    report: list[tuple[str, str, int | None]] = []
    failed: set[str] = set()

    def step(name: str, needs: tuple[str, ...], body: Callable[[], int | None]) -> None:
        if failed.intersection(needs):
            failed.add(name)
            report.append((name, "skipped", None))
            return
        try:
            rows = body()
            report.append((name, "ok", None if name in DERIVED else rows))
        except Exception:
            log.exception("refresh step %s failed", name)
            failed.add(name)
            report.append((name, "error", None))

    step("tickers", (), lambda: jobs.run_load_constituents(store, now))
    step("daily_prices", (), lambda: jobs.run_ingest_daily(store, as_of, now))
    for name, derived in DERIVED.items():
        step(name, derived.needs, lambda name=name: rebuild(store, name, now))
    return report


def refresh_all(spark: SparkSession, tables: str, as_of: dt.date | str | None = None,
                now: dt.datetime | str | None = None) -> DataFrame:
    """Runs the nightly refresh over the given tables into a fresh store folder; returns the step report."""
    store = Store.fresh(spark, tables)
    report = refresh(store, config.as_of_date(spark, as_of), config.now_instant(spark, now))
    return spark.createDataFrame(report, REPORT)


def served_screener(store: Store) -> DataFrame:
    """The screener from the published snapshot and returns tables alone.

    Bars stored since the last refresh don't show. A missing table is an error.
    """
    return views.screener(store.read("today_snapshot"), store.read("agg_returns"))


def published_screener(spark: SparkSession, tables: str, as_of: dt.date | str | None = None,
                       now: dt.datetime | str | None = None) -> DataFrame:
    """Refreshes a store over the given tables and serves the screener from what it published."""
    store = Store.fresh(spark, tables)
    refresh(store, config.as_of_date(spark, as_of), config.now_instant(spark, now))
    return served_screener(store)


def rebuild_derived_table(spark: SparkSession, tables: str, table: str = "returns", as_of: dt.date | str | None = None,
                          now: dt.datetime | str | None = None) -> DataFrame:
    """Rebuilds one derived table of a store whose bars have grown since; reports all their row counts."""
    if table not in DERIVED:
        raise ValueError(f"no derived table {table!r}; there are {', '.join(DERIVED)}")
    day, stamp = config.as_of_date(spark, as_of), config.now_instant(spark, now)
    store = Store.fresh(spark, tables)
    for name in DERIVED:
        rebuild(store, name, stamp)
    jobs.run_ingest_daily(store, day, stamp)
    rebuild(store, table, stamp)
    report = [(name, name == table, store.read(step.table).count()) for name, step in DERIVED.items()]
    return spark.createDataFrame(report, REBUILD_REPORT)


def landed_nights(store: Store) -> list[dt.date]:
    """The UTC dates on which daily feed files landed, ascending: one per night, whatever the feed's size."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    return [r.night for r in store.read("daily_feed").select(day.alias("night")).distinct().sort("night").collect()]


def run_night(store: Store, night: dt.date) -> tuple[dt.date, int, int, int, int, int, int]:
    """Refreshes ``store`` as it would have run at the end of ``night``, and counts what it then holds.

    Only pages and feed rows that had arrived by then are seen. Running the
    same night again appends and rejects nothing more.
    """
    now = dt.datetime.combine(night + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    appended = dict((step, rows) for step, _, rows in refresh(store.at(now), night, now))["daily_prices"]
    return (night, store.read("tickers").select("Ticker").where("Ticker is not null").distinct().count(), appended or 0,
            store.read("daily_bars").select("Ticker", "Date").distinct().count(), store.read("indicators").count(),
            store.read("today_snapshot").count(), store.read("rejects").where("source = 'daily_feed'").count())


def replay_nights(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the refresh for each landed night in order on one lasting store; one row of counts per night."""
    store = Store.fresh(spark, tables)
    return spark.createDataFrame([run_night(store, night) for night in landed_nights(store)], NIGHT_REPORT)
