"""Upkeep of a lasting store: corrected bars, caught-up indicators, merged batches."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import config, schemas
from tickframe.operators.dedupe import dedupe_bars, pick_max
from tickframe.operators.series import with_indicators, with_newest_rank
from tickframe.plans import daily, intraday, jobs
from tickframe.sources import feeds
from tickframe.sources.store import Store
from tickframe.streaming.ingest import run_daily_stream

BAR_KEY = ["Ticker", "Date"]
TOLERANCE = 1e-9                 # an indicator that moved less is unchanged
COMPARED = ["Close", *daily.INDICATOR_VALUES]


# -- indicators ---------------------------------------------------------------

def changed_since(store: Store, seen: list[str], now: list[str]) -> DataFrame:
    """(Ticker, Date) of the stored daily rows that stand in only one of two states of the table.

    ``seen`` and ``now`` list the parts of each state. Parts that both hold are
    not read. Where replaced data has been deleted meanwhile, every bar counts
    as changed.
    """
    gone, new = [p for p in seen if p not in now], [p for p in now if p not in seen]
    if not all(store.exists(p) for p in gone):
        return store.read("daily_bars", parts=now).select(*BAR_KEY).distinct()
    rows = store.read("daily_bars", parts=new).withColumn("_n", F.lit(1))
    if not gone:
        return rows.select(*BAR_KEY).distinct()
    both = rows.unionByName(store.read("daily_bars", parts=gone).withColumn("_n", F.lit(-1)))
    return both.groupBy(*daily.BAR_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0").select(*BAR_KEY).distinct()


def indicator_changes(bars: DataFrame, changed: DataFrame, stored: DataFrame,
                      high_low_bars: int = config.HIGH_LOW_BARS, atr_bars: int = config.ATR_BARS) -> DataFrame:
    """The indicator rows that ``changed`` bars (Ticker, Date) add, change or remove.

    Frames look back only, so a ticker's rows before its first changed bar
    keep their values. From that bar on they are computed anew, with as many
    earlier bars as the longest frame reaches. Tickers without a change are
    joined away before any window.
    """
    start = changed.groupBy("Ticker").agg(F.min("Date").alias("_start"))
    series = daily.bars(bars).join(start, "Ticker")
    older = F.when(F.col("Date") < F.col("_start"), F.lit(1))
    ranked = with_newest_rank(series.withColumn("_older", older), "_rank", counted="_older")
    reach = max(high_low_bars - 1, atr_bars)
    frames = with_indicators(ranked.where(F.col("_rank").isNull() | (F.col("_rank") <= reach)),
                             high_low_bars=high_low_bars, atr_bars=atr_bars)
    fresh = frames.where("_older is null").select(*BAR_KEY, *COMPARED, F.lit(True).alias("_now"))
    before = (stored.join(start, "Ticker").where(F.col("Date") >= F.col("_start"))
              .select(*BAR_KEY, *[F.col(c).alias(f"_{c}") for c in COMPARED], F.lit(True).alias("_before")))
    moved = F.lit(False)
    for c in COMPARED:
        same = F.coalesce(F.abs(F.col(c) - F.col(f"_{c}")) <= TOLERANCE, F.col(c).eqNullSafe(F.col(f"_{c}")))
        moved = moved | ~same
    change = (F.when(F.col("_before").isNull(), "added").when(F.col("_now").isNull(), "removed")
              .when(moved, "changed"))
    return (fresh.join(before, BAR_KEY, "full").withColumn("Change", change).where("Change is not null")
            .select(*BAR_KEY, *COMPARED, "Change"))


def catch_up_indicators(store: Store, now: dt.datetime) -> DataFrame:
    """Brings the stored indicators up to date with the stored bars; returns the rows that changed.

    The indicators note which parts of the bar table they have taken in, so
    every bar added or corrected since is found, whoever wrote it, also after
    a run that stopped before this step. A repeated run returns no rows. If
    bars were only added, their rows are appended; else the table is replaced.
    The changes are kept as the table ``indicator_changes``.
    """
    parts = store.parts("daily_bars")
    changed = changed_since(store, store.taken("indicators"), parts)
    stored = store.read("indicators")
    store.replace("indicator_changes", indicator_changes(store.read("daily_bars", parts=parts), changed, stored))
    changes = store.read("indicator_changes")
    rows = changes.where("Change <> 'removed'").withColumn("Updated", F.lit(now).cast("timestamp"))
    rows = rows.select(*daily.INDICATOR_COLUMNS)
    if changes.where("Change <> 'added'").isEmpty():
        store.append("indicators", rows, taken=parts)
    else:
        kept = stored.join(changes.select(*BAR_KEY), BAR_KEY, "left_anti")
        store.replace("indicators", kept.unionByName(rows), taken=parts)
    return changes


def _with_indicators(spark: SparkSession, tables: str, stamp: dt.datetime) -> Store:
    store = Store.fresh(spark, tables)
    parts = store.parts("daily_bars")
    store.replace("indicators", daily.indicators(store.read("daily_bars", parts=parts), stamp), taken=parts)
    return store


def incremental_indicators(spark: SparkSession, tables: str, as_of: dt.date | str | None = None,
                           now: dt.datetime | str | None = None) -> DataFrame:
    """Builds the indicators table, ingests the daily feed, then updates the table in place.

    The result is the stored indicators table after the update, which equals
    a full rebuild over the grown bar table.
    """
    day, stamp = config.as_of_date(spark, as_of), config.now_instant(spark, now)
    store = _with_indicators(spark, tables, stamp)
    jobs.run_ingest_daily(store, day, stamp)
    catch_up_indicators(store, stamp)
    return store.read("indicators")


def caught_up_indicators(spark: SparkSession, tables: str, as_of: dt.date | str | None = None,
                         now: dt.datetime | str | None = None) -> DataFrame:
    """Lets an ingest and a repair change a store's bars, then updates its indicators; returns the changed rows."""
    day, stamp = config.as_of_date(spark, as_of), config.now_instant(spark, now)
    store = _with_indicators(spark, tables, stamp)
    jobs.run_ingest_daily(store, day, stamp)
    run_repair_daily_bars(store, stamp)
    return catch_up_indicators(store, stamp)


# -- corrected bars -----------------------------------------------------------

def repaired_daily_bars(feed: DataFrame, stored: DataFrame, now: dt.datetime) -> DataFrame:
    """The stored daily bars after corrections from the landed feed, one per (Ticker, Date).

    Change tells 'restated' bars, which a later delivery gives other values,
    from 'filled' ones, which the feed has for a day missed before the ticker's
    last stored one, and from those 'kept'. Newer feed bars are left to the
    ingest.
    """
    order = ["landed_at", "Close", "Open", "High", "Low", "Volume"]
    fed = pick_max(feeds.normalize_daily_feed(feed).where("Close is not null")
                   .select(*BAR_KEY, *schemas.BAR_MEASURES, "landed_at"), BAR_KEY, order)
    fed = fed.select(*BAR_KEY, F.struct(*schemas.BAR_MEASURES).alias("fed"), "landed_at")
    old = dedupe_bars(stored.select(*daily.BAR_COLUMNS), "Date").select(*BAR_KEY, F.struct(*schemas.BAR_MEASURES).alias("old"), "Updated")
    marks = stored.groupBy("Ticker").agg(F.max("Date").alias("_last"))
    both = old.join(fed, BAR_KEY, "full").join(marks, "Ticker")
    differs = F.lit(False)
    for c in schemas.BAR_MEASURES:
        differs = differs | ~F.col(f"fed.{c}").eqNullSafe(F.col(f"old.{c}"))
    change = (F.when(F.col("old").isNull(), F.when(F.col("Date") < F.col("_last"), "filled"))
              .when((F.col("landed_at") > F.col("Updated")) & differs, "restated").otherwise("kept"))
    both = both.withColumn("Change", change).where("Change is not null")
    kept = F.col("Change") == "kept"
    return both.select(*BAR_KEY, *[F.when(kept, F.col(f"old.{c}")).otherwise(F.col(f"fed.{c}")).alias(c)
                                   for c in schemas.BAR_MEASURES],
                       F.when(kept, F.col("Updated")).otherwise(F.lit(now).cast("timestamp")).alias("Updated"), "Change")


def run_repair_daily_bars(store: Store, now: dt.datetime) -> DataFrame:
    """Replaces the store's daily bars with the repaired ones; returns them with their Change.

    If the repair fails the old table stays. Bars appended meanwhile stay too.
    """
    parts = store.parts("daily_bars")
    rows = repaired_daily_bars(store.read("daily_feed"), store.read("daily_bars", parts=parts), now)
    store.replace("daily_bars", rows, over=parts)
    return store.spark.read.schema(rows.schema).parquet(store.current_version("daily_bars"))


def repair_daily_bars(spark: SparkSession, tables: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Corrects the stored daily bars from the landed feed in a store over the given tables."""
    return run_repair_daily_bars(Store.fresh(spark, tables), config.now_instant(spark, now))


def rebuilt_intraday_bars(stored: DataFrame, feed: DataFrame, interval: str = config.INTRADAY_INTERVAL,
                          minutes: int = 5) -> DataFrame:
    """One bar per (Ticker, Datetime) from everything delivered: the last delivery with a Close.

    Complete tells whether it arrived at or after the end of the bar.
    """
    fed = (feeds.normalize_intraday_feed(feed).where(F.col("interval") == interval)
           .withColumnRenamed("fetched_at", "Updated"))
    held = stored.select("Ticker", "Datetime", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in feeds.PRICES],
                         "Volume", "Updated")
    rows = held.unionByName(fed.select(*intraday.INTRADAY_COLUMNS))
    order = [F.col("Close").isNotNull(), "Updated", "Close", "Open", "High", "Low", "Volume"]
    ends = F.col("Datetime") + F.make_dt_interval(mins=F.lit(minutes))
    return (pick_max(rows, ["Ticker", "Datetime"], order)
            .select(*intraday.INTRADAY_COLUMNS, (F.col("Updated") >= ends).alias("Complete")))


def run_rebuild_intraday_bars(store: Store) -> DataFrame:
    """Replaces the store's intraday bars with those rebuilt from all deliveries; returns them.

    Feed rows whose time cannot be read go to the rejects table. If the rebuild
    fails the old table stays.
    """
    feed, parts = store.read("intraday_feed"), store.parts("intraday_bars")
    jobs.quarantine(store, feeds.intraday_rejects(feed))
    rows = rebuilt_intraday_bars(store.read("intraday_bars", parts=parts), feed)
    store.replace("intraday_bars", rows, over=parts)
    return store.spark.read.schema(rows.schema).parquet(store.current_version("intraday_bars"))


def rebuild_intraday_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuilds the 5-minute history of all tickers in a store over the given tables."""
    return run_rebuild_intraday_bars(Store.fresh(spark, tables))


# -- merged batches -----------------------------------------------------------

def compact_daily_bars(spark: SparkSession, tables: str, as_of: dt.date | str | None = None,
                       now: dt.datetime | str | None = None) -> DataFrame:
    """Appends the streamed nights to a store's daily bars and merges these while the last night is committed.

    Returns the table as it reads afterwards, every stored row as often as before.
    """
    streamed = Store.fresh(spark, tables)
    run_daily_stream(streamed, config.as_of_date(spark, as_of), config.now_instant(spark, now))
    nights = [streamed.read("daily_bars", parts=[p]) for p in streamed.batches("daily_bars")]
    store = Store.fresh(spark, tables)
    for night in nights[:-1]:
        store.append("daily_bars", night)
    with ThreadPoolExecutor(1) as pool:
        merging = pool.submit(store.merge, "daily_bars")
        for night in nights[-1:]:
            store.append("daily_bars", night)
        merging.result()
    return store.read("daily_bars")
