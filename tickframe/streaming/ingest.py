"""Restartable stream ingestion of landed feeds with per-ticker moving marks.

The landed feed is read with ``readStream`` and every micro-batch is handled
in ``foreachBatch``. Inside a micro-batch, the feed's own units (a nightly
batch of the daily feed, a vendor response of the intraday feed) must be
applied one after another, each seeing the marks moved by the units before
it. That is computed in one distributed pass instead of a loop over units:

For a ticker, let ``D_u`` be the latest bar time a unit ``u`` could append
(its latest time inside the ticker's window). The mark after ``u`` is
``max(mark_0, D_1, ..., D_u)``, a running maximum, because a unit whose
latest bar passes the mark appends that bar and one that does not leaves the
mark alone. So a row of unit ``u`` is appended exactly when it is later than
``greatest(mark_0, max(D_v) for v before u)``, which a window over the small
per-(ticker, unit) summary gives directly.

Marks come from a small per-ticker marks table kept beside the bars
(:mod:`tickframe.streaming.marks`), so a micro-batch's cost follows its own
size and the number of tickers, not the size of the bar table.

Exactly once: each micro-batch's rows are written as a directory named by
the stream's epoch (and unit where the unit is the commit), and a directory
that is already committed is never written again, so a restart that replays
the last epoch appends nothing twice. Spark's checkpoint records which
epochs have finished.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe import config, schemas
from tickframe.functions.parse import months_back
from tickframe.operators.dedupe import pick_max
from tickframe.operators.joins import broadcast_if_small
from tickframe.plans.ingest import capped_universe, daily_marks, intraday_marks, ticker_universe
from tickframe.sources import feeds
from tickframe.sources.store import Store
from tickframe.streaming.marks import MarkBook

DAILY_BAR_COLUMNS = [f.name for f in schemas.DAILY_BARS.fields]
INTRADAY_BAR_COLUMNS = [f.name for f in schemas.INTRADAY_BARS.fields]


def _moving_mark_filter(rows: DataFrame, unit: str, order: str, time_col: str, marks: DataFrame,
                        mark_col: str, lower: F.Column | None = None, upper: F.Column | None = None) -> DataFrame:
    """Rows that pass their ticker's mark as moved by the earlier units.

    ``rows`` carry Ticker, ``unit``, ``order`` (the unit's position key) and
    ``time_col``; ``marks`` one ``mark_col`` per ticker. ``lower``/``upper``
    bound the times a unit may append (inclusive).
    """
    df = rows.join(broadcast_if_small(marks), "Ticker", "left")
    inside = F.lit(True)
    if lower is not None:
        inside = inside & (F.col(time_col) >= lower)
    if upper is not None:
        inside = inside & (F.col(time_col) <= upper)
    df = df.where(inside)
    units = df.groupBy("Ticker", unit).agg(F.min(order).alias("_order"), F.max(time_col).alias("_latest"))
    earlier = (Window.partitionBy("Ticker").orderBy("_order", unit)
               .rowsBetween(Window.unboundedPreceding, -1))
    units = units.select("Ticker", unit, F.max("_latest").over(earlier).alias("_passed"))
    df = df.join(units, ["Ticker", unit], "inner")
    mark = F.greatest(F.col(mark_col), F.col("_passed"))
    return df.where(mark.isNull() | (F.col(time_col) > mark))


def daily_stream_rows(feed_batch: DataFrame, store: Store, as_of: dt.date, now: dt.datetime,
                      backfill_months: int = config.BACKFILL_MONTHS,
                      marks: DataFrame | None = None) -> DataFrame:
    """The daily bars a micro-batch of the landed feed appends, one feed batch after another.

    ``marks`` (Ticker, Mark) defaults to the marks of the store's daily bars.
    """
    raw_order = feed_batch.groupBy("batch_id").agg(F.min("landed_at").alias("_batch_start"))
    rows = (feeds.normalize_daily_feed(feed_batch)
            .join(ticker_universe(store.read("tickers")), "Ticker", "left_semi")
            .join(raw_order, "batch_id", "inner"))
    marks = (daily_marks(store.read("daily_bars")) if marks is None
             else marks.select("Ticker", F.col("Mark").alias("MaxDate")))
    lower = F.coalesce(F.date_add("MaxDate", 1), months_back(as_of, backfill_months))
    passed = _moving_mark_filter(rows, "batch_id", "_batch_start", "Date", marks, "MaxDate",
                                 lower=lower, upper=F.lit(as_of))
    picked = pick_max(passed.select(*feeds.NORMALIZED_DAILY), ["Ticker", "batch_id", "Date"],
                      ["landed_at", "Close", "Open", "High", "Low", "Volume"])
    return picked.select(*DAILY_BAR_COLUMNS[:-1], "batch_id",
                         F.lit(now).cast("timestamp").alias("Updated"))


def intraday_stream_rows(feed_batch: DataFrame, store: Store, now: dt.datetime,
                         cap: int = config.INTRADAY_CAP, interval: str = config.INTRADAY_INTERVAL,
                         marks: DataFrame | None = None) -> DataFrame:
    """The intraday bars a micro-batch of landed responses appends, one response after another.

    ``marks`` (Ticker, Mark) defaults to the marks of the store's intraday bars.
    """
    universe = F.broadcast(capped_universe(store.read("tickers"), cap))
    rows = (feeds.normalize_intraday_feed(feed_batch)
            .where(F.col("interval") == F.lit(interval))
            .join(universe, "Ticker", "left_semi"))
    marks = (intraday_marks(store.read("intraday_bars")) if marks is None
             else marks.select("Ticker", F.col("Mark").alias("MaxDatetime")))
    marks = marks.join(universe, "Ticker", "left_semi")
    passed = _moving_mark_filter(rows, "fetch_id", "fetched_at", "Datetime", marks, "MaxDatetime")
    picked = pick_max(passed.select(*feeds.NORMALIZED_INTRADAY), ["Ticker", "fetch_id", "Datetime"],
                      ["Close", "Open", "High", "Low", "Volume", "fetched_at"])
    return picked.select(*INTRADAY_BAR_COLUMNS[:-1], F.lit(now).cast("timestamp").alias("Updated"))


def _committed(store: Store, table: str, tag: str) -> bool:
    return any(p.rsplit("/", 1)[-1].endswith(tag) for p in store.all_batches(table))


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that the checkpoint keeps for its stream; epochs count from 0 in each checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def append_once(store: Store, table: str, tag: str, df: DataFrame) -> int:
    """Appends ``df`` unless a batch with this tag is committed; returns the rows appended."""
    if _committed(store, table, tag):
        return 0
    return store.append(table, df, tag=tag)


def feed_stream(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    """The landed files of ``table`` under ``path`` as a stream."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


def start_daily_stream(spark: SparkSession, store: Store, feed_path: str, checkpoint: str,
                       as_of: dt.date, now: dt.datetime, max_files: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Starts the daily feed stream into ``store``; each feed batch is appended as one commit."""

    book = MarkBook(store, "daily_bars", "Date")

    def handle(batch: DataFrame, epoch: int) -> None:
        own = f"-daily-{stream_id(spark, checkpoint)}-e{epoch}"
        append_once(store, "rejects", own, feeds.daily_rejects(batch))
        rows = daily_stream_rows(batch, store, as_of, now, marks=book.marks()).persist()
        try:
            # Commit the feed batches in their own order, so that a restart in
            # the middle of a micro-batch sees the marks of exactly the batches
            # before the one it resumes with. This is the short list of batch
            # ids in the micro-batch, not its rows.
            ordered = (batch.groupBy("batch_id").agg(F.min("landed_at").alias("_start"))
                       .orderBy("_start", "batch_id").select("batch_id").collect())
            for (batch_id,) in ordered:
                part = rows.where(F.col("batch_id") == F.lit(batch_id)).select(*DAILY_BAR_COLUMNS)
                append_once(store, "daily_bars", f"{own}-u{batch_id}", part)
            book.publish()
        finally:
            rows.unpersist()

    stream = feed_stream(spark, feed_path, "daily_feed", max_files)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_intraday_stream(spark: SparkSession, store: Store, feed_path: str, checkpoint: str,
                          now: dt.datetime, cap: int = config.INTRADAY_CAP,
                          interval: str = config.INTRADAY_INTERVAL, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Starts the intraday response stream into ``store``; each micro-batch is one commit."""

    book = MarkBook(store, "intraday_bars", "Datetime")

    def handle(batch: DataFrame, epoch: int) -> None:
        own = f"-intraday-{stream_id(spark, checkpoint)}-e{epoch}"
        append_once(store, "rejects", own, feeds.intraday_rejects(batch))
        rows = intraday_stream_rows(batch, store, now, cap, interval, marks=book.marks())
        append_once(store, "intraday_bars", own, rows)
        book.publish()

    stream = feed_stream(spark, feed_path, "intraday_feed", max_files)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Waits until an available-now query has taken in everything landed, then releases it."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def appended_rows(store: Store, table: str) -> DataFrame:
    """Every row the streams appended to ``table`` in this store."""
    paths = store.batches(table)
    schema = schemas.TABLES[table]
    if not paths:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*paths)


def run_daily_stream(store: Store, as_of: dt.date, now: dt.datetime) -> None:
    """Streams everything in the store's landed daily feed into it, with a checkpoint of the store's own."""
    checkpoint = config.checkpoint_location(store.spark, store.location.rsplit("/", 1)[-1] + "-daily")
    drain(start_daily_stream(store.spark, store, store.landing_path("daily_feed"), checkpoint, as_of, now))


def stream_ingest_daily(spark: SparkSession, tables: str, as_of: dt.date | str | None = None,
                        now: dt.datetime | str | None = None) -> DataFrame:
    """Streams the landed daily feed into a fresh store and returns every appended bar."""
    store = Store.fresh(spark, tables)
    run_daily_stream(store, config.as_of_date(spark, as_of), config.now_instant(spark, now))
    return appended_rows(store, "daily_bars")


def stream_ingest_intraday(spark: SparkSession, tables: str, now: dt.datetime | str | None = None,
                           cap: int = config.INTRADAY_CAP, interval: str = config.INTRADAY_INTERVAL) -> DataFrame:
    """Streams the landed intraday responses into a fresh store and returns every appended bar."""
    store = Store.fresh(spark, tables)
    checkpoint = config.checkpoint_location(spark, store.location.rsplit("/", 1)[-1] + "-intraday")
    query = start_intraday_stream(spark, store, store.landing_path("intraday_feed"), checkpoint,
                                  config.now_instant(spark, now), cap, interval)
    drain(query)
    return appended_rows(store, "intraday_bars")
