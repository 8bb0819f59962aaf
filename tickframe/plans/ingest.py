"""Incremental ingestion of daily and intraday bars from landed vendor feeds.

The stored bar tables are append-only and their per-ticker high-water marks
are the ingestion state: a daily ticker continues the day after its last
stored bar (a new ticker backfills five years), an intraday ticker takes only
bars later than its last stored instant. One plan scans the landed feed,
joins the marks, filters and deduplicates; nothing about individual tickers
is looped over on the driver.

The marks, fetch plans and universes are one row per ticker. Their row
count is measured before they are broadcast to the feed scan
(:func:`tickframe.operators.joins.broadcast_if_small`); a side above the
bound is joined by a shuffle join with skew splitting of hot tickers. The
capped universe is bounded by its cap and is broadcast directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe import config, schemas
from tickframe.functions.parse import months_back
from tickframe.operators.dedupe import pick_max
from tickframe.operators.joins import broadcast_if_small
from tickframe.sources.feeds import normalize_daily_feed, normalize_intraday_feed

BAR_COLUMNS = [f.name for f in schemas.DAILY_BARS.fields]
INTRADAY_COLUMNS = [f.name for f in schemas.INTRADAY_BARS.fields]


def ticker_universe(tickers: DataFrame) -> DataFrame:
    """The distinct listed symbols, exact text."""
    return tickers.select("Ticker").where(F.col("Ticker").isNotNull()).distinct()


def capped_universe(tickers: DataFrame, cap: int = config.INTRADAY_CAP) -> DataFrame:
    """The first ``cap`` listed symbols in code point order (a top-k, not a sample)."""
    return ticker_universe(tickers).orderBy("Ticker").limit(int(cap))


def daily_marks(daily_bars: DataFrame) -> DataFrame:
    """The last stored bar date of every ticker; repeats and revisions do not move it."""
    return daily_bars.groupBy("Ticker").agg(F.max("Date").alias("MaxDate"))


def intraday_marks(intraday_bars: DataFrame) -> DataFrame:
    """The last stored bar instant of every ticker."""
    return intraday_bars.groupBy("Ticker").agg(F.max("Datetime").alias("MaxDatetime"))


def fetch_plan(tickers: DataFrame, daily_bars: DataFrame, as_of: dt.date,
               backfill_months: int = config.BACKFILL_MONTHS) -> DataFrame:
    """For every listed ticker, the first day to fetch and whether it has no stored bar."""
    marks = daily_marks(daily_bars)
    df = ticker_universe(tickers).join(marks, "Ticker", "left")
    return df.select(
        "Ticker",
        F.coalesce(F.date_add("MaxDate", 1), months_back(as_of, backfill_months)).alias("Start"),
        F.col("MaxDate").isNull().alias("IsNew"),
    )


def _feed_order() -> list:
    # Among deliveries of one bar: latest landing, then the largest Close,
    # Open, High, Low and Volume (NULL lowest), then the batch.
    return ["landed_at", "Close", "Open", "High", "Low", "Volume", "batch_id"]


def plan_daily_rows(feed: DataFrame, plan: DataFrame, as_of: dt.date) -> DataFrame:
    """Typed feed rows of planned tickers dated from their Start to ``as_of``, one per bar."""
    rows = normalize_daily_feed(feed)
    due = rows.join(broadcast_if_small(plan.select("Ticker", "Start")), "Ticker", "inner").where(
        (F.col("Date") >= F.col("Start")) & (F.col("Date") <= F.lit(as_of)))
    return pick_max(due.drop("Start"), ["Ticker", "Date"], _feed_order())


def ingest_daily_rows(feed: DataFrame, daily_bars: DataFrame, tickers: DataFrame,
                      as_of: dt.date, now: dt.datetime,
                      backfill_months: int = config.BACKFILL_MONTHS) -> DataFrame:
    """The bars an ingest appends: after each listed ticker's mark, up to ``as_of``, stamped ``now``.

    Appending them and planning again yields nothing, because every
    appended bar is at or before the ticker's new mark.
    """
    plan = fetch_plan(tickers, daily_bars, as_of, backfill_months)
    picked = plan_daily_rows(feed, plan, as_of)
    return picked.select(*BAR_COLUMNS[:-1], F.lit(now).cast("timestamp").alias("Updated"))


def missing_feed_report(feed: DataFrame, daily_bars: DataFrame, tickers: DataFrame,
                        as_of: dt.date, backfill_months: int = config.BACKFILL_MONTHS) -> DataFrame:
    """Listed tickers whose landed feed holds nothing to append, with their fetch plan.

    The plan is built once and measured, then serves both as the broadcast
    side of the feed scan and as the list the report is drawn from.
    """
    plan = broadcast_if_small(fetch_plan(tickers, daily_bars, as_of, backfill_months))
    rows = normalize_daily_feed(feed).select("Ticker", "Date")
    due = (rows.join(plan.select("Ticker", "Start"), "Ticker", "inner")
           .where((F.col("Date") >= F.col("Start")) & (F.col("Date") <= F.lit(as_of)))
           .select("Ticker").distinct())
    landed = feed.groupBy("Ticker").agg(F.count(F.lit(1)).alias("FeedRows"))
    missing = plan.join(due, "Ticker", "left_anti")
    return (missing.join(landed, "Ticker", "left")
            .select("Ticker", "Start", "IsNew", F.coalesce("FeedRows", F.lit(0)).cast("bigint").alias("FeedRows")))


def restated_bars(feed: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Feed bars that restate a stored bar with different values.

    ``stored_bars`` must already be one bar per (Ticker, Date). NULL differs
    from a number and two NULLs are equal.
    """
    latest = pick_max(normalize_daily_feed(feed), ["Ticker", "Date"], _feed_order())
    fed = latest.select("Ticker", "Date", *[F.col(c).alias(f"feed_{c}") for c in schemas.BAR_MEASURES])
    joined = stored_bars.select("Ticker", "Date", *schemas.BAR_MEASURES).join(fed, ["Ticker", "Date"], "inner")
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"feed_{c}")), F.lit(c)) for c in schemas.BAR_MEASURES]
    listed = F.concat_ws(",", *changed)
    return (joined.withColumn("Changed", listed).where(F.col("Changed") != "")
            .select("Ticker", "Date", F.col("Close").alias("StoredClose"), F.col("feed_Close").alias("FeedClose"),
                    F.col("Volume").alias("StoredVolume"), F.col("feed_Volume").alias("FeedVolume"), "Changed"))


def newer_than_mark(feed: DataFrame, intraday_bars: DataFrame,
                    interval: str = config.INTRADAY_INTERVAL) -> DataFrame:
    """Typed intraday feed rows of ``interval`` later than their ticker's stored mark (all if none)."""
    rows = normalize_intraday_feed(feed).where(F.col("interval") == F.lit(interval))
    marks = broadcast_if_small(intraday_marks(intraday_bars))
    joined = rows.join(marks, "Ticker", "left")
    keep = F.col("MaxDatetime").isNull() | (F.col("Datetime") > F.col("MaxDatetime"))
    return joined.where(keep).select(*[c for c in rows.columns])


def _intraday_order() -> list:
    return ["fetched_at", "Close", "Open", "High", "Low", "Volume", "fetch_id"]


def ingest_intraday_rows(feed: DataFrame, intraday_bars: DataFrame, tickers: DataFrame,
                         now: dt.datetime, cap: int = config.INTRADAY_CAP,
                         interval: str = config.INTRADAY_INTERVAL,
                         period_days: int = config.INTRADAY_PERIOD_DAYS) -> DataFrame:
    """The intraday bars an ingest appends for the capped universe, stamped ``now``.

    Rows of ``interval`` whose instant is within ``period_days`` before
    ``now`` and later than the ticker's mark; one per (Ticker, instant), the
    latest delivery winning. Deduplication runs on (Ticker, instant) keys
    with map-side combining, so a hot ticker delivered by many collectors is
    collapsed before the shuffle and spread over its instants after it.
    """
    universe = F.broadcast(capped_universe(tickers, cap))
    # A bar's text begins with its local date, at most a day from the UTC one, so older rows are skipped in the scan.
    oldest = str((now - dt.timedelta(days=period_days + 1)).date())
    rows = (normalize_intraday_feed(feed.where(F.col("Datetime") >= oldest))
            .where((F.col("interval") == F.lit(interval))
                   & (F.col("Datetime") >= F.lit(now - dt.timedelta(days=period_days)).cast("timestamp")))
            .join(universe, "Ticker", "left_semi"))
    marks = F.broadcast(intraday_marks(intraday_bars.join(universe, "Ticker", "left_semi")))
    fresh = rows.join(marks, "Ticker", "left").where(
        F.col("MaxDatetime").isNull() | (F.col("Datetime") > F.col("MaxDatetime")))
    picked = pick_max(fresh.select(*rows.columns), ["Ticker", "Datetime"], _intraday_order())
    return picked.select(*INTRADAY_COLUMNS[:-1], F.lit(now).cast("timestamp").alias("Updated"))
