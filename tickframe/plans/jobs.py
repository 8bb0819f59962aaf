"""Table-level jobs: each reads a folder of stored and landed tables and returns a DataFrame.

Every function here has the signature ``(spark, tables, **params)``, where
``tables`` is the folder holding one Parquet table per name (``daily_bars``,
``tickers``, ``daily_feed``, ...). Parameters default to the run clock of
:mod:`tickframe.config`. Jobs whose step is to publish a table (returns,
indicators, snapshot, aggregates, rejects, dimension, appended bars) write it
into a fresh folder of the store and return what they read back, so the
returned rows are exactly the committed ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickframe import config, schemas
from tickframe.operators import quality
from tickframe.operators.dedupe import dedupe_bars
from tickframe.operators.series import daily_series
from tickframe.plans import actions, constituents, daily, ingest, intraday, reports, research, views
from tickframe.sources import feeds, html
from tickframe.sources.store import Store


def _store(spark: SparkSession, tables: str) -> Store:
    return Store(spark, config.store_location(spark), tables)


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return _store(spark, tables).read(name)


def _published(spark: SparkSession, tables: str, name: str, df: DataFrame) -> DataFrame:
    store = Store.fresh(spark, tables)
    store.replace(name, df)
    return store.read(name, df.schema)


# -- daily analytics ----------------------------------------------------------

def dedupe_daily_bars(spark: SparkSession, tables: str) -> DataFrame:
    """One stored daily bar per ticker and day (latest insert, then largest values)."""
    return dedupe_bars(_read(spark, tables, "daily_bars"))


def prices_with_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Publishes the returns table: every bar with its close-to-close return."""
    return _published(spark, tables, "prices_with_returns",
                      daily.prices_with_returns(_read(spark, tables, "daily_bars")))


def indicators(spark: SparkSession, tables: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Publishes the indicators table: 52-week range, ATR and bands of every bar."""
    stamp = config.now_instant(spark, now)
    return _published(spark, tables, "indicators", daily.indicators(_read(spark, tables, "daily_bars"), stamp))


def true_range(spark: SparkSession, tables: str) -> DataFrame:
    """Every bar's previous close and true range."""
    return daily.true_range(_read(spark, tables, "daily_bars"))


def latest_bar(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each ticker's newest bar on or before the business day, with its age."""
    return daily.latest_bar(_read(spark, tables, "daily_bars"), config.as_of_date(spark, as_of))


def today_snapshot(spark: SparkSession, tables: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Publishes the snapshot: each ticker's newest bar with attributes and indicators."""
    snap = daily.today_snapshot(_read(spark, tables, "daily_bars"), _read(spark, tables, "tickers"),
                                config.now_instant(spark, now))
    return _published(spark, tables, "today_snapshot", snap)


def agg_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Publishes the recent-price arrays of every ticker."""
    df = daily.agg_prices(_read(spark, tables, "daily_bars"), _read(spark, tables, "tickers"))
    return _published(spark, tables, "agg_prices", df)


def agg_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Publishes the compounded total and period returns of every ticker."""
    df = daily.agg_returns(_read(spark, tables, "daily_bars"), _read(spark, tables, "tickers"))
    return _published(spark, tables, "agg_returns", df)


def validate_daily_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Per-ticker data-quality counts over the raw stored daily rows."""
    return quality.validate_daily_bars(_read(spark, tables, "daily_bars"))


def unlisted_tickers(spark: SparkSession, tables: str) -> DataFrame:
    """Tickers with stored bars but no constituent row."""
    return quality.unlisted_tickers(daily.bars(_read(spark, tables, "daily_bars")), _read(spark, tables, "tickers"))


def bar_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Stored daily bars compared with the daily bars built from the stored intraday bars."""
    bars = dedupe_bars(_read(spark, tables, "daily_bars"))
    built = intraday.intraday_to_daily(intraday.intraday_bars(_read(spark, tables, "intraday_bars")))
    return quality.bar_agreement(bars, built)


def rejects_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of unreadable feed rows per source, unit and reason."""
    rejects = feeds.reject_bad_bars(_read(spark, tables, "daily_feed"), _read(spark, tables, "intraday_feed"))
    return quality.rejects_summary(rejects)


def restate_for_actions(spark: SparkSession, tables: str) -> DataFrame:
    """The stored daily bars in prices that reflect all splits and dividends since they were stored."""
    return actions.restated_for_actions(_read(spark, tables, "daily_bars"), _read(spark, tables, "daily_feed"))


def sector_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each sector's daily return and index level over the whole stored history."""
    return research.sector_history(_read(spark, tables, "daily_bars"), _read(spark, tables, "tickers"))


def risk_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each ticker's volatility, beta and deepest fall over its latest year."""
    return research.risk_report(_read(spark, tables, "daily_bars"), _read(spark, tables, "tickers"))


def screener_backtest(spark: SparkSession, tables: str, measure: str = "OneMonth") -> DataFrame:
    """Next month's mean returns of the stocks ranked by one screener measure, in five groups."""
    return research.screener_backtest(_read(spark, tables, "daily_bars"), measure)


# -- views ----------------------------------------------------------------------

def _series(spark: SparkSession, tables: str) -> DataFrame:
    return daily_series(daily.bars(_read(spark, tables, "daily_bars")))


def screener(spark: SparkSession, tables: str) -> DataFrame:
    """The screener: one rounded display row per ticker with bars, by Ticker."""
    return views.screener_of_series(_series(spark, tables), _read(spark, tables, "tickers"))


def _indicators(spark: SparkSession, tables: str, tickers: Iterable[str] | None = None) -> DataFrame:
    bars = daily.bars(_read(spark, tables, "daily_bars"))
    if tickers is not None:
        bars = views.for_tickers(bars, tickers)
    return daily.indicators(bars, config.now_instant(spark))


def price_history(spark: SparkSession, tables: str, tickers: Iterable[str] | None = None,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Six months of bars of the chosen tickers (default all), oldest first."""
    return views.price_history(daily.bars(_read(spark, tables, "daily_bars")), config.as_of_date(spark, as_of), tickers)


def indicator_history(spark: SparkSession, tables: str, tickers: Iterable[str] | None = None,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Six months of indicator rows computed over full history, oldest first."""
    return views.indicator_history(_indicators(spark, tables, tickers), config.as_of_date(spark, as_of), tickers)


def stock_detail(spark: SparkSession, tables: str, tickers: Iterable[str] | None = None,
                 as_of: dt.date | str | None = None) -> DataFrame:
    """Six months of bars with the same day's channel bands and candle direction."""
    bars = daily.bars(_read(spark, tables, "daily_bars"))
    chosen = views.for_tickers(bars, tickers) if tickers is not None else bars
    ind = daily.indicators(chosen, config.now_instant(spark))
    return views.stock_detail(chosen, ind, config.as_of_date(spark, as_of), tickers)


def _agg_returns(spark: SparkSession, tables: str) -> DataFrame:
    return daily.agg_returns(_read(spark, tables, "daily_bars"), _read(spark, tables, "tickers"))


def sector_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Equal-weighted sector means of the period returns, best month first."""
    return views.sector_returns(_agg_returns(spark, tables), _read(spark, tables, "tickers"))


def ticker_list(spark: SparkSession, tables: str) -> DataFrame:
    """The tickers that have a snapshot (any stored bar), sorted."""
    return _read(spark, tables, "daily_bars").select("Ticker").distinct().orderBy("Ticker")


def sector_list(spark: SparkSession, tables: str) -> DataFrame:
    """The sectors present in the screener, sorted."""
    return views.sector_list(screener(spark, tables))


def history_coverage(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """For each listed ticker, its count of recent bars and recent bands."""
    return views.history_coverage(_indicators(spark, tables), _read(spark, tables, "tickers"),
                                  config.as_of_date(spark, as_of))


def screener_by_sector(spark: SparkSession, tables: str, sector: str = views.ALL_SECTORS) -> DataFrame:
    """The screener rows of one sector, or all of them."""
    return views.screener_by_sector(screener(spark, tables), sector)


def rank_screener(spark: SparkSession, tables: str, sector: str = views.ALL_SECTORS,
                  sort_by: str = "OneMonth_pct") -> DataFrame:
    """The sector's screener rows ranked by one measure, largest first."""
    return views.rank_screener(screener(spark, tables), sector, sort_by)


def sectors_by_period(spark: SparkSession, tables: str, period: str = "OneWeek_pct") -> DataFrame:
    """Sector returns ranked by one period, smallest first."""
    return views.sectors_by_period(sector_returns(spark, tables), period)


def ticker_metrics(spark: SparkSession, tables: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """Headline screener metrics of the chosen tickers."""
    return views.ticker_metrics(screener(spark, tables), tickers)


def return_direction(spark: SparkSession, tables: str, zero_is_gain: bool = False) -> DataFrame:
    """Each screener return classed as gain or loss."""
    return reports.return_direction(screener(spark, tables), zero_is_gain)


def position_gauge(spark: SparkSession, tables: str) -> DataFrame:
    """Each ticker's 52-week position as a 0..100 gauge."""
    return views.position_gauge(screener(spark, tables))


def screener_report(spark: SparkSession, tables: str) -> DataFrame:
    """The screener as display text."""
    return reports.screener_report(screener(spark, tables))


def sector_report(spark: SparkSession, tables: str) -> DataFrame:
    """The sector view as labelled periods with text and gain/loss."""
    return reports.sector_report(sector_returns(spark, tables))


# -- ingestion ------------------------------------------------------------------

def normalize_daily_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The landed daily feed, typed; rows without a readable date left out."""
    return feeds.normalize_daily_feed(_read(spark, tables, "daily_feed"))


def normalize_intraday_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The landed intraday feed, typed; rows without a readable instant left out."""
    return feeds.normalize_intraday_feed(_read(spark, tables, "intraday_feed"))


def reject_bad_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Publishes the rejects table: feed rows whose date or instant cannot be read."""
    df = feeds.reject_bad_bars(_read(spark, tables, "daily_feed"), _read(spark, tables, "intraday_feed"))
    return _published(spark, tables, "rejects", df)


def ticker_universe(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct listed tickers."""
    return ingest.ticker_universe(_read(spark, tables, "tickers"))


def capped_universe(spark: SparkSession, tables: str, cap: int = config.INTRADAY_CAP) -> DataFrame:
    """The first listed tickers in symbol order, up to the intraday cap."""
    return ingest.capped_universe(_read(spark, tables, "tickers"), cap)


def daily_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Each ticker's last stored bar date."""
    return ingest.daily_marks(_read(spark, tables, "daily_bars"))


def intraday_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Each ticker's last stored intraday instant."""
    return ingest.intraday_marks(_read(spark, tables, "intraday_bars"))


def fetch_plan(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each listed ticker's first day to fetch and whether it is new."""
    return ingest.fetch_plan(_read(spark, tables, "tickers"), _read(spark, tables, "daily_bars"),
                             config.as_of_date(spark, as_of))


def newer_than_mark(spark: SparkSession, tables: str, interval: str = config.INTRADAY_INTERVAL) -> DataFrame:
    """Typed intraday feed rows later than their ticker's stored mark."""
    return ingest.newer_than_mark(_read(spark, tables, "intraday_feed"), _read(spark, tables, "intraday_bars"),
                                  interval)


def missing_feed_report(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Listed tickers for which the landed feed holds nothing to append."""
    return ingest.missing_feed_report(_read(spark, tables, "daily_feed"), _read(spark, tables, "daily_bars"),
                                      _read(spark, tables, "tickers"), config.as_of_date(spark, as_of))


def restated_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Feed bars that restate a stored bar with different values."""
    return ingest.restated_bars(_read(spark, tables, "daily_feed"), dedupe_bars(_read(spark, tables, "daily_bars")))


def quarantine(store: Store, rejects: DataFrame) -> None:
    """Appends the rejected rows that are not in the rejects table yet."""
    store.append("rejects", rejects.exceptAll(store.read("rejects").select(*rejects.columns)))


def run_ingest_daily(store: Store, as_of: dt.date, now: dt.datetime) -> int:
    """Appends the due daily bars to the store's ``daily_bars`` in one commit; returns the count.

    Unreadable feed rows are written to the rejects table first.
    """
    feed = store.read("daily_feed")
    quarantine(store, feeds.daily_rejects(feed))
    rows = ingest.ingest_daily_rows(feed, store.read("daily_bars"), store.read("tickers"), as_of, now)
    return store.append("daily_bars", rows)


def ingest_daily(spark: SparkSession, tables: str, as_of: dt.date | str | None = None,
                 now: dt.datetime | str | None = None) -> DataFrame:
    """Appends the due daily bars and returns the appended rows."""
    store = Store.fresh(spark, tables)
    run_ingest_daily(store, config.as_of_date(spark, as_of), config.now_instant(spark, now))
    return _appended(store, "daily_bars")


def _appended(store: Store, name: str) -> DataFrame:
    paths = store.batches(name)
    return store.spark.read.schema(schemas.TABLES[name]).parquet(*paths)


def run_ingest_intraday(store: Store, now: dt.datetime, cap: int = config.INTRADAY_CAP,
                        interval: str = config.INTRADAY_INTERVAL,
                        period_days: int = config.INTRADAY_PERIOD_DAYS) -> int:
    """Appends new intraday bars for the capped universe in one commit; returns the count."""
    feed = store.read("intraday_feed")
    quarantine(store, feeds.intraday_rejects(feed))
    rows = ingest.ingest_intraday_rows(feed, store.read("intraday_bars"), store.read("tickers"), now,
                                       cap, interval, period_days)
    return store.append("intraday_bars", rows)


def ingest_intraday(spark: SparkSession, tables: str, now: dt.datetime | str | None = None,
                    cap: int = config.INTRADAY_CAP, interval: str = config.INTRADAY_INTERVAL,
                    period_days: int = config.INTRADAY_PERIOD_DAYS) -> DataFrame:
    """Appends new intraday bars and returns the appended rows."""
    store = Store.fresh(spark, tables)
    run_ingest_intraday(store, config.now_instant(spark, now), cap, interval, period_days)
    return _appended(store, "intraday_bars")


# -- intraday analytics -------------------------------------------------------------

def _intraday(spark: SparkSession, tables: str) -> DataFrame:
    return intraday.intraday_bars(_read(spark, tables, "intraday_bars"))


def dedupe_intraday_bars(spark: SparkSession, tables: str) -> DataFrame:
    """One stored intraday bar per ticker and instant."""
    return _intraday(spark, tables)


def resample_intraday_bars(spark: SparkSession, tables: str, width: int = 15) -> DataFrame:
    """Stored 5-minute bars combined into ``width``-minute bars."""
    return intraday.resample(_intraday(spark, tables), width)


def intraday_to_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily bars per exchange trading date from the stored intraday bars."""
    return intraday.intraday_to_daily(_intraday(spark, tables))


def intraday_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Each intraday bar's return against the ticker's previous bar."""
    return intraday.intraday_returns(_intraday(spark, tables))


def intraday_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Each ticker's newest intraday bar with its name and sector."""
    return intraday.intraday_snapshot(_read(spark, tables, "intraday_bars"), _read(spark, tables, "tickers"))


def intraday_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored 5-minute bar, its session's range so far, average true range and channel bands."""
    return intraday.intraday_indicators(_intraday(spark, tables))


def live_screener(spark: SparkSession, tables: str) -> DataFrame:
    """Each ticker's newest 5-minute price against its last earlier daily bar."""
    return intraday.live_screener(*[_read(spark, tables, t) for t in ("intraday_bars", "daily_bars", "tickers")])


# -- list pages -----------------------------------------------------------------------

def html_table_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Cells of the first table of every good list page."""
    return html.html_table_rows(_read(spark, tables, "listing_pages"))


def normalize_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Column names derived from each page's header cells."""
    return html.normalize_headers(_read(spark, tables, "listing_pages"))


def html_tables_any_markup(spark: SparkSession, tables: str) -> DataFrame:
    """Every table of every stored page, read by a general HTML table reader."""
    return html.all_table_cells(_read(spark, tables, "listing_pages"))


def constituent_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Symbols added to or removed from each list between consecutive good fetches."""
    return constituents.constituent_changes(_read(spark, tables, "listing_pages"))


def constituent_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each listed company across the fetches of its list, with the span it held."""
    return constituents.constituent_history(_read(spark, tables, "listing_pages"))


def run_load_constituents(store: Store, now: dt.datetime) -> int:
    """Replaces the store's tickers table from the newest good list pages; returns the rows loaded.

    Without a good page the old table stays and the load fails.
    """
    rows = constituents.load_constituents(store.read("listing_pages"), now)
    if rows.isEmpty():
        raise ValueError("no list page with constituents; the tickers table stays as it is")
    return store.replace("tickers", rows)


def load_constituents(spark: SparkSession, tables: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Rebuilds the constituent dimension and returns the published rows."""
    store = Store.fresh(spark, tables)
    run_load_constituents(store, config.now_instant(spark, now))
    return store.read("tickers")

