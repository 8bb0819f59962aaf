"""Session settings, table names and the run clock.

Every job takes its business day (``as_of``) and its load stamp (``now``) as
parameters, because the analytics are functions of the stored data and a
fixed clock, never of the wall clock at the moment a query happens to run.
When a caller passes neither, the session settings ``tickframe.as_of`` and
``tickframe.now`` are used, then the environment variables ``TICKFRAME_AS_OF``
and ``TICKFRAME_NOW``, and after them the clock.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

AS_OF_KEY = "tickframe.as_of"
NOW_KEY = "tickframe.now"
STORE_KEY = "tickframe.store.dir"

# Constants of the analytics, as the dashboards and jobs use them.
HIGH_LOW_BARS = 251          # 52-week frame: the bar and the 250 before it
ATR_BARS = 21                # average true range frame: the bar and the 20 before it
BAND_ATRS = 2.0              # channel half-width in ATRs
WEEK_RETURNS = 3             # returns compounded for each period
MONTH_RETURNS = 19
QUARTER_RETURNS = 61
YEAR_RETURNS = 250
MONTH_CLOSES = 21            # closes kept in the recent-price arrays
QUARTER_CLOSES = 63
HISTORY_MONTHS = 6           # look-back of the per-ticker history views
BACKFILL_MONTHS = 60         # first daily load of a new ticker: five years
INTRADAY_CAP = 50            # tickers in the intraday universe
INTRADAY_INTERVAL = "5m"
INTRADAY_PERIOD_DAYS = 7


def session(app: str = "tickframe", master: str | None = None,
            shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    UTC session time zone (bar instants are UTC), adaptive execution with
    partition coalescing and skew handling, and a broadcast threshold under
    which the planner may broadcast a join side from its measured size. The
    per-ticker windows cost CPU per row rather than per byte, so adaptive
    coalescing keeps the session's parallelism and merges shuffle partitions
    only down to a small floor; on large shuffles the floor never binds.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", str(32 * 1024 * 1024))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def as_of_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The business day: the argument, else the settings, else today in UTC."""
    if as_of is None:
        as_of = _conf(spark, AS_OF_KEY) or os.environ.get("TICKFRAME_AS_OF") or dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of)[:10])


def now_instant(spark: SparkSession, now: dt.datetime | str | None = None) -> dt.datetime:
    """The load stamp as an aware UTC instant."""
    if now is None:
        now = _conf(spark, NOW_KEY) or os.environ.get("TICKFRAME_NOW") or dt.datetime.now(dt.timezone.utc)
    if isinstance(now, str):
        text = now.strip().replace("Z", "+00:00")
        now = dt.datetime.fromisoformat(text)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc)


def store_location(spark: SparkSession, location: str | None = None) -> str:
    """Where jobs write their tables.

    The argument, else ``tickframe.store.dir``, else a ``tickframe`` folder in
    the session's warehouse directory, which on a cluster is shared storage.
    """
    if location:
        return location
    conf = _conf(spark, STORE_KEY)
    if conf:
        return conf
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/tickframe"


def checkpoint_location(spark: SparkSession, name: str, location: str | None = None) -> str:
    """A checkpoint folder for a streaming query.

    Under the cluster's ``spark.checkpoint.dir`` when it is set, else under the
    store location.
    """
    if location:
        return location
    base = _conf(spark, "spark.checkpoint.dir") or store_location(spark) + "/_checkpoints"
    return base.rstrip("/") + "/" + name

