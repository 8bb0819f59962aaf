"""Alerts while a session runs: a price has left the channel of its last earlier daily bar.

The feed streams through one stateful aggregate that keeps, per ticker, session
and signal, the earliest signalling delivery. So neither repeated deliveries nor
the way the stream is cut into batches changes an alert, and Spark's checkpoint
carries the alerts over a restart. Each micro-batch appends the alerts that it
raised or moved to the store's ``channel_alerts`` as one commit named by its epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe import config
from tickframe.operators.dedupe import pick_max
from tickframe.plans import daily
from tickframe.plans.intraday import trading_date
from tickframe.sources import feeds
from tickframe.sources.store import Store
from tickframe.streaming.ingest import append_once, drain, feed_stream, stream_id

KEY = ["Ticker", "Session", "Signal"]


def session_channels(daily_bars: DataFrame, until: dt.date, now: dt.datetime) -> DataFrame:
    """(Ticker, Session, KCUpper, KCLower): for every day up to ``until``, the channel of the last bar before it.

    One row per ticker and calendar day, so that the stream joins on equal keys.
    """
    rows = daily.indicators(daily_bars, now).select("Ticker", "Date", "KCUpper", "KCLower")
    following = F.lead("Date").over(Window.partitionBy("Ticker").orderBy("Date"))
    last = F.coalesce(following, F.lit(until))
    first = F.date_add("Date", 1)
    return (rows.withColumn("_last", last).where(F.col("_last") >= first)
            .select("Ticker", F.explode(F.sequence(first, F.col("_last"))).alias("Session"), "KCUpper", "KCLower"))


def channel_alerts(feed: DataFrame, channels: DataFrame, interval: str = config.INTRADAY_INTERVAL) -> DataFrame:
    """One row per ticker, session and signal: the first delivery whose price lay outside the channel.

    ``feed`` may be a stream. Among rows delivered together the earliest bar
    counts, then the largest price. Rows without a price or a channel give no signal.
    """
    close = F.col("Close")
    rows = (feeds.normalize_intraday_feed(feed).where(F.col("interval") == interval)
            .withColumn("Session", trading_date(F.col("Datetime"))).join(channels, ["Ticker", "Session"])
            .withColumn("Signal", F.when(close > F.col("KCUpper"), "above").when(close < F.col("KCLower"), "below"))
            .where("Signal is not null"))
    first = F.min(F.struct("fetched_at", "Datetime", (-close).alias("price"))).alias("first")
    return rows.groupBy(*KEY).agg(first).select(*KEY, F.col("first.fetched_at").alias("RaisedAt"), "first.Datetime",
                                                (-F.col("first.price")).alias("Price"))


def start_channel_alerts(spark: SparkSession, store: Store, feed_path: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the alerts over landed intraday responses; the store must hold ``session_channels``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        append_once(store, "channel_alerts", f"-alerts-{stream_id(spark, checkpoint)}-e{epoch}", batch)

    alerts = channel_alerts(feed_stream(spark, feed_path, "intraday_feed", max_files), store.read("session_channels"))
    writer = alerts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def raised_alerts(store: Store) -> DataFrame:
    """The alerts raised so far, one per ticker, session and signal."""
    earliest = [-F.unix_micros("RaisedAt"), -F.unix_micros("Datetime"), F.col("Price")]
    return pick_max(store.read("channel_alerts"), KEY, earliest)


def stream_channel_alerts(spark: SparkSession, tables: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Streams the landed intraday feed against the stored daily bars' channels; returns the alerts."""
    store, stamp = Store.fresh(spark, tables), config.now_instant(spark, now)
    store.replace("session_channels", session_channels(store.read("daily_bars"), stamp.date(), stamp))
    checkpoint = config.checkpoint_location(spark, store.location.rsplit("/", 1)[-1] + "-alerts")
    drain(start_channel_alerts(spark, store, store.landing_path("intraday_feed"), checkpoint))
    return raised_alerts(store)
