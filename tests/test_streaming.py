"""Streams: restart from the checkpoint, replay of an unfinished epoch, and split-independence."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.plans.sql import reference_sql
from tickframe.sources.store import Store
from tickframe.streaming import alerts, ingest
from tickframe.streaming.ingest import drain

from compare import assert_same_rows

AS_OF = dt.date(2026, 12, 11)
NOW = dt.datetime(2026, 12, 12, tzinfo=dt.timezone.utc)


def _land_by(spark, source: str, name: str, schema, key: str, order: str) -> tuple[str, list]:
    """Splits a landed table into one file per unit, in landing order."""
    landing = tempfile.mkdtemp(prefix=f"landing-{name}-")
    feed = spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
    units = [r[0] for r in feed.groupBy(key).agg(F.min(order).alias("o")).orderBy("o", key).collect()]
    return landing, (feed, units)


def _write_unit(feed, key, unit, landing, i):
    path = f"{landing}/part-{i:05d}"
    feed.where(F.col(key) == unit).coalesce(1).write.parquet(path + ".tmp")
    files = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")]
    os.rename(f"{path}.tmp/{files[0]}", f"{landing}/unit-{i:05d}.parquet")
    # Distinct modification times keep the landing order.
    stamp = time.time() + i
    os.utime(f"{landing}/unit-{i:05d}.parquet", (stamp, stamp))


def test_daily_stream_restarts_without_loss_or_repeats(spark, sf001):
    landing, (feed, units) = _land_by(spark, sf001, "daily_feed", schemas.DAILY_FEED, "batch_id", "landed_at")
    store = Store(spark, tempfile.mkdtemp(prefix="stream-store-"), sf001)
    checkpoint = tempfile.mkdtemp(prefix="stream-ck-") + "/daily"
    _write_unit(feed, "batch_id", units[0], landing, 0)
    ingest.drain(ingest.start_daily_stream(spark, store, landing, checkpoint, AS_OF, NOW, max_files=1))
    first = ingest.appended_rows(store, "daily_bars").count()
    for i, unit in enumerate(units[1:], start=1):
        _write_unit(feed, "batch_id", unit, landing, i)
    ingest.drain(ingest.start_daily_stream(spark, store, landing, checkpoint, AS_OF, NOW, max_files=1))
    ingest.drain(ingest.start_daily_stream(spark, store, landing, checkpoint, AS_OF, NOW, max_files=1))
    rows = ingest.appended_rows(store, "daily_bars")
    assert rows.count() >= first
    assert rows.groupBy("Ticker", "Date").count().where("count > 1").count() == 0
    assert_same_rows(rows, sf001, reference_sql()["stream_ingest_daily"])


def test_replayed_epoch_appends_nothing_twice(spark, sf001):
    landing, (feed, units) = _land_by(spark, sf001, "daily_feed", schemas.DAILY_FEED, "batch_id", "landed_at")
    for i, unit in enumerate(units):
        _write_unit(feed, "batch_id", unit, landing, i)
    store = Store(spark, tempfile.mkdtemp(prefix="stream-store-"), sf001)
    checkpoint = tempfile.mkdtemp(prefix="stream-ck-") + "/daily"
    ingest.drain(ingest.start_daily_stream(spark, store, landing, checkpoint, AS_OF, NOW, max_files=1))
    before = sorted(tuple(r) for r in ingest.appended_rows(store, "daily_bars").collect())
    # Forget that the last epoch finished, as if the job died after its writes
    # but before its commit: the restart replays that epoch.
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    ingest.drain(ingest.start_daily_stream(spark, store, landing, checkpoint, AS_OF, NOW, max_files=1))
    after = sorted(tuple(r) for r in ingest.appended_rows(store, "daily_bars").collect())
    assert after == before


def test_alerts_do_not_depend_on_how_the_stream_is_split(spark):
    # Made-up responses: A leaves its channel upwards twice, B downwards, and one repeat arrives late.
    day, zone = dt.date(2024, 1, 3), dt.timezone.utc
    start = dt.datetime(2024, 1, 3, 15, tzinfo=zone)
    feed = [(t, start + dt.timedelta(minutes=5 * k), c, start + dt.timedelta(minutes=5 * f)) for t, k, c, f in [
        ("A", 0, 10.5, 1), ("A", 1, 99.0, 2), ("A", 1, 98.0, 2), ("A", 2, 97.0, 2), ("A", 1, 99.0, 9), ("A", 0, 1.0, 7),
        ("B", 0, 1.0, 3), ("B", 3, float("nan"), 4), ("C", 0, 99.0, 1)]]
    rows = [(1, t, at.strftime("%Y-%m-%dT%H:%M:%S+00:00"), c, c, c, c, 1.0, "5m", "1d", seen) for t, at, c, seen in feed]
    bars = spark.createDataFrame([(t, day - dt.timedelta(days=3 - n), c, c + 1, c - 1, c, 1, start) for t in "AB"
                                  for n, c in enumerate([10.0, 11.0, 10.0, 500.0])], schemas.DAILY_BARS)
    want = {("A", "above", 2, 1, 99.0), ("A", "below", 7, 0, 1.0), ("B", "below", 3, 0, 1.0)}
    for split in 1, 3, len(rows):
        landing = tempfile.mkdtemp(prefix="landing-")
        store = Store(spark, tempfile.mkdtemp(prefix="alerts-"))
        checkpoint = tempfile.mkdtemp(prefix="checkpoint-")
        store.replace("session_channels", alerts.session_channels(bars, day, start))
        for k in range(split):       # each part lands after a stop of the stream
            spark.createDataFrame(rows[k::split], schemas.INTRADAY_FEED).coalesce(1).write.mode("append").parquet(landing)
            drain(alerts.start_channel_alerts(spark, store, landing, checkpoint))
        found = {(r.Ticker, r.Signal, *[(x.replace(tzinfo=zone) - start).seconds // 300 for x in (r.RaisedAt, r.Datetime)], r.Price)
                 for r in alerts.raised_alerts(store).collect()}
        assert found == want
