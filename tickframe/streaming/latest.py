"""Live latest prices: each ticker's newest bar, kept by a stateful streaming aggregate.

The state is Spark's own streaming aggregation state (checkpointed with the
query): per ticker, the maximum of (bar start, delivery time, close, ...).
A maximum is associative and commutative, so the state after the whole feed
has streamed does not depend on how the stream was split into micro-batches,
and a bar that arrives late but is older never replaces a newer one.
Partial aggregation runs before the state shuffle, so a ticker polled by
many collectors is reduced per input partition first.

Each micro-batch publishes the complete state (one row per ticker) as a new
version of the ``latest_prices`` table in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe import config, schemas
from tickframe.sources import feeds
from tickframe.sources.store import Store
from tickframe.streaming.ingest import drain

LATEST_COLUMNS = ["Ticker", "Datetime", "Open", "High", "Low", "Close", "Volume", "fetched_at"]


def latest_state(feed: DataFrame, interval: str = config.INTRADAY_INTERVAL) -> DataFrame:
    """Per ticker, the newest instant and the latest delivery of it (ties: largest Close, NULL lowest).

    Works on a batch DataFrame and on a streaming one alike.
    """
    rows = feeds.normalize_intraday_feed(feed).where(F.col("interval") == F.lit(interval))
    best = F.max(F.struct("Datetime", "fetched_at", "Close", "Open", "High", "Low", "Volume")).alias("_b")
    state = rows.groupBy("Ticker").agg(best)
    return state.select("Ticker", *[F.col(f"_b.{c}").alias(c) for c in LATEST_COLUMNS[1:]])


def start_latest_prices(spark: SparkSession, store: Store, feed_path: str, checkpoint: str,
                        interval: str = config.INTRADAY_INTERVAL, max_files: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Starts the stream that keeps ``latest_prices`` in ``store`` current."""
    reader = spark.readStream.schema(schemas.INTRADAY_FEED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    state = latest_state(reader.parquet(feed_path), interval)

    def publish(batch: DataFrame, epoch: int) -> None:
        store.replace("latest_prices", batch.select(*LATEST_COLUMNS))

    writer = (state.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_latest_prices(store: Store) -> DataFrame:
    version = store.current_version("latest_prices")
    if version is None:
        fields = {f.name: f for f in schemas.INTRADAY_FEED.fields}
        return store.spark.createDataFrame([], schemas.INTRADAY_BARS).select(
            "Ticker", "Datetime", "Open", "High", "Low", "Close", "Volume",
            F.lit(None).cast(fields["fetched_at"].dataType).alias("fetched_at"))
    return store.spark.read.parquet(version)


def stream_latest_prices(spark: SparkSession, tables: str,
                         interval: str = config.INTRADAY_INTERVAL) -> DataFrame:
    """Streams the landed intraday feed and returns each ticker's latest bar at the end."""
    store = Store.fresh(spark, tables)
    checkpoint = config.checkpoint_location(spark, store.location.rsplit("/", 1)[-1] + "-latest")
    drain(start_latest_prices(spark, store, store.landing_path("intraday_feed"), checkpoint, interval))
    return read_latest_prices(store)
