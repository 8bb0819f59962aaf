"""Typing of the landed vendor feeds and quarantine of unreadable rows.

Vendor responses land as files with text dates and NaN markers. These
functions turn them into typed bars with projections only (no shuffle), so
they fuse into the scan's whole-stage code and push their column pruning
down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parse import (
    DAILY_DATE_PATTERN,
    INSTANT_PATTERN,
    local_date,
    nan_to_null,
    offset_instant,
    whole_volume,
)

PRICES = ("Open", "High", "Low", "Close")

NORMALIZED_DAILY = ["Ticker", "Date", "Open", "High", "Low", "Close", "Volume", "batch_id", "landed_at"]
NORMALIZED_INTRADAY = ["fetch_id", "Ticker", "Datetime", "Open", "High", "Low", "Close", "Volume",
                       "interval", "period", "fetched_at"]


def _typed_measures() -> list:
    return [nan_to_null(F.col(c)).alias(c) for c in PRICES] + [whole_volume(F.col("Volume")).alias("Volume")]


def daily_feed_typed(feed: DataFrame) -> DataFrame:
    """Every landed daily row with its parsed local Date (NULL when unreadable) and raw text."""
    return feed.select(
        "Ticker", local_date(F.col("Date")).alias("Date"), *_typed_measures(),
        "batch_id", "landed_at", F.col("Date").alias("_raw"))


def intraday_feed_typed(feed: DataFrame) -> DataFrame:
    """Every landed intraday row with its bar start as an instant (NULL when unreadable)."""
    return feed.select(
        "fetch_id", "Ticker", offset_instant(F.col("Datetime")).alias("Datetime"), *_typed_measures(),
        "interval", "period", "fetched_at", F.col("Datetime").alias("_raw"))


def normalize_daily_feed(feed: DataFrame) -> DataFrame:
    """Typed daily feed rows that carry a readable date; repeats stay repeated.

    The text pattern is checked once on the raw column before the typed
    projection, so the optimizer, which copies a projected expression into
    every filter pushed below it, copies only the cheap cast.
    """
    shaped = feed.where(F.col("Date").rlike(DAILY_DATE_PATTERN))
    typed = shaped.select(
        "Ticker", F.substring("Date", 1, 10).try_cast("date").alias("Date"), *_typed_measures(),
        "batch_id", "landed_at")
    return typed.where(F.col("Date").isNotNull()).select(*NORMALIZED_DAILY)


def normalize_intraday_feed(feed: DataFrame) -> DataFrame:
    """Typed intraday feed rows whose bar start parses as an instant.

    As for the daily feed, the pattern is checked once on the raw text and
    only the cast is left for later filters to repeat.
    """
    shaped = feed.where(F.col("Datetime").rlike(INSTANT_PATTERN))
    typed = shaped.select(
        "fetch_id", "Ticker", F.col("Datetime").try_cast("timestamp").alias("Datetime"), *_typed_measures(),
        "interval", "period", "fetched_at")
    return typed.where(F.col("Datetime").isNotNull()).select(*NORMALIZED_INTRADAY)


def daily_rejects(feed: DataFrame) -> DataFrame:
    typed = daily_feed_typed(feed)
    return typed.where(F.col("Date").isNull()).select(
        F.lit("daily_feed").alias("source"), F.col("batch_id").alias("source_id"), "Ticker",
        F.col("_raw").alias("raw"), F.lit("bad_date").alias("reason"))


def intraday_rejects(feed: DataFrame) -> DataFrame:
    typed = intraday_feed_typed(feed)
    return typed.where(F.col("Datetime").isNull()).select(
        F.lit("intraday_feed").alias("source"), F.col("fetch_id").alias("source_id"), "Ticker",
        F.col("_raw").alias("raw"), F.lit("bad_date").alias("reason"))


def reject_bad_bars(daily_feed: DataFrame | None = None, intraday_feed: DataFrame | None = None) -> DataFrame:
    """Feed rows whose bar date or instant cannot be read, with their source and reason.

    NaN prices are not a reason: such rows load with NULLs.
    """
    parts = []
    if daily_feed is not None:
        parts.append(daily_rejects(daily_feed))
    if intraday_feed is not None:
        parts.append(intraday_rejects(intraday_feed))
    if not parts:
        raise ValueError("give at least one feed")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
