"""One row per key, chosen by a fixed total order.

Stored tables are append-only and never enforce their keys: blocks are
inserted twice, vendors revise bars, and a dimension load can leave rows of
an earlier load behind. Every analytic therefore reads a deduplicated view,
so that window functions over a ticker's series see one bar per step and a
repeated dimension row never repeats a join match.

The choice is an aggregate, ``max`` (or ``min``) over a struct whose leading
fields are the ordering keys. Unlike a ``row_number`` window it combines map
side, before the shuffle, so a key with many copies (a hot ticker, a block
loaded ten times) is collapsed in every input partition instead of being
sent whole to one task. Struct comparison orders NULL below any value, which
is the "NULL lowest" tie rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tie order among rows of one bar key: the latest insert, then the largest
# close, open, high, low and volume.
BAR_TIE_ORDER = ("Updated", "Close", "Open", "High", "Low", "Volume")


def pick_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are largest, compared left to right.

    The columns that give no order ride along in the struct after the ordering
    fields, so two rows only tie when they are exact repeats, and any of those
    is the same row. The output keeps ``df``'s column order.
    """
    columns = df.columns
    rest = [c for c in columns if c not in keys]
    named = [F.col(o) if isinstance(o, str) else o.alias(f"_k{i}") for i, o in enumerate(order)]
    fields = named + [F.col(c) for c in rest if c not in [o for o in order if isinstance(o, str)]]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*columns)


def dedupe_bars(bars: DataFrame, time_col: str = "Date") -> DataFrame:
    """One bar per (Ticker, ``time_col``): latest Updated, then largest Close, Open, High, Low, Volume.

    Spread over (Ticker, time) keys, so neither a ticker with a very long
    series nor a bar stored or revised many times lands whole in one task,
    and copies are folded map side before the shuffle.
    """
    return pick_max(bars, ["Ticker", time_col], list(BAR_TIE_ORDER))


def one_per_ticker(tickers: DataFrame) -> DataFrame:
    """One constituent row per Ticker: the latest Updated, ties to the smallest Security, then sector.

    NULL names and sectors sort last. The result is bounded by the number of
    distinct listed symbols, which is what keeps it a broadcast-sized side in
    every join that attaches company attributes.
    """
    order = [
        -F.unix_micros("Updated"),
        F.col("Security").isNull(),
        F.col("Security"),
        F.col("GICS_Sector").isNull(),
        F.col("GICS_Sector"),
    ]
    columns = tickers.columns
    rest = [c for c in columns if c != "Ticker"]
    fields = [c.alias(f"_k{i}") for i, c in enumerate(order)] + [F.col(c) for c in rest]
    picked = tickers.groupBy("Ticker").agg(F.min(F.struct(*fields)).alias("_row"))
    return picked.select("Ticker", *[F.col(f"_row.{c}").alias(c) for c in rest])
