"""tickframe: equity price-bar analytics as Spark DataFrame jobs.

Loads constituent lists and daily and intraday OHLCV bars incrementally, in
batch or as a stream; derives returns, 52-week ranges, average true range and
channel bands; and serves snapshots, recent-price arrays, a screener,
per-ticker histories and sector summaries.
"""

__version__ = "0.1.0"
