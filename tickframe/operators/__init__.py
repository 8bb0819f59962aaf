"""Relational building blocks: deduplication, ticker windows, per-ticker summaries, bar resampling, global row numbering and data checks."""
