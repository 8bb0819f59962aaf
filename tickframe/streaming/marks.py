"""Per-ticker high-water marks kept beside a growing bar table.

A stream needs every ticker's latest stored bar time at the start of each
micro-batch. Aggregating the whole bar table every time would make each
micro-batch cost as much as the table, so the marks are kept as their own
small table (one row per ticker) in the store: the marks version plus the
bar batches committed after it give the current marks, and after a
micro-batch the folded result is published as the next version. The first
micro-batch of a store builds the marks once from the stored table.

Each marks version notes the parts of the bar table that it counts. Any other
part is added when the marks are read, so a batch is counted however late it was
committed, even when a job died between appending and publishing the marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.sources.store import Store


class MarkBook:
    """The marks of ``table``'s ``time_col`` per Ticker, maintained in ``store``."""

    def __init__(self, store: Store, table: str, time_col: str):
        self.store, self.table, self.time_col = store, table, time_col
        self.name = f"marks_{table}"

    def _fold(self, parts: list[str]) -> DataFrame:
        bars = self.store.read(self.table, parts=parts)
        return bars.groupBy("Ticker").agg(F.max(self.time_col).alias("Mark"))

    def marks(self, parts: list[str] | None = None) -> DataFrame:
        """Ticker, Mark: the latest stored time per ticker, counting every committed batch."""
        parts = self.store.parts(self.table) if parts is None else parts
        version = self.store.current_version(self.name)
        if version is None:
            return self._fold(parts)
        kept, counted = self.store.spark.read.parquet(version), set(self.store.taken(self.name))
        newer = [p for p in parts if p not in counted]
        if not newer:
            return kept
        return kept.unionByName(self._fold(newer)).groupBy("Ticker").agg(F.max("Mark").alias("Mark"))

    def publish(self) -> None:
        """Stores the current marks as a new version (one row per ticker)."""
        parts = self.store.parts(self.table)
        self.store.replace(self.name, self.marks(parts), taken=parts)
