"""Join sides whose size is measured before they are broadcast.

Marks, fetch plans and universes hold one row per ticker, which is small
next to the feeds they filter, but Spark's static size estimate for an
aggregate is the size of the table it scans, so at scale the planner would
shuffle the large side for a sort-merge join. Here at most ``max_rows`` rows
of the small side, and one more, are fetched. If that is all of it, they are
broadcast as they are. A larger side is joined by an ordinary shuffle join,
with adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One row per ticker of a few narrow columns; a million of them is tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` as fetched rows with a broadcast hint when it has at most ``max_rows`` rows, else unchanged."""
    rows = df.limit(max_rows + 1).toArrow()
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema)) if rows.num_rows <= max_rows else df
