"""Reference SQL, one file per query, stating in DuckDB SQL what a query returns.

Each file reads the stored and landed tables as views under their table
names and uses the run clock of :mod:`tickframe.config` (business day
2026-12-11, stamp 2026-12-12T00:00:00Z). The tests run each file in DuckDB
and compare its rows with the Spark query's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
