"""Table storage: landed inputs, atomically replaced tables and append-only facts.

A ``Store`` pairs a read-only folder of landed and previously stored tables
(one Parquet file or directory per table) with a writable folder where jobs
publish their results:

* ``replace(name, df)`` writes a new version directory of the table. The
  version becomes current only when Spark's job commit has written its
  ``_SUCCESS`` marker, so readers see the old table or the new one, never a
  half-written mix, and no job ever overwrites files another job reads.
* ``append(name, df)`` writes one batch directory; the table is the landed
  base plus every committed batch. A batch is one commit, so a mark computed
  from the table never runs ahead of rows that are missing.

Folders are named by a monotonically increasing stamp; the newest committed
version wins. Replaced data stays in place for readers still holding it, until
``remove_replaced`` deletes it.

A derived table can note which parts of its source it has taken in (``taken``),
so a later run finds what is new, whoever wrote it. ``at`` gives the landed
tables as they stood at an earlier instant.
"""

from __future__ import annotations

import copy
import datetime as dt
import itertools
import os
import shutil
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe import config, schemas

# Tables that start empty. Any other table that is missing is an error.
MAY_BE_ABSENT = {"daily_bars", "intraday_bars", "rejects", "indicators", "channel_alerts"}

# When a row of a landed table arrived.
ARRIVED = {"listing_pages": "fetched_at", "daily_feed": "landed_at", "intraday_feed": "fetched_at"}

RETENTION = dt.timedelta(days=7)     # how long replaced data stays for readers still holding it

_COUNTER = itertools.count()


def _stamp() -> str:
    return f"{time.time_ns():020d}{next(_COUNTER) % 1000:03d}"


def _last(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


class Store:
    """Landed tables under ``sources`` and job output under ``location``."""

    def __init__(self, spark: SparkSession, location: str, sources: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.sources = sources.rstrip("/") if sources else None
        self.until: dt.datetime | None = None
        self.made: list[str] = []

    @classmethod
    def fresh(cls, spark: SparkSession, sources: str, location: str | None = None) -> "Store":
        """A store in a new, empty run folder over the given landed tables."""
        base = config.store_location(spark, location)
        return cls(spark, f"{base}/run-{_stamp()}-{uuid.uuid4().hex[:8]}", sources)

    # -- file system -------------------------------------------------------
    # Listings go through the Hadoop file system of the session, so they work
    # on any store Spark can write to. A session without a JVM gateway (a
    # remote client) falls back to the local file system.
    def _fs_path(self, path: str):
        jvm = getattr(self.spark, "_jvm", None)
        if jvm is None:
            return None, path.removeprefix("file:")
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return os.path.exists(p) if fs is None else bool(fs.exists(p))

    def _is_dir(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return os.path.isdir(p) if fs is None else bool(fs.getFileStatus(p).isDirectory())

    def _committed_children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if fs is None:
            if not os.path.isdir(p):
                return []
            return sorted(n for n in os.listdir(p) if os.path.exists(os.path.join(p, n, "_SUCCESS")))
        if not fs.exists(p):
            return []
        names = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and fs.exists(child.suffix("/_SUCCESS")):
                names.append(child.getName())
        return sorted(names)

    # -- reading ------------------------------------------------------------
    def at(self, instant: dt.datetime) -> "Store":
        """The same store, with its landed sources as they stood just before ``instant``."""
        view = copy.copy(self)
        view.until = instant
        return view

    def source_path(self, name: str) -> str | None:
        if not self.sources:
            return None
        path = f"{self.sources}/{name}.parquet"
        return path if self.exists(path) else None

    def landing_path(self, name: str) -> str:
        """A path a file stream can watch for a landed table.

        A landing directory is watched as it is; a table landed as a single
        file is watched through a glob that matches just that file, because a
        file stream source needs a directory or a pattern.
        """
        path = self.source_path(name)
        if path is None:
            raise FileNotFoundError(f"no landed table {name!r} in {self.sources}")
        if self._is_dir(path):
            return path
        return f"{path[:-1]}[{path[-1]}]"

    def current_version(self, name: str) -> str | None:
        versions = [v for v in self._committed_children(f"{self.location}/{name}") if v.startswith("v-")]
        return f"{self.location}/{name}/{versions[-1]}" if versions else None

    def all_batches(self, name: str) -> list[str]:
        """Every committed batch, also those that a later version replaced."""
        root = f"{self.location}/{name}/_appends"
        return [f"{root}/{b}" for b in self._committed_children(root)]

    def batches(self, name: str) -> list[str]:
        """The committed batches that the current version does not replace."""
        found, version = self.all_batches(name), self.current_version(name)
        replaced = set(self._lines("_replaced", name, version)) if found and version else set()
        return [b for b in found if _last(b) not in replaced]

    def parts(self, name: str) -> list[str]:
        """The folders and files that make up the table now: its version or landed base, and its batches."""
        base = self.current_version(name) or self.source_path(name)
        return ([base] if base else []) + self.batches(name)

    def taken(self, name: str) -> list[str]:
        """The parts of other tables that the derived table ``name`` has taken in so far."""
        newest = sorted(self.parts(name), key=lambda p: _last(p)[2:], reverse=True)
        return next((found for p in newest if (found := self._lines("_taken", name, p))), [])

    def _lines(self, kind: str, name: str, part: str) -> list[str]:
        path = f"{self.location}/{name}/{kind}/{_last(part)}"
        if not self.exists(path + "/_SUCCESS"):
            return []
        return [r.value for r in self.spark.read.text(path).collect()]

    def _note(self, kind: str, name: str, part: str, lines: list[str]) -> None:
        """Writes a short record about a part before the part itself counts."""
        if lines:
            (self.spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1)
             .write.mode("errorifexists").text(f"{self.location}/{name}/{kind}/{_last(part)}"))

    def read(self, name: str, schema: StructType | None = None, parts: list[str] | None = None) -> DataFrame:
        """The current content of a table, or that of the given ``parts`` of it.

        The newest replaced version if there is one, else the landed base;
        plus every committed appended batch.
        """
        schema = schema or schemas.TABLES.get(name)
        if parts is None:
            parts = self.parts(name)
            if not parts and (schema is None or name not in MAY_BE_ABSENT):
                raise FileNotFoundError(f"no table {name!r} in {self.location} or {self.sources}")
        if not parts:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*parts)
        if self.until is not None and name in ARRIVED:
            df = df.where(F.col(ARRIVED[name]) < F.lit(self.until).cast("timestamp"))
        return df

    # -- writing ------------------------------------------------------------
    def replace(self, name: str, df: DataFrame, over: list[str] | None = None, taken: list[str] | None = None) -> int:
        """Publish ``df`` as the new content of ``name``; returns its row count.

        ``over`` lists the parts that ``df`` stands for, by default all present
        ones. Batches committed since, or still being written, stay. ``taken``
        lists the parts of other tables that ``df`` was built from.
        """
        path = f"{self.location}/{name}/v-{_stamp()}"
        found = self.all_batches(name)       # listed first, so a batch committed from here on is never replaced
        stays = set(self.batches(name)) - set(over) if over is not None else set()
        self._note("_replaced", name, path, [_last(b) for b in found if b not in stays])
        self._note("_taken", name, path, taken or [])
        return self._write(path, df)

    def append(self, name: str, df: DataFrame, tag: str = "", taken: list[str] | None = None) -> int:
        """Append ``df`` to ``name`` as one committed batch; returns the row count.

        ``tag`` ends the batch's folder name, so a caller can tell whether a
        batch it identifies (such as a stream epoch) is already committed.
        ``taken`` lists all parts of other tables taken in with this batch.

        An empty batch commits an empty directory, which readers skip over
        at no cost; the count tells the caller whether anything landed.
        """
        path = f"{self.location}/{name}/_appends/b-{_stamp()}{tag}"
        self._note("_taken", name, path, taken or [])
        return self._write(path, df)

    def _write(self, path: str, df: DataFrame) -> int:
        rows = Observation()
        df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self.made.append(path)
        return int(rows.get["rows"])

    def merge(self, name: str) -> int:
        """Folds a table's version and batches into one new version; returns its row count.

        Rows are taken over as they are. Batches committed meanwhile stay beside
        the new version, and if the merge fails the table stays as it was.
        """
        parts = self.parts(name)
        return self.replace(name, self.read(name, parts=parts), over=parts)

    def remove_replaced(self, name: str, retention: dt.timedelta = RETENTION) -> list[str]:
        """Deletes what the current version replaced at least ``retention`` ago; returns the folders.

        Readers that began before the replacement have that long to finish.
        Only folders that this store object wrote itself are deleted.
        """
        version = self.current_version(name)
        if version is None or time.time_ns() - int(_last(version)[2:22]) < retention.total_seconds() * 1e9:
            return []
        used = set(self.parts(name))
        old = [p for p in self.made if p.startswith(f"{self.location}/{name}/") and p not in used
               and _last(p)[2:] < _last(version)[2:]]
        for path in old:
            fs, p = self._fs_path(path)
            shutil.rmtree(p) if fs is None else fs.delete(p, True)
            self.made.remove(path)
        return old
