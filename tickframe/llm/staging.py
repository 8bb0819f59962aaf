"""Shared steps of the corpus jobs: stored intermediate results and bounded samples."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share: the checkpoint folder, else the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints"
    return folder.rstrip("/")


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read from there.

    The folder is the session's ``spark.checkpoint.dir``. Only a session that
    names none gets one, under its warehouse.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


@dataclass
class Marks:
    """A set of well-mixed 64-bit hashes as a table of bits, two for each hash.

    It says yes to every hash of the set, and by chance to a few others: to
    about 1 in 70 of them at 16 bits a hash, to more in a fuller table.
    """

    bits: np.ndarray

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes are marked."""
        hashes = hashes.view(np.uint64)
        size = 64 * len(self.bits)
        low, high = hashes & np.uint64(size - 1), hashes >> np.uint64(65 - size.bit_length())
        return self._at(low) & self._at(high)

    def _at(self, place: np.ndarray) -> np.ndarray:
        word = self.bits[(place >> np.uint64(6)).view(np.int64)]
        return (word >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def marked(table: DataFrame, column: str, limit: int) -> Marks:
    """The hashes in a stored table's BIGINT column, to be sent to every task.

    The marks take at most ``limit`` bits, and so does what reaches the driver
    for them, however many hashes there are.
    """
    wanted = max(64, min(limit, 16 * table.count()))
    log = wanted.bit_length() - 1
    place = F.explode(F.array(F.col(column).bitwiseAND(F.lit((1 << log) - 1)), F.shiftrightunsigned(column, 64 - log)))
    words = (table.select(place.alias("at")).groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << log - 6, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return Marks(bits)


def bounded(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by the hash of ``key``: the same ones each time."""
    total = df.count()
    if total <= limit:
        return df
    share = int(0.95 * limit / total * (1 << 30))
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < share).limit(limit)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder beside the checkpoints, and read from there.

    Columns with few values take little room there, and joins know the table's size.
    """
    folder = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
