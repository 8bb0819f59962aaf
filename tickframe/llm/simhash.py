"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits; each is set when more than half of the hashes of
the text's word shingles have it set. Fingerprints that differ in at most
``DISTANCE`` bits are linked, and linked documents form a group.

Links are found among distinct fingerprints only, so copies cost nothing.
Two fingerprints within two bits agree on at least two of four 16-bit bands,
so only those sharing such a pair of bands are compared. Each fingerprint
carries a table of its Hamming distances to fixed reference fingerprints
(pivots). By the triangle inequality these tables differ by at most
``DISTANCE`` in every place for a linked pair; pairs with a larger
difference are discarded, and the rest are verified bit by bit.

Where more than ``CROWD`` fingerprints share a pair of bands, comparing all
of them would cost the square of their number. They are linked through the
values one bit away instead: two fingerprints are within two bits exactly
when they share such a value (or one is itself such a value). No link is
lost either way.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import components
from tickframe.llm.staging import staged
from tickframe.llm.tokens import mix

SHINGLE = 3                      # words
DISTANCE = 2                     # bits
PIVOTS = 16
CROWD = 64
SEED = 42
_ROWS = 1 << 16                  # hashes counted at a time


def simhash(text: bytes, words: int = SHINGLE) -> int:
    """The unsigned fingerprint of one text."""
    parts = text.lower().split()             # bytes: ASCII letters and white space only
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _ROWS):
        part = hashes[at:at + _ROWS]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int = SHINGLE) -> Column:
    """The fingerprint as a signed BIGINT; missing and wordless texts have 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        data = pc.fill_null(texts, "").cast(pa.large_binary())
        return pa.array(np.array([simhash(t.as_py(), words) for t in data], np.uint64).view(np.int64))

    return of(text)


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints ``fp`` within ``DISTANCE`` bits.

    ``prints`` holds distinct BIGINT fingerprints.
    """
    pivots = mix(np.arange(1, PIVOTS + 1, dtype=np.uint64)).view(np.int64).tolist()
    band = [F.shiftright("fp", 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(4)]
    keys = [F.lit(n << 32).bitwiseOR(F.shiftleft(band[i], 16)).bitwiseOR(band[j])
            for n, (i, j) in enumerate(combinations(range(4), 2))]
    keyed = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = staged(keyed.join(shared, "key"))

    table = F.array(*[F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).cast("tinyint") for p in pivots])
    few = members.filter(F.col("n") <= CROWD).select("key", "fp", table.alias("table"))
    a, b = few.alias("a"), few.alias("b")
    apart = F.greatest(*[F.abs(F.col("a.table")[k] - F.col("b.table")[k]) for k in range(PIVOTS)])
    bits = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    near = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp"))
                  & (apart <= DISTANCE) & (bits <= DISTANCE))
    near = near.select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))

    # At most 65 fingerprints lie within one bit of a value, so each list is short.
    flips = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63)))
                                   for k in range(64)])
    crowd = members.filter(F.col("n") > CROWD).select("fp").distinct()
    around = (crowd.select("fp", F.explode(flips).alias("value"))
              .groupBy("value").agg(F.collect_list("fp").alias("all")).filter(F.size("all") > 1))
    through = (around.select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
               .filter("a < b"))
    return near.union(through).distinct()


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           words: int = SHINGLE) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    ``component_id`` is the smallest id among the documents reachable over
    links. Missing and wordless texts share the fingerprint 0 and are linked
    like any other. Rows without an id belong to a group but never name it.
    """
    prints = staged(docs.select(F.col(id_col).alias("doc_id"),
                                fingerprint(F.col(text_col), words).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    linked = components(links(distinct.select("fp")))
    named = (distinct.join(linked, distinct.fp == linked.node, "left")
             .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(least, "component").select("fp", "component_id")
    return prints.join(labels, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        words: int = SHINGLE) -> DataFrame:
    """The document with the smallest id of each group, all columns unchanged.

    Repeated rows of one id count as one document and stay together. Rows
    without an id stay only when no row of their group has one.
    """
    found = groups(docs, id_col, text_col, words)
    dropped = (found.filter(F.col("component_id").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("component_id")))
               .select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["_dropped"]), "left_anti")
