"""Groups documents whose sets of word shingles are nearly equal.

Two documents are linked when the Jaccard similarity of their sets is at least
``percent`` in a hundred. Equal sets are compared once, however many documents
have them. All links that matter for the groups are found, exactly:

* Sets are banded by size, and linked ones lie in the same or in neighbouring
  bands. Within a band two linked sets differ in at most d elements. Each set is
  cut into d + 2 ranges of hash values, so two linked sets agree on at least two
  ranges. Sets that agree on a range form a tile.
* A set carries a bitmap of its hashes' parities. The bits in which two bitmaps
  differ never outnumber the elements in which the sets do, so their count bounds
  the overlap from above, and most pairs end there.
* The rest are decided by intersecting the sorted arrays of both texts' hashes.

Every set is first compared with the leader of its tiles, the set that shares
most tiles with others: among edited copies of one text, mostly that text. Only
tiles that then still hold several groups are compared pair by pair, and only
across groups. Of the pairs that may join two groups, the closest is decided first;
one link makes the others needless. So large groups of near copies cost little more
than their number.

Texts without words have an empty set and are linked with nothing. Repeated rows
are documents with equal sets. Rows without an id belong to a group, but never
name it. An empty table gives an empty result; other columns are not looked at.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.components import components
from tickframe.llm.staging import stored
from tickframe.llm.tokens import distinct, mix

SHINGLE = 3                      # words
PERCENT = 90
WIDTH = 8                        # 64-bit words of a bitmap; larger sets have at least a bit an element
SENT = 500_000                   # documents, 24 bytes each, that may be sent to every task to pick their texts
_GROWTH = 1.5                    # sizes of one band differ by at most this factor
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SKETCH = pa.struct([("size", pa.int64()), ("digest", pa.binary()), ("bits", pa.list_(pa.int64())),
                     ("keys", pa.list_(pa.int64()))])


def shingles(text: bytes, words: int = SHINGLE) -> np.ndarray:
    """The distinct hashes of the text's word shingles, ascending; a shorter text is one shingle."""
    parts = text.lower().split()             # bytes: ASCII letters and white space only
    codes = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    width = min(words, len(parts))
    sums = np.full(len(parts) - width + 1 if width else 0, width, np.uint64)
    for k in range(width):
        sums = (sums + codes[k:k + len(sums)]) * _ODD
    return distinct(mix(sums))


def differing(top: int, percent: int) -> int:
    """The most elements in which two linked sets of at most ``top`` elements differ."""
    return 2 * top * (100 - percent) // (100 + percent)


@lru_cache(None)
def _bands(percent: int) -> np.ndarray:
    """The largest size in each band; up to the first, only equal sets are linked."""
    tops = [-(-(100 + percent) // (2 * (100 - percent))) - 1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, int(tops[-1] * _GROWTH)))
    return np.array(tops)


def keys(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The tiles of a set: hashes of its ranges in its own band and, near the top, in the next."""
    tops, size = _bands(percent), len(hashes)
    band = int(np.searchsorted(tops, size))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes * _ODD))])
    found = []
    for k in (band, band + 1):
        if k == 0 or k > band and 100 * size < percent * (int(tops[band]) + 1):
            continue
        ranges = differing(int(tops[k]), percent) + 2
        cuts = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
        edges = np.concatenate([[0], np.searchsorted(hashes, cuts), [size]])
        filled = np.diff(edges) > 0
        # Sets that agree on two ranges share a filled one, unless both have several empty ones.
        named = np.flatnonzero(filled) if (~filled).sum() < 2 else np.arange(ranges)
        values = sums[edges[named + 1]] - sums[edges[named]]
        found.append(mix(mix(values) + mix(np.uint64(k << 40) + named.astype(np.uint64))))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    bits = 64 * WIDTH
    while bits < len(hashes):
        bits *= 2
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch(text: Column, percent: int = PERCENT, words: int = SHINGLE) -> Column:
    """The size of a text's set, a digest of it, its bitmap and its tiles."""

    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for t in pc.fill_null(texts, "").cast(pa.large_binary()):
            found = shingles(t.as_py(), words)
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), _bitmap(found),
                         keys(found, percent).view(np.int64)))
        columns = list(zip(*rows)) or [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SKETCH)], fields=list(_SKETCH))

    return F.arrow_udf(of, "struct<size: long, digest: binary, bits: array<long>, keys: array<long>>")(text)


def _apart() -> Column:
    """In how many bits the bitmaps of the rows ``a`` and ``b`` differ; one twice as long is folded onto itself."""
    words = F.least(F.size("a.bits"), F.size("b.bits"))

    def folded(bits: str) -> Column:
        half = F.transform(F.sequence(F.lit(0), words - 1), lambda i: F.get(bits, i).bitwiseXOR(F.get(bits, i + words)))
        return F.when(F.size(bits) == words, F.col(bits)).otherwise(half)

    return F.aggregate(F.zip_with(folded("a.bits"), folded("b.bits"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, n: total + n)


def _may_link(percent: int) -> Column:
    """Whether the sizes and bitmaps of the rows ``a`` and ``b`` allow a link."""
    sizes = F.col("a.size"), F.col("b.size")
    near = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    return near & (_apart() * (100 + percent) <= (F.col("a.size") + F.col("b.size")) * (100 - percent))


def _linked(texts: DataFrame, pairs: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that are linked, given a text (node, text) of each."""

    def alike(first: pa.Array, second: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(first.cast(pa.large_binary()), second.cast(pa.large_binary())):
            x, y = shingles(x.as_py(), words), shingles(y.as_py(), words)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    both = texts.join(sides, "node").groupBy("a", "b").agg(F.min("text").alias("first"), F.max("text").alias("second"))
    return stored(both.filter(F.arrow_udf(alike, "boolean")("first", "second")).select("a", "b"))


def _texts(docs: DataFrame, sets: DataFrame, tiles: DataFrame) -> DataFrame:
    """(node, text) of the sets that share a tile: the text of the first document with each."""
    wanted = stored(tiles.select("node").distinct().join(sets, "node").select("node", F.col("id").alias("id0"), F.col("sum").alias("sum0")))
    wanted = F.broadcast(wanted) if wanted.count() <= SENT else wanted
    return stored(docs.join(wanted, (F.col("sum") == F.col("sum0")) & F.col("id").eqNullSafe(F.col("id0"))).select("node", "text"))


def _across(tiles: DataFrame, marks: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """(a, b, apart): the pairs in a tile, from different groups, whose bitmaps allow a link."""
    placed = tiles.join(known, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group"))
    mixed = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    left = stored(placed.join(mixed.select("key"), "key").join(marks, "node"))
    a, b = left.alias("a"), left.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.group") != F.col("b.group")) & _may_link(percent))
    return stored(pairs.select("a.node", "b.node", _apart()).toDF("a", "b", "apart").distinct())


def _between_groups(pairs: DataFrame, known: DataFrame, tries: int) -> DataFrame:
    """Of the pairs whose sets are still in different groups, the ``tries`` closest for every two groups."""
    for side in "a", "b":
        group = known.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
        pairs = pairs.join(group, side, "left").withColumn(f"of_{side}", F.coalesce(f"of_{side}", side))
    groups_ = [F.least("of_a", "of_b"), F.greatest("of_a", "of_b")]
    order = Window.partitionBy(*groups_).orderBy("apart", "a", "b")
    return (pairs.filter("of_a <> of_b").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= tries)
            .select("a", "b"))


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
           words: int = SHINGLE) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per document; the smallest id of a group names it."""
    if not 100 / _GROWTH <= percent < 100:
        raise ValueError("percent must lie from 67 to 99")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("sum", F.xxhash64("text"))
    rows = stored(docs.select("id", "sum", sketch(F.col("text"), percent, words).alias("s")).select("id", "sum", "s.*"))
    first = F.min(F.struct(F.isnull("id"), "id", "sum", "size", "bits", "keys")).alias("first")
    sets = stored(rows.filter("size > 0").groupBy("digest").agg(first)
                  .select(F.monotonically_increasing_id().alias("node"), "digest", "first.*"))

    keyed = sets.select("node", F.explode("keys").alias("key")).repartition("key")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    tiles = stored(keyed.join(shared, "key"))
    texts = _texts(docs, sets, tiles)
    marks = sets.select("node", "size", "bits")

    rank = F.struct("weight", "node")
    ranked = tiles.join(tiles.groupBy("node").agg(F.sum("n").alias("weight")), "node")
    leaders = ranked.groupBy("key").agg(F.max(rank).alias("leader"))
    nearest = tiles.join(leaders, "key").groupBy("node").agg(F.max("leader").alias("leader"))
    nearest = (nearest.select(F.least("node", "leader.node").alias("low"), F.greatest("node", "leader.node").alias("high"))
               .filter("low < high").distinct())
    a, b = marks.alias("a"), marks.alias("b")
    pairs = (nearest.join(a, F.col("low") == F.col("a.node")).join(b, F.col("high") == F.col("b.node"))
             .filter(_may_link(percent)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    links = _linked(texts, pairs, percent, words)

    known, tries = stored(components(links)), 1
    undecided = _across(tiles, marks, known, percent)
    while not (tested := stored(_between_groups(undecided, known, tries))).isEmpty():
        found = _linked(texts, tested, percent, words)
        if not found.isEmpty():
            links = stored(links.union(found))
            known = stored(components(links))
        undecided, tries = stored(undecided.join(tested, ["a", "b"], "left_anti")), 16 * tries

    found = sets.select("node", "digest", "id").join(known, "node", "left")
    found = found.select("digest", "id", F.coalesce("component", "node").alias("component"))
    names = found.groupBy("component").agg(F.min("id").alias("component_id"))
    names = found.join(names, "component").select("digest", "component_id")
    return (rows.select("id", "size", "digest").join(names, "digest", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
