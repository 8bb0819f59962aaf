"""Removes runs of lines that repeat an earlier part of the corpus.

Texts are read as lines; a line also ends after a sentence. From each line on,
the fewest whole lines with at least ``SPAN`` words are a window, and so are
the fewest ones up to each line. Every line of a run of at least ``SPAN`` words
lies in a window inside that run.

Windows are winnowed: each selects its line with the smallest hash, and equal
windows select equal lines. So a window whose selected line is selected at no
other place in the corpus has no copy. Only the others are compared, by hashes
of the selected line and of the whole window, with the first equal one in the
corpus. Each match is a whole run of at least ``SPAN`` words, matches that touch
or overlap join into longer runs, and all but the first copy are deleted, whatever
stands around them. An earliest copy stays, except where it overlaps its own repeat.

Documents come in the order of their ids. Repeated rows (same id and text)
count as one document and get the same text. Texts that are missing or
shorter than ``SPAN`` words, and rows without an id, stay as they are. A text
that is a copy throughout becomes empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm import tokens
from tickframe.llm.staging import Marks, marked, staged, stored

SPAN = 32                        # words of the shortest run that is found and deleted
SENT = 1 << 27                   # bits of the marks of lines selected twice, which every task is sent
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".!?"]] = True
_SKETCH = pa.struct([(name, pa.list_(pa.int64())) for name in ("hashes", "places", "picks", "picked")])
_WINDOW = pa.struct([(name, pa.int64()) for name in ("pick", "hash", "place")])


class _Lines:
    """The lines, with at least one word each, of a block of texts."""

    def __init__(self, part: tokens.Tokens):
        data, offsets = part.data, part.offsets
        n = len(data)
        blank = data <= 32
        cut = data == 10
        cut[1:] |= blank[1:] & _STOPS[data[:-1]]
        edge = np.zeros(n + 1, bool)
        edge[1:] = cut
        edge[offsets] = True
        start = np.flatnonzero(edge)
        end = np.append(start[1:], n)[:len(start)]
        word = ~blank
        word[1:] &= blank[:-1] | edge[1:n]
        seen = np.concatenate([[0], np.cumsum(word)])
        words = seen[end] - seen[start]
        start, end, words = start[words > 0], end[words > 0], words[words > 0]
        self.start, self.words = start, words
        self.close = end - blank[end - 1] if len(end) else end      # without the blank that ends the line
        self.rows = np.searchsorted(start, offsets)
        self.hashes = part.hashes(self.start, self.close)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The windows in ascending order: first line, line after the last, hash, and selected line."""
        line = np.arange(len(self.start))
        sizes = np.diff(self.rows)
        before = np.concatenate([[0], np.cumsum(self.words)])
        end = np.searchsorted(before, before[:-1] + SPAN)
        first = np.searchsorted(before, before[1:] - SPAN, "right") - 1
        ahead, back = end <= np.repeat(self.rows[1:], sizes), first >= np.repeat(self.rows[:-1], sizes)
        both = tokens.distinct(np.concatenate([line[ahead] << 32 | end[ahead], first[back] << 32 | line[back] + 1]))
        first, end = both >> 32, both & 0xFFFFFFFF
        return first, end, tokens.joined(self.hashes, first, end), _smallest(self.hashes, first, end)


def _smallest(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The place of the smallest value in each stretch, the first one if several are equal.

    A stretch is covered by two overlapping ones whose length is a power of two.
    """
    place, width = np.arange(len(values)), 1
    found = np.zeros(len(first), np.int64)
    while len(first) and width <= (end - first).max():
        size = end - first
        now = (size >= width) & (size < 2 * width)
        a, b = place[first[now]], place[end[now] - width]
        found[now] = np.where(values[b] < values[a], b, a)
        b = place[width:]
        a = place[:len(b)]
        place, width = np.where(values[b] < values[a], b, a), 2 * width
    return found


def _sketch(texts: pa.Array) -> pa.Array:
    parts = []
    for _, part in tokens.scan(texts, lower=False):
        found = _Lines(part)
        first, end, hashes, selected = found.windows()
        bounds = pa.array(np.searchsorted(first, found.rows), pa.int32())
        base = found.rows[np.searchsorted(found.rows, first, "right") - 1]
        lines, once = found.hashes.view(np.int64), tokens.distinct(selected)
        columns = [(bounds, hashes.view(np.int64)), (bounds, first - base << 32 | end - base), (bounds, lines[selected]),
                   (pa.array(np.searchsorted(once, found.rows), pa.int32()), lines[once])]
        parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(b, pa.array(v)) for b, v in columns],
                                                fields=list(_SKETCH)))
    return pa.concat_arrays(parts) if parts else pa.array([], _SKETCH)


def _with_copies(shared: Marks):
    """Keeps the windows (pick, hash, place) of each text whose selected line is marked as ``shared``."""

    def of(picks: pa.Array, hashes: pa.Array, places: pa.Array) -> pa.Array:
        bounds = picks.offsets.to_numpy()
        columns = [c.values.to_numpy()[c.offsets[0].as_py():c.offsets[-1].as_py()] for c in (picks, hashes, places)]
        kept = shared.hold(columns[0])
        ends = np.concatenate([[0], np.cumsum(kept)])[bounds - bounds[0]]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c[kept]) for c in columns], fields=list(_WINDOW)))

    return F.arrow_udf(of, "array<struct<pick: long, hash: long, place: long>>")


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = texts.to_pylist()
    with_runs = [i for i, r in enumerate(runs) if r.is_valid and len(r)]
    for first, part in tokens.scan(texts.take(pa.array(with_runs, pa.int64())), lower=False):
        found = _Lines(part)
        for k in range(len(part.offsets) - 1):
            low, high = part.offsets[k], part.offsets[k + 1]
            a, b = found.rows[k], found.rows[k + 1]
            places = runs[with_runs[first + k]].values.to_numpy()
            edges = np.bincount(places >> 32, minlength=b - a + 1) - np.bincount(places & 0xFFFFFFFF, minlength=b - a + 1)
            keep = np.ones(high - low, bool)
            keep[found.start[a] - low:] = np.repeat(np.cumsum(edges)[:-1] == 0, np.diff(np.append(found.start[a:b], high)))
            out[with_runs[first + k]] = part.data[low:high][keep].tobytes().decode()
    return pa.array(out, pa.string())


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, sum, runs) per document with lines to delete.

    ``sum`` is the text's hash; ``runs`` holds the windows to delete, each as its
    first line in the upper and the line after its last in the lower 32 bits.
    """
    sketched = F.arrow_udf(_sketch, "struct<hashes: array<long>, places: array<long>, picks: array<long>, picked: array<long>>")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    sketch = stored(texts.select("id", F.xxhash64("text").alias("sum"), sketched("text").alias("s")).select("id", "sum", "s.*"))
    # Small sides are stored before each join, so that Spark can split the rows of a frequent line among tasks.
    often = stored(sketch.select(F.explode("picked").alias("pick")).groupBy("pick").count().filter("count > 1").select("pick"))
    # A line marked by chance adds windows that have no copy, and these are left out next.
    kept = _with_copies(marked(often, "pick", SENT))("picks", "hashes", "places")
    windows = stored(sketch.select("id", "sum", F.explode(kept).alias("w")).select("id", "sum", "w.*"))
    first = staged(windows.groupBy("pick", "hash").agg(F.min(F.struct("id", "sum", "place")).alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"))
    later = windows.join(first, ["pick", "hash"]).filter(F.struct("id", "sum", "place") != F.col("first"))
    return later.groupBy("id", "sum").agg(F.collect_list("place").alias("runs"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated runs deleted from their texts, other columns unchanged."""
    runs = repeated_runs(docs, id_col, text_col)
    both = docs.select(F.struct("*").alias("doc"), F.xxhash64(text_col).alias("sum")).join(
        runs.withColumnRenamed("sum", "sum0"),
        (F.col("doc")[id_col] == F.col("id")) & (F.col("sum") == F.col("sum0")), "left")
    text = F.when(F.col("runs").isNull(), F.col("doc")[text_col]).otherwise(
        F.arrow_udf(_cut, "string")(F.col("doc")[text_col], F.col("runs")))
    return both.select(*[text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
