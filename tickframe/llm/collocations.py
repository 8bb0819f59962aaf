"""Mines the phrases of each language whose words belong together.

Texts are lower-cased (A to Z only) and cut at punctuation and line ends into
pieces; a phrase lies within one piece. The texts are read once for each length
of phrase. The first time, all words and pairs are counted over the corpus. After
that, a phrase can only be frequent if the two phrases one word shorter that make
it up are, so only such phrases are counted, and none is missed. A last reading
spells out the frequent ones.

Only counts are shuffled and stored, never single occurrences. Frequent phrases
are sent to every task as marks of bounded size. A phrase marked by chance costs
some counts more and changes no result, since these are exact.

Missing texts are empty, and missing languages are ``und``. Repeated rows count
as often as they stand. An empty table gives no phrases. Columns other than the
text and the language are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.staging import Marks, marked, stored
from tickframe.llm.tokens import joined, mix, text_bytes

FREQUENT = 30                    # occurrences that make a phrase a candidate
LONGEST = 4                      # words
COVERED = 80                     # percent of the occurrences that a longer phrase must take to replace it
BEST = 2000                      # phrases returned for each language
SENT = 1 << 27                   # bits of the marks of frequent phrases, which every task is sent
_SHARDS = 64                     # parts in which a language's phrases are ranked first
_BLOCK = 1 << 20                 # bytes of text read at a time
_WAITING = 1 << 21               # occurrences that a task counts together
_ROWS = 1 << 16                  # counts handed over at a time
_SPELT = 1 << 20                 # places in which a task notes the phrases that it has spelt out
_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_BLANK, _WORD, _STOP = 0, 1, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _STOP
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)      # bytes: ASCII letters only
_CODE = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]


class _Words:
    """The words of a block of texts, their hashes, and the piece in which each one lies."""

    def __init__(self, data: np.ndarray, texts: np.ndarray, salts: np.ndarray):
        self.data, n = data, len(data)
        kind = _KIND[data]
        edge = np.ones(n + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=edge[1:n])
        edge[texts] = True
        at = np.flatnonzero(edge)
        found = kind[at[:-1]]
        word = found == _WORD
        self.start, self.end = at[:-1][word], at[1:][word]
        self.row = np.searchsorted(texts, self.start, "right") - 1
        self.piece = np.cumsum(found == _STOP)[word] + self.row
        self.salt = salts[self.row]
        self.hashes = joined(_CODE[data], self.start, self.end)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each phrase of this size, and the phrase's hash, which differs by language."""
        first = np.arange(len(self.piece) - size + 1)
        first = first[self.piece[size - 1:] == self.piece[:len(first)]] if len(first) else np.zeros(0, np.int64)
        return first, mix(joined(self.hashes, first, first + size) + self.salt[first]).view(np.int64)

    def spelt(self, first: int, size: int) -> str:
        return b" ".join(self.data[self.start[first]:self.end[first + size - 1]].tobytes().lower().split()).decode()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, _Words]]:
    """The words of the texts in blocks, each with its texts' languages. Long texts are cut at breaks."""
    for batch in batches:
        data, offsets = text_bytes(pc.fill_null(batch["text"].cast(pa.large_string()), ""))
        salts, at = batch["salt"].to_numpy().view(np.uint64), 0
        while at < len(data):
            end = int(offsets[np.searchsorted(offsets, at + _BLOCK, "right") - 1])
            if end <= at:
                end = int(offsets[np.searchsorted(offsets, at, "right")])
                found = _BREAK.search(data, at + _BLOCK, end)
                end = found.end() if found else end
            first, last = int(np.searchsorted(offsets, at, "right")) - 1, int(np.searchsorted(offsets, end))
            yield batch["lang"][first:last], _Words(data[at:end], np.maximum(offsets[first:last] - at, 0), salts[first:last])
            at = end


def _counted(texts: DataFrame, sizes: list[int], shorter: Marks | None, least: int) -> DataFrame:
    """(key, f) of the phrases of these sizes that occur ``least`` times or more.

    With ``shorter``, only phrases whose parts one word shorter are marked there are counted.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for _, words in _blocks(batches):
            for size in sizes:
                first, keys = words.phrases(size)
                if shorter is not None:
                    part, hashes = words.phrases(size - 1)
                    known = np.zeros(len(words.piece) + 1, bool)
                    known[part[shorter.hold(hashes)]] = True
                    keys = keys[known[first] & known[first + 1]]
                waiting.append(keys)
                n += len(keys)
            if n > _WAITING:
                yield from _counts(waiting)
                n = 0
        yield from _counts(waiting)

    return stored(texts.mapInArrow(of, "key long, f long").groupBy("key").agg(F.sum("f").alias("f")).filter(F.col("f") >= least))


def _counts(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    keys = np.concatenate([np.zeros(0, np.int64), *waiting])
    waiting.clear()
    keys.sort()
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    keys, f = keys[start], np.diff(np.append(start, len(keys)))
    for at in range(0, len(keys), _ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c[at:at + _ROWS]) for c in (keys, f)], ["key", "f"])


def _spelt(texts: DataFrame, frequent: Marks, longest: int) -> DataFrame:
    """(key, lang, phrase, size) of the marked phrases, and rows without a phrase whose ``n`` counts a language's words."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(_SPELT, np.int64)
        for langs, words in _blocks(batches):
            n = np.bincount(words.row, minlength=len(langs))
            yield _names(pa.nulls(len(n)), langs, pa.nulls(len(n)), np.zeros(len(n)), n)
            for size in range(1, longest + 1):
                first, keys = words.phrases(size)
                new = done[keys & (_SPELT - 1)] != keys
                first, keys = first[new], keys[new]
                new = frequent.hold(keys)
                keys, once = np.unique(keys[new], return_index=True)
                first = first[new][once]
                done[keys & (_SPELT - 1)] = keys
                yield _names(keys, langs.take(pa.array(words.row[first])), [words.spelt(i, size) for i in first.tolist()],
                             np.full(len(keys), size), np.zeros(len(keys)))

    return stored(texts.mapInArrow(of, "key long, lang string, phrase string, size int, n long")
                  .groupBy("key", "lang", "phrase", "size").agg(F.sum("n").alias("n")))


def _names(key, lang, phrase, size, n) -> pa.RecordBatch:
    columns = [pa.array(key, pa.int64()), lang.cast(pa.string()), pa.array(phrase, pa.string()),
               pa.array(size.astype(np.int32)), pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["key", "lang", "phrase", "size", "n"])


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = FREQUENT,
                  longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, f) of each phrase that occurs ``least`` times or more, and (lang, n) of all words."""
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    texts = texts.withColumn("salt", F.xxhash64("lang"))
    found = _counted(texts, [1, 2], None, least)
    every = [found]
    for size in range(3, longest + 1):
        found = _counted(texts, [size], marked(found, "key", SENT), least)
        every.append(found)
    frequent = reduce(DataFrame.union, every)
    names = _spelt(texts, marked(frequent, "key", SENT), longest)
    table = stored(frequent.join(names.filter("phrase is not null"), "key").select("lang", "phrase", "size", "f"))
    return table, names.filter("phrase is null and n > 0").select("lang", "n")


def _part(first, size):
    """The phrase made of ``size`` words from word ``first`` on, counted from 1."""
    return F.array_join(F.slice("words", first, size), " ")


def scored(counts: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, l, r, score) for each phrase of two words or more.

    ``l`` and ``r`` count the parts on both sides of the phrase's weakest cut,
    where ``score``, the share of a in l + r on a scale to 1,000,000, is least.
    """
    phrases = counts.filter("size > 1").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "size", "a", "k", _part(F.lit(1), F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for part, name in ("first", "l"), ("rest", "r"):
        known = counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
        cuts = cuts.join(known, ["lang", part])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000BD) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "size", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def _covered(counts: DataFrame, percent: int) -> DataFrame:
    """The phrases (lang, phrase) most of whose occurrences lie in one longer phrase."""
    longer = counts.filter("size > 2").withColumn("words", F.split("phrase", " "))
    inner = longer.withColumn("n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n") + 1)))
    most = (inner.select("lang", _part(F.col("k"), F.col("n")).alias("phrase"), F.col("f").alias("longer"))
            .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return (most.join(counts, ["lang", "phrase"])
            .filter(F.expr(f"100BD * longer >= {percent}BD * f")).select("lang", "phrase"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = FREQUENT,
                 longest: int = LONGEST, percent: int = COVERED, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``n`` counts all words of the language. Phrases rank by score, then by
    their count ``a``, both descending, then by their bytes.
    """
    counts, total = phrase_counts(docs, text_col, lang_col, least, longest)
    phrases = scored(counts).join(_covered(counts, percent), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shard = F.pmod(F.xxhash64("phrase"), F.lit(_SHARDS))
    for keys in ["lang", shard], ["lang"]:
        ranked = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        phrases = ranked.filter(F.col("rank") <= best)
    return phrases.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
