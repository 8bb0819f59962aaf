"""Finds benchmark items inside training texts.

The benchmark is indexed once: every word of its items has a posting list of
(item, BM25 weight), cut into blocks that know their largest weight. Weights
are divided by the item's own total, so an item that a passage holds whole
scores 1. Every training text is cut into overlapping passages twice as long
as the longest item, and each passage is a query for all items that score at
least ``THRESHOLD``. Blocks whose largest weights cannot add up to that are
skipped (block-max WAND). A hit is kept when the text around the passage
holds the item's question and its answer, each to at least ``OVERLAP``.

An item's answer is its last sentence, the rest its question; an item of one
sentence is all question. Overlap is the share of five-word shingles, or of
words for parts shorter than that. Missing and empty texts and items match
nothing, nor do items of fewer than five words; repeated items each match.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import tokens

THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE = 5                      # words
BLOCK = 4                        # items behind one largest weight
SHARD = 1024                     # items indexed together and sent to every task
K1, B = 1.2, 0.75                # the usual BM25 constants


def _words(texts: pa.Array):
    """Word hashes of each block of texts, the bounds of each text's part, and its first row."""
    for first, part in tokens.scan(texts):
        word = part.kind == tokens.WORD
        hashes = part.hashes(part.start[word], part.end[word])
        yield first, hashes, np.concatenate([[0], np.cumsum(word)])[part.rows]


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all five-word runs; of the words alone if there are fewer."""
    n = len(words) - SHINGLE + 1
    if n < 1:
        return tokens.distinct(words)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        total = tokens.mix(total + words[k:k + n])
    return tokens.distinct(total)


def _overlap(part: np.ndarray, around: np.ndarray) -> float:
    if not len(part):
        return 1.0
    there = _shingles(around) if len(part) >= SHINGLE else around
    return float(np.isin(_shingles(part), there).mean())


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class Index:
    """The inverted index of up to ``SHARD`` items given as (id, text)."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids, self.parts = [], []
        words: list[np.ndarray] = []
        for item, text in items:
            split = max((m.end() for m in re.finditer(r"[.!?]\s+(?=\S)", text.rstrip())), default=len(text))
            question, answer = (next(_words(pa.array([t])))[1] for t in (text[:split], text[split:]))
            if len(question) + len(answer) >= SHINGLE:
                self.ids.append(item)
                self.parts.append((question, answer))
                words.append(np.concatenate([question, answer]))
        self.size = len(words)
        if not self.size:
            return
        length = np.array([len(w) for w in words])
        self.half = int(length.max())
        self.vocabulary, term = np.unique(np.concatenate(words), return_inverse=True)
        item = np.repeat(np.arange(self.size), length)
        # Items with the same common words stand side by side, so that a block's largest weights stay low.
        common = np.argsort(-np.bincount(term))[:16]
        order = np.lexsort([np.isin(np.arange(self.size), item[term == t]) for t in common[::-1]])
        self.ids, self.parts = [self.ids[i] for i in order], [self.parts[i] for i in order]
        item, length = np.argsort(order)[item], length[order]
        keys, often = np.unique(term * self.size + item, return_counts=True)
        term, item = keys // self.size, keys % self.size     # postings: by term, then item
        df = np.bincount(term)
        weight = (np.log1p((self.size - df + 0.5) / (df + 0.5))[term] * often * (K1 + 1)
                  / (often + K1 * (1 - B + B * length[item] / length.mean())))
        self.item, self.weight = item, weight / np.bincount(item, weight)[item]
        self.first = np.concatenate([[0], np.cumsum(df)])
        # The largest weight of each term in each block; one more row, of zeros, for other words.
        self.largest = np.zeros((len(df) + 1, -(-self.size // BLOCK)), np.float32)
        np.maximum.at(self.largest, (term, item // BLOCK), self.weight)

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, its items as (id, score, question overlap, answer overlap)."""
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        if self.size:
            for first, words, bounds in _words(texts):
                for row, hit in self._search(words, bounds):
                    found[first + row].append(hit)
        return found

    def _search(self, words: np.ndarray, bounds: np.ndarray):
        # Half a passage is a cell; cell c and the next one of the same text make passage c.
        per_text = -(-np.diff(bounds) // self.half)
        cells = int(per_text.sum())
        if not cells:
            return
        text = np.repeat(np.arange(len(per_text)), per_text)
        start = bounds[text] + _spread(np.zeros(len(per_text), np.int64), per_text) * self.half
        term = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[term] == words)
        cell = np.searchsorted(start, known, "right") - 1
        width = len(self.vocabulary) + 1
        keys = tokens.distinct(np.concatenate([cell * width + term[known], np.arange(cells) * width + width - 1]))
        cell, term = keys // width, keys % width             # distinct terms; each cell has one at least
        bound = np.add.reduceat(self.largest[term], np.searchsorted(cell, np.arange(cells)), axis=0)
        joined = text[:-1] == text[1:]
        bound[:-1][joined] += bound[1:][joined]
        open_blocks = bound >= THRESHOLD                     # the others cannot hold a hit
        passages = np.flatnonzero(open_blocks.any(1))
        if not len(passages):
            return
        ends = np.searchsorted(cell, np.arange(cells + 1))
        last = passages + 1 + np.append(joined, False)[passages]
        counts = ends[last] - ends[passages]
        keys = tokens.distinct(np.repeat(np.arange(len(passages)), counts) * width + term[_spread(ends[passages], counts)])
        at, term = keys // width, keys % width
        at, term = at[term < width - 1], term[term < width - 1]
        counts = self.first[term + 1] - self.first[term]
        posting, at = _spread(self.first[term], counts), np.repeat(at, counts)
        item = self.item[posting]
        live = open_blocks[passages[at], item // BLOCK]
        score = np.bincount(at[live] * self.size + item[live], self.weight[posting[live]])
        best: dict[tuple[int, int], tuple] = {}
        for key in np.flatnonzero(score >= THRESHOLD).tolist():
            c, i = int(passages[key // self.size]), key % self.size
            row = int(text[c])
            around = words[max(bounds[row], start[c] - self.half):min(bounds[row + 1], start[c] + 3 * self.half)]
            question, answer = (_overlap(p, around) for p in self.parts[i])
            if min(question, answer) >= OVERLAP:
                best[row, i] = max(best.get((row, i), ()), (float(score[key]), question, answer))
        for (row, i), hit in best.items():
            yield row, (self.ids[i], *hit)


def indexes(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[Index]:
    """The items' indexes, each of at most about ``SHARD`` items. One pass over the texts serves one."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    shards = -(-items.count() // SHARD)
    part = F.pmod(F.xxhash64("id", "text"), F.lit(max(shards, 1)))
    return [Index([tuple(r) for r in items.filter(part == k).sort("id", "text").collect()]) for k in range(shards)]


_FIELDS = ("item", "score", "question", "answer")


def hits(index: Index, text: Column) -> Column:
    """The items found in a text: an array of (item, score, question, answer).

    ``item`` is the item's id as text.
    """
    kind = pa.list_(pa.struct([("item", pa.string()), *((n, pa.float64()) for n in _FIELDS[1:])]))

    @F.arrow_udf("array<struct<item: string, score: double, question: double, answer: double>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(_FIELDS, hit)) for hit in row] for row in index.search(texts)], kind)

    return search(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id") -> DataFrame:
    """One row (doc_id, item_id, score, question, answer) per document and item found in it."""
    id_type = benchmark.schema[item_col].dataType
    found = None
    for index in indexes(benchmark, item_col) or [Index([])]:
        part = docs.select(F.col(id_col).alias("doc_id"), F.explode(hits(index, F.col(text_col))).alias("hit"))
        found = found.union(part) if found else part
    return found.select("doc_id", F.col("hit.item").cast(id_type).alias("item_id"),
                        "hit.score", "hit.question", "hit.answer")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id") -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged."""
    for index in indexes(benchmark, item_col):
        docs = docs.filter(F.size(hits(index, F.col(text_col))) == 0)
    return docs
