"""Text quality scores: logistic regression over hashed word n-grams.

The weights are learned online, one labelled text at a time, by
follow-the-regularised-leader updates, which keep most of them at exactly
zero. A text's score is a sparse dot product with its n-grams.

Words, and runs of other signs, count as the items of the n-grams: single
items, pairs, and repeats of one item. Each n-gram counts once per text and
texts are scaled to equal length. Missing and empty texts have none, and
score as the intercept alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import tokens
from tickframe.llm.staging import bounded

BITS = 20                        # log2 of the number of weights
MAX_LABELLED = 8_000             # texts sampled for fitting
THRESHOLD = 0.3
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_REPEATS = (1, 2)                # slots of "same item again", next to it or one further


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram numbers of each text, and the bounds of each text's part."""
    found, counts = [np.zeros(0, np.int64)], []
    for _, part in tokens.scan(texts, lower=False):
        row = part.row_of_runs()
        item = part.hashes(part.start, part.end)
        inner = row[1:] == row[:-1]
        pair = _slot(tokens.mix(item[:-1] * _PAIR + item[1:]))
        keys = [(row << BITS) | _slot(item), ((row[1:] << BITS) | pair)[inner]]
        for gap, slot in enumerate(_REPEATS, 1):
            again = (item[:-gap] == item[gap:]) & (row[:-gap] == row[gap:])
            keys.append((row[gap:][again] << BITS) | slot)
        keys = tokens.distinct(np.concatenate(keys))
        counts.append(np.bincount(keys >> BITS, minlength=len(part.rows) - 1))
        found.append(keys & ((1 << BITS) - 1))
    return np.concatenate(found), np.concatenate([[0], *counts]).cumsum()


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Model:
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        at, bounds = features(texts)
        total = np.concatenate([[0.0], np.cumsum(self.weights[at], dtype=np.float64)])
        n = np.maximum(np.diff(bounds), 1)
        return _sigmoid(self.intercept + (total[bounds[1:]] - total[bounds[:-1]]) / np.sqrt(n))


def fit_texts(texts: pa.Array, good: np.ndarray, passes: int = 3, alpha: float = 2.0,
              beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> Model:
    """Fit to texts marked 1 (good) or 0, in the given order, ``passes`` times."""
    at, bounds = features(texts)
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    share = (good.sum() + 1) / (len(good) + 2)
    b, seen_b = float(np.log(share / (1 - share))), 1.0

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for k, y in enumerate(good):
            i = at[bounds[k]:bounds[k + 1]]
            x = 1 / np.sqrt(max(len(i), 1))
            zi, ni = z[i], n[i]
            w = weights(zi, ni)
            error = _sigmoid(b + w.sum() * x) - y
            g = error * x
            z[i] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[i] = ni + g * g
            seen_b += error * error
            b -= 0.1 * error / np.sqrt(seen_b)
    return Model(weights(z, n).astype(np.float32), b)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", limit: int = MAX_LABELLED) -> Model:
    """Fit to the texts of at most ``limit`` labelled documents.

    Only that bounded sample reaches the driver. Labels other than 0 and 1
    are left out, and without any labelled text every score is one half.
    """
    marks = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_good"))
    marks = bounded(marks, "_id", limit)
    found = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
             .join(F.broadcast(marks), "_id").select(F.xxhash64("_id").alias("_at"), "_text", "_good")
             .limit(2 * limit).toArrow().sort_by("_at").combine_chunks())
    texts = found["_text"].cast(pa.large_string()).combine_chunks()
    return fit_texts(texts, found["_good"].to_numpy())


def score(model: Model, text: Column) -> Column:
    """The probability, from 0 to 1, that a text is good."""

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return good(text)
