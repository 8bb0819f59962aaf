"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Non-negative positive-unlabelled learning: the unlabelled texts hold a known
share of toxic ones (the class prior). The risk of calling toxic text clean
is therefore measured on the confirmed texts, and the risk on clean text is
the unlabelled risk minus the prior's part, held at zero or above.

A text's features are the hashes of its distinct words and of their
beginnings. Missing and empty texts have no features; their score is that of
the intercept, which lies near the class prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import tokens
from tickframe.llm.staging import bounded

BITS = 20                        # log2 of the number of weights
BEGINNINGS = (4, 5, 6)           # bytes of a word's beginning that are features too
MAX_POSITIVES = 3_000            # texts sampled for fitting
MAX_UNLABELLED = 6_000
MIN_TEXTS = 4                    # a feature in fewer sampled texts gets no weight
MIN_WEIGHT = 0.2                 # a feature with less after the first fit is left out of the second
THRESHOLD = 0.5


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Block by block, the distinct feature numbers of each text, and how many each text has."""
    for _, part in tokens.scan(texts):
        word = part.kind == tokens.WORD
        start, end, row = part.start[word], part.end[word], part.row_of_runs()[word]
        keys = [(row << BITS) | _slot(part.hashes(start, end))]
        for n in BEGINNINGS:
            long = end - start > n
            keys.append((row[long] << BITS) | _slot(part.hashes(start[long], start[long] + n) + np.uint64(n)))
        keys = tokens.distinct(np.concatenate(keys))
        yield keys & ((1 << BITS) - 1), np.bincount(keys >> BITS, minlength=len(part.rows) - 1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, and the bounds of each text's part."""
    found, counts = [np.zeros(0, np.int32)], []
    for at, sizes in _blocks(texts):
        found.append(at.astype(np.int32))
        counts.append(sizes)
    return np.concatenate(found), np.concatenate([[0], *counts]).cumsum()


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1)
    np.cumsum(values, dtype=np.float64, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class Model:
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        sums = [_sums(self.weights[at], np.append(0, sizes.cumsum())) for at, sizes in _blocks(texts)]
        return _sigmoid(self.intercept + np.concatenate([np.zeros(0), *sums]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _among(parts: list, used: np.ndarray, size: int) -> list:
    """The texts' features, of ``size`` possible ones, that are among ``used``, by their place there."""
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    kept = []
    for found, ends in parts:
        at = place[found]
        kept.append((at[at >= 0], np.append(0, (at >= 0).cumsum())[ends]))
    return kept


def fit_texts(positives: pa.Array, unlabelled: pa.Array, prior: float, rounds: int = 300,
              rate: float = 0.3, sparsity: float = 1e-3) -> Model:
    """Fit twice: with shrinkage to find the features that matter, then those alone with less of it.

    ``prior`` is the share of toxic texts among the unlabelled. The weights of
    the first fit are too small: they leave many toxic texts below the threshold.
    """
    if not len(positives) or not len(unlabelled):
        return Model(np.zeros(1 << BITS, np.float32), float(np.log(prior / (1 - prior))))
    parts = [features(positives), features(unlabelled)]
    used = np.flatnonzero(np.bincount(np.concatenate([p[0] for p in parts]), minlength=1 << BITS) >= MIN_TEXTS)
    parts = _among(parts, used, 1 << BITS)
    w, _ = _descend(parts, len(used), prior, rounds, rate, sparsity)
    strong = np.flatnonzero(np.abs(w) > MIN_WEIGHT)
    w, b = _descend(_among(parts, strong, len(used)), len(strong), prior, rounds, rate, 0.3 * sparsity)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used[strong]] = w
    return Model(weights, b)


def _descend(parts: list, n: int, prior: float, rounds: int, rate: float, sparsity: float) -> tuple[np.ndarray, float]:
    """``n`` weights and the intercept, by full-gradient steps with per-weight step sizes and shrinkage to zero.

    While the estimated risk on clean text is below zero, steps only undo that
    excess, so single steps swing; the result is the mean over the second half of them.
    """
    n_pos, n_all = (len(ends) - 1 for _, ends in parts)
    w, b = np.zeros(n), float(np.log(prior / (1 - prior)))
    seen, seen_b = np.full(n, 1e-8), 1e-8
    mean_w, mean_b, last = np.zeros(n), 0.0, rounds - rounds // 2
    for turn in range(rounds):
        pos, rest = (_sigmoid(b + _sums(w[at], ends)) for at, ends in parts)
        # Logistic risks: as toxic -log(p), as clean -log(1 - p).
        clean = -np.log1p(-np.minimum(rest, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(pos, 1 - 1e-9)).mean()
        if clean >= 0:
            g_pos, g_rest = (prior * (pos - 1) - prior * pos) / n_pos, rest / n_all
        else:
            g_pos, g_rest = prior * pos / n_pos, -rest / n_all
        g = sum(np.bincount(at, np.repeat(x, np.diff(ends)), n) for (at, ends), x in zip(parts, (g_pos, g_rest)))
        seen += g * g
        step = rate / np.sqrt(seen)
        w -= step * g
        w = np.sign(w) * np.maximum(np.abs(w) - step * sparsity, 0)
        g_b = g_pos.sum() + g_rest.sum()
        seen_b += g_b * g_b
        b -= rate / np.sqrt(seen_b) * g_b
        if turn >= rounds - last:
            mean_w, mean_b = mean_w + w / last, mean_b + b / last
    return mean_w, mean_b


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Model:
    """Fit to confirmed toxic documents and to documents taken without their labels.

    At most ``MAX_POSITIVES`` and ``MAX_UNLABELLED`` texts reach the driver.
    The class prior is the toxic share of all labelled documents.
    """
    marks = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic"))
    marked, toxic = marks.filter(F.col("_toxic").isin(0, 1)).agg(F.count("*"), F.sum("_toxic")).first()
    prior = ((toxic or 0) + 1) / (marked + 2)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    confirmed = bounded(marks.filter("_toxic = 1").select("_id"), "_id", MAX_POSITIVES)
    positives = texts.join(F.broadcast(confirmed), "_id", "left_semi").limit(2 * MAX_POSITIVES)
    return fit_texts(_column(positives), _column(bounded(texts, "_id", MAX_UNLABELLED)), prior)


def _column(texts: DataFrame) -> pa.Array:
    found = texts.select(F.xxhash64("_id").alias("_at"), "_text").toArrow().sort_by("_at")
    return found["_text"].cast(pa.large_string()).combine_chunks()


def score(model: Model, text: Column) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""

    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return toxic(text)


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The documents scored below the threshold, all columns unchanged."""
    return docs.filter(score(model, F.col(text_col)) < THRESHOLD)
