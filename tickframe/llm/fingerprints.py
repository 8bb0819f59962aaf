"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its words, each weighted by how often it stands
there. For each sample, random numbers that depend on the word alone (r and c
from a Gamma(2, 1) distribution, b uniform) turn the word's weight S into

    t = floor(ln S / r + b),   value = c * exp(-r * (t - b + 1))

and the word with the smallest value is the sample. Two texts draw the same
sample with the probability of their generalised Jaccard similarity: the sum
of the smaller weights over the sum of the larger ones. A value belongs to one
word and one t, so equal smallest values stand for equal samples.

For a weight of one, t is 0 and the value c * exp(-r * (1 - b)) is an
exponential number. So a uniform number u is drawn for it, which stands for
the value -ln(1 - u), and words of weight one are compared by u alone. For the
others, exp(-r * b) is uniform too, and exp(-r * (1 - b)) is the share of the
value in the sum of two exponential numbers.

Everything is built-in column functions. Missing, empty and blank texts have
no words; all their samples are empty, and they are fully alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 48
TOGETHER = 4                     # samples drawn in one pass over a word


def _uniform(bits: Column, n: int) -> Column:
    """A number between 0 and 1 from ``n`` random bits."""
    return (bits + 0.5) * 2.0 ** -n


def _value(hash_: Column, log_weight: Column) -> Column:
    """The value of a word in the sample that the hash belongs to, as 1 - exp(-value)."""
    u = _uniform(F.shiftrightunsigned(hash_, 12), 52)
    more = F.xxhash64(hash_)
    offset = -F.ln(_uniform(more.bitwiseAND(F.lit(0xFFFFFFFF)), 32))         # r * b
    r = offset + F.log1p(F.ln(_uniform(F.shiftrightunsigned(more, 32), 32)) / F.log1p(-u))
    room = log_weight + offset                                               # r * t is its whole part, in steps of r
    return F.when(log_weight == 0, u).otherwise(1 - F.pow(1 - u, F.exp(room % r - room)))


def word_weights(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per distinct word of each row, as its hash ``word`` and its ``weight``.

    A row without words has one with the word NULL.

    The hashes are sorted within the row, so equal words stand together, and the
    distance between the last ones of two neighbouring words is the exact count
    of the second. Nothing is shuffled.
    """
    others = [c for c in texts.columns if c != text_col]
    words = F.split(F.lower(text_col), r"\s+")
    hashes = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))
    sorted_ = texts.select(*others, hashes.alias("_all"))
    ends = F.filter(F.sequence(F.lit(1), F.size("_all")),
                    lambda n: ~F.get("_all", n).eqNullSafe(F.get("_all", n - 1)))
    ended = sorted_.select(*others, "_all", F.when(F.col("_all").isNotNull(), ends).alias("_ends"))
    counted = F.transform("_ends", lambda end, k: F.struct(
        F.get("_all", end - 1).alias("word"), (end - F.coalesce(F.get("_ends", k - 1), F.lit(0))).alias("weight")))
    each = ended.select(*others, F.explode_outer(counted).alias("_each"))
    word = F.col("_each.word")
    return each.select(*others, F.when(word != F.xxhash64(F.lit("")), word).alias("word"),
                       F.coalesce("_each.weight", F.lit(1)).cast("double").alias("weight"))


def samples(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per distinct ``keys``, with the array ``samples`` of 16-bit marks.

    Rows with equal keys count as one text.
    """
    words = word_weights(texts.select(*keys, text_col), text_col)
    drawn = words.select(*keys, F.ln("weight").alias("size"), "word",
                         F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - TOGETHER), F.lit(TOGETHER))).alias("first"))
    hashes = [F.when(F.col("word").isNotNull(), F.xxhash64("word", F.col("first") + k)) for k in range(TOGETHER)]
    found = drawn.groupBy(*keys, "first").agg(*[
        F.min(_value(h, F.col("size")).cast("float")).alias(f"m{k}") for k, h in enumerate(hashes)])
    marks = F.array(*[F.coalesce(F.when(F.col(f"m{k}").isNotNull(), F.xxhash64(f"m{k}")).bitwiseAND(F.lit(0xFFFF)),
                                 F.lit(0)).cast("int") for k in range(TOGETHER)])
    parts = found.select(*keys, F.struct("first", marks.alias("marks")).alias("part"))
    return parts.groupBy(*keys).agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        *keys, F.flatten(F.col("parts.marks")).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples, which estimates the generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(SAMPLES))


def as_text(samples_: Column) -> Column:
    """The samples as one hexadecimal string."""
    return F.lower(F.array_join(F.transform(samples_, lambda m: F.lpad(F.hex(m), 4, "0")), ""))
