"""Memory that the corpus operators take beside their input, over made-up texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickframe.llm import lines, toxicity
from tickframe.llm.staging import marked


def _peak(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_repeated_lines_do_not_gather_in_the_driver(spark):
    line = F.expr("array_join(transform(sequence(1, 33), k -> hex(xxhash64(id % 40000, k))), ' ')")
    docs = spark.range(80_000).select(F.col("id").alias("doc_id"), line.alias("text"))
    arrow = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(arrow)
    spark.conf.set(arrow, "false")           # as in a session with default settings
    try:
        assert _peak(lambda: lines.repeated_runs(docs)) < 3_000_000
    finally:
        spark.conf.set(arrow, before)


def test_marks_hold_every_hash_within_their_limit(spark):
    table = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    keys = table.toArrow()["key"].to_numpy()
    others = spark.range(20_000, 40_000).select(F.xxhash64("id").alias("key")).toArrow()["key"].to_numpy()
    for limit, most in (1 << 28, 0.03), (1 << 12, 1):
        marks = marked(table, "key", limit)
        assert marks.hold(keys).all() and marks.hold(others).mean() <= most and 64 * len(marks.bits) <= limit
    assert not marked(table.limit(0), "key", 1 << 28).hold(keys).any()


def test_scoring_takes_memory_for_a_block_of_texts_only():
    words = np.random.default_rng(5).integers(0, 1 << 40, (4000, 300)).astype(str)
    texts = pa.array([" ".join(w) for w in words])
    model = toxicity.Model(np.zeros(1 << toxicity.BITS, np.float32), 0.0)
    model.score(texts[:10])
    assert _peak(lambda: model.score(texts)) < 100_000_000
