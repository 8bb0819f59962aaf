"""Classifiers by held-out accuracy, and the whole cleaning pipeline, on made-up documents."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tickframe.llm import quality, toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in ("a", "e", "io", "u") for c in ("ren", "lo", "mas", "ti", "ver")]
INSULTS = [f"vile{i}" for i in range(12)]            # made up: words that only toxic texts hold


def _text(pick: random.Random, n: int, toxic: bool = False) -> str:
    words = [pick.choice(INSULTS if toxic and pick.random() < 0.2 else WORDS) for _ in range(n)]
    return " ".join(w + ("." if i % 11 == 10 else "") for i, w in enumerate(words))


def _accuracy(scored, threshold: float) -> float:
    right = F.avg(((F.col("score") >= threshold) == (F.col("label") == 1)).cast("double"))
    return scored.agg(right).first()[0]


def test_toxic_texts_are_told_apart_from_few_labels(spark):
    pick = random.Random(1)
    rows = [(i, _text(pick, 60, i % 8 == 0), int(i % 8 == 0)) for i in range(1600)]
    docs = spark.createDataFrame(rows + [(9000, None, 0), (9001, "", 0)], "doc_id long, text string, label int")
    labels = docs.where("doc_id < 800").select("doc_id", F.col("label").alias("toxic"), F.lit(1).alias("quality"))
    model = toxicity.fit(docs.select("doc_id", "text"), labels)
    held = docs.where("doc_id >= 800").withColumn("score", toxicity.score(model, F.col("text")))
    assert _accuracy(held, toxicity.THRESHOLD) > 0.95
    assert held.where("score < 0 or score > 1 or score is null").isEmpty()


def test_one_insult_is_enough_in_a_less_common_language():
    pick = random.Random(1)

    def text(i: int) -> str:
        words = [pick.choice(WORDS) for _ in range(60)]
        if i % 8 == 0:
            words[pick.randrange(60)] = pick.choice(INSULTS)
        return " ".join(w[::-1] if i % 40 < 8 else w for w in words)         # made up: a fifth is spelled backwards

    texts, rows = pa.array([text(i) for i in range(4000)]), np.arange(4000)
    toxic, rare = rows % 8 == 0, rows % 40 < 8
    model = toxicity.fit_texts(texts[:2000].filter(pa.array(toxic[:2000])), texts[:2000], 1 / 8)
    found = model.score(texts) >= toxicity.THRESHOLD
    held = rows >= 2000
    assert found[held & toxic & rare].mean() > 0.6 and found[held & toxic].mean() > 0.9
    assert found[held & ~toxic].mean() < 0.01


def test_junk_is_told_apart_from_prose(spark):
    pick = random.Random(2)

    def junk() -> str:
        return " ".join(pick.choice(["###", "$$$", "CLICK", "HERE", "!!!", pick.choice(WORDS).upper()]) for _ in range(50))

    rows = [(i, junk() if i % 4 == 0 else _text(pick, 50), int(i % 4 != 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows + [(9000, None, 0), (9001, "", 0)], "doc_id long, text string, label int")
    labels = docs.where("doc_id < 600").select("doc_id", F.col("label").alias("quality"), F.lit(0).alias("toxic"))
    model = quality.fit(docs.select("doc_id", "text"), labels)
    held = docs.where("doc_id between 600 and 8000").withColumn("score", quality.score(model, F.col("text")))
    assert _accuracy(held, quality.THRESHOLD) > 0.95


def test_pipeline_cleans_and_encodes_documents(spark):
    pick = random.Random(3)
    texts = {i: _text(pick, 80, i % 8 == 0) for i in range(800)}
    items = [_text(pick, 40) for _ in range(5)]
    passage = "\n".join(_text(pick, 30) for _ in range(2))
    clean = [i for i in texts if i % 8]
    copy, leak, first, later = clean[-1], clean[-2], clean[-4], clean[-3]
    texts[copy] = texts[clean[0]]
    texts[leak] += "\n" + items[2]
    texts[first] += "\n" + passage
    texts[later] += "\n" + passage
    folder = tempfile.mkdtemp(prefix="tables-")
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality", "int(doc_id % 8 = 0) as toxic").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert (copy not in kept or not kept[copy].n_tokens) and leak not in kept and len(set(clean) - set(kept)) <= 6
    assert sum(i in kept for i in texts if i % 8 == 0) <= 5
    assert kept[later].n_tokens < kept[first].n_tokens - 50          # the later copy of the passage is gone
