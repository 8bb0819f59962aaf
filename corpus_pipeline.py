"""Cleans a document table for language-model training, stage by stage.

Each stage takes (spark, docs, tables), ``tables`` being the folder that also
holds ``labels`` and ``benchmark``, and returns the documents it keeps. Every
stage is written out before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import bpe, decontaminate, jobs, lines, simhash, toxicity
from tickframe.llm.staging import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, docs, tables))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without lines that an earlier one holds; ``n_chars`` follows the text."""
    kept = lines.without_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's token ids, as little-endian 32-bit integers, and the text they decode to."""
    code = bpe.encoded(F.col("text"), jobs.vocabulary_path())
    return (docs.select("doc_id", "lang", "source", code.alias("code"))
            .select("doc_id", "lang", "source", (F.length("code.ids") / 4).cast("long").alias("n_tokens"),
                    F.col("code.ids").alias("ids"), F.col("code.decoded").alias("decoded")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each stage's output lies in the checkpoint folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
