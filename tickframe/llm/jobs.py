"""Corpus jobs over a folder of tables: ``(spark, tables) -> DataFrame``.

``tables`` holds ``documents``, ``labels``, ``benchmark`` and ``pages``, each a
``<name>.parquet`` file or directory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import bpe, collocations, decontaminate, jaccard, licenses, lines, pii, quality, simhash, toxicity, warc
from tickframe.llm.staging import shared_folder

VOCABULARY = "word_bpe_49k.json"
FOLDS = 5


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(doc_id="doc_id"):
    """Whether a document is in the fifth kept back from fitting."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(FOLDS)) == 0


def vocabulary_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def toxicity_model(spark: SparkSession, docs: DataFrame, tables: str) -> toxicity.Model:
    """The toxicity model fitted to the documents that are not held out."""
    return toxicity.fit(docs.filter(~held_out()), _read(spark, tables, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its toxicity score, and 1 where that reaches the threshold."""
    docs = _read(spark, tables, "documents")
    score = toxicity.score(toxicity_model(spark, docs, tables), F.col("text"))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its quality score, and 1 where that reaches the threshold."""
    docs = _read(spark, tables, "documents")
    model = quality.fit(docs, _read(spark, tables, "labels").filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality.score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the runs of lines that stand earlier in the corpus."""
    docs = _read(spark, tables, "documents")
    return lines.without_repeats(docs.select("doc_id", "text", F.length("text").alias("n_chars_before")))


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the decoded text."""
    code = bpe.encoded(F.col("text"), vocabulary_path())
    return (_read(spark, tables, "documents").select("doc_id", code.alias("code"))
            .select("doc_id", (F.length("code.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("code.ids", 256).alias("ids_sha256"),
                    F.sha2("code.decoded", 256).alias("decoded_sha256")))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items found in documents, with their scores."""
    return decontaminate.contaminated(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id of its group."""
    found = simhash.groups(_read(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def overlapping_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many word shingles it has, and the smallest id of its group of near copies."""
    return jaccard.groups(_read(spark, tables, "documents"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: counts of personal data by kind, all spans, and a digest of those with a fixed form."""
    found = pii.summary(_read(spark, tables, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in pii.KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the licences that it names."""
    return _read(spark, tables, "documents").select("doc_id", licenses.licenses(F.col("text")).alias("licenses"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages into web archives, read these back, and tell each record's payload and type."""
    folder = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    found = warc.read(warc.write(_read(spark, tables, "pages"), folder), folder)
    return found.select("page_id", F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                        F.col("type").alias("record_type"), "refers_to")


def phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Per language: the phrases whose words most often stand together, with their counts and scores."""
    return collocations.collocations(_read(spark, tables, "documents"))
