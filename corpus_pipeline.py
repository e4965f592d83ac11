"""From raw documents to packed training sequences.

``run(spark, folder)`` takes the table ``documents`` of a folder through five stages. Each stage gets what
the one before it left, written as Parquet and read again, so a failed run resumes from whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.llm import line_dedup, near_duplicates, packing, secret_scan, toxicity
from eventyard.llm.components import stored
from eventyard.session import configure, run_dir


def _measured(documents: DataFrame, changed: Column) -> DataFrame:
    """Documents with the length of the changed texts brought up to date."""
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return documents.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is under 0.7; one label in three is kept back for measuring."""
    labels = configure(spark).read.parquet(f"{sf_dir}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = toxicity.train(docs.where(fold != 1), labels.where(fold != 1))
    return docs.withColumn("_score", toxicity.score(spark, F.col("text"), model)).where("_score < 0.7").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those that had nothing else go."""
    left = line_dedup.remove_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    return _measured(left, F.col("n_removed") > 0).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows that repeat both id and text are one document and leave one row.
    """
    groups = near_duplicates.near_duplicates(docs, percent=80)
    left = docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    # Only rows whose id occurs again are compared, which spares the other texts a shuffle.
    again = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(again, "doc_id", "left_anti").unionByName(repeated).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    model = secret_scan.train(secret_scan.labelled_strings(docs))
    found = secret_scan.find_secrets(docs, model, spans="_spans")
    masked = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("_spans")))
    return _measured(masked, F.size("_spans") > 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2,048."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    root = run_dir(configure(spark), "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{root}/{name}")
    return docs
