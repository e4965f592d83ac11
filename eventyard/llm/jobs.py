"""Ready-to-run jobs over a folder of exported tables, with standard parameters.

Each takes (spark, folder) and works on whole tables: ``documents`` (doc_id, text), ``labels``,
``embeddings`` and ``conversations``. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.llm import byte_bpe, decontamination, language_model, line_dedup, near_duplicates, packing, secret_scan, toxicity, vector_duplicates, vector_search
from eventyard.session import configure


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in: the CRC-32 of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again: counts and digests of both."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    ids = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    both = ids.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2,048: one row for each piece."""
    return packing.pack_texts(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds in three."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents.where(_fold(3) != 1), _table(spark, folder, "labels").where(_fold(3) != 1))
    scored = documents.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.score(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)


def find_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of the same label with a cosine of 0.98 or more."""
    return vector_duplicates.vector_duplicates(_table(spark, folder, "embeddings"), least=0.98)


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    return vector_search.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from nine folds in ten."""
    documents = _table(spark, folder, "documents")
    scored = language_model.score_texts(documents, _fold(10) != 0, _tokenizer("piece_bpe_32k.model"))
    return scored.withColumn("held_out", F.coalesce(_fold(10) == 0, F.lit(True)))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places of those with a known form, and places of all."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_strings(documents))
    spans = secret_scan.find_secrets(documents, model).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id",
        *(count(kind) for kind, _, _ in secret_scan.BASE),
        F.sha2(secret_scan.span_text(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"),
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, word for word or nearly so."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in passages of ten words of benchmark items, and these items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, _table(spark, folder, "benchmark"), size=10)
    return found.select(
        "doc_id",
        F.col("found.words").alias("n_words"),
        F.col("found.hits").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.hits") > 0).alias("contaminated"),
        "found.spans",
    )
