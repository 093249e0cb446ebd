"""The operators as jobs over the tables of one data folder.

Each job takes ``(spark, data_dir)``, reads its whole table and returns one
row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (bpe, divergence, language_model, lines, mixing, quality, search, secret_scan, sharding, simhash,
                         token_counts, toxicity, vectors)

#: Tokens that a training window holds.
WINDOW = 2048


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents(spark, data_dir).select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"),
                                              F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(sized, "doc_id", 16, text="text").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of 1.5 epochs with source weights 3, 1, 2 takes each document."""
    mixed = mixing.mix_sources(documents(spark, data_dir).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies")


def clean_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that more than a twentieth of their source's documents share."""
    return lines.drop_boilerplate_lines(documents(spark, data_dir), "source").select(
        "doc_id", "source", "text", F.col("dropped_lines").cast("long").alias("dropped_lines"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from labelled rows outside the held-out fifth."""
    docs = documents(spark, data_dir)
    model = toxicity.learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encode_texts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return bpe.digest_documents(documents(spark, data_dir), ranks)


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_documents(documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether line-first cleaning keeps it."""
    judged = quality.clean_lines(quality.text_statistics(documents(spark, data_dir)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("kept")).alias("kept"), "lost")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.labelled_strings(docs))).select("doc_id", "secrets")
    counts = [secret_scan.count_kind(F.col("secrets"), k).alias(f"n_{name}")
              for k, (name, *_) in enumerate(secret_scan.PATTERNS)]
    base = secret_scan.span_text(F.filter("secrets", lambda x: x["kind"] < 3))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("secrets")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links at cosine 0.9 or more between all embeddings, and their groups."""
    linked = vectors.link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most in their words."""
    return search.best_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words are from the other sources and from the language as a whole."""
    return divergence.diverging_sources(documents(spark, data_dir))


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document and whether it exceeds a training window."""
    spec = token_counts.read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    total = token_counts.total_tokens(F.col("counts"))
    return token_counts.prefix_counts(documents(spark, data_dir), spec).select(
        "doc_id", "n_bytes", total.alias("n_tokens"), (total > WINDOW).alias("over_limit"))
