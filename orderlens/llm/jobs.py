"""Runnable jobs over a folder of tables: ``documents``, ``labels`` and ``benchmark``.

Every job takes ``(spark, folder)`` and covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import join_path, new_run_dir, stage
from orderlens.llm import (
    copies,
    decontaminate,
    packing,
    quality,
    sharding,
    simhash,
    tokenfiles,
    tokens,
    toxicity,
)

GOOD_QUALITY = 0.3      # documents scored lower are of poor quality
TOXIC = 0.7             # documents scored at least this are toxic
SEQUENCE_CHARS = 16384  # length of a training sequence in code points
CONTEXT_TOKENS = 512
SHARDS = 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def fold(folds: int) -> Column:
    """A document's fold for held-out judgement, from the checksum of its id."""
    return F.expr(f"crc32(cast(doc_id as string)) % {folds}")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of five is held out from fitting."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    net = quality.quality_model(docs, labels.filter(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"),
                         quality.quality_score(net, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one fold of three is held out from fitting."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.toxicity_model(docs, labels.filter(fold(3) != 1))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=3)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts; white space does not count."""
    return copies.exact_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark: words hit and items found."""
    found = decontaminate.with_leaks(table(spark, folder, "documents").select("doc_id", "text"),
                                     table(spark, folder, "benchmark"))
    items = F.col("leaks")["items"]
    return found.select(
        "doc_id", F.col("leaks")["n_words"].alias("n_words"),
        decontaminate.hit_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size(F.col("leaks")["spans"]) > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document, or of each piece of a long one, in the training sequences.

    Near-duplicates never share a sequence. They are found by row number, so documents without an
    id or with the same one are told apart.
    """
    rows = table(spark, folder, "documents").select(
        F.monotonically_increasing_id().alias("doc_id"), F.col("doc_id").alias("own_id"), "text",
        "source", F.char_length("text").alias("size"))
    found = simhash.near_duplicates(rows, carried=("own_id", "source", "size"))
    docs = stage(found.select(F.col("own_id").alias("doc_id"), F.col("doc_id").alias("row"), "source",
                              "size", "component_id"), "clusters")
    return packing.pack(docs, F.col("size"), SEQUENCE_CHARS, cluster=F.col("component_id"),
                        key="row").drop("row")


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.token_count("text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document among 16 of equal weight, its place there, and its shard if there
    were 17."""
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of("doc_id", [1.0] * SHARDS).alias("shard"))
    return sharding.with_slots(docs, "shard", "doc_id").withColumn(
        "grown_shard", sharding.shard_of("doc_id", [1.0] * (SHARDS + 1)))


def token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files below the shared folder, and what they say when read."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = new_run_dir(spark, "token-files")
    tokenfiles.write_tokens(table(spark, folder, "documents"), target, path)
    return tokenfiles.read_tokens(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
