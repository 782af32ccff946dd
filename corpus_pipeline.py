"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the stage before kept and returns documents of the same
columns; the last returns the packed sequences. ``run`` stores every stage's result below the
session's shared folder, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import numbered, stage
from orderlens.llm import decontaminate, packing, quality, simhash, toxicity
from orderlens.llm.jobs import GOOD_QUALITY, SEQUENCE_CHARS, TOXIC, fold, table

ROW = "row number"  # tells documents apart whose ids repeat or are missing


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it never learns from the held-out fold."""
    labels = table(spark, sf_dir, "labels").filter(fold(5) != 0)
    net = quality.quality_model(table(spark, sf_dir, "documents"), labels)
    return docs.filter(quality.quality_score(net, "text") >= GOOD_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects; it never learns from the held-out fold."""
    labels = table(spark, sf_dir, "labels").filter(fold(3) != 1)
    model = toxicity.toxicity_model(table(spark, sf_dir, "documents"), labels)
    scored = toxicity.with_toxicity(docs, model, "toxicity score")
    return scored.filter(F.col("toxicity score") < TOXIC).drop("toxicity score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Of rows with the same id the first is kept, and one without an id only if no other has one.
    """
    rows = numbered(docs, ROW)
    found = simhash.near_duplicates(
        rows.select(F.col(ROW).alias("doc_id"), F.col("doc_id").alias("own_id"), "text"),
        carried=("own_id",))
    first = F.min(F.struct(F.col("own_id").isNull(), "own_id", F.col("doc_id").alias("row")))
    kept = found.groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts; drop documents with no other words."""
    found = decontaminate.with_leaks(docs, table(spark, sf_dir, "benchmark"), "benchmark leaks")
    leaks = "benchmark leaks"
    left = found.filter((F.size(F.col(leaks)["spans"]) == 0) |
                        (decontaminate.hit_words(leaks) < F.col(leaks)["n_words"]))
    text = decontaminate.without_spans("text", leaks)
    length = F.when(F.size(F.col(leaks)["spans"]) > 0,
                    F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("text", text).withColumn("n_chars", length).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences: one row per piece, with its text and place."""
    rows = numbered(docs.select("doc_id", "text", "source"), ROW)
    places = packing.pack(rows, F.char_length("text"), SEQUENCE_CHARS, key=ROW)
    return packing.sequences(rows, places, key=ROW).drop(ROW)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
