"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes every stage's result to the
shared checkpoint folder and reads it back, so a lost executor never costs more than the current stage.

Texts pass between Spark and Python in batches of a few megabytes, since a fixed number of long texts could
take any amount of a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import decontamination, language_id, near_duplicates, secret_scan, token_packing
from tallyline.llm.jobs import tokenizer_file
from tallyline.sources.tables import read_table, shared_folder, stored

#: A text goes if no language holds this share of its letter sequences.
LEAST_LANGUAGE_SCORE = 0.5
#: Column that numbers the rows within a stage.
ROW = "_row"
#: Each task holds several batches of texts at once, in the executor and in its Python worker.
BATCH_BYTES = "2m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with batches of ``BATCH_BYTES``, unless the session has a size of its own.

    The size is read when the stage's rows are computed, so it stays set in the session.
    """

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return bounded


@in_small_batches
def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in none of the languages that the corpus names."""
    return language_id.recognised(docs, language_id.learned(docs), LEAST_LANGUAGE_SCORE)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number of its own for every row, since ids may be repeated or NULL."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), shared_folder(spark, "numbered"))


@in_small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, the one with the smallest id; NULL comes last."""
    rows = numbered(spark, docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
    members = stored(members, shared_folder(spark, "members"))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"), F.count("*").alias("n"))
    others = members.join(first.where("n > 1"), "component_id").where(F.col(ROW) != F.col(f"first.{ROW}"))
    # Far fewer rows go than stay, so the texts seldom have to be shuffled to leave these out.
    copies = stored(others.select(ROW), shared_folder(spark, "copies"))
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


@in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more."""
    rows = numbered(spark, docs)
    found = decontamination.leaks(rows.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaked = stored(found.select(F.col("doc_id").alias(ROW)).distinct(), shared_folder(spark, "leaked"))
    return rows.join(leaked, ROW, "left_anti").select(docs.columns)


@in_small_batches
def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return secret_scan.without_secrets(docs)


@in_small_batches
def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return token_packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language_id", in_known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("secret_scan", without_secrets),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; the session's settings are as before afterwards."""
    docs, folder = read_table(spark, sf_dir, "documents"), shared_folder(spark, "corpus")
    before = spark.conf.get(BATCH_SETTING, None)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), f"{folder}/{name}")
    finally:
        if before is None:
            spark.conf.unset(BATCH_SETTING)
    return docs
