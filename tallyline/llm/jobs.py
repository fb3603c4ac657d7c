"""Jobs on a folder of tables: each takes a Spark session and the folder and returns a DataFrame.

The folder holds ``documents(doc_id, text, lang)``, ``labels(doc_id, quality)``, ``benchmark(item_id,
text)``, ``pages(page_id, url, html)`` and ``embeddings(vec_id, embedding)`` as Parquet.  Tokenizer files
are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    quality_rules,
    repeated_lines,
    secret_scan,
    token_counts,
    token_packing,
    url_trust,
    vector_forest,
    whitening,
)
from tallyline.sources.tables import read_table

TOKEN_LIMIT = 512
NEIGHBOURS = 20


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(parts: int) -> Column:
    """A document's part of ``parts`` by its id, which tells learned from held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 4096 tokens."""
    return token_packing.packed_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_trust.judged(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return vector_forest.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    known = language_id.learned(docs.where(remainder(5) != 0))
    return language_id.languages(docs, known).select("doc_id", (remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more."""
    return decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 512 tokens."""
    counts = token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the plain ones, and the places of all."""
    found = secret_scan.secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, secret_scan.KINDS))
        ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.array_position(kinds, x["kind"]).alias("nth"), x["end"].alias("end"), x["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(listed(F.col("found")), 256).alias("base_sha256"), listed(F.concat("found", "encoded")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from two thirds of the labelled documents."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality_rules.scored(docs, labels.where(remainder(3) != 1).select("doc_id", F.col("quality").alias("label"))).select(
        "doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and known licence statements in every document."""
    found = license_scan.license_mentions(read_table(spark, folder, "documents"))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    starts = F.transform("phrases", lambda x: x["word"])
    both = F.concat(F.transform("phrases", lambda x: x["label"]), F.transform("statements", lambda x: x["label"]))
    best = F.greatest(F.coalesce(F.array_max(F.transform("statements", lambda x: x["coverage"])), F.lit(0.0)), (F.size("phrases") > 0).cast("double"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), F.array_join(F.array_sort(F.array_distinct(both)), ",").alias("labels"), best.alias("score"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them other documents repeat, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates on the four directions of largest spread, scaled to variance one."""
    return whitening.whitened_vectors(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
