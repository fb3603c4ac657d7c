"""Drop lines that many documents share, such as navigation, notices and signatures.

Lines are compared in a plain form: without white space at both ends and with A-Z in lower case.  The last
document holding a repeated line, by id, keeps it, so nothing vanishes from the corpus.

Only hashes and positions of lines are shuffled to find the repeated ones.  Each document's texts are
moved at most once, when its dropped positions join it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.sources.tables import shared_folder, stored

LEAST_CHARACTERS = 20
LEAST_DOCUMENTS = 3
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; the empty text has one empty line."""
    return F.split(text, "\n", -1)


def lower_ascii(text: Column) -> Column:
    """The text with only A-Z lower-cased."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def without_repeated_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs(doc_id, text)`` with the repeated lines taken out of ``text``.

    A line of ``least_characters`` or more that ``least_documents`` or more hold stays only in the document
    with the largest id.  Adds ``n_lines``, the lines before, and ``n_dropped``.  Other columns are unchanged;
    columns of these two names are replaced.  Rows of one id count as one document.  A row without an id
    counts as no document, and loses every line that the others repeat often enough.  NULL texts read
    as empty, and an empty table gives an empty one.
    """
    # Ids may be repeated or NULL, so rows are told apart by id and text; equal rows lose the same lines.
    folder = shared_folder(docs.sparkSession, "repeated-lines")
    # Hashed in a step of its own, or every line would carry the whole text along.
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    lines = keyed.select("id", "text_hash", F.posexplode(text_lines(F.col("text"))).alias("place", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE))).where(F.char_length("line") >= least_characters)
    # Two independent hashes: 96 bits keep apart the lines of any corpus.
    plain = lower_ascii(F.col("line"))
    lines = stored(lines.select("id", "text_hash", "place", F.xxhash64(plain).alias("h1"), F.hash(plain).alias("h2")), f"{folder}/lines")
    holders = lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
    # Written before it is joined, so that the join can split a line that very many documents hold.
    repeated = stored(holders.where(F.col("documents") >= least_documents).drop("documents"), f"{folder}/repeated")
    drops = lines.join(repeated, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    dropped = stored(drops.groupBy("id", "text_hash").agg(F.collect_set(F.col("place") + 1).alias("dropped")), f"{folder}/dropped")

    rows = docs.drop("n_lines", "n_dropped")
    text = F.coalesce(rows["text"].cast("string"), F.lit(""))

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(1), F.size(lines)), dropped["dropped"])
        return F.array_join(F.transform(places, lambda at: F.element_at(lines, at)), "\n")

    # The one-element array binds the split text, which is otherwise split again for every line.
    shorter = F.element_at(F.transform(F.array(text_lines(text)), kept), 1)
    left = F.when(dropped["dropped"].isNull(), text).otherwise(shorter)
    same_row = rows["doc_id"].eqNullSafe(dropped["id"]) & (F.xxhash64(rows["text"]) == dropped["text_hash"])
    return rows.join(dropped, same_row, "left").select(
        *[left.alias(c) if c == "text" else rows[c] for c in rows.columns],
        F.size(text_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(F.size(dropped["dropped"]), F.lit(0)).cast("long").alias("n_dropped"),
    )
