"""Tell the language of a text from Bloom filters that answer for all languages at once.

From a sample of labelled texts, each language's most frequent letter sequences go into a filter whose
every cell is a bit mask with one bit per language, in as many 64-bit words as that takes.  One lookup of a sequence then returns all the
languages that contain it.  A text's language is the one that contains most of its sequences, after
taking off what the filter's false positives alone would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.text_batches import LOWER, Slice, byte_class, mixed, slices

#: Texts per language from which sequences are learned, on average.
SAMPLE_TEXTS = 2_000
PROFILE_SEQUENCES = 20_000
FILTER_CELLS = 1 << 20
PROBES = 3
UNKNOWN = "und"

_ASCII_LETTERS = byte_class([*range(65, 91), *range(97, 123)])
_LETTERS = np.where(_ASCII_LETTERS | (np.arange(256) >= 128), LOWER, 32).astype(np.uint8)


def letter_sequences(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """All four-byte sequences with a letter in second place, and each row's range among them.

    Anything but letters reads as a blank, and texts are padded with blanks, so every letter counts.
    """
    rows, n = len(part.offsets) - 1, len(part.data)
    spaced = np.full(n + 4 * (rows + 1), 32, np.uint8)
    spaced[np.arange(n) + np.repeat(4 * np.arange(1, rows + 1), np.diff(part.offsets))] = _LETTERS[part.data]
    at = np.flatnonzero(spaced != 32) - 1
    wide = spaced.astype(np.uint32)
    joined = wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]
    return joined[at], np.searchsorted(at, part.offsets + 4 * np.arange(1, rows + 2) - 2)


def _cells(sequences: np.ndarray) -> list[np.ndarray]:
    spread = mixed(sequences.astype(np.uint64) + np.uint64(1))
    return [(spread >> np.uint64(20 * k)) % np.uint64(FILTER_CELLS) for k in range(PROBES)]


@dataclass
class LanguageFilter:
    """Language names and the filter with a bit for each of them, in that order: a row for every 64."""

    names: list[str]
    cells: np.ndarray

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray]) -> LanguageFilter:
        cells = np.zeros((-(-len(profiles) // 64), FILTER_CELLS), np.uint64)
        for k, sequences in enumerate(profiles.values()):
            for at in _cells(sequences):
                cells[k // 64, at] |= np.uint64(1 << k % 64)
        return cls(list(profiles), cells)

    @cached_property
    def by_chance(self) -> list[float]:
        """Each language's share of false positives."""
        return [float(np.mean(self.cells[k // 64] & np.uint64(1 << k % 64) > 0)) ** PROBES for k in range(len(self.names))]

    def shares(self, part: Slice) -> np.ndarray:
        """Per row and language, the share of sequences it contains, corrected for false positives."""
        sequences, first = letter_sequences(part)
        probes = _cells(sequences)
        shares = np.zeros((len(first) - 1, len(self.names)))
        for k, by_chance in enumerate(self.by_chance):
            if k % 64 == 0:
                found = np.full(len(sequences), 2**64 - 1, np.uint64)
                for at in probes:
                    found &= self.cells[k // 64, at]
            hits = np.concatenate([[0], np.cumsum(found & np.uint64(1 << k % 64) > 0)])
            share = (hits[first[1:]] - hits[first[:-1]]) / np.maximum(np.diff(first), 1)
            shares[:, k] = np.clip((share - by_chance) / max(1 - by_chance, 1e-9), 0, 1)
        return shares


def has_letter(part: Slice) -> np.ndarray:
    """Whether each row holds a letter of any script."""
    counts = np.concatenate([[0], np.cumsum(_ASCII_LETTERS[part.data])])
    found = np.diff(counts[part.offsets]) > 0
    for row in np.flatnonzero(~found & (np.diff(part.offsets) > 0)):
        text = part.data[part.offsets[row] : part.offsets[row + 1]].tobytes().decode("utf-8", "ignore")
        found[row] = any(map(str.isalpha, text))
    return found


def learned(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, profile: int = PROFILE_SEQUENCES) -> LanguageFilter:
    """Learn from ``labelled(doc_id, text, lang)``; rows without text or language are left out."""
    labelled = labelled.where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not counts:
        return LanguageFilter.of({})
    # An even share of each language, chosen by id, keeps the sample's size steady as the corpus grows.
    shares = labelled.sparkSession.createDataFrame([(r["lang"], min(1.0, sample_texts / r["count"])) for r in counts], "lang string, share double")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in sorted(set(names)):
                for part in slices(batch.column(1).filter(pa.array(names == name))):
                    sequences, n = np.unique(letter_sequences(part)[0], return_counts=True)
                    yield pa.record_batch([pa.array([name] * len(n), pa.string()), pa.array(sequences.astype(np.int64)), pa.array(n)], ["lang", "sequence", "n"])

    totals = sample.mapInArrow(run, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "sequence")))
    kept = ranked.where(F.col("rank") <= profile).select("lang", "sequence").toPandas()
    profiles = {name: rows["sequence"].to_numpy(np.int64) for name, rows in kept.groupby("lang")}
    return LanguageFilter.of({r["lang"]: profiles[r["lang"]] for r in counts if r["lang"] in profiles})


def languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """Each text's language: doc_id, lang_pred and score, the share of its letter sequences found there.

    Texts that are NULL or hold no letter, and all texts if no language was learned, are ``und`` with
    score 0.  Ties go to the more frequent language.  Repeated rows are each answered.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch.column(1)):
                told = has_letter(part) & bool(known.names)
                shares = known.shares(part) if known.names else np.zeros((len(told), 1))
                names = np.array([*known.names, UNKNOWN], object)[np.where(told, shares.argmax(axis=1), -1)]
                columns = [batch.column(0).slice(part.lo, len(told)), pa.array(names, pa.string()), pa.array(np.where(told, shares.max(axis=1), 0.0))]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, lang_pred string, score double")


def recognised(docs: DataFrame, known: LanguageFilter, least_score: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in a known language by ``least_score``.

    NULL texts and texts without a letter are in none.  If no language was learned, all rows stay.
    """
    if not known.names:
        return docs
    shared, at = docs.sparkSession.sparkContext.broadcast(known), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(at)):
                sure = has_letter(part) & (shared.value.shares(part).max(axis=1) >= least_score)
                yield batch.slice(part.lo, part.hi - part.lo).filter(pa.array(sure))

    return docs.mapInArrow(run, docs.schema)
