"""Find licence statements in texts by the positions of their rarest words.

Statements are short known wordings.  Over the whole corpus it is counted in how many documents each
of their words occurs; every statement is then indexed by its rarest words only.  Where two of these
stand in a text at the same relative positions as in the statement, the rest is compared word by word
and the statement's key phrase must be there in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.text_batches import WORD_CHARACTERS, Slice, Words, slices, words

#: Phrases whose every place is reported: words and label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
#: Known wordings: label, statement, and the phrase in it that must stand in full.
STATEMENTS = (
    ("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation version 2 of the license", "gnu general public license as published by the free software foundation version 2"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license", "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation version 3 of the license", "gnu general public license as published by the free software foundation version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
)
ANCHORS = 3
LEAST_COVERAGE = 0.6


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(Slice(0, 1, data, np.array([0, len(data)])), WORD_CHARACTERS).hash


def places(found: Words, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand consecutively within one row."""
    n, k = len(found.hash), len(phrase)
    if n < k:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(found.hash[: n - k + 1] == phrase[0])
    for j in range(1, k):
        at = at[found.hash[at + j] == phrase[j]]
    return at[found.row[at] == found.row[at + k - 1]]


@dataclass
class Statement:
    label: str
    words: np.ndarray
    key: np.ndarray
    anchors: list[int]  # positions of its rarest words


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """In how many documents each word of a small vocabulary occurs, by its hash."""
    vocabulary = np.sort(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                found = words(part, WORD_CHARACTERS)
                at = np.searchsorted(vocabulary, found.hash)
                at[at == len(vocabulary)] = 0
                hit = vocabulary[at] == found.hash
                seen = np.unique(found.row[hit] * len(vocabulary) + at[hit])
                totals += np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch([pa.array(vocabulary.view(np.int64)), pa.array(totals)], ["word", "docs"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(run, "word long, docs long")
    return {r["word"] % 2**64: r["docs"] for r in counts.groupBy("word").agg(F.sum("docs").alias("docs")).collect()}


def indexed(statements: tuple, frequency: dict[int, int], anchors: int = ANCHORS) -> list[Statement]:
    """Statements with the positions of their rarest words in the corpus."""
    made = []
    for label, text, key in statements:
        hashes = word_hashes(text)
        once = [k for k, h in enumerate(hashes) if np.flatnonzero(hashes == h)[0] == k]
        rare = sorted(once, key=lambda k: (frequency.get(int(hashes[k]), 0), -len(text.split()[k]), k))[:anchors]
        made.append(Statement(label, hashes, word_hashes(key), rare))
    return made


def statement_places(found: Words, index: list[Statement]) -> list[tuple[int, str, int, float]]:
    """Verified statements as (row, label, first word within the row, share of its words in place)."""
    postings: dict[int, list[tuple[int, int]]] = {}
    for s, statement in enumerate(index):
        for at in statement.anchors:
            postings.setdefault(int(statement.words[at]), []).append((s, at))
    rare = np.sort(np.array(list(postings), np.uint64))
    near = np.searchsorted(rare, found.hash)
    near[near == len(rare)] = 0
    votes: Counter = Counter()
    for i in np.flatnonzero(rare[near] == found.hash).tolist():
        for s, at in postings[int(found.hash[i])]:
            votes[int(found.row[i]), s, i - at] += 1
    verified = []
    for (row, s, start), n in votes.items():
        statement = index[s]
        if n < min(2, len(statement.anchors)):
            continue
        lo, hi = int(found.first[row]), int(found.first[row + 1])
        a, b = max(start, lo), min(start + len(statement.words), hi)
        share = float(np.mean(np.pad(found.hash[a:b] == statement.words[a - start : b - start], (0, len(statement.words) - (b - a)))))
        here, k = found.hash[a:b], len(statement.key)
        if share >= LEAST_COVERAGE and any((here[j : j + k] == statement.key).all() for j in range(len(here) - k + 1)):
            verified.append((row, statement.label, a - lo, share))
    return verified


def license_mentions(docs: DataFrame, phrases: tuple = PHRASES, statements: tuple = STATEMENTS) -> DataFrame:
    """Licence phrases and statements in every text, counted in words from 0.

    Returns doc_id, n_words, phrases (array of label, word) and statements (array of label, word,
    coverage).  Words are runs of letters, digits and characters beyond ASCII, A-Z read as a-z.  NULL
    and empty texts have no words and nothing found; repeated rows are each scanned.
    """
    vocabulary = np.unique(np.concatenate([word_hashes(text) for _, text, _ in statements]))
    index = indexed(statements, document_frequencies(docs, vocabulary))
    wanted = [(word_hashes(text), label) for text, label in phrases]
    phrase_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    statement_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("coverage", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part, WORD_CHARACTERS)
                rows = part.hi - part.lo
                exact, known = [[] for _ in range(rows)], [[] for _ in range(rows)]
                for phrase, label in wanted:
                    for at in places(found, phrase).tolist():
                        row = int(found.row[at])
                        exact[row].append({"label": label, "word": at - int(found.first[row])})
                for row, label, word, share in statement_places(found, index):
                    known[row].append({"label": label, "word": word, "coverage": share})
                columns = [batch.column(0).slice(part.lo, rows), pa.array(np.diff(found.first)), pa.array(exact, phrase_type), pa.array(known, statement_type)]
                yield pa.record_batch(columns, ["doc_id", "n_words", "phrases", "statements"])

    schema = "doc_id long, n_words long, phrases array<struct<label string, word long>>, statements array<struct<label string, word long, coverage double>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
