"""Dropping repeated lines, against a plain statement of its rule over made-up documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tallyline.llm.repeated_lines import without_repeated_lines

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly(rows, least_characters=20, least_documents=3):
    """(id, text, lines, dropped lines) of each row."""
    def key(line):
        return re.sub(r"\A[ \t-\r]+|[ \t-\r]+\Z", "", line).translate(ASCII_LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_characters and i is not None:
                holders[key(line)].add(i)
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < least_documents or max(holders[key(x)]) == i]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def same(got, want):
    return sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_equals_the_plain_rule(spark):
    rng = random.Random(4)
    pool = ["Subscribe to our newsletter TODAY", " subscribe to our newsletter today\t", "ÉCOUTEZ LA RADIO ICI ET LÀ", "écoutez la radio ici et là",
            "exactly twenty chars", "nineteen characters", "", "  ", " Subscribe to our newsletter today", "🙂" * 20, "🙂" * 19, "a line of its own, number %d"]
    rows = [(i, "\n".join(rng.choice(pool).replace("%d", str(rng.random())) for _ in range(rng.randrange(9)))) for i in range(-30, 60)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert same(got.select("doc_id", "text", "n_lines", "n_dropped").collect(), plainly(rows))
    assert got.where("n_dropped > 0").count() > 20


def test_odd_rows(spark, odd_docs, no_docs):
    """NULL and repeated ids, a text of 100,000 repeated lines, and columns named like the operator's own."""
    line = "a sentence that many documents repeat"
    long = "\n".join([line, "another sentence that many repeat"] * 50_000)
    rows = [(None, line), (None, None), (1, line), (1, line), (1, line + "\nmore"), (2, long), (3, line), (3, line), (2, "another sentence that many repeat")]
    table = spark.createDataFrame([(*r, "a", 7, "b") for r in rows], "doc_id long, text string, id string, n_lines int, dropped string")
    got = without_repeated_lines(table)
    assert got.columns == ["doc_id", "text", "id", "dropped", "n_lines", "n_dropped"]
    assert same(got.select("doc_id", "text", "n_lines", "n_dropped").collect(), plainly(rows))
    assert without_repeated_lines(odd_docs).count() == odd_docs.count()
    assert without_repeated_lines(no_docs).count() == 0
