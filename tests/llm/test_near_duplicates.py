from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tallyline.llm import near_duplicates as nd
from tallyline.operators.components import connected
from tallyline.sources.tables import read_table, shared_folder


def shingle_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[k : k + width]) for k in range(len(words) - width + 1))


def brute_force(rows, width: int, percent: int = 80) -> dict[int, tuple[int, int]]:
    """Set size and component of every document, from all pairs."""
    sets = {i: shingle_set(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
            both = len(x & y)
            if 100 * both >= percent * (len(x) + len(y) - both):
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return {i: (len(sets[i]), find(i)) for i in sets}


def answers(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("width", [2, 5])
def test_equals_all_pairs_on_documents(spark, sf001, width):
    docs = read_table(spark, sf001, "documents")
    want = brute_force([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()], width)
    assert answers(nd.near_duplicates(docs, width)) == want


def test_family_of_which_only_some_pairs_link(spark, monkeypatch):
    """Edits spread similarities around the bound, so one leader does not reach all members."""
    monkeypatch.setattr(nd, "LEADERS", 1)
    rng = random.Random(5)
    base, rows = [f"w{k}" for k in range(150)], []
    for i in range(400):
        words = list(base)
        for _ in range(rng.randint(0, 16)):
            words[rng.randrange(150)] = f"x{rng.random()}"
        rows.append((i * 3, " ".join(words)))
    got, want = answers(nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)), brute_force(rows, 2)
    assert got == want


@pytest.mark.parametrize("size", [1, 40, 900, 20_000])
def test_sketch_never_rules_out_a_similar_pair(spark, size):
    rng, rows, want = np.random.default_rng(size), [], []
    pool = rng.integers(0, 2**64, 2 * size, np.uint64)
    for k in range(60):
        x, y = np.unique(pool[: size + 1]), np.unique(pool[k * size // 150 :][: size + 1])
        both = len(np.intersect1d(x, y))
        rows.append((k, (len(x), nd.sketch(x).tolist()), (len(y), nd.sketch(y).tolist())))
        want += [k] * (100 * both >= 80 * (len(x) + len(y) - both))
    side = "struct<size: long, sketch: array<long>>"
    passed = spark.createDataFrame(rows, f"k long, a {side}, b {side}").where(nd.may_be_similar("a", "b", 80)).collect()
    assert want and set(want) <= {r["k"] for r in passed}
    assert size != 900 or len(passed) < 60


def test_odd_rows(odd_docs, no_docs):
    got = answers(nd.near_duplicates(odd_docs))
    assert got[1] == (0, 1) and got[2] == (0, 2) and got[3] == (0, 3) and got[4] == (1, 4) and got[6] == (3, 6)
    assert nd.near_duplicates(odd_docs).count() == 9
    assert nd.near_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(3, 3)]
    found = connected(spark.createDataFrame(links, "a long, b long"), shared_folder(spark, "test-components"))
    got = {r["id"]: r["component"] for r in found.collect()}
    assert got == {k: 100 for k in range(100, 141)} | {7: 7} | {k: 7 for k in range(200, 260)}
