from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm import url_trust, vector_forest
from tallyline.sources.tables import read_table


def plain_address(url: str | None) -> tuple[str, str]:
    rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest[2]).groups() if rest[1] else ("", "")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def plain_rule(host: str, path: str) -> tuple[str, str] | None:
    fits = [(h + p, v) for v, h, p in url_trust.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, key=lambda x: len(x[0]), default=None)


def test_addresses_and_rules(spark, sf001):
    odd = [None, "", "no address", "http://", "HTTP://EXAMPLE.org", "http://Example.ORG/es/1?x#y", "x://a.example.org/en/12", "http://org/en/1", "http://notexample.org/es/", "a://b://c.com/de/", "http://ex.com?/fr/", "http://é.com/FR/", "http://ÉX.com/fr/"]
    pages = read_table(spark, sf001, "pages").select("page_id", "url", "html").union(spark.createDataFrame([(-1 - k, u, None) for k, u in enumerate(odd)], "page_id long, url string, html string"))
    got = {r["page_id"]: r for r in url_trust.judged(pages).collect()}
    rows = pages.collect()
    assert len(got) == len(rows)
    for page, url, _ in rows:
        host, path = plain_address(url)
        rule = plain_rule(host, path)
        r = got[page]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule and rule[0])
        assert r["verdict"] == rule[1] if rule else r["verdict"] in ("allow", "block")


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = '<a href="http://{}/">x</a>'.format
    pages = [
        (1, "http://bad.com/de/", ""), (2, "http://farm.net/", link("bad.com")), (3, "http://good.org/", link("fine.net")), (4, "http://fine.net/", None), (5, "http://alone.net/", link("fine.net")), (6, None, link("bad.com")),
    ]
    judged = url_trust.judged(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}
    assert url_trust.judged(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_shared_suffixes_carry_no_distrust(spark):
    """One bad host under co.uk says nothing about the others; subdomains of a host with pages follow it."""
    link = '<a href="http://{}/">x</a>'.format
    pages = [
        (1, "http://bad.com/de/", ""), (2, "http://spam.co.uk/", link("bad.com")), (3, "http://honest.co.uk/", ""), (4, "http://other.co.uk/", None), (5, "http://www.spam.co.uk/", ""),
    ]
    judged = url_trust.judged(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block"}


def test_distrust_spreads_until_it_is_settled(spark):
    """A chain of twelve hosts, each linking to the next and the last to a blocked one."""
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(12)], "source string, target string, pages long")
    seeds = spark.createDataFrame([("h12", 0.0, 1.0)], "host string, trust double, distrust double")
    got = {r["host"]: r["distrust"] for r in url_trust.host_trust(seeds, links).collect()}
    assert np.allclose([got[f"h{12 - i}"] for i in range(13)], [0.3 * 0.7**i for i in range(13)], atol=1e-6)


def test_trust_equals_power_iteration(spark):
    names = ["a", "b", "c", "d"]
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3), ("d", "c", 1)]
    seeds = [("a", 1.0, 0.0), ("b", 0.0, 0.0), ("c", 0.0, 0.25), ("d", 0.0, 0.75)]
    w = np.zeros((4, 4))
    for s, t, n in links:
        w[names.index(s), names.index(t)] = n
    want = []
    for column, flow in ((1, w), (2, w.T)):
        start = np.array([s[column] for s in seeds])
        share = flow / np.maximum(flow.sum(axis=1, keepdims=True), 1)
        state = start
        for _ in range(5):
            state = 0.6 * state @ share + 0.4 * start
        want.append(state)
    got = url_trust.host_trust(spark.createDataFrame(seeds, "host string, trust double, distrust double"), spark.createDataFrame(links, "source string, target string, pages long"), 0.6, 5)
    rows = {r["host"]: r for r in got.collect()}
    assert np.allclose([[rows[n][c] for n in names] for c in ("trust", "distrust")], want)


def brute(rows, k: int) -> dict[int, list[tuple[int, float]]]:
    ok = [(i, np.array(v, float)) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    found = {}
    for q, x in ok:
        if q % 20 == 0:
            scored = [(i, float((v * x).sum())) for i, v in ok if i != q and len(v) == len(x)]
            found[q] = sorted(scored, key=lambda s: (-s[1], s[0]))[:k]
    return found


def test_recall_and_exact_scores(spark, sf001):
    vectors = read_table(spark, sf001, "embeddings")
    got = {}
    for r in vector_forest.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = brute([(r["vec_id"], r["embedding"]) for r in vectors.collect()], 20)
    assert set(got) == set(want) and all(len(got[q]) == 20 for q in want)
    assert sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) >= 0.9 * 20 * len(want)
    assert all(s == sorted(s, key=lambda x: (-x[1], x[0])) for s in got.values())


def test_odd_vectors_and_ties_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "BLOCK_VECTORS", 30)
    monkeypatch.setattr(vector_forest, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, 2.0, 3.0] if i % 3 == 0 else rng.standard_normal(3).tolist()) for i in range(200)]
    rows += [(200, None), (220, [0.0, 0.0, 0.0]), (221, [1.0, None, 0.0]), (240, [float("nan"), 1.0, 1.0]), (241, [float("inf"), 1.0, 1.0]), (260, [1.0, 1.0]), (261, [2.0, 1.0]), (280, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    got = {}
    for r in vector_forest.nearest(df, F.col("vec_id") % 20 == 0, 5, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = brute(rows, 5)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert vector_forest.nearest(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(4).tolist()) for i in range(60)]
    df = spark.createDataFrame(rows + rows[:30] + [(None, [9.0, 9.0, 9.0, 9.0]), (20, None)], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_forest.nearest(df, F.col("vec_id") % 20 == 0, 20, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == {q: [i for i, _ in near] for q, near in brute(rows, 20).items()}
