"""Nearest vectors by inner product, from a forest of sorted hash strings.

Each tree hashes a vector to a long bit string, one bit for the side of a random plane on which it
lies, and keeps the strings sorted, so all vectors that share a prefix stand together.  A query goes
down each tree to its longest matching prefix and then up again in all trees at once, one bit at a
time, until the ranges passed hold enough candidates.  Candidates are ranked by their exact product.

Vectors are indexed in blocks and queries searched in blocks, each pair of blocks in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 24
BITS = 24
#: Candidates of a query, as a share of the vectors.  Random directions hardly tell near from far, so
#: data without clusters needs a large share for a good recall.
CANDIDATE_SHARE = 0.6
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


class Forest:
    """Sorted hash strings of some vectors in every tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.planes = np.random.default_rng(3).standard_normal((vectors.shape[1], trees * bits))
        self.trees, self.bits, self.size = trees, bits, len(vectors)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        sides = (vectors @ self.planes > 0).reshape(len(vectors), self.trees, self.bits)
        return (sides @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, least: int) -> np.ndarray:
        """For every query, which vectors it meets on the way up until there are ``least``."""
        strings = self.strings(queries)
        met = np.zeros((len(queries), self.size), bool)
        rising = np.arange(len(queries))
        passed = np.zeros((self.trees, len(queries), 2), np.int64)
        for free in range(self.bits + 1):
            low = strings >> free << free
            for t in range(self.trees):
                passed[t, :, 0] = np.searchsorted(self.sorted[t], low[t])
                passed[t, :, 1] = np.searchsorted(self.sorted[t], low[t] + (1 << free))
            for q in rising[(passed[:, rising, 1] > passed[:, rising, 0]).any(axis=0)]:
                for t, (a, b) in enumerate(passed[:, q].tolist()):
                    met[q, self.order[t, a:b]] = True
            rising = rising[met[rising].sum(axis=1) < least]
            if not len(rising):
                break
        return met


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float = CANDIDATE_SHARE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` best candidates of every query in one block of vectors, as (query, ids, products)."""
    forest = Forest(vectors)
    for lo in range(0, len(queries), 256):
        some = queries[lo : lo + 256]
        met = forest.candidates(some, max(k + 1, math.ceil(share * len(ids))))
        rough = np.where(met & (query_ids[lo : lo + 256, None] != ids), some @ vectors.T, -np.inf)
        for row, query, key in zip(rough, some, query_ids[lo : lo + 256], strict=True):
            cut = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            near = np.flatnonzero((row >= cut - 1e-9 * max(1, abs(cut)) if np.isfinite(cut) else row > -np.inf) & (row > -np.inf))
            # Summed the same way for every vector, so equal vectors tie exactly.
            product = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -product))[:k]
            yield int(key), ids[near][best], product[best]


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, itself excluded.

    ``vectors`` has vec_id and embedding; ``is_query`` tells which rows are queries, and every row is a
    candidate.  Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Vectors that are NULL, all zero, or hold a NULL or non-finite component take no part; vectors of
    different lengths are never compared.  Rows without a vec_id take no part either, and of rows that share one
    only that with the greatest vector counts, so no vec_id comes twice among a query's neighbours.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*").withColumn("length", F.size("vector"))
    n, asked = rows.select(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    blocks, turns = max(1, math.ceil(n / BLOCK_VECTORS)), max(1, math.ceil(asked / BLOCK_QUERIES))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    held = rows.select("length", dealt(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"), "vec_id", "vector")
    queries = rows.where("is_query").select("length", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), dealt(turns).alias("turn"), "vec_id", "vector")

    def search(held: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(queries):
            ids, asked = held["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            for key, near, product in nearest_in_block(ids, np.stack(held["vector"]), asked, np.stack(queries["vector"]), k, share):
                found.append(pd.DataFrame({"query_id": key, "vec_id": near, "score": product}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["length", "block", "turn"]
    found = held.groupBy(key).cogroup(queries.groupBy(key)).applyInPandas(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
