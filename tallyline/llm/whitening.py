"""Whitened principal components of embeddings: directions of largest spread, each scaled to variance one.

Entries are put on a grid of whole numbers, so that sums are exact and copies of a vector are equal.  Each
distinct vector counts once in the fit.  Tasks reduce their vectors to one sum of products each; only the
covariance, whose size depends on the vectors' length alone, comes to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.eigenpairs import leading_eigenpairs
from tallyline.sources.tables import shared_folder, stored

GRID = 256
COMPONENTS = 4


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with the given ``sums`` per dimension, and their leading components.

    ``variances`` fall, and ``directions`` holds a unit vector for each.  ``explained`` is each variance's share
    of the total.  ``identity_error`` is the largest entry by which the covariance of the whitened distinct
    vectors departs from the identity.
    """

    n: int
    sums: tuple[int, ...]
    variances: tuple[float, ...] = ()
    directions: tuple[tuple[float, ...], ...] = ()
    explained: tuple[float, ...] = ()
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ np.array(self.directions).T / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[Decimal]:
        """Exact sum over the dimensions of ``(n * x - sums) ** 2`` for each row."""
        largest, dims = int(np.abs(x.astype(float)).max(initial=1.0)) + 1, x.shape[1]
        fits = dims * largest * max(largest, *map(abs, self.sums)) < 2**63
        x, sums = (x, np.array(self.sums, np.int64)) if fits else (x.astype(object), np.array(self.sums, object))
        squares, products = (x * x).sum(axis=1).tolist(), (x * sums).sum(axis=1).tolist()
        constant = sum(s * s for s in self.sums)
        return [Decimal(self.n * self.n * a - 2 * self.n * b + constant) for a, b in zip(squares, products, strict=True)]


def on_grid(vectors: DataFrame, grid: int = GRID) -> DataFrame:
    """``vec_id`` and ``x``, the entries times ``grid`` rounded down, of vectors without NULL or non-finite entries."""
    entry = F.col("embedding").cast("array<double>")
    usable = F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(usable & (F.size(entry) > 0)).select("vec_id", F.transform(entry, lambda c: F.floor(c * grid).cast("long")).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
            yield batch, flat.reshape(batch.num_rows, -1)


def _exact_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = 0, 0
    for _, x in _matrices(batches):
        # Halves of 32 bits cannot overflow within a batch.
        halves = (x >> 32).sum(axis=0).astype(object), (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        total, n = total + (halves[0] << 32) + halves[1], n + len(x)
    if n:
        sums = pa.array([Decimal(int(s)) for s in total], pa.decimal128(38, 0))
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), sums, pa.array([n] * len(total))], ["i", "total", "n"])


def _products(fit: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            y = fit.centred(x)
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "product"])

    return run


def fitted(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit ``points(x)``, whole-number vectors of one length as ``on_grid`` gives them; None if there are none.

    Directions without spread are left out, so there may be fewer than ``components``.
    """
    distinct = stored(points.select("x").distinct(), shared_folder(points.sparkSession, "distinct-vectors"))
    sums = distinct.mapInArrow(_exact_sums, "i int, total decimal(38,0), n long").groupBy("i").agg(F.sum("total"), F.sum("n")).orderBy("i").collect()
    if not sums:
        return None
    fit = Whitening(sums[0][2], tuple(int(s[1]) for s in sums))
    covariance = np.zeros((len(sums), len(sums)))
    for i, j, product in distinct.mapInArrow(_products(fit), "i int, j int, product double").groupBy("i", "j").agg(F.sum("product")).collect():
        covariance[i, j] = covariance[j, i] = product / fit.n
    values, vectors = leading_eigenpairs(covariance, components)
    if not len(values):
        return fit
    shares = values / np.trace(covariance)
    fit = Whitening(fit.n, fit.sums, tuple(values.tolist()), tuple(map(tuple, vectors.tolist())), tuple(shares.tolist()))
    axes = range(len(values))
    white = whitened(distinct.select(F.lit(None).cast("long").alias("vec_id"), "x"), fit).select(*[F.get("whitened", k).alias(f"w{k}") for k in axes])
    spread = white.agg(*[F.abs(F.covar_pop(f"w{a}", f"w{b}") - int(a == b)) for a in axes for b in axes if a <= b]).first()
    return Whitening(fit.n, fit.sums, fit.variances, fit.directions, fit.explained, max(spread))


def whitened(points: DataFrame, fit: Whitening) -> DataFrame:
    """Each row of ``points(vec_id, x)`` with ``whitened``, its coordinate on every component, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, 1):
            y = fit.project(x)
            ends = pa.array(np.arange(0, y.size + 1, y.shape[1]), pa.int32())
            columns = [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(y.ravel())), pa.array(fit.deviation(x), pa.decimal128(38, 0))]
            yield pa.record_batch(columns, ["vec_id", "whitened", "deviation"])

    return points.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, "vec_id long, whitened array<double>, deviation decimal(38,0)")


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Fit and whiten ``vectors(vec_id, embedding)``: one row per vector and component, numbered from 1.

    Columns: vec_id, component, n, deviation, whitened, explained, identity_error; see ``Whitening`` and
    ``whitened``.  Vectors that are NULL, empty, or hold NULL or non-finite entries are left out, and so are
    those of another length than most vectors have (of equally frequent lengths, the largest).  Repeated
    rows are whitened each.  Without two different vectors the result is empty.  Other columns are left behind.
    """
    points = on_grid(vectors)
    usual = points.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    points = points.where(F.size("x") == (usual["length"] if usual else 0))
    fit = fitted(points, components)
    if fit is None or not fit.variances:
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    rows = whitened(points, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, fit.explained))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )
