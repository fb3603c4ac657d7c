"""Connected components of a link table, without gathering links on the driver or in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.sources.tables import stored


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id reachable from every linked id: ``id``, ``component``.

    ``links`` has two id columns ``a`` and ``b``.  Every round ties the neighbours of each id to the
    smallest of them, first the larger neighbours, then the smaller ones, until only stars around the
    components' smallest ids are left.  Smallest neighbours are written before they are joined back, so
    that a join partition of an id with very many links can be split.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before, step = stored(ordered.distinct(), f"{folder}/0"), None, 0
    while True:
        state = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before, step = state, step + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), f"{folder}/{step}-large")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(larger.where("a <> b").distinct(), f"{folder}/{step}-wide")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("low")), f"{folder}/{step}-small")
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least)
        edges = stored(smaller.where("a <> b").distinct(), f"{folder}/{step}")
