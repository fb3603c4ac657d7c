"""Products bought together: for each product, those most often found in the same order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.sources.tables import checkpoint_root

COMPANIONS = 5
#: Baskets of more products are counted in blocks instead of pair by pair.
PAIRED_PRODUCTS = 200
BLOCK_PRODUCTS = 100


def _block_totals(k: int):
    """For the products of one block: companions from large baskets and ordinary pairs together, the best ``k`` of each."""

    def run(key: tuple, baskets: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        if baskets.empty:
            return pd.DataFrame({"product_id": [], "companion_id": [], "orders": []}, dtype="int64")
        # Places of each basket's products in one catalogue, so that a basket adds to all counts at once.
        catalogue = np.unique(np.concatenate([*baskets["products"], pairs["companion_id"].to_numpy(np.int64)]))
        places = [np.searchsorted(catalogue, p) for p in baskets["products"]]
        holding: dict[int, list[int]] = {}
        for at, own in enumerate(baskets["own"]):
            for product in own:
                holding.setdefault(int(product), []).append(at)
        ordinary = {p: rows for p, rows in pairs.groupby("product_id")}
        best = []
        for product, held in holding.items():
            orders = np.zeros(len(catalogue), np.int64)
            for at in held:
                orders[places[at]] += 1
            if product in ordinary:
                orders[np.searchsorted(catalogue, ordinary[product]["companion_id"])] += ordinary[product]["orders"].to_numpy()
            orders[np.searchsorted(catalogue, product)] = 0
            # Stable, so that of equal companions the smaller comes first.
            top = np.argsort(-orders, kind="stable")[:k]
            best += [(product, catalogue[i], orders[i]) for i in top if orders[i]]
        return pd.DataFrame(best, columns=["product_id", "companion_id", "orders"])

    return run


def bought_together(items: DataFrame, k: int = COMPANIONS, paired_products: int = PAIRED_PRODUCTS) -> DataFrame:
    """Each product's ``k`` companions in the most orders, the smaller id first where equal.

    A basket is the set of products that share an order.  Returns product_id, companion_id, rank, orders (baskets
    with both) and share (of the product's baskets).

    The pairs of an ordinary basket are counted as rows.  A basket of over ``paired_products`` products would give
    too many: there, each block of products adds up whole baskets as vectors and keeps its best companions, so
    no more than ``k`` rows per product leave a task.
    """
    checkpoint_root(items.sparkSession)
    held = items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id"))
    baskets = held.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")).checkpoint()
    in_baskets = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("baskets"))

    ordinary = baskets.where(F.size("products") <= paired_products)
    first = ordinary.select("products", F.posexplode("products").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b")).groupBy("a", "b").agg(F.count("*").alias("orders"))
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id"))))
    pairs = pairs.select("orders", both.alias("pair")).select("pair.*", "orders")

    large = baskets.where(F.size("products") > paired_products)
    several = large.select(F.explode("products").alias("product_id")).distinct().checkpoint()
    if count := several.count():
        pairs = pairs.checkpoint()
        blocks = -(-count // BLOCK_PRODUCTS)
        block = F.pmod(F.xxhash64("product_id"), F.lit(blocks))
        own = large.select("order_id", F.explode("products").alias("product_id")).groupBy("order_id", block.alias("block")).agg(F.collect_list("product_id").alias("own"))
        summed = own.join(large, "order_id").select("block", "own", "products").groupBy("block").cogroup(
            pairs.join(several, "product_id", "left_semi").withColumn("block", block).groupBy("block")
        ).applyInPandas(_block_totals(k), "product_id long, companion_id long, orders long")
        pairs = pairs.join(several, "product_id", "left_anti").select("product_id", "companion_id", "orders").unionByName(summed)

    order = Window.partitionBy("product_id").orderBy(F.desc("orders"), "companion_id")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(in_baskets, "product_id").select("product_id", "companion_id", "rank", "orders", (F.col("orders") / F.col("baskets")).alias("share"))


BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items),
sizes AS (SELECT p, count(*) AS baskets FROM held GROUP BY p),
pairs AS (SELECT a.p AS product_id, b.p AS companion_id, count(*) AS orders FROM held a JOIN held b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, companion_id) AS rank FROM pairs)
SELECT product_id, companion_id, CAST(rank AS INTEGER) AS rank, orders, orders / baskets AS share
FROM ranked JOIN sizes ON p = product_id WHERE rank <= 5
"""
