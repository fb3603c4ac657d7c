"""Equi-joins written so that a hot key does not land a third of the data in one task.

* An anti join whose right side may repeat a key very often first reduces that side to its distinct
  keys (a map-side partial aggregate), so such a key is one row before the shuffle.
* An anti join whose left side may repeat a key leaves the right side as it is: an aggregate between
  shuffle and join would keep adaptive execution from splitting the left side's hot partition.
* The left outer join is an inner join (whose skewed partitions adaptive execution can split on
  either side) plus the anti join for left rows without a match.

No join is forced to broadcast: sides grow with the data, and adaptive query execution converts
a join to a broadcast only after measuring the side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join_distinct(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` equals no ``right_key``; repeated left rows are kept.

    A NULL key matches nothing, so a left row with a NULL key is kept.
    """
    keys = right.select(F.col(right_key).alias("_anti_key")).where(F.col("_anti_key").isNotNull()).distinct()
    return left.join(keys, left[left_key] == keys["_anti_key"], "left_anti")


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """The rows of :func:`anti_join_distinct`, planned for a hot key on the left side."""
    keys = right.select(F.col(right_key).alias("_anti_key"))
    return left.join(keys, left[left_key] == keys["_anti_key"], "left_anti")


def left_outer_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    right_cols: list[str]) -> DataFrame:
    """Every left row with each matching right row, or once with NULL ``right_cols`` if none.

    Built as inner join UNION ALL anti join so that a heavily repeated key on the right side can
    be split by adaptive skew handling (which cannot split the preserved side of an outer join).
    """
    r = right.select(F.col(right_key).alias("_join_key"), *right_cols)
    matched = left.join(r, left[left_key] == r["_join_key"], "inner").drop("_join_key")
    unmatched = anti_join_distinct(left, right, left_key, right_key)
    for c in right_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(dict(right.dtypes)[c]))
    return matched.unionByName(unmatched)


def pair_items_with_orders(items: DataFrame, orders: DataFrame, item_cols: list[str],
                           order_cols: list[str]) -> DataFrame:
    """Each item row paired with each order row of the same id; repeats on either side multiply."""
    i = items.select("order_item_order_id", *item_cols)
    o = orders.select("order_id", *order_cols)
    return i.join(o, i["order_item_order_id"] == o["order_id"], "inner")


def attach_names(rows: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Join ``customer_fname`` and ``customer_lname`` on ``key``; rows without a customer drop out.

    A customer listed several times yields one row per listing.  Applied after a top-n cut the
    left side is tiny, and adaptive execution broadcasts it instead of shuffling the customers.
    """
    names = customers.select(F.col("customer_id").alias("_name_key"), "customer_fname", "customer_lname")
    return rows.join(names, rows[key] == names["_name_key"], "inner").drop("_name_key")
