"""Grouped counts and exact sums.

Revenue and quantity per (month, customer) are the base of most store reports.  Revenue is
carried as an exact whole number of cents (a decimal) until a report outputs it.  Both measures are computed in two steps: items are first summed per order id -- a map-side-combined aggregate that
turns an order with thousands of items into one row -- and only then joined to the orders and
summed per (month, customer).  This keeps the join's shuffle to at most one row per order on the
item side and removes skew from very large orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.functions.dates import month_key_iso
from tallyline.functions.numbers import cents


def count_by(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Row count per key combination, as ``bigint``; NULL keys form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def exact_sum(amount: Column | str, scale: int = 2) -> Column:
    """Exact sum of a money column in cents; NULLs are skipped, an all-NULL group is NULL."""
    return F.sum(cents(amount, scale))


def items_per_order(items: DataFrame) -> DataFrame:
    """Per ``order_item_order_id``: exact revenue in cents, summed quantity and number of item rows."""
    return items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        exact_sum("order_item_subtotal").alias("revenue"),
        F.sum(F.col("order_item_quantity").cast("bigint")).alias("quantity"),
        F.count(F.lit(1)).alias("items"),
    )


def orders_with_item_totals(items: DataFrame, orders: DataFrame, order_cols: list[str]) -> DataFrame:
    """Each order row with its items' totals; orders without items and items without orders drop out."""
    totals = items_per_order(items)
    o = orders.select(F.col("order_id").alias("_oid"), *order_cols)
    return totals.join(o, totals["order_id"] == o["_oid"], "inner").drop("_oid")


def measure_by_month_customer(items: DataFrame, orders: DataFrame, measure: str = "revenue") -> DataFrame:
    """``month, customer_id, <measure>`` over every item-order pair, any status.

    ``revenue`` is the exact sum of subtotals in cents (groups with no non-NULL subtotal are left
    out); ``quantity`` is the bigint sum of item quantities.  The month is the ISO month key of
    ``order_date``, NULL forming its own group.
    """
    per_order = orders_with_item_totals(items, orders, ["order_date", "order_customer_id"])
    grouped = per_order.groupBy(
        month_key_iso("order_date").alias("month"), F.col("order_customer_id").alias("customer_id")
    ).agg(F.sum(measure).alias(measure))
    return grouped.where(F.col(measure).isNotNull())


def collect_pairs(df: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    """One row per ``key`` holding all of its rows' ``fields`` as an array of structs.

    The whole group lands in one row, so this suits groups of bounded size only; reports that
    need the top of each group use :func:`tallyline.operators.ranking.top_n_per_group` instead.
    """
    return df.groupBy(key).agg(F.collect_list(F.struct(*fields)).alias(name))


def nth_distinct_cutoff(df: DataFrame, partition: str, measure: str, n: int) -> DataFrame:
    """Per group, the ``n``-th largest distinct value of ``measure`` (the smallest if fewer).

    Computed as the minimum over the rows with ``dense_rank <= n``; the rank filter is trimmed per
    partition before the shuffle, so no group is ever gathered whole.
    """
    w = Window.partitionBy(partition).orderBy(F.col(measure).desc())
    top = df.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= n)
    return top.groupBy(partition).agg(F.min(measure).alias("cutoff"))
