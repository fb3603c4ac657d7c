"""The clean sales table and customer scores built from orders and their items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import iso_date, month_key_iso
from tallyline.functions.numbers import parse_whole_text
from tallyline.operators.aggregates import orders_with_item_totals
from tallyline.operators.ranking import rank_within
from tallyline.plans.store import MONTH_KEY_SQL, revenue_as_money
from tallyline.sources.tables import checkpoint_root

SCORE_LEVELS = 5
SALES_DDL = (
    "order_item_id bigint, order_id bigint, month string, customer_id bigint, product_id bigint, "
    "category_id bigint, department_id bigint, quantity int, subtotal double"
)


def order_listings(orders: DataFrame) -> DataFrame:
    """One row per order id: of several listings the smallest date text, empty ones last, then customer."""
    date = F.coalesce("order_date", F.lit(""))
    first = F.min(F.struct((date == "").alias("undated"), date.alias("date"), F.col("order_customer_id").alias("customer_id")))
    return orders.groupBy("order_id").agg(first.alias("first")).select("order_id", "first.date", "first.customer_id")


def sales(items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame,
          departments: DataFrame) -> DataFrame:
    """Every distinct item with its order's month and customer and its product's category and department.

    Items equal in ``order_item_id`` are copies.  ``order_id`` is the order the item names, and
    ``has_order`` tells whether it exists.  A missing product, category or department leaves NULL.
    The order listings are checkpointed, so that the join can split an order with very many items.
    """
    checkpoint_root(items.sparkSession)
    listed = order_listings(orders).withColumnRenamed("order_id", "_oid").checkpoint()
    known = departments.select(F.col("department_id").alias("_did"))
    placed = categories.join(known, F.col("category_department_id") == F.col("_did"), "left").select("category_id", F.col("_did").alias("department_id"))
    filed = products.select("product_id", parse_whole_text("product_category_id", "bigint").alias("_cat"))
    filed = filed.join(placed, F.col("_cat") == F.col("category_id")).select(F.col("product_id").alias("_pid"), "category_id", "department_id")
    sold = items.dropDuplicates(["order_item_id"])
    sold = sold.join(listed, F.col("order_item_order_id") == F.col("_oid"), "left")
    return sold.join(filed, F.col("order_item_product_id") == F.col("_pid"), "left").select(
        "order_item_id", F.col("order_item_order_id").alias("order_id"), month_key_iso("date").alias("month"), "customer_id",
        F.col("order_item_product_id").alias("product_id"), "category_id", "department_id",
        F.col("order_item_quantity").alias("quantity"), F.col("order_item_subtotal").alias("subtotal"),
        F.col("_oid").isNotNull().alias("has_order"),
    )


SALES_SQL = f"""
WITH listed AS (
  SELECT order_id, order_date, order_customer_id FROM shop_orders QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY coalesce(order_date, '') = '', order_date, order_customer_id) = 1),
sold AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1)
SELECT i.order_item_id, o.order_id, {MONTH_KEY_SQL} AS month, o.order_customer_id AS customer_id,
       i.order_item_product_id AS product_id, c.category_id, d.department_id,
       i.order_item_quantity AS quantity, i.order_item_subtotal AS subtotal
FROM sold i JOIN listed o ON i.order_item_order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.order_item_product_id
LEFT JOIN categories c ON c.category_id = CASE
    WHEN regexp_full_match(trim(p.product_category_id), '[+-]?[0-9]+')
    THEN TRY_CAST(trim(p.product_category_id) AS BIGINT) END
LEFT JOIN departments d ON d.department_id = c.category_department_id
"""


def customer_value_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per ordering customer: recency, number of orders and revenue, and a score from 1 to 5 for each.

    A score is 1 plus five times the share of customers who are strictly worse, rounded down, so
    equal customers score alike.  Days count back from the latest order day of the table; customers
    without a readable date are the least recent.  Revenue covers every pair of an item and an order.
    """
    dated = orders.withColumn("day", iso_date("order_date"))
    latest = dated.agg(F.max("day")).first()[0]
    per_customer = dated.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.date_diff(F.lit(latest).cast("date"), F.max("day")).alias("days_since_last"), F.countDistinct("order_id").alias("orders")
    )
    bought = orders_with_item_totals(items, orders, ["order_customer_id"]).groupBy("order_customer_id").agg(F.sum("revenue").alias("revenue"))
    rows = per_customer.join(bought, F.col("customer_id") == F.col("order_customer_id"), "left").drop("order_customer_id")
    checkpoint_root(orders.sparkSession)
    rows = rows.fillna(0, ["revenue"]).withColumn("everyone", F.lit(1)).checkpoint()
    customers = rows.count()

    def scored(df: DataFrame, badness: Column, name: str) -> DataFrame:
        # The rank by badness is one more than the number of customers who are strictly worse.
        ranked = rank_within(df.withColumn("badness", badness), "everyone", "badness", "rank").drop("badness")
        worse = F.col("rank").cast("bigint") - 1
        return ranked.withColumn(name, (1 + F.floor(SCORE_LEVELS * worse / customers)).cast("int")).drop("rank")

    rows = scored(rows, F.coalesce("days_since_last", F.lit(2**31 - 1)), "recency_score")
    rows = scored(rows, -F.col("orders"), "frequency_score")
    rows = scored(rows, -F.col("revenue"), "revenue_score")
    return revenue_as_money(rows.drop("everyone"))


CUSTOMER_VALUE_SCORES_SQL = """
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM shop_orders),
bought AS (
  SELECT o.order_customer_id AS customer_id, sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS revenue
  FROM order_items i JOIN shop_orders o ON i.order_item_order_id = o.order_id GROUP BY 1),
measured AS (
  SELECT d.order_customer_id AS customer_id, CAST((SELECT max(day) FROM dated) - max(d.day) AS INTEGER) AS days_since_last,
         count(DISTINCT d.order_id) AS orders, coalesce(any_value(b.revenue), 0) AS revenue
  FROM dated d LEFT JOIN bought b ON b.customer_id = d.order_customer_id GROUP BY 1)
SELECT customer_id, days_since_last, orders, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY days_since_last DESC NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM measured
"""
