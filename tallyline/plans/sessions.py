"""Shopping phases: each customer's orders split where they paused for long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.functions.dates import iso_date
from tallyline.functions.numbers import cents, money_from_cents
from tallyline.plans.sales import order_listings

PAUSE_DAYS = 90


def order_sessions(orders: DataFrame, items: DataFrame, pause: int = PAUSE_DAYS) -> DataFrame:
    """One row per customer and session: its first and last day, orders and exact revenue.

    An order joins the running session if at most ``pause`` days have passed since the customer's order before.
    Sessions count from 1; orders without a readable day form session 0.  Each order and item counts once,
    however often it is listed.

    Orders are summed per customer and day first.  So a window holds at most one row for each day of the
    calendar, however many orders a customer has.
    """
    sold = items.dropDuplicates(["order_item_id"]).groupBy(F.col("order_item_order_id").alias("_order")).agg(F.sum(cents("order_item_subtotal")).alias("spent"))
    listed = order_listings(orders).select("order_id", "customer_id", iso_date("date").alias("day"))
    days = listed.join(sold, F.col("order_id") == F.col("_order"), "left").groupBy("customer_id", "day").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("spent"), F.lit(0)).alias("spent")
    )
    dated = Window.partitionBy("customer_id").orderBy("day")
    opens = F.coalesce(F.date_diff("day", F.lag("day").over(dated)) > pause, F.lit(True)) & F.col("day").isNotNull()
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("session_no", F.sum("opens").over(dated).cast("int"))
    return numbered.groupBy("customer_id", "session_no").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("orders").alias("orders"), money_from_cents(F.sum("spent")).alias("revenue")
    )


ORDER_SESSIONS_SQL = """
WITH listed AS (
  SELECT order_id, order_customer_id AS customer_id,
         CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM shop_orders QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY coalesce(order_date, '') = '', order_date, order_customer_id) = 1),
sold AS (
  SELECT order_item_order_id, sum(CAST(order_item_subtotal AS DECIMAL(18,2))) AS spent
  FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1) i GROUP BY 1),
opened AS (
  SELECT l.*, coalesce(spent, 0) AS spent,
         CASE WHEN day IS NOT NULL AND coalesce(day - lag(day) OVER w > 90, TRUE) THEN 1 ELSE 0 END AS opens
  FROM listed l LEFT JOIN sold ON order_item_order_id = order_id
  WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST, order_id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY day NULLS FIRST, order_id) AS session_no FROM opened)
SELECT customer_id, CAST(session_no AS INTEGER) AS session_no, min(day) AS first_day, max(day) AS last_day,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(spent) AS DOUBLE) AS revenue
FROM numbered GROUP BY 1, 2
"""
