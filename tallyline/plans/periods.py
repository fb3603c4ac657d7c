"""Different customers in any period, from one small summary per day.

A summary is a sketch of the customers who ordered that day.  Sketches of several days merge into one that counts
each customer once, with an error of about 0.8 percent, so a period is answered without its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.functions.dates import iso_date

DAYS_DDL = "day date, customers binary"
#: Sketches have two to this power of registers: 16 KB for a busy day.
SKETCH_SIZE = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """One summary per day with orders; orders without a readable day do not count."""
    dated = orders.select(iso_date("order_date").alias("day"), "order_customer_id").where("day IS NOT NULL")
    return dated.groupBy("day").agg(F.hll_sketch_agg("order_customer_id", SKETCH_SIZE).alias("customers"))


def merged_days(days: DataFrame) -> DataFrame:
    """One summary per day from several, as new orders bring further ones for days already known."""
    return days.groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))


def customers_between(days: DataFrame, first: str, last: str) -> DataFrame:
    """The estimated number of different customers from the day ``first`` to ``last``, as one row."""
    known = days.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return known.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("double").alias("customers"))


def customers_by_period(days: DataFrame) -> DataFrame:
    """Estimates for every period from the start of one month to the end of the same or a later one.

    Both months hold orders.  The windows here run over months, of which there are never many.
    """
    months = days.groupBy(F.date_format("day", "yyyyMM").alias("to_month")).agg(F.hll_union_agg("customers").alias("customers"))
    up_to = Window.partitionBy(F.lit(1)).orderBy("to_month")
    spans = months.withColumn("starts", F.collect_list("to_month").over(up_to)).withColumn("from_month", F.explode("starts"))
    since = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("customers").over(since)).cast("double").alias("customers"))


EXACT_CUSTOMERS_BY_PERIOD_SQL = """
WITH active AS (
  SELECT DISTINCT strftime(day, '%Y%m') AS month, customer FROM (
    SELECT order_customer_id AS customer, CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM shop_orders) d
  WHERE day IS NOT NULL),
months AS (SELECT DISTINCT month FROM active)
SELECT a.month AS from_month, b.month AS to_month, count(DISTINCT customer) AS customers
FROM months a JOIN months b ON a.month <= b.month JOIN active c ON c.month BETWEEN a.month AND b.month GROUP BY 1, 2
"""
