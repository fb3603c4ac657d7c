"""Reports answered from Spark SQL text over tables registered under their own names.

Registering replaces any earlier view of the same name, so a session can re-point a report at
new data by registering again.  Parameters are passed as named SQL arguments, never pasted into
the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.incident_lines import incident_dates, incident_locations

# Orders per (month, status): month is yyyyMM when the date text starts with yyyy-MM (month
# 01-12), else NULL; the status is taken as written.
ORDER_STATUS_COUNTS = """
SELECT CASE WHEN substring(order_date, 1, 7) RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])$'
            THEN concat(substring(order_date, 1, 4), substring(order_date, 6, 2)) END AS month,
       order_status,
       count(*) AS n
FROM shop_orders
GROUP BY 1, 2
"""

# Per month, the highest totals one customer spent on one order date (dense rank <= :n), with
# nested derived tables: item totals per order, totals per (date text, customer), then ranks.
TOP_CUSTOMER_DAYS = """
SELECT month, customer_id, CAST(revenue AS DOUBLE) AS revenue, dense_rank
FROM (
  SELECT month, customer_id, revenue,
         CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INT) AS dense_rank
  FROM (
    SELECT CAST(CASE WHEN substring(o.order_date, 1, 7) RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])$'
                     THEN concat(substring(o.order_date, 1, 4), substring(o.order_date, 6, 2)) END AS INT) AS month,
           o.order_customer_id AS customer_id,
           round(sum(t.revenue), 2) AS revenue
    FROM (
      SELECT order_item_order_id AS order_id,
             sum(CAST(order_item_subtotal AS DECIMAL(18,2))) AS revenue
      FROM order_items
      GROUP BY order_item_order_id
    ) t
    JOIN shop_orders o ON t.order_id = o.order_id
    GROUP BY o.order_date, o.order_customer_id
    HAVING sum(t.revenue) IS NOT NULL
  ) day_totals
) ranked
WHERE dense_rank <= :n
"""


# Customers whose id appears on no order.
INACTIVE_CUSTOMERS = """
SELECT c.customer_id, c.customer_fname, c.customer_lname
FROM shop_customers c LEFT ANTI JOIN shop_orders o ON c.customer_id = o.order_customer_id
"""

# Incidents per (month, type) over the parsed view `incident_dates` (date, type); the month is
# yyyyMM when the first ten characters are a real MM/dd/yyyy date.
MONTHLY_COUNTS_BY_TYPE = """
SELECT CASE WHEN substring(date, 1, 10) RLIKE '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'
             AND try_to_date(substring(date, 1, 10), 'MM/dd/yyyy') IS NOT NULL
            THEN concat(substring(date, 7, 4), substring(date, 1, 2)) END AS month,
       type,
       count(*) AS n
FROM incident_dates
GROUP BY 1, 2
ORDER BY month ASC NULLS FIRST, n DESC, type ASC
"""

# The :k most frequent types at location :location over the parsed view `incident_locations`.
TOP_TYPES_AT_LOCATION = """
SELECT type, count(*) AS n
FROM incident_locations
WHERE location = :location
GROUP BY type
ORDER BY n DESC, type ASC
LIMIT :k
"""


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name, replacing earlier ones."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def order_status_counts(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Orders per (month, status) from SQL text over the view ``shop_orders``."""
    register_views({"shop_orders": orders})
    return spark.sql(ORDER_STATUS_COUNTS)


def top_customer_days(spark: SparkSession, items: DataFrame, orders: DataFrame, n: int = 5) -> DataFrame:
    """Per-order-date top customers from SQL text over ``order_items`` and ``shop_orders``."""
    register_views({"order_items": items, "shop_orders": orders})
    return spark.sql(TOP_CUSTOMER_DAYS, args={"n": n})


def inactive_customers(spark: SparkSession, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers who never ordered, from SQL text over ``shop_customers`` and ``shop_orders``."""
    register_views({"shop_customers": customers, "shop_orders": orders})
    return spark.sql(INACTIVE_CUSTOMERS)


def monthly_counts_by_type(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Incidents per month and type, from SQL text over the parsed view ``incident_dates``."""
    register_views({"incident_dates": incident_dates(lines)})
    return spark.sql(MONTHLY_COUNTS_BY_TYPE)


def top_types_at_location(spark: SparkSession, lines: DataFrame, location: str = "RESIDENCE",
                          k: int = 3) -> DataFrame:
    """The ``k`` most frequent types at ``location``, from SQL text over ``incident_locations``."""
    register_views({"incident_locations": incident_locations(lines)})
    return spark.sql(TOP_TYPES_AT_LOCATION, args={"location": location, "k": k})
