"""Store roll-ups and data-quality reports: revenue by month, category and department,
cohorts, status spellings, and ids listed more than once.

Revenue is summed in exact cents and given as money on output, as in :mod:`tallyline.plans.store`.
Constants ending in ``_SQL`` state the same results in DuckDB SQL over the store's tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.functions.dates import month_key_iso
from tallyline.functions.numbers import cents, parse_whole_text
from tallyline.operators.aggregates import count_by, orders_with_item_totals
from tallyline.plans.store import ITEM_ORDER_PAIRS_SQL, MONTH_KEY_SQL, revenue_as_money


# --- roll-ups ------------------------------------------------------------------------------


def monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month: exact revenue (as double) and the number of item-order pairs, NULL subtotals included."""
    per_order = orders_with_item_totals(items, orders, ["order_date"])
    monthly = per_order.groupBy(month_key_iso("order_date").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("items").alias("items")
    )
    return revenue_as_money(monthly.where(F.col("revenue").isNotNull()))


MONTHLY_REVENUE_SQL = f"""
SELECT {MONTH_KEY_SQL} AS month, CAST(sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS items
FROM {ITEM_ORDER_PAIRS_SQL} GROUP BY 1 HAVING sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) IS NOT NULL
"""


def revenue_by_category_month(items: DataFrame, orders: DataFrame, products: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """Revenue per (month, category); items of a missing product or unknown category under NULL.

    See :func:`_category_month_cents` for how items reach their category.
    """
    return revenue_as_money(_category_month_cents(items, orders, products, categories))


def _category_month_cents(items: DataFrame, orders: DataFrame, products: DataFrame,
                          categories: DataFrame) -> DataFrame:
    """Revenue in cents per (month, category_id, category_name).

    The category is the category row whose id equals the product's category text read as a
    whole number after trimming spaces (``'07'`` and ``' 7'`` mean 7).  Items are joined to their
    order's month directly (an order rarely repeats a product, so summing per order and product
    first would add a shuffle without shrinking the data) and summed per (month, product) with
    a map-side partial aggregate; the product and category lookups then see one row per month
    and product, however many items there are.
    """
    i = items.select(F.col("order_item_order_id"), F.col("order_item_product_id").alias("product_id"),
                     cents("order_item_subtotal").alias("revenue"))
    o = orders.select(F.col("order_id").alias("_oid"), month_key_iso("order_date").alias("month"))
    per_month_product = (
        i.join(o, i["order_item_order_id"] == o["_oid"], "inner")
        .groupBy("month", "product_id").agg(F.sum("revenue").alias("revenue"))
    )
    prod = products.select(F.col("product_id").alias("_pid"),
                           parse_whole_text("product_category_id", "bigint").alias("_cat"))
    cats = categories.select("category_id", "category_name")
    with_cat = (
        per_month_product.join(prod, per_month_product["product_id"] == prod["_pid"], "left")
        .join(cats, F.col("_cat") == cats["category_id"], "left")
    )
    out = with_cat.groupBy("month", "category_id", "category_name").agg(F.sum("revenue").alias("revenue"))
    return out.where(F.col("revenue").isNotNull())


REVENUE_BY_CATEGORY_MONTH_SQL = f"""
SELECT {MONTH_KEY_SQL} AS month, c.category_id, c.category_name,
       CAST(sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM {ITEM_ORDER_PAIRS_SQL}
LEFT JOIN products p ON p.product_id = i.order_item_product_id
LEFT JOIN categories c ON c.category_id = CASE
    WHEN regexp_full_match(trim(p.product_category_id), '[+-]?[0-9]+')
    THEN TRY_CAST(trim(p.product_category_id) AS BIGINT) END
GROUP BY 1, 2, 3 HAVING sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) IS NOT NULL
"""



# --- further roll-ups ------------------------------------------------------------------------


def revenue_by_department_month(items: DataFrame, orders: DataFrame, products: DataFrame,
                                categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Revenue per (month, department) through each item's product and category.

    Items whose product, category or department is missing (or whose category text is not a
    whole number) are kept under a NULL department.
    """
    per_category = _category_month_cents(items, orders, products, categories)
    cats = categories.select(F.col("category_id").alias("_cid"), "category_department_id")
    deps = departments.select("department_id", "department_name")
    joined = (
        per_category.join(cats, per_category["category_id"] == cats["_cid"], "left")
        .join(deps, F.col("category_department_id") == deps["department_id"], "left")
    )
    out = joined.groupBy("month", "department_id", "department_name").agg(
        F.sum("revenue").alias("revenue")
    )
    return revenue_as_money(out)


REVENUE_BY_DEPARTMENT_MONTH_SQL = f"""
SELECT {MONTH_KEY_SQL} AS month, d.department_id, d.department_name,
       CAST(sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM {ITEM_ORDER_PAIRS_SQL}
LEFT JOIN products p ON p.product_id = i.order_item_product_id
LEFT JOIN categories c ON c.category_id = CASE
    WHEN regexp_full_match(trim(p.product_category_id), '[+-]?[0-9]+')
    THEN TRY_CAST(trim(p.product_category_id) AS BIGINT) END
LEFT JOIN departments d ON d.department_id = c.category_department_id
GROUP BY 1, 2, 3 HAVING sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) IS NOT NULL
"""


def customer_first_order_month(orders: DataFrame) -> DataFrame:
    """Per customer id found on orders: the earliest readable order month and the number of orders.

    ``first_month`` is NULL when none of the customer's order dates has an ISO month.  The base
    of a cohort report: customers grouped by the month they first ordered.
    """
    return orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.min(month_key_iso("order_date")).alias("first_month"), F.count(F.lit(1)).alias("orders")
    )


CUSTOMER_FIRST_ORDER_MONTH_SQL = f"""
SELECT o.order_customer_id AS customer_id, min({MONTH_KEY_SQL}) AS first_month, CAST(count(*) AS BIGINT) AS orders
FROM shop_orders o GROUP BY 1
"""


def normalized_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per (month, status) with the status trimmed and upper-cased (NULL stays NULL)."""
    return count_by(orders, month_key_iso("order_date").alias("month"),
                    F.upper(F.trim("order_status")).alias("order_status"))


NORMALIZED_STATUS_COUNTS_SQL = f"""
SELECT {MONTH_KEY_SQL} AS month, upper(trim(o.order_status)) AS order_status, CAST(count(*) AS BIGINT) AS n
FROM shop_orders o GROUP BY 1, 2
"""


def _month_index(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers active per (first-order month, month): how each monthly cohort keeps ordering.

    A customer belongs to the cohort of its earliest readable order month and is active in every
    month with an order; ``months_after`` counts months since the cohort month (0 for the first).
    Orders without a readable month are not counted.  Orders are first reduced to distinct
    (customer, month) pairs, so a customer with a huge number of orders is at most one row per
    month, and the cohort month comes from a window over those few rows per customer.
    """
    active = orders.select(
        F.col("order_customer_id").alias("customer_id"), month_key_iso("order_date").alias("month")
    ).where(F.col("month").isNotNull()).distinct()
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    out = with_cohort.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    return out.select("cohort", "month", (_month_index(F.col("month")) - _month_index(F.col("cohort")))
                      .alias("months_after"), "customers")


COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT o.order_customer_id AS customer_id, {MONTH_KEY_SQL} AS month FROM shop_orders o
           WHERE {MONTH_KEY_SQL} IS NOT NULL),
     f AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY 1)
SELECT f.cohort, a.month,
       CAST(substr(a.month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.month, 5, 2) AS INTEGER)
         - CAST(substr(f.cohort, 1, 4) AS INTEGER) * 12 - CAST(substr(f.cohort, 5, 2) AS INTEGER) AS months_after,
       CAST(count(*) AS BIGINT) AS customers
FROM a JOIN f ON a.customer_id = f.customer_id GROUP BY 1, 2, 3
"""


# --- data quality ---------------------------------------------------------------------------


# Stand-in for a NULL status inside sets and sorts (it sorts before every other text).
_NUL = "\x00"


def order_status_changes(orders: DataFrame) -> DataFrame:
    """Order ids listed with more than one distinct status, with those statuses and the row count.

    ``statuses`` is sorted, NULL first when present; each order holds a handful of statuses at
    most, so the per-order list stays small.  Statuses are compared as written.
    """
    per_order = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.coalesce(F.col("order_status"), F.lit(_NUL))).alias("_n"),
        F.array_sort(F.collect_set(F.coalesce(F.col("order_status"), F.lit(_NUL)))).alias("_s"),
    )
    changed = per_order.where(F.col("_n") > 1)
    return changed.select(
        "order_id",
        F.transform("_s", lambda x: F.when(x != F.lit(_NUL), x)).alias("statuses"),
        "rows",
    )


ORDER_STATUS_CHANGES_SQL = """
SELECT order_id, list_sort(list(DISTINCT order_status), 'ASC', 'NULLS FIRST') AS statuses,
       CAST(count(*) AS BIGINT) AS rows
FROM shop_orders GROUP BY order_id HAVING count(DISTINCT coalesce(order_status, chr(0))) > 1
"""


def repeated_customers(customers: DataFrame) -> DataFrame:
    """Customer ids listed more than once, with how often and how many distinct e-mails.

    Every report that joins names yields one row per listing, so these ids multiply rows.
    """
    per_id = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_email").alias("emails")
    )
    return per_id.where(F.col("rows") > 1)


REPEATED_CUSTOMERS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customer_email) AS BIGINT) AS emails
FROM shop_customers GROUP BY customer_id HAVING count(*) > 1
"""
