"""Store reports: inactive customers, join forms, revenue and quantity per month and customer,
and the top customers per month.  Roll-ups and data-quality reports are in
:mod:`tallyline.plans.rollups`.

All revenue is the exact sum of item subtotals over every item-order pair, whatever the
order's status, carried in whole cents and given as money on output; quantity is the integer
sum of item quantities.  Months are ISO month keys
of the order date text (``'yyyyMM'`` or NULL, NULL being a group of its own).

Constants ending in ``_SQL`` state the same results in DuckDB SQL over tables named
``shop_customers``, ``shop_orders``, ``order_items``, ``products`` and ``categories``; they join
every item-order pair directly, without the pre-aggregation the Spark plans use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import is_iso_date_on_or_after, month_key_iso, month_number_iso
from tallyline.functions.numbers import money_from_cents, unit_price
from tallyline.operators.aggregates import (
    collect_pairs,
    count_by,
    measure_by_month_customer,
    nth_distinct_cutoff,
    orders_with_item_totals,
)
from tallyline.operators.joins import (
    anti_join,
    anti_join_distinct,
    attach_names,
    left_outer_join,
    pair_items_with_orders,
)
from tallyline.operators.ranking import rank_within, top_k, top_n_per_group

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]
ITEM_COLUMNS = [
    "order_item_id", "order_item_order_id", "order_item_product_id",
    "order_item_quantity", "order_item_subtotal", "order_item_product_price",
]
NAME_COLUMNS = ["customer_id", "customer_fname", "customer_lname"]

# DuckDB forms of the ISO month key and of the item-order pairs, shared by the check queries.
MONTH_KEY_SQL = (
    "CASE WHEN regexp_full_match(substr(o.order_date, 1, 7), '[0-9]{4}-(0[1-9]|1[0-2])') "
    "THEN substr(o.order_date, 1, 4) || substr(o.order_date, 6, 2) END"
)
ITEM_ORDER_PAIRS_SQL = "order_items i JOIN shop_orders o ON i.order_item_order_id = o.order_id"


def revenue_as_money(df: DataFrame) -> DataFrame:
    """The ``revenue`` column, summed and ranked in exact cents, as money (``double``)."""
    return df.withColumn("revenue", money_from_cents("revenue"))


# --- customers without orders -------------------------------------------------------------


def inactive_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer rows whose id appears on no order of any date or status; repeats kept."""
    return anti_join_distinct(customers, orders, "customer_id", "order_customer_id").select(*NAME_COLUMNS)


INACTIVE_CUSTOMERS_SQL = """
SELECT c.customer_id, c.customer_fname, c.customer_lname FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_customer_id = c.customer_id)
"""


def inactive_customers_since(customers: DataFrame, orders: DataFrame, since: str) -> DataFrame:
    """Customer rows with no order dated (a real ``yyyy-MM-dd`` date) on or after ``since``."""
    recent = orders.where(is_iso_date_on_or_after("order_date", since))
    return anti_join_distinct(customers, recent, "customer_id", "order_customer_id").select(*NAME_COLUMNS)


INACTIVE_CUSTOMERS_SINCE_SQL = """
SELECT c.customer_id, c.customer_fname, c.customer_lname FROM shop_customers c
WHERE NOT EXISTS (
  SELECT 1 FROM shop_orders o WHERE o.order_customer_id = c.customer_id
    AND regexp_full_match(substr(o.order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(substr(o.order_date, 1, 10), '%Y-%m-%d') >= DATE '2023-01-01')
"""


# --- join forms ----------------------------------------------------------------------------


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order rows whose id no item names; repeats kept, all order columns unchanged."""
    return anti_join_distinct(orders, items, "order_id", "order_item_order_id").select(*ORDER_COLUMNS)


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT o.* FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows whose order id matches no order; repeats kept, all item columns unchanged."""
    return anti_join(items, orders, "order_item_order_id", "order_id").select(*ITEM_COLUMNS)


ORPHAN_ORDER_ITEMS_SQL = """
SELECT i.* FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id)
"""


def orders_of_unknown_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows naming a customer id absent from the customer table (a NULL id matches nothing)."""
    return anti_join(orders, customers, "order_customer_id", "customer_id").select(*ORDER_COLUMNS)


ORDERS_OF_UNKNOWN_CUSTOMERS_SQL = """
SELECT o.* FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.order_customer_id)
"""


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer row with each of its orders' ids, or once with a NULL ``order_id``."""
    return left_outer_join(
        customers.select(*NAME_COLUMNS), orders, "customer_id", "order_customer_id", ["order_id"]
    ).select(*NAME_COLUMNS, "order_id")


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c.customer_id, c.customer_fname, c.customer_lname, o.order_id
FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.order_customer_id
"""


def items_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (item, order) pair with equal order id: item id, order id, customer, date, subtotal."""
    pairs = pair_items_with_orders(
        items, orders, ["order_item_id", "order_item_subtotal"], ["order_customer_id", "order_date"]
    )
    return pairs.select("order_item_id", "order_id", "order_customer_id", "order_date", "order_item_subtotal")


ITEMS_WITH_ORDERS_SQL = f"""
SELECT i.order_item_id, o.order_id, o.order_customer_id, o.order_date, i.order_item_subtotal FROM {ITEM_ORDER_PAIRS_SQL}
"""


# --- revenue and quantity per month and customer ------------------------------------------


def monthly_customer_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``month, customer_id, revenue`` -- exact sums, given as double; unknown customers kept."""
    return revenue_as_money(measure_by_month_customer(items, orders, "revenue"))


MONTHLY_CUSTOMER_REVENUE_SQL = f"""
SELECT {MONTH_KEY_SQL} AS month, o.order_customer_id AS customer_id,
       CAST(sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM {ITEM_ORDER_PAIRS_SQL} GROUP BY 1, 2 HAVING sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) IS NOT NULL
"""


def named_monthly_revenue(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue per customer with names attached; customers not in the table drop out."""
    revenue = measure_by_month_customer(items, orders, "revenue")
    named = attach_names(revenue, customers)
    return revenue_as_money(named).select("month", "customer_id", "revenue", "customer_fname", "customer_lname")


NAMED_MONTHLY_REVENUE_SQL = f"""
WITH r AS ({MONTHLY_CUSTOMER_REVENUE_SQL})
SELECT r.month, r.customer_id, r.revenue, c.customer_fname, c.customer_lname
FROM r JOIN shop_customers c ON r.customer_id = c.customer_id
"""


def monthly_revenue_pairs(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month, the list of ``(customer_id, revenue)`` entries, one per customer with revenue.

    The month's whole list is one row by definition, so this suits bounded months; the ranking
    reports never gather a month like this.
    """
    revenue = monthly_customer_revenue(items, orders)
    return collect_pairs(revenue, "month", ["customer_id", "revenue"], "pairs")


def monthly_quantity(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``month, customer_id, quantity`` -- the bigint sum of item quantities."""
    return measure_by_month_customer(items, orders, "quantity")


MONTHLY_QUANTITY_SQL = f"""
SELECT {MONTH_KEY_SQL} AS month, o.order_customer_id AS customer_id,
       CAST(sum(i.order_item_quantity) AS BIGINT) AS quantity
FROM {ITEM_ORDER_PAIRS_SQL} GROUP BY 1, 2
"""


def quantity_ranks(items: DataFrame, orders: DataFrame, kind: str) -> DataFrame:
    """Each (month, customer) quantity with its ``rank`` or ``dense_rank`` within the month."""
    return rank_within(monthly_quantity(items, orders), "month", "quantity", kind)


def quantity_rank_sql(kind: str, n: int | None = None) -> str:
    """DuckDB check of :func:`quantity_ranks` (and of its top-``n`` cut when ``n`` is given)."""
    ranked = (
        f"SELECT month, customer_id, quantity, CAST({kind}() OVER (PARTITION BY month ORDER BY quantity DESC) "
        f"AS INTEGER) AS {kind} FROM ({MONTHLY_QUANTITY_SQL}) q"
    )
    return ranked if n is None else f"SELECT * FROM ({ranked}) r WHERE {kind} <= {n}"


def top_quantity_customers(items: DataFrame, orders: DataFrame, n: int, kind: str) -> DataFrame:
    """Per month, customers whose quantity ``rank`` or ``dense_rank`` is at most ``n``."""
    return top_n_per_group(monthly_quantity(items, orders), "month", "quantity", n, kind).select(
        "month", "customer_id", "quantity", kind
    )


def quantity_cutoffs(items: DataFrame, orders: DataFrame, n: int) -> DataFrame:
    """Per month, the smallest of the ``n`` largest distinct customer quantities."""
    return nth_distinct_cutoff(monthly_quantity(items, orders), "month", "quantity", n)


def quantity_cutoff_sql(n: int) -> str:
    return f"SELECT month, min(quantity) AS cutoff FROM ({quantity_rank_sql('dense_rank', n)}) t GROUP BY month"


def top_quantity_lists(items: DataFrame, orders: DataFrame, n: int) -> DataFrame:
    """Per month, ``top``: the entries reaching the ``n``-th largest distinct quantity, largest first.

    Rows are cut to the top ``n`` distinct values with a window before any list is built, so only
    kept entries are gathered.
    """
    kept = top_quantity_customers(items, orders, n, "dense_rank")
    lists = kept.groupBy("month").agg(
        F.sort_array(F.collect_list(F.struct("quantity", "customer_id")), asc=False).alias("_by_qty")
    )
    return lists.select(
        "month",
        F.transform("_by_qty", lambda e: F.struct(e["customer_id"].alias("customer_id"),
                                                  e["quantity"].alias("quantity"))).alias("top"),
    )


def explode_top_lists(lists: DataFrame, list_col: str = "top") -> DataFrame:
    """One row per list entry, keeping the month: ``month, customer_id, quantity``."""
    return lists.select("month", F.inline(list_col))


# --- top customers per month --------------------------------------------------------------


def top_customers_dense(items: DataFrame, orders: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """Per month, customers holding one of the ``n`` largest distinct revenues; names joined after.

    A ranked customer missing from the customer table keeps its place and then drops out; one
    listed several times gives a row per listing.  Sorted by month (NULL first), revenue
    descending, customer id.
    """
    revenue = measure_by_month_customer(items, orders, "revenue")
    kept = top_n_per_group(revenue, "month", "revenue", n, "dense_rank")
    named = attach_names(kept, customers)
    return (
        named.orderBy(F.col("month").asc_nulls_first(), F.col("revenue").desc(), F.col("customer_id"))
        .select("month", "customer_id", "customer_fname", "customer_lname",
                money_from_cents("revenue").alias("revenue"), "dense_rank")
    )


def top_customers_dense_sql(n: int = 5) -> str:
    return f"""
SELECT r.month, r.customer_id, c.customer_fname, c.customer_lname, r.revenue, r.dense_rank
FROM (SELECT month, customer_id, revenue,
             CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS dense_rank
      FROM ({MONTHLY_CUSTOMER_REVENUE_SQL}) m) r
JOIN shop_customers c ON r.customer_id = c.customer_id
WHERE r.dense_rank <= {n}
ORDER BY r.month NULLS FIRST, r.revenue DESC, r.customer_id
"""


def top_customers_rank(items: DataFrame, orders: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """Per month, customer rows ranked ``n`` or better (gaps after ties); names joined before ranking.

    Customers missing from the table vanish before ranking; one listed several times yields
    several equal rows, each counted by the ranks.  ``dense_rank`` is reported alongside.
    """
    revenue = measure_by_month_customer(items, orders, "revenue")
    named = attach_names(revenue, customers)
    kept = top_n_per_group(named, "month", "revenue", n, "rank", also=("dense_rank",))
    return kept.select("month", "customer_id", money_from_cents("revenue").alias("revenue"),
                       "customer_fname", "customer_lname", "rank", "dense_rank")


def top_customers_rank_sql(n: int = 5) -> str:
    return f"""
SELECT * FROM (
  SELECT month, customer_id, revenue, customer_fname, customer_lname,
         CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank,
         CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS dense_rank
  FROM ({NAMED_MONTHLY_REVENUE_SQL}) x) r
WHERE rank <= {n}
"""


def top_customer_days(items: DataFrame, orders: DataFrame, n: int = 5) -> DataFrame:
    """Per month, the ``n`` highest distinct totals one customer spent on one order date.

    Revenue is summed per (order date text, customer) -- a NULL date being one group -- and
    rounded half away from zero to cents; the month is the integer ``yyyyMM`` (NULL when the text
    has no ISO month).  A customer may appear once per distinct date text.  No customer table is
    read, so unknown customers stay.
    """
    per_order = orders_with_item_totals(items, orders, ["order_date", "order_customer_id"])
    # Sums of whole cents are already rounded to cents, so rounding to two decimals keeps them.
    per_day = per_order.groupBy("order_date", F.col("order_customer_id").alias("customer_id")).agg(
        F.sum("revenue").alias("revenue")
    ).where(F.col("revenue").isNotNull())
    monthly = per_day.select(month_number_iso("order_date").alias("month"), "customer_id", "revenue")
    kept = top_n_per_group(monthly, "month", "revenue", n, "dense_rank")
    return kept.select("month", "customer_id", money_from_cents("revenue").alias("revenue"), "dense_rank")


def top_customer_days_sql(n: int = 5) -> str:
    return f"""
SELECT month, customer_id, revenue, dense_rank FROM (
  SELECT CAST({MONTH_KEY_SQL.replace('o.order_date', 'order_date')} AS INTEGER) AS month, customer_id,
         CAST(revenue AS DOUBLE) AS revenue,
         CAST(dense_rank() OVER (PARTITION BY CAST({MONTH_KEY_SQL.replace('o.order_date', 'order_date')} AS INTEGER)
                                 ORDER BY revenue DESC) AS INTEGER) AS dense_rank
  FROM (SELECT o.order_date, o.order_customer_id AS customer_id,
               round(sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))), 2) AS revenue
        FROM {ITEM_ORDER_PAIRS_SQL} GROUP BY o.order_date, o.order_customer_id
        HAVING sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) IS NOT NULL) d) r
WHERE dense_rank <= {n}
"""


def top_customers_in_month(items: DataFrame, orders: DataFrame, customers: DataFrame, month: str,
                           n: int = 5) -> DataFrame:
    """The dense top-``n`` report for one ``'yyyyMM'`` month.

    Only orders whose date text starts with ``yyyy-MM`` are read; the prefix test reaches the
    Parquet scan as a pushed filter.
    """
    prefix = f"{month[:4]}-{month[4:6]}"
    in_month = orders.where(F.col("order_date").startswith(prefix))
    per_order = orders_with_item_totals(items, in_month, ["order_customer_id"])
    revenue = per_order.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.sum("revenue").alias("revenue")
    ).where(F.col("revenue").isNotNull()).withColumn("month", F.lit(month))
    kept = top_n_per_group(revenue, "month", "revenue", n, "dense_rank")
    named = attach_names(kept, customers)
    return named.select("month", "customer_id", "customer_fname", "customer_lname",
                        money_from_cents("revenue").alias("revenue"), "dense_rank")


def top_customers_in_month_sql(month: str, n: int = 5) -> str:
    prefix = f"{month[:4]}-{month[4:6]}"
    return f"""
SELECT '{month}' AS month, r.customer_id, c.customer_fname, c.customer_lname,
       CAST(r.revenue AS DOUBLE) AS revenue, r.dense_rank
FROM (SELECT customer_id, revenue,
             CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS dense_rank
      FROM (SELECT o.order_customer_id AS customer_id,
                   sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS revenue
            FROM {ITEM_ORDER_PAIRS_SQL} WHERE starts_with(o.order_date, '{prefix}')
            GROUP BY 1 HAVING sum(CAST(i.order_item_subtotal AS DECIMAL(18,2))) IS NOT NULL) s) r
JOIN shop_customers c ON r.customer_id = c.customer_id
WHERE r.dense_rank <= {n}
"""


def top_customers(items: DataFrame, orders: DataFrame, customers: DataFrame | None = None, n: int = 5,
                  ties: str = "dense", grain: str = "month", names: str = "after",
                  month: str | None = None) -> DataFrame:
    """One entry point for the three readings of "top customers per month".

    * ``ties="dense", grain="month", names="after"`` -- :func:`top_customers_dense`;
    * ``ties="rank", grain="month", names="before"`` -- :func:`top_customers_rank`;
    * ``ties="dense", grain="day", names=None`` -- :func:`top_customer_days`.

    ``month`` (``'yyyyMM'``) restricts the report to one month; the date-prefix filter reaches
    the Parquet scan.
    """
    if month is not None:
        orders = orders.where(F.col("order_date").startswith(f"{month[:4]}-{month[4:6]}"))
    if (ties, grain, names) == ("dense", "month", "after"):
        return top_customers_dense(items, orders, customers, n)
    if (ties, grain, names) == ("rank", "month", "before"):
        return top_customers_rank(items, orders, customers, n)
    if (ties, grain, names) == ("dense", "day", None):
        return top_customer_days(items, orders, n)
    raise ValueError(f"unsupported combination ties={ties!r}, grain={grain!r}, names={names!r}")


# --- small building blocks shown on the store tables ----------------------------------------


def order_counts_by_month_status(orders: DataFrame) -> DataFrame:
    """Orders per (month, status) present; status as written, NULL a status of its own."""
    return count_by(orders, month_key_iso("order_date").alias("month"), F.col("order_status"))


ORDER_COUNTS_BY_MONTH_STATUS_SQL = f"""
SELECT {MONTH_KEY_SQL} AS month, o.order_status, CAST(count(*) AS BIGINT) AS n FROM shop_orders o GROUP BY 1, 2
"""


def order_counts_sorted(orders: DataFrame) -> DataFrame:
    """Order counts per (month, status): month ascending (NULL first), n descending, status ascending."""
    return order_counts_by_month_status(orders).orderBy(
        F.col("month").asc_nulls_first(), F.col("n").desc(), F.col("order_status").asc_nulls_first()
    )


ORDER_COUNTS_SORTED_SQL = (
    ORDER_COUNTS_BY_MONTH_STATUS_SQL + " ORDER BY month ASC NULLS FIRST, n DESC, order_status ASC NULLS FIRST"
)


def largest_subtotals(items: DataFrame, k: int) -> DataFrame:
    """The ``k`` item rows with the largest subtotal (NULL never chosen); ties to the smaller id."""
    chosen = top_k(items.where(F.col("order_item_subtotal").isNotNull()),
                   [F.col("order_item_subtotal").desc(), F.col("order_item_id").asc()], k)
    return chosen.select("order_item_id", "order_item_order_id", "order_item_subtotal")


def largest_subtotals_sql(k: int) -> str:
    return f"""
SELECT order_item_id, order_item_order_id, order_item_subtotal FROM order_items
WHERE order_item_subtotal IS NOT NULL ORDER BY order_item_subtotal DESC, order_item_id LIMIT {k}
"""


def item_unit_prices(items: DataFrame) -> DataFrame:
    """Per item row: ``unit_price`` = exact subtotal / quantity rounded half away from zero to cents."""
    return items.select("order_item_id", unit_price("order_item_subtotal", "order_item_quantity").alias("unit_price"))


# Integer arithmetic on cents: round(c / q) half away from zero is
# sign(c * q) * floor((2|c| + |q|) / (2|q|)).
ITEM_UNIT_PRICES_SQL = """
SELECT order_item_id,
       CASE WHEN order_item_quantity <> 0 THEN CAST(
         CAST(sign(c) * sign(order_item_quantity) * ((2 * abs(c) + abs(order_item_quantity))
              // (2 * abs(order_item_quantity))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS unit_price
FROM (SELECT *, CAST(round(order_item_subtotal * 100) AS BIGINT) AS c FROM order_items) t
"""


ORDER_MONTH_KEYS_SQL = f"SELECT o.order_id, {MONTH_KEY_SQL} AS month FROM shop_orders o"
ORDERS_WITH_MONTH_SQL = f"SELECT o.*, {MONTH_KEY_SQL} AS month FROM shop_orders o"


