"""Store jobs over a folder of Parquet tables (shop_customers, shop_orders, order_items, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import month_key_iso
from tallyline.functions.text import join_with_space, slice_text

from tallyline.plans import baskets, rollups, sales, sessions, sql_reports, store
from tallyline.sources.render import render_delimited, write_lines
from tallyline.sources.tables import finish_run, new_run, read_table, shared_folder

TOP_N = 5
INACTIVE_SINCE = "2023-01-01"
REPORT_MONTH = "202312"
LARGEST_K = 10
SUBTOTAL_BOUND = 500.00
ROW_LIMIT = 20
ORDER_NAMES = ("id", "placed", "customer_id", "status")


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who never placed an order of any date or status."""
    customers, orders = _tables(spark, folder, "shop_customers", "shop_orders")
    return store.inactive_customers(customers, orders)


def inactive_customers_since(spark: SparkSession, folder: str, since: str = INACTIVE_SINCE) -> DataFrame:
    """Customers with no order dated on or after ``since``."""
    customers, orders = _tables(spark, folder, "shop_customers", "shop_orders")
    return store.inactive_customers_since(customers, orders, since)


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that have no line items."""
    orders, items = _tables(spark, folder, "shop_orders", "order_items")
    return store.orders_without_items(orders, items)


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Line items whose order does not exist."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.orphan_order_items(items, orders)


def orders_of_unknown_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders naming a customer who does not exist."""
    orders, customers = _tables(spark, folder, "shop_orders", "shop_customers")
    return store.orders_of_unknown_customers(orders, customers)


def customers_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with each of its orders, or one empty match."""
    customers, orders = _tables(spark, folder, "shop_customers", "shop_orders")
    return store.customers_with_orders(customers, orders)


def items_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each line item paired with its order."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.items_with_orders(items, orders)


def monthly_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue per (month, customer)."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.monthly_customer_revenue(items, orders)


def named_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per customer with names; unknown customers drop out."""
    items, orders, customers = _tables(spark, folder, "order_items", "shop_orders", "shop_customers")
    return store.named_monthly_revenue(items, orders, customers)


def monthly_revenue_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the list of (customer, revenue) entries."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.monthly_revenue_pairs(items, orders)


def quantity_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly customer quantities with their rank (gaps after ties)."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.quantity_ranks(items, orders, "rank")


def quantity_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly customer quantities with their dense rank."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.quantity_ranks(items, orders, "dense_rank")


def top_quantity_rank(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Per month, customers whose quantity ranks ``n`` or better."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.top_quantity_customers(items, orders, n, "rank")


def top_quantity_dense(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Per month, customers holding one of the ``n`` largest distinct quantities."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.top_quantity_customers(items, orders, n, "dense_rank")


def quantity_cutoffs(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Per month, the smallest of the ``n`` largest distinct customer quantities."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.quantity_cutoffs(items, orders, n)


def top_quantity_lists(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Per month, the list of customer entries at the top ``n`` distinct quantities."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.top_quantity_lists(items, orders, n)


TOP_QUANTITY_ENTRIES_SQL = (
    f"SELECT month, customer_id, quantity FROM ({store.quantity_rank_sql('dense_rank', TOP_N)}) t"
)


def top_quantity_entries(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The per-month top-quantity lists turned back into one row per entry."""
    return store.explode_top_lists(top_quantity_lists(spark, folder, n))


def top_customers_dense(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Per month, customers at the ``n`` highest distinct revenues, names joined after ranking."""
    items, orders, customers = _tables(spark, folder, "order_items", "shop_orders", "shop_customers")
    return store.top_customers_dense(items, orders, customers, n)


def top_customers_rank(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Per month, customers ranked ``n`` or better by revenue, names joined before ranking."""
    items, orders, customers = _tables(spark, folder, "order_items", "shop_orders", "shop_customers")
    return store.top_customers_rank(items, orders, customers, n)


def top_customer_days(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Per month, the highest totals one customer spent on one order date."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return store.top_customer_days(items, orders, n)


def top_customers_in_month(spark: SparkSession, folder: str, month: str = REPORT_MONTH,
                           n: int = TOP_N) -> DataFrame:
    """The dense top-customers report for one month."""
    items, orders, customers = _tables(spark, folder, "order_items", "shop_orders", "shop_customers")
    return store.top_customers_in_month(items, orders, customers, month, n)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue and item count per month."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return rollups.monthly_revenue(items, orders)


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month and product category, unknown categories under NULL."""
    items, orders, products, categories = _tables(
        spark, folder, "order_items", "shop_orders", "products", "categories"
    )
    return rollups.revenue_by_category_month(items, orders, products, categories)


def revenue_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month and department, unknown departments under NULL."""
    items, orders, products, categories, departments = _tables(
        spark, folder, "order_items", "shop_orders", "products", "categories", "departments"
    )
    return rollups.revenue_by_department_month(items, orders, products, categories, departments)


def customer_first_order_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer on the orders, the first readable order month and the order count."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return rollups.customer_first_order_month(orders)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers active per (first-order month, month)."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return rollups.cohort_retention(orders)


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids listed with more than one status."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return rollups.order_status_changes(orders)


def repeated_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids listed more than once."""
    (customers,) = _tables(spark, folder, "shop_customers")
    return rollups.repeated_customers(customers)


def normalized_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per (month, status) with statuses trimmed and upper-cased."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return rollups.normalized_status_counts(orders)


def order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per (month, status)."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return store.order_counts_by_month_status(orders)


def order_counts_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per (month, status), month ascending then count descending."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return store.order_counts_sorted(orders)


ITEM_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM order_items"


def item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows in the line item table."""
    (items,) = _tables(spark, folder, "order_items")
    return items.agg(F.count(F.lit(1)).alias("n"))


def some_orders(spark: SparkSession, folder: str, n: int = ROW_LIMIT) -> DataFrame:
    """Any ``n`` order rows."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return orders.limit(n)


def largest_subtotals(spark: SparkSession, folder: str, k: int = LARGEST_K) -> DataFrame:
    """The ``k`` line items with the largest subtotals."""
    (items,) = _tables(spark, folder, "order_items")
    return store.largest_subtotals(items, k)


CUSTOMER_NAMES_SQL = "SELECT customer_id, customer_fname, customer_lname FROM shop_customers"


def customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Customer id and names of every customer row."""
    (customers,) = _tables(spark, folder, "shop_customers")
    return customers.select(*store.NAME_COLUMNS)


RENAMED_ORDERS_SQL = (
    "SELECT order_id AS id, order_date AS placed, order_customer_id AS customer_id, order_status AS status "
    "FROM shop_orders"
)


def renamed_orders(spark: SparkSession, folder: str, names: tuple[str, ...] = ORDER_NAMES) -> DataFrame:
    """The order columns under new names, by position."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return orders.select(*store.ORDER_COLUMNS).toDF(*names)


def orders_with_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row with its ISO month key added."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return orders.select(*store.ORDER_COLUMNS).withColumn("month", month_key_iso("order_date"))


ORDERS_WITHOUT_DATE_SQL = "SELECT * FROM shop_orders WHERE order_date IS NULL"


def orders_without_date(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose date is NULL."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return orders.where(F.col("order_date").isNull()).select(*store.ORDER_COLUMNS)


LARGE_ITEMS_SQL = f"SELECT * FROM order_items WHERE order_item_subtotal >= {SUBTOTAL_BOUND}"


def large_items(spark: SparkSession, folder: str, bound: float = SUBTOTAL_BOUND) -> DataFrame:
    """Line items whose subtotal reaches ``bound``."""
    (items,) = _tables(spark, folder, "order_items")
    return items.where(F.col("order_item_subtotal") >= F.lit(bound)).select(*store.ITEM_COLUMNS)


ORDER_YEARS_SQL = "SELECT order_id, substr(order_date, 1, 4) AS year FROM shop_orders"


def order_years(spark: SparkSession, folder: str) -> DataFrame:
    """The first four characters of each order date text."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return orders.select("order_id", slice_text("order_date", 1, 4).alias("year"))


CUSTOMER_FULL_NAMES_SQL = (
    "SELECT customer_id, customer_fname || ' ' || customer_lname AS full_name FROM shop_customers"
)


def customer_full_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first and last name joined by one space."""
    (customers,) = _tables(spark, folder, "shop_customers")
    return customers.select("customer_id", join_with_space("customer_fname", "customer_lname").alias("full_name"))


def order_month_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ISO month key of each order."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return orders.select("order_id", month_key_iso("order_date").alias("month"))


def item_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's unit price rounded half away from zero to cents."""
    (items,) = _tables(spark, folder, "order_items")
    return store.item_unit_prices(items)


def order_status_counts_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per (month, status) answered from SQL text over registered views."""
    (orders,) = _tables(spark, folder, "shop_orders")
    return sql_reports.order_status_counts(spark, orders)


def top_customer_days_sql(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The per-order-date top customers report from SQL text with nested derived tables."""
    items, orders = _tables(spark, folder, "order_items", "shop_orders")
    return sql_reports.top_customer_days(spark, items, orders, n)


def rendered_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Order rows rendered as comma-separated lines and stored as text files.

    Returns one line per order and writes the same lines to ``out_dir`` (a fresh folder under the
    session's checkpoint folder when not given).  Text files read back have a row more wherever a
    quoted field holds a line break, so the result is not read from them.
    """
    (orders,) = _tables(spark, folder, "shop_orders")
    target = out_dir or shared_folder(spark, "rendered-orders")
    lines = render_delimited(orders, store.ORDER_COLUMNS)
    write_lines(lines, target)
    return lines


def build_sales_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean sales table, one row per item of a known order, and return it.

    Each run writes to a new folder in ``out_dir`` (without it, beside the checkpoints), so that it can be repeated, also
    after one that broke; ``sources.tables.latest_run`` names the newest complete one.  There, ``sales`` is stored by month,
    and ``items_without_order`` holds the items whose order does not exist.  The same input always gives the same tables.
    """
    folder_out = new_run(spark, out_dir or shared_folder(spark, "sales-table"))
    found = sales.sales(*_tables(spark, folder, "order_items", "shop_orders", "products", "categories", "departments")).checkpoint()
    found.where("has_order").drop("has_order").hint("rebalance", "month").write.partitionBy("month").parquet(f"{folder_out}/sales")
    without = found.where("not has_order").select("order_item_id", "order_id", "product_id", "quantity", "subtotal")
    without.write.parquet(f"{folder_out}/items_without_order")
    finish_run(spark, folder_out)
    written = spark.read.schema(sales.SALES_DDL).parquet(f"{folder_out}/sales")
    return written.select(found.drop("has_order").columns)


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordering customer's scores for recency, frequency and revenue."""
    return sales.customer_value_scores(*_tables(spark, folder, "shop_orders", "order_items"))


def products_bought_together(spark: SparkSession, folder: str, k: int = baskets.COMPANIONS) -> DataFrame:
    """For each product, the ``k`` other products most often in the same order."""
    return baskets.bought_together(*_tables(spark, folder, "order_items"), k)


def customer_order_sessions(spark: SparkSession, folder: str, pause: int = sessions.PAUSE_DAYS) -> DataFrame:
    """Each customer's shopping phases, split by pauses of over ``pause`` days, with what they spent."""
    return sessions.order_sessions(*_tables(spark, folder, "shop_orders", "order_items"), pause)
