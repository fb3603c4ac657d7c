"""Different formulations of the same question give the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_compare import normalize
from tallyline.functions import entries_at_top_values
from tallyline.operators import top_n_per_group
from tallyline.plans import incidents, store
from tallyline.sources.tables import read_table


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return tuple(read_table(spark, sf001, n) for n in ("order_items", "shop_orders", "shop_customers"))


def test_anti_join_equals_outer_join_with_null_test(shop):
    _, orders, customers = shop
    outer = customers.join(orders, customers["customer_id"] == orders["order_customer_id"], "left") \
        .where(orders["order_id"].isNull()).select("customer_id", "customer_fname", "customer_lname")
    assert normalize(store.inactive_customers(customers, orders).collect()) == normalize(outer.collect())


def test_list_path_equals_window_cut(shop):
    items, orders, _ = shop
    quantity = store.monthly_quantity(items, orders)
    lists = quantity.groupBy("month").agg(F.collect_list(F.struct("customer_id", "quantity")).alias("e"))
    via_lists = lists.select("month", F.inline(entries_at_top_values("e", "quantity", 5)))
    via_window = top_n_per_group(quantity, "month", "quantity", 5, "dense_rank").select("month", "customer_id", "quantity")
    assert normalize(via_lists.collect()) == normalize(via_window.collect())


def test_same_rows_after_repartitioning(spark, sf001, shop):
    items, orders, customers = shop
    base = normalize(store.top_customers_rank(items, orders, customers).collect())
    shuffled = store.top_customers_rank(items.repartition(7), orders.repartition(3, "order_date"), customers.coalesce(1))
    assert normalize(shuffled.collect()) == base
    lines = read_table(spark, sf001, "incident_lines")
    assert normalize(incidents.type_counts(lines.repartition(5)).collect()) == normalize(incidents.type_counts(lines).collect())
