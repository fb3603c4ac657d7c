"""Roll-ups against rows worked out by hand on a small invented store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyline.plans import rollups


@pytest.fixture(scope="module")
def shop(spark):
    orders = spark.createDataFrame(
        [(1, "2020-01-03 00:00:00", 1), (2, "2020-02-01 00:00:00", 1), (3, "no date", 2)],
        "order_id bigint, order_date string, order_customer_id bigint",
    )
    # Order 9 does not exist, and product 50 is in no product row.
    items = spark.createDataFrame(
        [(1, 1, 10, 1.10), (2, 1, 20, 2.20), (3, 1, 30, 4.00), (4, 1, 40, 8.00), (5, 1, 50, 16.00),
         (6, 2, 10, 0.10), (7, 2, 10, 0.20), (8, 2, 20, None), (9, 3, 20, 5.00), (10, 9, 10, 99.00)],
        "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, order_item_subtotal double",
    )
    return items.withColumn("order_item_quantity", F.lit(1)), orders


def test_revenue_by_category_month(spark, shop):
    """'07' and ' 7' mean category 7; an empty text, an unknown category and a missing product have none."""
    products = spark.createDataFrame([(10, "07"), (20, " 7"), (30, ""), (40, "999")], "product_id bigint, product_category_id string")
    categories = spark.createDataFrame([(7, "Bikes"), (8, "Boats")], "category_id bigint, category_name string")
    got = {tuple(r) for r in rollups.revenue_by_category_month(*shop, products, categories)
           .select("month", "category_id", "category_name", "revenue").collect()}
    assert got == {("202001", 7, "Bikes", 3.3), ("202001", None, None, 28.0), ("202002", 7, "Bikes", 0.3), (None, 7, "Bikes", 5.0)}


def test_monthly_revenue(shop):
    got = {tuple(r) for r in rollups.monthly_revenue(*shop).select("month", "revenue", "items").collect()}
    assert got == {("202001", 31.3, 5), ("202002", 0.3, 3), (None, 5.0, 1)}


def test_cohorts(shop):
    got = {tuple(r) for r in rollups.cohort_retention(shop[1]).collect()}
    assert got == {("202001", "202001", 0, 1), ("202001", "202002", 1, 1)}
    first = {tuple(r) for r in rollups.customer_first_order_month(shop[1]).collect()}
    assert first == {(1, "202001", 2), (2, None, 1)}
