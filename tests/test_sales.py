"""The sales table and customer scores on a small invented store, against rows worked out by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tallyline.plans.incidents import report_corrections
from tallyline.plans.sales import customer_value_scores, sales

ORDERS = "order_id bigint, order_date string, order_customer_id bigint"
ITEMS = "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, order_item_quantity int, order_item_subtotal double"


def test_sales_keeps_every_item_once(spark):
    orders = spark.createDataFrame([(1, None, 3), (1, "2020-02-01 00:00:00", 9), (1, "2020-02-01 00:00:00", 8), (2, "", 5)], ORDERS)
    items = spark.createDataFrame([(1, 1, 10, 1, 2.5), (1, 1, 10, 1, 2.5), (2, 2, 20, None, None), (3, 7, 10, 1, 1.0), (4, 2, 99, 1, 1.0)], ITEMS)
    products = spark.createDataFrame([(10, " 07"), (20, "8")], "product_id bigint, product_category_id string")
    categories = spark.createDataFrame([(7, 1), (8, 2)], "category_id bigint, category_department_id bigint")
    departments = spark.createDataFrame([(1,)], "department_id bigint")
    assert sorted(map(tuple, sales(items, orders, products, categories, departments).collect())) == [
        (1, 1, "202002", 8, 10, 7, 1, 1, 2.5, True),
        (2, 2, None, 5, 20, 8, None, None, None, True),
        (3, 7, None, None, 10, 7, 1, 1, 1.0, False),
        (4, 2, None, 5, 99, None, None, 1, 1.0, True),
    ]


def test_customer_scores(spark):
    """Equal customers share a score; one without a readable date is the least recent."""
    orders = spark.createDataFrame([(1, "2020-01-01", 1), (2, "2020-01-11", 2), (3, "2020-01-11", 2), (4, "2020-02-30", 3), (5, "2020-01-11", 4)], ORDERS)
    items = spark.createDataFrame([(1, 1, 10, 1, 0.1), (2, 1, 10, 1, 0.2), (3, 2, 10, 1, None), (4, 5, 10, 1, 9.0)], ITEMS)
    assert sorted(map(tuple, customer_value_scores(orders, items).collect())) == [
        (1, 10, 1, 0.3, 2, 1, 3), (2, 0, 2, 0.0, 3, 4, 1), (3, None, 1, 0.0, 1, 1, 1), (4, 0, 1, 9.0, 3, 1, 4),
    ]
    assert customer_value_scores(orders.where(F.lit(False)), items).count() == 0


def test_report_corrections(spark):
    """Made-up deliveries: report A changes its type, B changes and changes back, C is only repeated."""
    def line(day, hour, number, report, kind):
        return "f", number, datetime(2020, 1, day, hour), f'{report},x,01/01/2020,x,x,{kind},x,"HOME, GARDEN"'

    lines = [line(1, 12, 1, "A", "THEFT"), line(3, 11, 2, "A", "FRAUD"), line(1, 0, 3, "B", "THEFT"), line(2, 0, 4, "B", "FRAUD"),
             line(3, 0, 5, "B", "THEFT"), line(1, 0, 6, "C", "THEFT"), line(2, 0, 7, "C", "THEFT"), ("f", 8, datetime(2020, 1, 9), "A,short")]
    got = report_corrections(spark.createDataFrame(lines, "file_name string, line_no bigint, arrived_at timestamp_ntz, value string"))
    date, home = "01/01/2020", "HOME, GARDEN"
    assert sorted(map(tuple, got.collect())) == [
        ("A", date, "THEFT", home, date, "FRAUD", home, "f", 2, 1), ("B", date, "THEFT", home, date, "THEFT", home, "f", 5, 2),
    ]
