"""SQL-text forms of the reports agree with the DataFrame forms; ingest and report options."""

from __future__ import annotations

import pytest

from table_compare import normalize, ordered
from tallyline.plans import incidents, sql_reports, store
from tallyline.sources import ingest_feed
from tallyline.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf001):
    names = ["order_items", "shop_orders", "shop_customers", "incident_lines", "retail_lines"]
    return {n: read_table(spark, sf001, n) for n in names}


def test_inactive_customers_sql(spark, tables):
    got = sql_reports.inactive_customers(spark, tables["shop_customers"], tables["shop_orders"])
    assert normalize(got.collect()) == normalize(
        store.inactive_customers(tables["shop_customers"], tables["shop_orders"]).collect())


def test_monthly_counts_sql(spark, tables):
    got = sql_reports.monthly_counts_by_type(spark, tables["incident_lines"])
    assert ordered(got.collect()) == ordered(incidents.monthly_counts_by_type(tables["incident_lines"]).collect())


def test_top_types_sql(spark, tables):
    got = sql_reports.top_types_at_location(spark, tables["incident_lines"], "STREET", 4)
    want = incidents.top_types_at_location(tables["incident_lines"], "STREET", 4)
    assert ordered(got.collect()) == ordered(want.collect())


def test_order_status_counts_sql(spark, tables):
    got = sql_reports.order_status_counts(spark, tables["shop_orders"])
    assert normalize(got.collect()) == normalize(store.order_counts_by_month_status(tables["shop_orders"]).collect())


def test_top_customers_options(tables):
    items, orders, customers = tables["order_items"], tables["shop_orders"], tables["shop_customers"]
    same = [
        (store.top_customers(items, orders, customers), store.top_customers_dense(items, orders, customers)),
        (store.top_customers(items, orders, customers, ties="rank", names="before"),
         store.top_customers_rank(items, orders, customers)),
        (store.top_customers(items, orders, None, grain="day", names=None), store.top_customer_days(items, orders)),
    ]
    for got, want in same:
        assert normalize(got.collect()) == normalize(want.collect())
    one = store.top_customers(items, orders, customers, month="202312")
    assert normalize(one.collect()) == normalize(store.top_customers_in_month(items, orders, customers, "202312").collect())
    with pytest.raises(ValueError):
        store.top_customers(items, orders, customers, ties="rank", names="after")


def test_ingest_fail_and_plain_split(spark):
    lines = spark.createDataFrame([("orders", "1,2020-01-03,1,OPEN"), ("orders", "x,2020-01-03,1,OPEN")],
                                  "feed string, value string")
    with pytest.raises(Exception, match="malformed orders line"):
        ingest_feed(lines, "orders", on_malformed="fail").collect()
    good_only = lines.where(lines["value"].startswith("1,"))
    assert ingest_feed(good_only, "orders", on_malformed="fail").count() == 1
    quoted = spark.createDataFrame([("orders", '1,"a,b",2,OPEN')], "feed string, value string")
    # With quoting off, the quoted comma shifts the fields and the customer id is no number.
    assert ingest_feed(quoted, "orders").count() == 1
    assert ingest_feed(quoted, "orders", quoted=False).count() == 0


def test_ingest_keep_returns_every_line_with_reason(spark):
    lines = spark.createDataFrame([("orders", "1,2020-01-03,1,OPEN"), ("orders", "x,2020-01-03,1,OPEN"), ("orders", "")],
                                  "feed string, value string")
    rows = sorted(ingest_feed(lines, "orders", on_malformed="keep").collect(), key=lambda r: r["value"])
    assert [(r["order_id"], r["reason"]) for r in rows] == [(None, "too_few_fields"), (1, None), (None, "bad_number")]
    with pytest.raises(ValueError):
        ingest_feed(lines, "orders", on_malformed="ignore")
