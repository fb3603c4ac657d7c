"""Reports on small invented tables that separate the three top-customer readings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyline.plans import incidents, sql_reports, store

# Invented store: customer 99 is unknown, order 7 has no items, order 6 is cancelled but counts,
# and March ties only under exact arithmetic (0.10 + 0.20 against 0.30).
CUSTOMERS = [(i, n, l) for i, n, l in [(1, "Ada", "Ames"), (2, "Bo", "Bell"), (3, "Cy", "Cole"), (4, "Di", "Dunn"),
                                         (5, "Ed", "Eads"), (6, "Fay", "Ford"), (7, "Gil", "Gray")]]
ORDERS = [(1, "2020-01-03 00:00:00", 1, "COMPLETE"), (2, "2020-01-20 00:00:00", 1, "COMPLETE"),
          (3, "2020-01-05 00:00:00", 2, "COMPLETE"), (4, "2020-01-06 00:00:00", 3, "COMPLETE"),
          (5, "2020-01-07 00:00:00", 4, "COMPLETE"), (6, "2020-01-08 00:00:00", 5, "CANCELED"),
          (7, "2020-01-09 00:00:00", 6, "PENDING"), (8, "2020-02-01 00:00:00", 99, "COMPLETE"),
          (9, "2020-02-02 00:00:00", 1, "COMPLETE"), (10, "2020-03-01 00:00:00", 3, "COMPLETE"),
          (11, "2020-03-02 00:00:00", 4, "COMPLETE")]
ITEMS = [(1, 1, 1, 1, 60.0, 60.0), (2, 2, 1, 1, 40.0, 40.0), (3, 3, 1, 2, 100.0, 50.0), (4, 4, 1, 1, 80.0, 80.0),
         (5, 5, 1, 1, 80.0, 80.0), (6, 6, 1, 1, 70.0, 70.0), (7, 8, 1, 1, 500.0, 500.0), (8, 9, 1, 1, 20.0, 20.0),
         (9, 10, 1, 1, 0.1, 0.1), (10, 10, 1, 1, 0.2, 0.2), (11, 11, 1, 1, 0.3, 0.3)]


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame(CUSTOMERS, "customer_id bigint, customer_fname string, customer_lname string")
    orders = spark.createDataFrame(ORDERS, "order_id bigint, order_date string, order_customer_id bigint, order_status string")
    items = spark.createDataFrame(ITEMS, "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
                                         "order_item_quantity int, order_item_subtotal double, order_item_product_price double")
    return items, orders, customers


def _ids(df, month):
    return sorted(r["customer_id"] for r in df.where(F.col("month") == month).collect())


def test_inactive_customers(shop):
    items, orders, customers = shop
    assert [tuple(r) for r in store.inactive_customers(customers, orders).collect()] == [(7, "Gil", "Gray")]


def test_dense_names_after_ranking(shop):
    items, orders, customers = shop
    assert _ids(store.top_customers_dense(items, orders, customers, 3), "202001") == [1, 2, 3, 4, 5]
    one = store.top_customers_dense(items, orders, customers, 1)
    assert _ids(one, "202002") == [] and _ids(one, "202003") == [3, 4]


def test_rank_names_before_ranking(shop):
    items, orders, customers = shop
    assert _ids(store.top_customers_rank(items, orders, customers, 3), "202001") == [1, 2, 3, 4]
    one = store.top_customers_rank(items, orders, customers, 1)
    assert _ids(one, "202002") == [1] and _ids(one, "202003") == [3, 4]


def test_per_order_date(spark, shop):
    items, orders, _ = shop
    assert _ids(store.top_customer_days(items, orders, 3), 202001) == [2, 3, 4, 5]
    one = store.top_customer_days(items, orders, 1)
    assert _ids(one, 202002) == [99] and _ids(one, 202003) == [3, 4]
    as_sql = sql_reports.top_customer_days(spark, items, orders, 1)
    assert sorted(map(tuple, as_sql.collect())) == sorted(map(tuple, one.collect()))


def test_dense_report_order(shop):
    items, orders, customers = shop
    got = [(r["month"], r["customer_id"]) for r in store.top_customers_dense(items, orders, customers, 3).collect()]
    assert got[:5] == [("202001", 1), ("202001", 2), ("202001", 3), ("202001", 4), ("202001", 5)]


def test_lists_match_window_cut(shop):
    items, orders, _ = shop
    window = sorted(map(tuple, store.top_quantity_customers(items, orders, 2, "dense_rank")
                        .select("month", "customer_id", "quantity").collect()))
    exploded = sorted(map(tuple, store.explode_top_lists(store.top_quantity_lists(items, orders, 2)).collect()))
    assert window == exploded
    pairs = {r["month"]: sorted((p["customer_id"], p["revenue"]) for p in r["pairs"])
             for r in store.monthly_revenue_pairs(items, orders).collect()}
    assert pairs["202003"] == [(3, 0.3), (4, 0.3)]


# Invented incident file: a repeated header, a quoted comma, a near-miss location and a tie at
# the top-3 cut.
INCIDENTS = """f0,f1,Date,f3,f4,Primary Type,f6,f7,f8
1,x,01/05/2020 09:00:00 AM,x,x,THEFT,x,RESIDENCE,x
2,x,01/20/2020 11:30:00 PM,x,x,THEFT,x,RESIDENCE,x
3,x,01/21/2020 12:00:00 AM,x,x,BATTERY,x,STREET,x
4,x,02/02/2020 01:00:00 PM,x,x,BATTERY,x,RESIDENCE,x
5,x,02/03/2020 02:00:00 PM,x,x,BATTERY,"hands, feet",RESIDENCE,x
f0,f1,Date,f3,f4,Primary Type,f6,f7,f8
6,x,10/11/2020 03:00:00 PM,x,x,THEFT,x,RESIDENCE,x
7,x,10/12/2020 04:00:00 PM,x,x,ARSON,x,RESIDENCE,x
8,x,10/13/2020 05:00:00 PM,x,x,BATTERY,x,RESIDENCE-GARAGE,x

9,x,12/31/2019 11:59:59 PM,x,x,FRAUD,x,RESIDENCE,x
10,x,short"""


@pytest.fixture(scope="module")
def incident_lines(spark):
    rows = [("f.csv", i + 1, v) for i, v in enumerate(INCIDENTS.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_monthly_counts_by_type(incident_lines):
    got = [tuple(r) for r in incidents.monthly_counts_by_type(incident_lines).collect()]
    assert got == [("201912", "FRAUD", 1), ("202001", "THEFT", 2), ("202001", "BATTERY", 1),
                   ("202002", "BATTERY", 2), ("202010", "ARSON", 1), ("202010", "BATTERY", 1),
                   ("202010", "THEFT", 1)]


def test_top_types_at_location(incident_lines):
    got = [tuple(r) for r in incidents.top_types_at_location(incident_lines, "RESIDENCE", 3).collect()]
    assert got == [("THEFT", 3), ("BATTERY", 2), ("ARSON", 1)]
    # A plain split shifts record 5's location, so BATTERY loses a line there.
    plain = [tuple(r) for r in incidents.top_types_at_location(incident_lines, "RESIDENCE", 3, quoted=False).collect()]
    assert plain == [("THEFT", 3), ("ARSON", 1), ("BATTERY", 1)]


def test_headers_and_short_lines(incident_lines):
    from tallyline.sources import drop_header_rows, short_incident_lines

    kept = drop_header_rows(incident_lines)
    assert kept.count() == 11 and kept.where(F.col("line_no") == 11).count() == 1
    assert [r["line_no"] for r in short_incident_lines(incident_lines, 6).collect()] == [11, 13]
    assert [r["field"] for r in incidents.plain_field(incident_lines, 7).orderBy("line_no").collect()][5] == " feet\""


def test_arrival_lag_buckets(spark):
    import datetime as dt

    # Invented lines: arrival day 2021-03-01, incident dates at various distances.
    arrived = dt.datetime(2021, 3, 1, 8, 0, 0)
    dates = ["02/27/2021 10:00:00 AM", "02/01/2021 10:00:00 AM", "01/01/2020 10:00:00 AM",
             "03/05/2021 10:00:00 AM", "not a date", "12/01/2020 01:00:00 PM"]
    rows = [("f.csv", i + 1, arrived, f"{i},x,{d},a,0,THEFT,x,STREET") for i, d in enumerate(dates)]
    rows.append(("f.csv", 99, arrived, "report_id,case_ref,Date,address,code,Primary Type"))
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, value string")
    got = {r["lag_bucket"]: r["n"] for r in incidents.incident_arrival_lag(lines).collect()}
    assert got == {"0-7": 1, "8-30": 1, "over_400": 1, "before_incident": 1, "unknown": 1, "31-400": 1}
