"""Typed ingest of export lines, the quarantine, the export loader and rendering round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyline.jobs import export_jobs, incident_jobs, store_jobs
from tallyline.jobs.store_jobs import build_sales_table
from tallyline.plans.exports import load_retail_exports
from tallyline.plans.sales import SALES_DDL
from tallyline.sources import ingest_feed, quarantine_lines, render_delimited, write_lines
from tallyline.sources.retail_feeds import FEEDS
from tallyline.sources.tables import latest_run, new_run

LINE_SCHEMA = "feed string, file_name string, line_no bigint, value string"


def _lines(spark, feed, values):
    return spark.createDataFrame([(feed, f"export/{feed}/part-0.csv", i + 1, v) for i, v in enumerate(values)],
                                 LINE_SCHEMA)


# Invented order lines, each bent in one way a delivered export can be.
ORDER_LINES = [
    "x,2020-01-03,1,OPEN",            # letter in an integer
    "1,2020-01-03,,OPEN",             # empty integer
    "1,2020-01-03,1",                 # a field missing
    "1,2020-01-03,1,",                # empty last field: accepted, status ''
    "1,2020-01-03, 1,OPEN",           # padded integer: accepted
    "3000000000,2020-01-03,1,OPEN",   # beyond 32 bits: accepted
    "1,2020-01-03,1,OPEN,extra",      # extra field ignored
    "1,,1,OPEN",                      # empty date: accepted
    "",                               # blank line
    "12.0,2020-01-03,1,OPEN",         # id written as a decimal
    "9223372036854775808,2020-01-03,1,OPEN",  # beyond 64 bits
    '7,"2020-01-03, late",1,"ON ""HOLD"""',   # quoted comma and doubled quotes
]


def test_orders_accepts_and_rejects(spark):
    rows = ingest_feed(_lines(spark, "orders", ORDER_LINES), "orders").collect()
    assert [tuple(r) for r in rows] == [
        (1, "2020-01-03", 1, ""),
        (1, "2020-01-03", 1, "OPEN"),
        (3000000000, "2020-01-03", 1, "OPEN"),
        (1, "2020-01-03", 1, "OPEN"),
        (1, "", 1, "OPEN"),
        (7, "2020-01-03, late", 1, 'ON "HOLD"'),
    ]


def test_quarantine_reasons(spark):
    bad = quarantine_lines(_lines(spark, "orders", ORDER_LINES)).orderBy("line_no").collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [
        (1, "bad_number"), (2, "bad_number"), (3, "too_few_fields"), (9, "too_few_fields"),
        (10, "bad_number"), (11, "bad_number"),
    ]
    assert bad[0]["value"] == ORDER_LINES[0] and bad[0]["feed"] == "orders"


def test_small_feeds(spark):
    (p,) = ingest_feed(_lines(spark, "products", ["1,02,Kettle,,19.5,img/1"]), "products").collect()
    assert (p["product_id"], p["product_category_id"], p["product_description"]) == (1, "02", "")
    assert abs(p["product_price"] - 19.5) < 1e-6
    assert [tuple(r) for r in ingest_feed(_lines(spark, "categories", ["2,1,Kitchen"]), "categories").collect()] == [
        (2, 1, "Kitchen")]
    assert [tuple(r) for r in ingest_feed(_lines(spark, "departments", ["1,Home", ""]), "departments").collect()] == [
        (1, "Home")]


def test_items_need_numbers(spark):
    lines = ["1,2,3,4,10.50,2.625", "1,2,3,4,,2.5", "1,2,3,2147483648,1,1", "1,2,3,4,NaN,1", "1,2,3,-4,-1e2,.5"]
    got = ingest_feed(_lines(spark, "order_items", lines), "order_items").collect()
    assert [tuple(r) for r in got] == [(1, 2, 3, 4, 10.5, 2.625), (1, 2, 3, -4, -100.0, 0.5)]


def test_customers_zip_keeps_zeros(spark):
    line = '5,Ané,Dunn ,a@example.com,x,"12 Elm St, Apt 4",Avon,AA,00501'
    (c,) = ingest_feed(_lines(spark, "customers", [line]), "customers").collect()
    assert c["customer_lname"] == "Dunn " and c["customer_street"] == "12 Elm St, Apt 4"
    assert c["customer_zipcode"] == "00501"


def test_load_exports_writes_tables_and_reruns_the_same(spark):
    lines = _lines(spark, "orders", ORDER_LINES).unionByName(_lines(spark, "departments", ["1,Home", "x,Bad"]))
    out = tempfile.mkdtemp(prefix="exports-")
    first = sorted(tuple(r) for r in load_retail_exports(spark, lines, out).collect())
    assert first == [("departments", 2, 1, 1), ("orders", 12, 6, 6)]
    earlier = latest_run(spark, out)
    # A run that broke leaves some tables and no mark.
    spark.range(3).write.parquet(f"{new_run(spark, out)}/orders")
    assert latest_run(spark, out) == earlier
    assert sorted(tuple(r) for r in load_retail_exports(spark, lines, out).collect()) == first
    later = latest_run(spark, out)
    assert later != earlier
    for name, rows in (("orders", 6), ("departments", 1), ("quarantine", 7)):
        one, two = (sorted(map(str, spark.read.parquet(os.path.join(d, name)).collect())) for d in (earlier, later))
        assert one == two and len(one) == rows
    assert dict(spark.read.parquet(os.path.join(later, "departments")).dtypes) == {
        "department_id": "bigint", "department_name": "string"}
    assert set(FEEDS) <= set(os.listdir(later))


def test_the_sales_table_can_be_built_again(spark, sf0001):
    out = tempfile.mkdtemp(prefix="sales-")
    assert latest_run(spark, out) is None
    first = sorted(map(str, build_sales_table(spark, sf0001, out).collect()))
    spark.range(3).write.parquet(f"{new_run(spark, out)}/sales")
    assert sorted(map(str, build_sales_table(spark, sf0001, out).collect())) == first
    assert sorted(map(str, spark.read.schema(SALES_DDL).parquet(f"{latest_run(spark, out)}/sales").select(*build_sales_table(spark, sf0001).columns).collect())) == first


def test_render_round_trip(spark):
    rows = [(1, "2020-01-03 10:00:00", 5, "COMPLETE"), (2, None, 6, 'say "hi", ok'),
            (3, " padded ", None, "line\nbreak"), (4, "", 7, None)]
    orders = spark.createDataFrame(rows, "order_id bigint, order_date string, order_customer_id bigint, order_status string")
    rendered = render_delimited(orders)
    values = [r["value"] for r in rendered.collect()]
    assert values[0] == "1,2020-01-03 10:00:00,5,COMPLETE"
    assert values[1] == '2,,6,"say ""hi"", ok"'
    back = ingest_feed(rendered.select(F.lit("orders").alias("feed"), "value"), "orders").collect()
    assert [tuple(r) for r in back if r["order_id"] != 3] == [
        (1, "2020-01-03 10:00:00", 5, "COMPLETE"), (2, "", 6, 'say "hi", ok'), (4, "", 7, "")]
    folder = os.path.join(tempfile.mkdtemp(prefix="render-"), "lines")
    write_lines(rendered, folder)
    assert spark.read.text(folder).count() == 5  # the quoted line break spans two text lines


def test_rendered_orders_gives_one_row_per_order(spark, tmp_path):
    rows = [(1, "2020-01-03 10:00:00", 5, "line\nbreak"), (2, "2020-01-04 10:00:00", 6, "COMPLETE")]
    schema = "order_id bigint, order_date string, order_customer_id bigint, order_status string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "shop_orders.parquet"))
    lines = store_jobs.rendered_orders(spark, str(tmp_path), str(tmp_path / "lines")).collect()
    assert sorted(r["value"] for r in lines) == ['1,2020-01-03 10:00:00,5,"line\nbreak"', "2,2020-01-04 10:00:00,6,COMPLETE"]
    assert spark.read.text(str(tmp_path / "lines")).count() == 3


def _deliver(spark, folder, lines):
    rows = [(feed, "f.csv", k, value) for k, (feed, value) in enumerate(lines, 1)]
    spark.createDataFrame(rows, "feed string, file_name string, line_no bigint, value string").write.parquet(str(folder / "retail_lines.parquet"))


def test_long_quoted_description(spark, tmp_path):
    text = 'many, ""quoted"" words ' * 5000
    _deliver(spark, tmp_path, [("products", f'1,7,name,"{text}",2.5,image')])
    (row,) = export_jobs.ingest_products(spark, str(tmp_path)).collect()
    assert row["product_description"] == text.replace('""', '"') and len(text) > 100_000


@pytest.mark.parametrize("feed, good, bad", [
    ("orders", "1,2020-01-01,5,COMPLETE", "x,2020-01-01,5,COMPLETE"),
    ("customers", "1,a,b,c,d,e,f,g,01234", "1.0,a,b,c,d,e,f,g,01234"),
    ("order_items", "1,2,3,4,5.5,6.5", "1,2,3,12\r,5.5,6.5"),
    ("products", "1,7,n,d,2.5,i", "1,7,n,d,free,i"),
    ("categories", "1,2,n", "1,,n"),
    ("departments", "1,n", "1a,n"),
])
def test_ingest_stores_malformed_lines(spark, tmp_path, feed, good, bad):
    other = "orders" if feed != "orders" else "departments"
    _deliver(spark, tmp_path, [(feed, good), (feed, bad), (feed, "1"), (other, "zzz")])
    job = getattr(export_jobs, f"ingest_{feed}")
    assert job(spark, str(tmp_path), str(tmp_path / "bad")).count() == 1
    stored = spark.read.parquet(str(tmp_path / "bad")).orderBy("line_no").collect()
    assert [tuple(r) for r in stored] == [(feed, "f.csv", 2, bad, "bad_number"), (feed, "f.csv", 3, "1", "too_few_fields")]


def test_incident_jobs_store_short_lines(spark, tmp_path):
    header = "report_id,case_ref,Date,address,code,Primary Type,detail,Location"
    values = [header, "1,c,01/02/2020 10:00:00 AM,a,b,THEFT,d,STREET", "2,c,01/02/2020 10:00:00 AM,a,b,THEFT", "", "3,c"]
    rows = [("i.csv", k, v) for k, v in enumerate(values, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    lines.selectExpr("file_name", "line_no", "timestamp_ntz'2020-01-03' as arrived_at", "value").write.parquet(str(tmp_path / "incident_lines.parquet"))
    for job, kept, short in ((incident_jobs.dates_and_types, 2, [4, 5]), (incident_jobs.types_and_locations, 1, [3, 4, 5])):
        out = str(tmp_path / job.__name__)
        assert job(spark, str(tmp_path), out).count() == kept
        stored = spark.read.parquet(out).orderBy("line_no").collect()
        assert [tuple(r) for r in stored] == [("i.csv", k, values[k - 1]) for k in short]


def test_huge_amount_stays_in_the_report(spark, tmp_path):
    _deliver(spark, tmp_path, [("customers", "5,Ann,Lee,c,d,e,f,g,0"), ("orders", "1,2020-01-01,5,COMPLETE"), ("order_items", "1,1,3,1,1e17,6.5")])
    rows = export_jobs.top_customers_dense(spark, str(tmp_path)).collect()
    assert [r["revenue"] for r in rows] == [1e17]


def test_render_then_split_round_trip_on_random_text(spark):
    import random

    from tallyline.functions import quoted_fields

    rng = random.Random(11)
    alphabet = ['a', 'Z', ' ', ',', '"', '""', '\n', 'é', '0', "'", ';']

    def text():
        if rng.random() < 0.1:
            return None
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))

    rows = [(i, text(), text(), text()) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    parsed = render_delimited(df).select(quoted_fields("value").alias("f")).collect()
    got = sorted((int(r["f"][0]), *r["f"][1:]) for r in parsed)
    want = sorted((i, a or "", b or "", c or "") for i, a, b, c in rows)
    assert got == want


def test_render_numbers_as_plain_digits(spark):
    df = spark.createDataFrame([(1, 12345678.5, 0.1), (2, 1e30, float("nan")), (3, None, -2.0)],
                               "id bigint, a double, b double")
    values = sorted(r["value"] for r in render_delimited(df).collect())
    assert values == ["1,12345678.5,0.1", "2,1.0E30,NaN", "3,,-2"]
