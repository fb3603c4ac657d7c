"""Each job against a DuckDB statement of the same result, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from table_compare import normalize, ordered
from tallyline.jobs import export_jobs, incident_jobs, store_jobs, stream_jobs
from tallyline.plans import baskets, hot_spots, incidents, reports, rollups, sales, sessions, store
from tallyline.sources import retail_feeds as feeds
from tallyline.streaming.customer_revenue import CURRENT_REVENUE_SQL

N = store_jobs.TOP_N

CASES = {
    "type_counts": (incident_jobs.type_counts, incidents.TYPE_COUNTS_SQL),
    "order_counts": (store_jobs.order_counts, store.ORDER_COUNTS_BY_MONTH_STATUS_SQL),
    "monthly_customer_revenue": (store_jobs.monthly_customer_revenue, store.MONTHLY_CUSTOMER_REVENUE_SQL),
    "item_count": (store_jobs.item_count, store_jobs.ITEM_COUNT_SQL),
    "quantity_cutoffs": (store_jobs.quantity_cutoffs, store.quantity_cutoff_sql(N)),
    "top_quantity_entries": (store_jobs.top_quantity_entries, store_jobs.TOP_QUANTITY_ENTRIES_SQL),
    "raw_lines": (incident_jobs.raw_lines, incident_jobs.RAW_LINES_SQL),
    "dates_and_types": (incident_jobs.dates_and_types, incidents.INCIDENT_DATES_SQL),
    "types_and_locations": (incident_jobs.types_and_locations, incidents.INCIDENT_LOCATIONS_SQL),
    "headerless_lines": (incident_jobs.headerless_lines, incidents.HEADERLESS_LINES_SQL),
    "orders_without_items": (store_jobs.orders_without_items, store.ORDERS_WITHOUT_ITEMS_SQL),
    "orphan_order_items": (store_jobs.orphan_order_items, store.ORPHAN_ORDER_ITEMS_SQL),
    "items_with_orders": (store_jobs.items_with_orders, store.ITEMS_WITH_ORDERS_SQL),
    "named_monthly_revenue": (store_jobs.named_monthly_revenue, store.NAMED_MONTHLY_REVENUE_SQL),
    "customers_with_orders": (store_jobs.customers_with_orders, store.CUSTOMERS_WITH_ORDERS_SQL),
    "orders_of_unknown_customers": (store_jobs.orders_of_unknown_customers, store.ORDERS_OF_UNKNOWN_CUSTOMERS_SQL),
    "order_status_counts_sql": (store_jobs.order_status_counts_sql, store.ORDER_COUNTS_BY_MONTH_STATUS_SQL),
    "top_customer_days_sql": (store_jobs.top_customer_days_sql, store.top_customer_days_sql(N)),
    "quantity_rank": (store_jobs.quantity_rank, store.quantity_rank_sql("rank")),
    "quantity_dense_rank": (store_jobs.quantity_dense_rank, store.quantity_rank_sql("dense_rank")),
    "top_quantity_rank": (store_jobs.top_quantity_rank, store.quantity_rank_sql("rank", N)),
    "top_quantity_dense": (store_jobs.top_quantity_dense, store.quantity_rank_sql("dense_rank", N)),
    "customer_names": (store_jobs.customer_names, store_jobs.CUSTOMER_NAMES_SQL),
    "renamed_orders": (store_jobs.renamed_orders, store_jobs.RENAMED_ORDERS_SQL),
    "orders_with_month": (store_jobs.orders_with_month, store.ORDERS_WITH_MONTH_SQL),
    "lines_at_location": (incident_jobs.lines_at_location, incidents.lines_at_location_sql(incident_jobs.LOCATION)),
    "orders_without_date": (store_jobs.orders_without_date, store_jobs.ORDERS_WITHOUT_DATE_SQL),
    "large_items": (store_jobs.large_items, store_jobs.LARGE_ITEMS_SQL),
    "inactive_customers": (store_jobs.inactive_customers, store.INACTIVE_CUSTOMERS_SQL),
    "inactive_customers_since": (store_jobs.inactive_customers_since, store.INACTIVE_CUSTOMERS_SINCE_SQL),
    "top_customers_dense": (store_jobs.top_customers_dense, store.top_customers_dense_sql(N)),
    "top_customers_rank": (store_jobs.top_customers_rank, store.top_customers_rank_sql(N)),
    "top_customer_days": (store_jobs.top_customer_days, store.top_customer_days_sql(N)),
    "top_customers_in_month": (store_jobs.top_customers_in_month,
                               store.top_customers_in_month_sql(store_jobs.REPORT_MONTH, N)),
    "monthly_revenue": (store_jobs.monthly_revenue, rollups.MONTHLY_REVENUE_SQL),
    "revenue_by_category_month": (store_jobs.revenue_by_category_month, rollups.REVENUE_BY_CATEGORY_MONTH_SQL),
    "sales_table": (store_jobs.build_sales_table, sales.SALES_SQL),
    "customer_value_scores": (store_jobs.customer_value_scores, sales.CUSTOMER_VALUE_SCORES_SQL),
    "report_corrections": (incident_jobs.report_corrections, incidents.REPORT_CORRECTIONS_SQL),
    "plain_field": (incident_jobs.plain_field, incidents.plain_field_sql(incident_jobs.PLAIN_POSITION)),
    "order_years": (store_jobs.order_years, store_jobs.ORDER_YEARS_SQL),
    "customer_full_names": (store_jobs.customer_full_names, store_jobs.CUSTOMER_FULL_NAMES_SQL),
    "order_month_keys": (store_jobs.order_month_keys, store.ORDER_MONTH_KEYS_SQL),
    "incident_month_keys": (incident_jobs.incident_month_keys, incidents.INCIDENT_MONTH_KEYS_SQL),
    "item_unit_prices": (store_jobs.item_unit_prices, store.ITEM_UNIT_PRICES_SQL),
    "ingest_orders": (export_jobs.ingest_orders, feeds.typed_feed_sql("orders")),
    "ingest_customers": (export_jobs.ingest_customers, feeds.typed_feed_sql("customers")),
    "ingest_order_items": (export_jobs.ingest_order_items, feeds.typed_feed_sql("order_items")),
    "ingest_products": (export_jobs.ingest_products, feeds.typed_feed_sql("products")),
    "ingest_categories": (export_jobs.ingest_categories, feeds.typed_feed_sql("categories")),
    "ingest_departments": (export_jobs.ingest_departments, feeds.typed_feed_sql("departments")),
    "malformed_lines": (export_jobs.malformed_lines, feeds.quarantine_sql()),
    "load_exports": (export_jobs.load_exports, feeds.feed_counts_sql()),
    "item_numbers": (export_jobs.item_numbers, feeds.CAST_NUMERIC_SQL),
    "exports_inactive": (export_jobs.inactive_customers, feeds.as_store_tables_sql(store.INACTIVE_CUSTOMERS_SQL)),
    "exports_dense": (export_jobs.top_customers_dense, feeds.as_store_tables_sql(store.top_customers_dense_sql(N))),
    "exports_rank": (export_jobs.top_customers_rank, feeds.as_store_tables_sql(store.top_customers_rank_sql(N))),
    "exports_days": (export_jobs.top_customer_days, feeds.as_store_tables_sql(store.top_customer_days_sql(N))),
    "monthly_counts_stream": (stream_jobs.monthly_counts_stream, incidents.MONTHLY_COUNTS_BY_TYPE_SQL),
    "location_type_counts_stream": (stream_jobs.location_type_counts_stream, incidents.LOCATION_TYPE_COUNTS_SQL),
    "monthly_counts_by_type": (incident_jobs.monthly_counts_by_type, incidents.MONTHLY_COUNTS_BY_TYPE_SQL),
    "top_types_at_location": (incident_jobs.top_types_at_location,
                              incidents.top_types_at_location_sql(incident_jobs.LOCATION, incident_jobs.TOP_K)),
    "incident_arrival_lag": (incident_jobs.incident_arrival_lag, incidents.INCIDENT_ARRIVAL_LAG_SQL),
    "repeated_incident_reports": (incident_jobs.repeated_incident_reports, incidents.REPEATED_INCIDENT_REPORTS_SQL),
    "revenue_by_department_month": (store_jobs.revenue_by_department_month, rollups.REVENUE_BY_DEPARTMENT_MONTH_SQL),
    "customer_first_order_month": (store_jobs.customer_first_order_month, rollups.CUSTOMER_FIRST_ORDER_MONTH_SQL),
    "normalized_status_counts": (store_jobs.normalized_status_counts, rollups.NORMALIZED_STATUS_COUNTS_SQL),
    "cohort_retention": (store_jobs.cohort_retention, rollups.COHORT_RETENTION_SQL),
    "report_counts_by_type": (incident_jobs.report_counts_by_type, incidents.REPORT_COUNTS_BY_TYPE_SQL),
    "order_status_changes": (store_jobs.order_status_changes, rollups.ORDER_STATUS_CHANGES_SQL),
    "current_incidents": (stream_jobs.current_incidents, reports.CURRENT_REPORTS_SQL),
    "current_customer_revenue": (stream_jobs.current_customer_revenue, CURRENT_REVENUE_SQL),
    "call_hot_spots": (incident_jobs.call_hot_spots, hot_spots.HOT_SPOTS_SQL),
    "resend_changes": (incident_jobs.resend_changes, reports.RESEND_CHANGES_SQL),
    "near_repeats": (incident_jobs.near_repeats, reports.NEAR_REPEATS_SQL),
    "products_bought_together": (store_jobs.products_bought_together, baskets.BOUGHT_TOGETHER_SQL),
    "customer_order_sessions": (store_jobs.customer_order_sessions, sessions.ORDER_SESSIONS_SQL),
    "repeated_customers": (store_jobs.repeated_customers, rollups.REPEATED_CUSTOMERS_SQL),
}

# Jobs whose row order is part of the result.
ORDERED = {
    "type_counts_sorted": (incident_jobs.type_counts_sorted, incidents.TYPE_COUNTS_SORTED_SQL),
    "order_counts_sorted": (store_jobs.order_counts_sorted, store.ORDER_COUNTS_SORTED_SQL),
    "largest_subtotals": (store_jobs.largest_subtotals, store.largest_subtotals_sql(store_jobs.LARGEST_K)),
    "monthly_counts_by_type": (incident_jobs.monthly_counts_by_type, incidents.MONTHLY_COUNTS_BY_TYPE_SQL),
    "top_types_at_location": (incident_jobs.top_types_at_location,
                              incidents.top_types_at_location_sql(incident_jobs.LOCATION, incident_jobs.TOP_K)),
    "top_customers_dense": (store_jobs.top_customers_dense, store.top_customers_dense_sql(N)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows(spark, sf001, duck001, name):
    job, sql = CASES[name]
    got = normalize(job(spark, sf001).collect())
    want = normalize(duck001.rows(sql))
    assert len(want) > 0
    assert got == want


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_same_order(spark, sf001, duck001, name):
    job, sql = ORDERED[name]
    got = ordered(job(spark, sf001).collect())
    want = ordered(duck001.rows(sql))
    if name == "top_customers_dense":
        # Rows of one (month, revenue, customer) differ only in names and may come in any order.
        got, want = [r[:2] + r[4:] for r in got], [r[:2] + r[4:] for r in want]
    assert got == want


def test_limit_rows(spark, sf001, duck001):
    rows = store_jobs.some_orders(spark, sf001).collect()
    table = normalize(duck001.rows("SELECT * FROM shop_orders"))
    assert len(rows) == min(store_jobs.ROW_LIMIT, len(table))
    assert all(r in table for r in normalize(rows))


def test_monthly_pairs_hold_every_customer_once(spark, sf001, duck001):
    lists = store_jobs.monthly_revenue_pairs(spark, sf001).collect()
    flat = normalize([(r["month"], p["customer_id"], p["revenue"]) for r in lists for p in r["pairs"]])
    assert flat == normalize(duck001.rows(store.MONTHLY_CUSTOMER_REVENUE_SQL))


def test_top_lists_are_sorted_and_complete(spark, sf001, duck001):
    lists = store_jobs.top_quantity_lists(spark, sf001).collect()
    for r in lists:
        qty = [e["quantity"] for e in r["top"]]
        assert qty == sorted(qty, reverse=True)
    flat = normalize([(r["month"], e["customer_id"], e["quantity"]) for r in lists for e in r["top"]])
    assert flat == normalize(duck001.rows(store_jobs.TOP_QUANTITY_ENTRIES_SQL))


def test_rendered_orders_read_back(spark, sf001, duck001):
    from pyspark.sql import functions as F

    from tallyline.sources import ingest_feed

    lines = store_jobs.rendered_orders(spark, sf001)
    back = ingest_feed(lines.withColumn("feed", F.lit("orders")), "orders")
    want = normalize(duck001.rows(
        "SELECT order_id, coalesce(order_date, ''), order_customer_id, coalesce(order_status, '') FROM shop_orders"))
    assert normalize(back.collect()) == want
