"""Physical plan shape: pushed filters, anti joins, trimmed windows and no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyline.jobs import export_jobs, incident_jobs, store_jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_inactive_customers_is_an_anti_join_on_pruned_columns(spark, sf001):
    plan = _plan(store_jobs.inactive_customers(spark, sf001))
    assert "LeftAnti" in plan
    # Only the id and names are read from the customers; e-mail and password never leave the scan.
    assert "customer_email" not in plan and "customer_password" not in plan


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(incident_jobs.top_types_at_location(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(store_jobs.largest_subtotals(spark, sf001))


@pytest.mark.parametrize("job", [store_jobs.top_customers_dense, store_jobs.top_customers_rank,
                                 store_jobs.top_customer_days, store_jobs.top_customer_days_sql,
                                 store_jobs.top_quantity_dense, store_jobs.quantity_cutoffs])
def test_rank_cut_is_trimmed_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_month_prefix_reaches_the_scan(spark, sf001):
    plan = _plan(store_jobs.top_customers_in_month(spark, sf001))
    assert "StringStartsWith(order_date,2023-12)" in plan


def test_feed_filter_reaches_the_scan(spark, sf001):
    plan = _plan(export_jobs.ingest_orders(spark, sf001))
    assert "EqualTo(feed,orders)" in plan


@pytest.mark.parametrize("job", [store_jobs.top_customers_dense, store_jobs.revenue_by_category_month,
                                 incident_jobs.monthly_counts_by_type, export_jobs.malformed_lines,
                                 export_jobs.top_customers_dense, store_jobs.customers_with_orders])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


def test_items_are_summed_per_order_before_the_join(spark, sf001):
    plan = _plan(store_jobs.monthly_customer_revenue(spark, sf001))
    # Partial and final aggregate per order id sit below the join with the orders.
    join_at = plan.index("SortMergeJoin") if "SortMergeJoin" in plan else plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]


def test_whole_month_ranking_is_sliced(spark, sf001):
    import re

    plan = _plan(store_jobs.quantity_rank(spark, sf001))
    # Running sums over values are keyed by (month, slice); no window is keyed by the month alone.
    assert re.search(r"windowspecdefinition\(_rk_part#\d+, _rk_slice#\d+, _rk_value", plan)
    assert not re.search(r"windowspecdefinition\(month#", plan)
