"""Estimated customers by period against exact counts, also when orders arrive in parts."""

from __future__ import annotations

from tallyline.jobs.stream_jobs import customers_in_periods
from tallyline.plans.periods import EXACT_CUSTOMERS_BY_PERIOD_SQL, customers_between, daily_customers


def test_estimates_are_close(spark, sf001, duck001):
    got = {tuple(r)[:2]: r["customers"] for r in customers_in_periods(spark, sf001).collect()}
    want = {r[:2]: r[2] for r in duck001.rows(EXACT_CUSTOMERS_BY_PERIOD_SQL)}
    assert got.keys() == want.keys()
    assert max(abs(got[k] / want[k] - 1) for k in want) < 0.05


def test_new_orders_join_the_known_days(spark, tmp_path):
    """Customers repeat within and between the two deliveries; only the new file is read the second time."""
    folder, work = tmp_path / "tables", str(tmp_path / "work")
    schema = "order_id long, order_date string, order_customer_id long, order_status string"

    def deliver(rows):
        spark.createDataFrame([(i, day, c, "") for i, (day, c) in enumerate(rows)], schema).coalesce(1).write.mode("append").parquet(str(folder / "shop_orders.parquet"))

    deliver([("2020-01-05 10:00:00", 1), ("2020-01-05", 1), ("2020-01-06", 2), ("2020-02-30", 7), (None, 8)])
    assert {tuple(r) for r in customers_in_periods(spark, str(folder), work).collect()} == {("202001", "202001", 2.0)}
    deliver([("2020-01-05", 3), ("2020-03-01", 1), ("2020-03-02", 4)])
    assert {tuple(r) for r in customers_in_periods(spark, str(folder), work).collect()} == {
        ("202001", "202001", 3.0), ("202001", "202003", 4.0), ("202003", "202003", 2.0)}
    days = daily_customers(spark.read.parquet(str(folder / "shop_orders.parquet")))
    assert customers_between(days, "2020-01-06", "2020-03-01").first()[0] == 2.0
    assert customers_between(days, "2021-01-01", "2021-03-01").first()[0] == 0.0
