"""Revenue kept current from invented orders, items, corrections and deletions, against a recount of all lines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tallyline.jobs.stream_jobs import current_customer_revenue
from tallyline.sources.tables import TABLE_SCHEMAS
from tallyline.streaming.customer_revenue import RevenueTables, arriving_records

START = datetime(2024, 1, 1)


def value(rng, feed):
    if feed == "orders":
        return f"{rng.randrange(12)},{rng.choice(['2023-01-05 10:00:00', '2023-02-01', '05/01/2023', ''])},{rng.randrange(4)},NEW"
    return f"{rng.randrange(60)},{rng.randrange(14)},7,2,{rng.choice(['10.10', '-3.35', '0.1', '99'])},5"


def recounted(exports, changes):
    """Plain statement: walk all lines in order and keep the last record of each id."""
    held = {"orders": {}, "order_items": {}}
    lines = [(feed, "put", text) for feed, _, _, text in sorted(exports, key=lambda r: r[1:3])]
    lines += [(feed, action, text) for _, _, _, feed, action, text in sorted(changes, key=lambda r: (r[2], r[0], r[1]))]
    for feed, action, text in lines:
        fields = text.split(",")
        if feed in held and action in ("put", "delete") and fields[0].isdigit():
            held[feed][fields[0]] = fields if action == "put" else None
    totals = {}
    for item in filter(None, held["order_items"].values()):
        if order := held["orders"].get(item[1]):
            month = order[1][:7].replace("-", "") if order[1].startswith("2023") else None
            total = totals.setdefault((month, int(order[2])), [0, 0])
            total[0] += round(float(item[4]) * 100)
            total[1] += 1
    return {key: (cents / 100, n) for key, (cents, n) in totals.items()}


def found(revenue):
    return {(r["month"], r["customer_id"]): (r["revenue"], r["items"]) for r in revenue.collect()}


def test_revenue_survives_stops_repeats_and_any_file_order(spark, tmp_path):
    rng = random.Random(5)
    feeds = ["orders", "order_items", "order_items"]
    exports = [(feed := rng.choice(feeds), f"e{i % 3}", i, value(rng, feed)) for i in range(90)] + [("orders", "e1", 500, "x1,2023-01-05,1,NEW"), ("products", "e1", 501, "1")]
    changes = [(f"c{i % 4}", i, START + timedelta(days=rng.randrange(3)), feed := rng.choice(feeds), rng.choice(["put", "put", "delete", "undo"]), value(rng, feed)) for i in range(160)]
    tables, progress = str(tmp_path / "tables"), str(tmp_path / "progress")

    def deliver(name, rows, file_at, files):
        for file in files:
            part = [r for r in rows if r[file_at] == file]
            spark.createDataFrame(part, TABLE_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def run():
        records = arriving_records(spark, (str(tmp_path / "retail_lines"), None), (str(tmp_path / "retail_changes"), None), 1)
        stored = RevenueTables(spark, tables)
        stored.follow(records, progress).awaitTermination()
        return stored

    deliver("retail_lines", exports, 1, ["e2"])
    deliver("retail_changes", changes, 0, ["c3", "c0"])
    first = run()
    assert found(first.revenue()) == recounted([r for r in exports if r[1] == "e2"], [r for r in changes if r[0] in ("c3", "c0")])
    deliver("retail_lines", exports, 1, ["e1", "e0"])
    deliver("retail_changes", changes, 0, ["c2", "c1"])
    stored = run()
    assert found(stored.revenue()) == recounted(exports, changes)
    assert [tuple(r) for r in stored.malformed.read().collect()] == [("orders", "e1", 500, "x1,2023-01-05,1,NEW", "bad_number")]


def test_a_batch_broken_off_half_way_counts_once(spark, tmp_path, monkeypatch):
    row = "feed string, file_name string, line_no long, value string, changed boolean, sent_at timestamp_ntz, action string"

    def batch(*lines):
        return spark.createDataFrame([(feed, "f", number, text, True, START, action) for number, feed, text, action in lines], row)

    stored = RevenueTables(spark, str(tmp_path))
    stored.add(batch((1, "orders", "1,2023-01-05,4,NEW", "put"), (2, "order_items", "8,1,7,1,2.50,2.50", "put")), 0)
    second = batch((3, "order_items", "8,1,7,2,5.00,2.50", "put"), (4, "order_items", "9,1,7,1,1.00,1.00", "put"))
    with monkeypatch.context() as broken:
        broken.setattr(stored.totals, "add", lambda rows, number: 1 / 0)
        try:
            stored.add(second, 1)
        except ZeroDivisionError:
            pass
    assert found(stored.revenue()) == {("202301", 4): (2.5, 1)}
    again = RevenueTables(spark, str(tmp_path))
    for _ in range(2):
        again.add(second, 1)
        assert found(again.revenue()) == {("202301", 4): (6.0, 2)}
    again.add(batch((5, "orders", "1,2023-01-05,4,NEW", "delete")), 2)
    assert found(again.revenue()) == {}


def test_empty_tables(spark, tmp_path):
    for name in ("retail_lines", "retail_changes"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert current_customer_revenue(spark, str(tmp_path)).count() == 0
