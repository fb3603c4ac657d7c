"""Products bought together and shopping phases, against plain counts over invented orders."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from tallyline.plans.baskets import bought_together
from tallyline.plans.sessions import order_sessions

ITEMS = "order_item_id long, order_item_order_id long, order_item_product_id long, order_item_subtotal double"


@pytest.mark.parametrize("paired_products", [1, 6, 1000])
def test_companions_equal_plain_counts(spark, paired_products):
    """One order holds every product; however many baskets count as large, the result is the same."""
    rng = random.Random(6)
    baskets = [set(range(150))] + [{int(rng.expovariate(0.05)) % 150 for _ in range(rng.randrange(1, 15))} for _ in range(120)] + [{999}]
    rows = [(i, order, p, 1.0) for order, basket in enumerate(baskets) for i, p in enumerate(basket) for _ in range(rng.choice([1, 1, 2]))]
    got = {(r["product_id"], r["rank"]): (r["companion_id"], r["orders"], r["share"]) for r in bought_together(spark.createDataFrame(rows, ITEMS), 5, paired_products).collect()}
    want = {}
    for p in range(150):
        holding = [b for b in baskets if p in b]
        counts = Counter(q for b in holding for q in b if q != p)
        for rank, (q, n) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:5], 1):
            want[p, rank] = (q, n, n / len(holding))
    assert got == want


def test_sessions_equal_a_loop(spark):
    rng = random.Random(3)
    first = date(2020, 1, 1)
    orders = [(i, rng.choice([None, "", "2020-02-30", "30/01/2020 10:00"]) if i % 11 == 0 else f"{first + timedelta(days=90 * rng.randrange(12) + rng.randrange(3))} 10:00:00", rng.randrange(9)) for i in range(150)]
    items = [(k, rng.randrange(200), 1, rng.choice([None, 0.1, 0.2, -5.0])) for k in range(400)]
    listed = orders + [(i, "2035-01-01", c) for i, d, c in orders if d and i % 5 == 0] + orders[:7]
    got = order_sessions(spark.createDataFrame(listed, "order_id long, order_date string, order_customer_id long"), spark.createDataFrame(items + items[:30], ITEMS))

    def day(text):
        try:
            return date.fromisoformat((text or "")[:10])
        except ValueError:
            return None

    spent = Counter()
    for _, order, _, amount in items:
        spent[order] += round(100 * (amount or 0))
    want = {}
    for customer in range(9):
        number, last = 0, None
        # Of several listings the smaller date text counts.
        own = {i: min(d for j, d, _ in listed if j == i and d) if any(d for j, d, _ in listed if j == i) else None for i, _, c in orders if c == customer}
        for i, text in sorted(own.items(), key=lambda o: (day(o[1]) or date.min, o[0])):
            at = day(text)
            if at:
                number += last is None or (at - last).days > 90
                last = at
            row = want.setdefault((customer, number if at else 0), [at, at, 0, 0])
            row[1:] = [at, row[2] + 1, row[3] + spent[i]]
    assert {(r[0], r[1]): [r[2], r[3], r[4], round(100 * r[5])] for r in got.collect()} == want
