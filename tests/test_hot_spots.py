"""Hot spots of invented positions against a search through all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tallyline.plans import hot_spots as module
from tallyline.plans.hot_spots import hot_spots
from tallyline.plans.reports import space_point

CALLS = "call_id long, lat double, lon double"


def metres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


def searched(calls, least=10):
    near = {i: [j for j, other in calls.items() if metres(place, other) <= 50] for i, place in calls.items()}
    core = {i for i in near if len(near[i]) >= least}
    left, spots = set(core), {}
    while left:
        first = min(left)
        group, work = {first}, [first]
        while work:
            new = {j for j in near[work.pop()] if j in core} - group
            group |= new
            work += new
        left -= group
        around = {j for i in group for j in near[i]}
        spots[first] = (len(group), len(around), *(pytest.approx(sum(calls[i][k] for i in group) / len(group), abs=1e-9) for k in (0, 1)))
    return spots


@pytest.mark.parametrize(("centre", "few"), [((10.0, 20.0), 256), ((-63.2, 179.9995), 1), ((89.9995, 0.0), 4)])
def test_hot_spots_equal_all_pairs(spark, monkeypatch, centre, few):
    """Crowds, a street and scattered calls; also across the date line and beside the pole, and with boxes cut to the end."""
    monkeypatch.setattr(module, "FEW_PAIRS", few)
    rng = random.Random(few)
    wide = 1 / max(0.01, math.cos(math.radians(centre[0])))
    calls = {}
    for i in rng.sample(range(10_000), 500):
        kind = i % 5
        north, east = {0: (rng.gauss(0, 2e-4), rng.gauss(0, 2e-4)), 1: (1e-3, rng.uniform(0, 4e-3)), 2: (-2e-3, 1e-3), 3: (rng.gauss(7e-4, 1e-4), rng.gauss(0, 1e-4)), 4: (rng.uniform(-4e-3, 4e-3), rng.uniform(-4e-3, 4e-3))}[kind]
        calls[i] = (min(90.0, centre[0] + north), (centre[1] + east * wide + 180) % 360 - 180)
    rows = [(i, *place) for i, place in calls.items()]
    odd = [(20_000, None, 1.0), (20_001, centre[0], None), (20_002, 91.0, 0.0), (20_003, centre[0], float("nan")), *rows[:50]]
    got = {r[0]: tuple(r)[1:] for r in hot_spots(spark.createDataFrame(rows + odd, CALLS)).collect()}
    want = searched(calls)
    assert len(want) > 1
    assert got == want


def test_no_hot_spots(spark):
    assert hot_spots(spark.createDataFrame([], CALLS)).count() == 0
    assert hot_spots(spark.createDataFrame([(i, 1.0, 1.0) for i in range(9)], CALLS)).count() == 0
    assert [tuple(r) for r in hot_spots(spark.createDataFrame([(i, 1.0, 1.0) for i in range(10)], CALLS)).collect()] == [(0, 10, 10, 1.0, 1.0)]


def test_neighbours_are_sought_in_few_blocks(spark):
    """Each position is copied to few blocks, and they hold every position within the radius."""
    side, rng = 50 / math.sqrt(3), random.Random(3)
    places = [(k, rng.uniform(-89, 89), rng.uniform(-180, 180)) for k in range(1000)]
    beside = [(k, lat + rng.uniform(-3e-4, 3e-4), lon + rng.uniform(-3e-4, 3e-4) / math.cos(math.radians(lat))) for k, lat, lon in places]

    def points(rows):
        table = spark.createDataFrame(rows, CALLS)
        return table.select("call_id", *[c.alias(a) for a, c in zip("xyz", space_point(F.col("lat"), F.col("lon")), strict=True)])

    asked = points(places).withColumn("block", module._blocks_around(50, side))
    assert asked.count() < 4 * len(places)
    cells = points(beside).withColumn("cell", F.array(*[F.floor(F.col(c) / side) for c in "xyz"]))
    assert asked.join(cells.select("call_id", module._block().alias("block")), ["call_id", "block"]).count() == len(places)
