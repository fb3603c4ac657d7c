"""Places where positions crowd together, whatever their shape.

A call is *core* if enough calls lie within a radius of it, and core calls within that radius of each other share a hot
spot, as do those linked through further core calls.

Space is cut into cells so small that any two calls in one are near each other.  In a cell that alone holds enough
calls, all are core; only the few calls of other cells are compared with their surroundings.  All core calls
of a cell share a hot spot, so links are sought between cells.  Two crowded cells are never compared call by
call: boxes around parts of them prove most pairs near or far, and only undecided boxes are cut up further.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.components import connected
from tallyline.plans.reports import EARTH_METRES, space_point
from tallyline.sources.tables import shared_folder, stored

RADIUS_METRES = 50
LEAST_CALLS = 10
#: Two boxes with at most this many pairs of positions are compared position by position.
FEW_PAIRS = 256
_AXES = ("x", "y", "z")
#: Neighbours are sought in blocks of 2 ** 3 cells a side: few positions lie so near a border that they go to many blocks.
_BLOCK_BITS = 3


def _cells_around(reach: float, side: float) -> Column:
    """Cells of the earth's surface that may hold a point at most ``reach`` from x, y, z."""
    x, y, z = (F.sequence(F.floor((F.col(c) - reach) / side), F.floor((F.col(c) + reach) / side)) for c in _AXES)
    cells = F.flatten(F.flatten(F.transform(x, lambda a: F.transform(y, lambda b: F.transform(z, lambda c: F.array(a, b, c))))))

    def height(cell: Column) -> Column:
        return F.sqrt(sum(((F.get(cell, i) + 0.5) * side) ** 2 for i in range(3))) - EARTH_METRES

    return F.filter(cells, lambda cell: F.abs(height(cell)) <= side)


def _block() -> Column:
    """The block that holds a row's ``cell``."""
    return F.transform("cell", lambda c: F.shiftright(c, _BLOCK_BITS))


def _blocks_around(reach: float, side: float) -> Column:
    """One row for each block that may hold a point at most ``reach`` from x, y, z."""
    return F.explode(_cells_around(reach, side * 2**_BLOCK_BITS))


def _near(reach: float) -> Column:
    return sum((F.col(c) - F.col(f"{c}2")) ** 2 for c in _AXES) <= reach**2


def _renamed(table: DataFrame, mark: str, *kept: str) -> DataFrame:
    return table.select(*[F.col(c) if c in kept else F.col(c).alias(c + mark) for c in table.columns])


def _linked_cells(core: DataFrame, reach: float, side: float, folder: str) -> DataFrame:
    """Pairs of cells, by their smallest ids ``a`` and ``b``, that hold core positions within ``reach``."""

    def boxes(level: int) -> DataFrame:
        part = F.array(*[F.floor(F.col(c) * 2.0**level / side) for c in _AXES])
        bounds = [f(c).alias(f"{c}_{name}") for c in _AXES for name, f in (("min", F.min), ("max", F.max))]
        return core.groupBy("node", "cell", part.alias("part")).agg(F.count("*").alias("n"), *bounds)

    whole = stored(boxes(0), f"{folder}/boxes-0")
    middle = whole.withColumns({c: (F.col(f"{c}_min") + F.col(f"{c}_max")) / 2 for c in _AXES})
    # The middle of a box is at most half a diagonal from any position in it.
    first = _renamed(middle.withColumn("block", _blocks_around(reach + side, side)).drop("cell", *_AXES), "_1", "block")
    second = _renamed(whole.withColumn("block", _block()).drop("cell"), "_2", "block")
    pairs = first.withColumnRenamed("node_1", "a").join(second.withColumnRenamed("node_2", "b"), "block").where("a < b")

    far = sum(F.greatest(F.col(f"{c}_max_1") - F.col(f"{c}_min_2"), F.col(f"{c}_max_2") - F.col(f"{c}_min_1")) ** 2 for c in _AXES)
    close = sum(F.greatest(F.lit(0.0), F.col(f"{c}_min_1") - F.col(f"{c}_max_2"), F.col(f"{c}_min_2") - F.col(f"{c}_max_1")) ** 2 for c in _AXES)
    links, level = None, 0
    while True:
        state = F.when(far <= reach**2, "linked").when(F.col("n_1") * F.col("n_2") <= FEW_PAIRS, "few").otherwise("open")
        judged = stored(pairs.where(close <= reach**2).select("a", "b", "part_1", "part_2", state.alias("state")), f"{folder}/pairs-{level}")
        sure, left = judged.where("state = 'linked'").select("a", "b"), judged.where("state <> 'linked'")
        if level:  # whole cells meet only once, their parts many times
            sure = sure.distinct()
            left = left.join(sure, ["a", "b"], "left_anti")
        members = core.select("node", F.array(*[F.floor(F.col(c) * 2.0**level / side) for c in _AXES]).alias("part"), *_AXES)
        few = left.where("state = 'few'").join(members.toDF("a", "part_1", *_AXES), ["a", "part_1"])
        few = few.join(members.toDF("b", "part_2", *[f"{c}2" for c in _AXES]), ["b", "part_2"]).where(_near(reach))
        found = stored(sure.union(few.select("a", "b").distinct()), f"{folder}/links-{level}")
        links = found if links is None else links.union(found)
        undecided = left.where("state = 'open'").join(found, ["a", "b"], "left_anti")
        if undecided.isEmpty():
            return links
        level += 1
        parts = stored(boxes(level).drop("cell"), f"{folder}/boxes-{level}").withColumn("within", F.transform("part", lambda p: F.shiftright(p, 1)))
        first, second = _renamed(parts, "_1").withColumnsRenamed({"node_1": "a", "within_1": "w1"}), _renamed(parts, "_2").withColumnsRenamed({"node_2": "b", "within_2": "w2"})
        undecided = undecided.select("a", "b", F.col("part_1").alias("w1"), F.col("part_2").alias("w2"))
        pairs = undecided.join(first, ["a", "w1"]).join(second, ["b", "w2"])


def hot_spots(calls: DataFrame, metres: float = RADIUS_METRES, least: int = LEAST_CALLS) -> DataFrame:
    """One row per hot spot of ``calls(call_id, lat, lon)``.

    ``hot_spot_id`` is the smallest id of its core calls, ``core_calls`` their number, ``lat`` and ``lon`` their plain
    averages, and ``calls`` counts all calls within ``metres`` of any of them; a call near two hot spots counts in both.
    Calls repeated under one id count once; those without a possible position are left out.
    """
    folder = shared_folder(calls.sparkSession, "hot-spots")
    reach = 2 * EARTH_METRES * math.sin(metres / 2 / EARTH_METRES)
    side = reach / math.sqrt(3) * 0.999
    used = calls.where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180").select("call_id", "lat", "lon").dropDuplicates(["call_id"])
    places = used.groupBy("lat", "lon").agg(F.min("call_id").alias("id"), F.count("*").alias("n"))
    places = places.select("*", *[c.alias(name) for name, c in zip(_AXES, space_point(F.col("lat"), F.col("lon")), strict=True)])
    places = stored(places.withColumn("cell", F.array(*[F.floor(F.col(c) / side) for c in _AXES])), f"{folder}/places")

    full = places.groupBy("cell").agg(F.sum("n").alias("all")).where(F.col("all") >= least).select("cell")
    alone = places.join(full, "cell", "left_anti").select("id", "n", *_AXES)
    asked = alone.withColumn("block", _blocks_around(reach, side))
    others = places.select(_block().alias("block"), F.col("n").alias("n2"), *[F.col(c).alias(f"{c}2") for c in _AXES])
    found = asked.join(others, "block").where(_near(reach)).groupBy("id").agg(F.sum("n2").alias("all")).where(F.col("all") >= least)
    core = places.join(full, "cell", "left_semi").unionByName(places.join(found, "id", "left_semi"))
    nodes = core.groupBy("cell").agg(F.min("id").alias("node"))
    core = stored(core.join(nodes, "cell"), f"{folder}/core")

    spots = connected(_linked_cells(core, reach, side, folder), f"{folder}/components").withColumnRenamed("id", "node")
    core = core.join(spots, "node", "left").withColumn("hot_spot_id", F.coalesce("component", "node"))
    core = stored(core.select("hot_spot_id", "id", "n", "lat", "lon", "cell", *_AXES), f"{folder}/spots")
    # A call that is not core has few others near it, so this gives few rows for each.
    asked = alone.join(core.select("id"), "id", "left_anti").withColumn("block", _blocks_around(reach, side))
    beside = asked.join(core.select("hot_spot_id", _block().alias("block"), *[F.col(c).alias(f"{c}2") for c in _AXES]), "block")
    beside = beside.where(_near(reach)).select("hot_spot_id", "id", "n").distinct().groupBy("hot_spot_id").agg(F.sum("n").alias("beside"))
    n = F.sum("n")
    found = core.groupBy("hot_spot_id").agg(n.alias("core_calls"), *[(F.sum(F.col(c) * F.col("n")) / n).alias(c) for c in ("lat", "lon")])
    return found.join(beside, "hot_spot_id", "left").select("hot_spot_id", "core_calls", (F.col("core_calls") + F.coalesce("beside", F.lit(0))).alias("calls"), "lat", "lon")


#: The same hot spots from all pairs of calls, for DuckDB over ``patrol_calls``.
HOT_SPOTS_SQL = f"""
WITH RECURSIVE used AS (
  SELECT DISTINCT call_id, lat, lon FROM patrol_calls WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
places AS (SELECT lat, lon, min(call_id) AS id, count(*) AS n FROM used GROUP BY lat, lon),
near AS (
  SELECT a.id AS a, b.id AS b, b.n FROM places a JOIN places b
    ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
   AND 2 * {EARTH_METRES} * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= {RADIUS_METRES}),
core AS (SELECT a AS id FROM near GROUP BY a HAVING sum(n) >= {LEAST_CALLS}),
links AS (SELECT a, b FROM near WHERE a IN (FROM core) AND b IN (FROM core)),
reached AS (SELECT id, id AS low FROM core UNION SELECT b, low FROM reached JOIN links ON a = id WHERE b > low),
spots AS (SELECT id, min(low) AS spot FROM reached GROUP BY id),
around AS (SELECT spot, sum(n) AS calls FROM (SELECT DISTINCT spot, b, n FROM near JOIN spots ON a = id) x GROUP BY spot)
SELECT spot AS hot_spot_id, CAST(sum(n) AS BIGINT) AS core_calls, CAST(any_value(calls) AS BIGINT) AS calls,
       sum(lat * n) / sum(n) AS lat, sum(lon * n) / sum(n) AS lon
FROM spots JOIN places USING (id) JOIN around USING (spot) GROUP BY spot
"""
