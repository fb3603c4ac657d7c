"""Incident reports as they stand after all deliveries, what resending changed, and near repeats.

A delivery is a line of at least eight fields that is no header.  Deliveries of a report are ordered by arrival,
then file name, then line number.

Constants ending in ``_SQL`` state the same results for DuckDB over the tables ``incident_lines`` and
``incident_resends``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import QUOTED_FIELDS_DUCKDB
from tallyline.operators.sequences import with_previous
from tallyline.sources.incident_lines import DATE_FIELD, LOCATION_FIELD, TYPE_FIELD, TYPE_HEADER, split_where
from tallyline.sources.tables import checkpoint_root

LATITUDE_FIELD, LONGITUDE_FIELD = 13, 14
EARTH_METRES = 6_371_000
REPEAT_METRES = 200
REPEAT_DAYS = 14
DELIVERY_ORDER = ["arrived_at", "file_name", "line_no"]
CURRENT_DDL = "report_id string, latest struct<arrived_at:timestamp_ntz,file_name:string,line_no:bigint,date:string,type:string,location:string,lat:string,lon:string>, deliveries bigint"

_DELIVERIES_SQL = f"""
SELECT f[1] AS report_id, f, arrived_at, file_name, line_no, resent
FROM (SELECT *, {QUOTED_FIELDS_DUCKDB} AS f FROM (
  SELECT file_name, line_no, arrived_at, value, FALSE AS resent FROM incident_lines UNION ALL
  SELECT file_name, line_no, arrived_at, value, TRUE AS resent FROM incident_resends) u) s
WHERE len(f) >= 8 AND f[6] IS DISTINCT FROM 'Primary Type'"""


def deliveries(lines: DataFrame) -> DataFrame:
    """The lines that deliver a report, with ``fields`` and ``report_id`` added."""
    kept = split_where(lines, lambda f: (F.size(f) > LOCATION_FIELD) & (F.get(f, TYPE_FIELD) != TYPE_HEADER))
    return kept.withColumn("report_id", F.get("fields", 0))


def single_deliveries(lines: DataFrame) -> DataFrame:
    """Each delivery as a row of ``CURRENT_DDL`` that knows no other delivery; see ``merged_deliveries``."""
    said = {"date": DATE_FIELD, "type": TYPE_FIELD, "location": LOCATION_FIELD, "lat": LATITUDE_FIELD, "lon": LONGITUDE_FIELD}
    latest = F.struct(*DELIVERY_ORDER, *[F.get("fields", at).alias(name) for name, at in said.items()])
    return deliveries(lines).select("report_id", latest.alias("latest"), F.lit(1).cast("long").alias("deliveries"))


def merged_deliveries(rows: DataFrame) -> DataFrame:
    """One row per report: its latest delivery, and how many there were."""
    return rows.groupBy("report_id").agg(F.max("latest").alias("latest"), F.sum("deliveries").alias("deliveries"))


def current_reports(merged: DataFrame) -> DataFrame:
    """Reports as they stand: date, type and location by the latest delivery, where that is, and the deliveries."""
    return merged.select("report_id", *[f"latest.{c}" for c in ("date", "type", "location", "file_name", "line_no")], "deliveries")


CURRENT_REPORTS_SQL = f"""
SELECT report_id, f[3] AS date, f[6] AS type, f[8] AS location, file_name, line_no,
       CAST(count(*) OVER (PARTITION BY report_id) AS BIGINT) AS deliveries
FROM ({_DELIVERIES_SQL}) d
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
"""


def resend_changes(lines: DataFrame, resends: DataFrame) -> DataFrame:
    """Every delivery in ``resends`` beside the last earlier delivery of its report, in either table.

    ``wait_seconds`` are the full seconds between both, and ``changed`` lists the positions of fields that differ,
    also those that only one of the lines has.  Without an earlier delivery these are NULL.  A report with very
    many deliveries spreads over many tasks.
    """
    both = deliveries(lines.withColumn("resent", F.lit(False)).unionByName(resends.withColumn("resent", F.lit(True))))
    found = with_previous(both.drop("value"), "report_id", DELIVERY_ORDER, [*DELIVERY_ORDER, "fields"])
    here, there = F.col("fields"), F.col("previous.fields")
    positions = F.sequence(F.lit(0), F.greatest(F.size(here), F.size(there)) - 1)
    changed = F.filter(positions, lambda at: ~F.get(here, at).eqNullSafe(F.get(there, at)))
    wait = (F.col("arrived_at") - F.col("previous.arrived_at")).cast("interval second").cast("long")
    return found.where("resent").select(
        "file_name", "line_no", "report_id", F.col("previous.file_name").alias("previous_file"), F.col("previous.line_no").alias("previous_line"),
        wait.alias("wait_seconds"), F.when(there.isNotNull(), changed).alias("changed"),
    )


RESEND_CHANGES_SQL = f"""
WITH beside AS (
  SELECT *, lag(file_name) OVER w AS previous_file, lag(line_no) OVER w AS previous_line, lag(arrived_at) OVER w AS before, lag(f) OVER w AS g
  FROM ({_DELIVERIES_SQL}) d WINDOW w AS (PARTITION BY report_id ORDER BY arrived_at, file_name, line_no))
SELECT file_name, line_no, report_id, previous_file, previous_line, CAST(floor(epoch(arrived_at - before)) AS BIGINT) AS wait_seconds,
       CASE WHEN g IS NOT NULL THEN list_filter(range(greatest(len(f), len(g))), lambda i: f[i + 1] IS DISTINCT FROM g[i + 1]) END AS changed
FROM beside WHERE resent
"""


def _seconds(text: Column) -> Column:
    """Seconds since 1970 by the clock of a ``MM/dd/yyyy hh:mm:ss a`` text, NULL if it is no real time."""
    shape = text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M\z")
    day = F.unix_date(F.try_to_date(F.left(text, F.lit(10)), "MM/dd/yyyy")).cast("long")
    hour, minute, second = (F.substring(text, at, 2).cast("int") for at in (12, 15, 18))
    afternoon = F.when(F.right(text, F.lit(2)) == "PM", 12).otherwise(0)
    return F.when(shape, ((day * 24 + hour % 12 + afternoon) * 60 + minute) * 60 + second)


def _degrees(text: Column, most: int) -> Column:
    value = F.when(text.rlike(r"\A-?[0-9]+\.[0-9]+\z"), text.cast("double"))
    return F.when(F.abs(value) <= most, value)


def metres_between(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    a = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
    b = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(a + b, F.lit(1.0))))


def space_point(lat: Column, lon: Column) -> list[Column]:
    """A position as metres from the earth's centre, where neither poles nor the date line are special."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [EARTH_METRES * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def near_repeats(merged: DataFrame, metres: float = REPEAT_METRES, days: int = REPEAT_DAYS) -> DataFrame:
    """Per month and type, reports and how many of them closely followed another of their type.

    Reports count as they stand after all deliveries, if time and position are readable.  One is a near repeat if another
    of its type happened up to ``days`` before it, but not at the same second, and up to ``metres`` away.

    Space is cut into cells so small that any two reports in one are near, and time into slots of ``days``.  The
    first and last time of each cell and slot settle nearly all reports by themselves, however crowded a cell
    is.  Only the first of each slot may be left; these few are compared with reports in neighbouring cells.
    """
    checkpoint_root(merged.sparkSession)
    slot_seconds = days * 86_400
    date, lat, lon = F.col("latest.date"), _degrees(F.col("latest.lat"), 90), _degrees(F.col("latest.lon"), 180)
    used = merged.select(F.concat(F.substring(date, 7, 4), F.substring(date, 1, 2)).alias("month"), "latest.type", _seconds(date).alias("at"), lat.alias("lat"), lon.alias("lon"))
    used = used.where("at IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
    used = used.groupBy("month", "type", "at", "lat", "lon").agg(F.count("*").alias("n")).withColumn("slot", F.floor(F.col("at") / slot_seconds))
    small, wide = metres / math.sqrt(3) * 0.999, 2.0 * metres
    point = space_point(F.col("lat"), F.col("lon"))
    used = used.withColumn("cell", F.array(*[F.floor(c / small) for c in point])).checkpoint()

    times = used.groupBy("type", "cell", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    before = times.select("type", "cell", (F.col("slot") + 1).alias("slot"), F.col("last").alias("before"))
    alone = times.join(before, ["type", "cell", "slot"], "left").where(F.coalesce(F.col("before") < F.col("first") - slot_seconds, F.lit(True)))
    alone = alone.select("type", "cell", "slot", F.col("first").alias("at")).checkpoint()
    left = used.join(alone, ["type", "cell", "slot", "at"], "left_semi")

    def cells(reach: float) -> Column:
        x, y, z = (F.sequence(F.floor((c - reach) / wide), F.floor((c + reach) / wide)) for c in point)
        return F.flatten(F.flatten(F.transform(x, lambda a: F.transform(y, lambda b: F.transform(z, lambda c: F.array(a, b, c))))))

    asked = left.select("type", "at", "lat", "lon", "slot", F.explode(cells(metres * 1.001)).alias("area"))
    asked = asked.select("type", "at", "lat", "lon", "area", F.explode(F.array("slot", F.col("slot") - 1)).alias("slot"))
    others = used.select("type", F.array(*[F.floor(c / wide) for c in point]).alias("area"), "slot", F.col("at").alias("then"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    near = (F.col("then") < F.col("at")) & (F.col("then") >= F.col("at") - slot_seconds) & (metres_between(*map(F.col, ("lat", "lon", "lat2", "lon2"))) <= metres)
    followed = asked.join(others, ["type", "area", "slot"]).where(near).select("type", "at", "lat", "lon")
    first = left.join(followed, ["type", "at", "lat", "lon"], "left_anti").groupBy("month", "type").agg(F.sum("n").alias("alone"))
    return used.groupBy("month", "type").agg(F.sum("n").alias("n")).join(first, ["month", "type"], "left").select(
        "month", "type", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("near_repeats")
    )


NEAR_REPEATS_SQL = f"""
WITH latest AS (
  SELECT f FROM ({_DELIVERIES_SQL}) d
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1),
used AS (
  SELECT row_number() OVER () AS id, f[6] AS type, try_strptime(f[3], '%m/%d/%Y %I:%M:%S %p') AS happened,
         CAST(f[14] AS DOUBLE) AS lat, CAST(f[15] AS DOUBLE) AS lon
  FROM latest
  WHERE regexp_full_match(f[3], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M')
    AND try_strptime(f[3], '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
    AND regexp_full_match(f[14], '-?[0-9]+\\.[0-9]+') AND regexp_full_match(f[15], '-?[0-9]+\\.[0-9]+')
    AND abs(TRY_CAST(f[14] AS DOUBLE)) <= 90 AND abs(TRY_CAST(f[15] AS DOUBLE)) <= 180),
repeats AS (
  SELECT DISTINCT a.id FROM used a JOIN used b
    ON a.type = b.type AND b.happened < a.happened AND b.happened >= a.happened - INTERVAL 14 DAY
   AND b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
   AND 2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 200)
SELECT strftime(happened, '%Y%m') AS month, type, CAST(count(*) AS BIGINT) AS n, CAST(count(r.id) AS BIGINT) AS near_repeats
FROM used u LEFT JOIN repeats r ON r.id = u.id GROUP BY 1, 2
"""
