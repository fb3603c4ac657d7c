"""Incident reports over raw incident-file lines.

Lines are split with the quote-aware splitter; header lines are recognised by their label at a
fixed position and dropped wherever they occur; lines too short to hold the needed fields are
skipped.  Text is compared exactly as written.

Constants ending in ``_SQL`` give DuckDB checks over a table named ``incident_lines``; they
split lines with the same quoting rules using DuckDB's own regular-expression engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import month_key_us
from tallyline.functions.text import QUOTED_FIELDS_DUCKDB, plain_fields
from tallyline.operators.aggregates import count_by
from tallyline.operators.ranking import top_k
from tallyline.sources.incident_lines import (
    DATE_FIELD,
    DATE_HEADER,
    LOCATION_FIELD,
    TYPE_FIELD,
    TYPE_HEADER,
    drop_header_rows,
    incident_dates,
    incident_locations,
    split_where,
)

# DuckDB: the line's fields (quotes removed, doubled quotes read as one), as `f`.
_FIELDS_SQL = f"SELECT *, {QUOTED_FIELDS_DUCKDB} AS f FROM incident_lines"
# Non-header lines with at least six fields (DuckDB lists count from 1).
_DATED_SQL = f"SELECT * FROM ({_FIELDS_SQL}) s WHERE len(f) >= 6 AND f[3] IS DISTINCT FROM 'Date'"
_LOCATED_SQL = f"SELECT * FROM ({_FIELDS_SQL}) s WHERE len(f) >= 8 AND f[6] IS DISTINCT FROM 'Primary Type'"
_US_MONTH_SQL = (
    "CASE WHEN regexp_full_match(substr(f[3], 1, 10), '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "AND try_strptime(substr(f[3], 1, 10), '%m/%d/%Y') IS NOT NULL "
    "THEN substr(f[3], 7, 4) || substr(f[3], 1, 2) END"
)


def _may_hold(lines: DataFrame, value: str) -> DataFrame:
    """Keep only lines that can have a field equal to ``value``: a cheap test before splitting.

    A field equal to a text without double quotes appears verbatim in its line, quoted or not,
    so lines lacking the text cannot match and skip the split altogether.
    """
    if '"' in value or value == "":
        return lines
    return lines.where(F.instr(F.col("value"), value) > 0)


def type_counts(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Lines per primary type (field 5 as written); headers and lines under six fields skipped."""
    return count_by(incident_dates(lines, quoted=quoted), "type")


TYPE_COUNTS_SQL = f"SELECT f[6] AS type, CAST(count(*) AS BIGINT) AS n FROM ({_DATED_SQL}) d GROUP BY 1"


def type_counts_sorted(lines: DataFrame) -> DataFrame:
    """:func:`type_counts` by descending count, equal counts by type in code-point order."""
    return type_counts(lines).orderBy(F.col("n").desc(), F.col("type").asc())


TYPE_COUNTS_SORTED_SQL = TYPE_COUNTS_SQL + " ORDER BY n DESC, type"


def monthly_counts_by_type(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Lines per (month, type), month from the ``MM/dd/yyyy`` date field (NULL when unreadable).

    Sorted by month ascending (NULL first), count descending, type ascending.  ``quoted=False``
    reads fields by a plain split at every comma.
    """
    dated = incident_dates(lines, quoted=quoted)
    counts = count_by(dated, month_key_us("date").alias("month"), F.col("type"))
    return counts.orderBy(F.col("month").asc_nulls_first(), F.col("n").desc(), F.col("type").asc())


MONTHLY_COUNTS_BY_TYPE_SQL = f"""
SELECT {_US_MONTH_SQL} AS month, f[6] AS type, CAST(count(*) AS BIGINT) AS n
FROM ({_DATED_SQL}) d GROUP BY 1, 2 ORDER BY month ASC NULLS FIRST, n DESC, type
"""


def top_types_at_location(lines: DataFrame, location: str = "RESIDENCE", k: int = 3,
                          quoted: bool = True) -> DataFrame:
    """The ``k`` most frequent types among lines whose location (field 7) equals ``location`` exactly.

    Ties at the cut go to the type that sorts first.  Each partition keeps only its own ``k``
    best types before the final merge.  ``quoted=False`` reads fields by a plain split at every
    comma, so a quoted comma shifts the later fields.
    """
    located = incident_locations(_may_hold(lines, location), quoted=quoted).where(F.col("location") == F.lit(location))
    return top_k(count_by(located, "type"), [F.col("n").desc(), F.col("type").asc()], k)


def top_types_at_location_sql(location: str = "RESIDENCE", k: int = 3) -> str:
    return f"""
SELECT f[6] AS type, CAST(count(*) AS BIGINT) AS n FROM ({_LOCATED_SQL}) l
WHERE f[8] = '{location}' GROUP BY 1 ORDER BY n DESC, type LIMIT {k}
"""


def lines_at_location(lines: DataFrame, location: str = "RESIDENCE") -> DataFrame:
    """Lines (at least eight fields) whose location equals ``location`` exactly: file, line, type, location."""
    kept = split_where(_may_hold(lines, location), lambda f: (F.size(f) > LOCATION_FIELD) & (F.get(f, LOCATION_FIELD) == F.lit(location)))
    return kept.select("file_name", "line_no", F.get("fields", TYPE_FIELD).alias("type"),
                       F.get("fields", LOCATION_FIELD).alias("location"))


def lines_at_location_sql(location: str = "RESIDENCE") -> str:
    return f"""
SELECT file_name, line_no, f[6] AS type, f[8] AS location FROM ({_FIELDS_SQL}) s
WHERE len(f) >= 8 AND f[8] = '{location}'
"""


def incident_month_keys(lines: DataFrame) -> DataFrame:
    """Per non-header line with a date field: file_name, line_no and the ``yyyyMM`` month (or NULL)."""
    kept = split_where(
        lines,
        lambda f: (F.size(f) > DATE_FIELD) & ~F.coalesce(F.get(f, DATE_FIELD) == F.lit(DATE_HEADER), F.lit(False)),
    )
    return kept.select("file_name", "line_no", month_key_us(F.get("fields", DATE_FIELD)).alias("month"))


INCIDENT_MONTH_KEYS_SQL = f"""
SELECT file_name, line_no, {_US_MONTH_SQL} AS month FROM ({_FIELDS_SQL}) s
WHERE len(f) >= 3 AND f[3] IS DISTINCT FROM 'Date'
"""


def plain_field(lines: DataFrame, position: int = LOCATION_FIELD) -> DataFrame:
    """Per line: the zero-based piece at ``position`` of a plain split on every comma (NULL if absent)."""
    return lines.select("file_name", "line_no", F.get(plain_fields("value"), position).alias("field"))


def plain_field_sql(position: int = LOCATION_FIELD) -> str:
    return f"SELECT file_name, line_no, string_split(value, ',')[{position + 1}] AS field FROM incident_lines"


def headerless_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not a header (field 2 exactly ``'Date'``), columns unchanged."""
    return drop_header_rows(lines).select("file_name", "line_no", "value")


HEADERLESS_LINES_SQL = f"""
SELECT file_name, line_no, value FROM ({_FIELDS_SQL}) s WHERE len(f) < 3 OR f[3] IS DISTINCT FROM 'Date'
"""
INCIDENT_DATES_SQL = f"SELECT f[3] AS date, f[6] AS type FROM ({_DATED_SQL}) d"
INCIDENT_LOCATIONS_SQL = f"SELECT f[6] AS type, f[8] AS location FROM ({_LOCATED_SQL}) d"
LOCATION_TYPE_COUNTS_SQL = (
    f"SELECT f[8] AS location, f[6] AS type, CAST(count(*) AS BIGINT) AS n FROM ({_LOCATED_SQL}) l GROUP BY 1, 2"
)


# --- delivery monitoring ---------------------------------------------------------------------

# Lag buckets, in days from the incident date to the day its file arrived.
LAG_BUCKETS = ((0, 7, "0-7"), (8, 30, "8-30"), (31, 400, "31-400"))


def _incident_date(fields):
    head = F.substring(F.get(fields, DATE_FIELD), 1, 10)
    return F.when(head.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(head, "MM/dd/yyyy"))


def incident_arrival_lag(lines: DataFrame) -> DataFrame:
    """Per arrival month, how many incident lines arrived how long after their incident date.

    Read from non-header lines holding a date field.  ``lag_bucket`` is ``0-7``, ``8-30`` or
    ``31-400`` days, ``over_400``, ``before_incident`` (arrived before the stated date) or
    ``unknown`` (no readable date).  It sizes how far back running counts keep changing.
    """
    kept = split_where(
        lines,
        lambda f: (F.size(f) > DATE_FIELD) & ~F.coalesce(F.get(f, DATE_FIELD) == F.lit(DATE_HEADER), F.lit(False)),
    )
    lag = F.datediff(F.to_date("arrived_at"), _incident_date(F.col("fields")))
    bucket = F.when(lag.isNull(), "unknown").when(lag < 0, "before_incident")
    for low, high, label in LAG_BUCKETS:
        bucket = bucket.when(lag <= high, label)
    bucket = bucket.otherwise("over_400")
    return count_by(kept, F.date_format("arrived_at", "yyyyMM").alias("arrival_month"), bucket.alias("lag_bucket"))


INCIDENT_ARRIVAL_LAG_SQL = f"""
SELECT strftime(arrived_at, '%Y%m') AS arrival_month,
       CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'before_incident' WHEN lag <= 7 THEN '0-7'
            WHEN lag <= 30 THEN '8-30' WHEN lag <= 400 THEN '31-400' ELSE 'over_400' END AS lag_bucket,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT arrived_at, date_diff('day', CASE WHEN regexp_full_match(substr(f[3], 1, 10), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                                              THEN CAST(try_strptime(substr(f[3], 1, 10), '%m/%d/%Y') AS DATE) END,
                                       CAST(arrived_at AS DATE)) AS lag
      FROM ({_FIELDS_SQL}) s WHERE len(f) >= 3 AND f[3] IS DISTINCT FROM 'Date') t
GROUP BY 1, 2
"""


def repeated_incident_reports(lines: DataFrame) -> DataFrame:
    """Report ids (field 0) delivered on more than one line, with how often, in how many files and when.

    Read from non-header lines holding the type field.  ``first_arrival`` and ``last_arrival``
    bracket the deliveries, so a report re-sent much later stands out.
    """
    dated = split_where(
        lines,
        lambda f: (F.size(f) > TYPE_FIELD) & ~F.coalesce(F.get(f, DATE_FIELD) == F.lit(DATE_HEADER), F.lit(False)),
    )
    per_report = dated.groupBy(F.get("fields", 0).alias("report_id")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("file_name").alias("files"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return per_report.where(F.col("deliveries") > 1)


REPEATED_INCIDENT_REPORTS_SQL = f"""
SELECT f[1] AS report_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM ({_DATED_SQL}) d GROUP BY 1 HAVING count(*) > 1
"""


def report_counts_by_type(lines: DataFrame) -> DataFrame:
    """Per (month, type): distinct report ids (field 0) and lines, so repeated deliveries show.

    Parsed as :func:`monthly_counts_by_type`; ``reports`` counts each report id once per
    (month, type) while ``lines`` counts every delivered line.  The distinct count is planned as
    a two-level aggregate over (month, type, report id), so no group's ids are gathered whole.
    """
    kept = split_where(
        lines,
        lambda f: (F.size(f) > TYPE_FIELD) & ~F.coalesce(F.get(f, DATE_FIELD) == F.lit(DATE_HEADER), F.lit(False)),
    )
    return kept.groupBy(
        month_key_us(F.get("fields", DATE_FIELD)).alias("month"), F.get("fields", TYPE_FIELD).alias("type")
    ).agg(F.countDistinct(F.get("fields", 0)).alias("reports"), F.count(F.lit(1)).alias("lines"))


REPORT_COUNTS_BY_TYPE_SQL = f"""
SELECT {_US_MONTH_SQL} AS month, f[6] AS type, CAST(count(DISTINCT f[1]) AS BIGINT) AS reports,
       CAST(count(*) AS BIGINT) AS lines
FROM ({_DATED_SQL}) d GROUP BY 1, 2
"""


def report_corrections(lines: DataFrame) -> DataFrame:
    """Reports delivered again with another date, type or location: the first delivery and the last.

    Read from non-header lines holding the location field.  Deliveries are ordered by arrival, then
    file name and line number, and the last one wins.  A report whose values changed and changed back
    is listed too.  ``lag_days`` counts full days between the two arrivals.
    """
    kept = split_where(
        lines, lambda f: (F.size(f) > LOCATION_FIELD) & ~F.coalesce(F.get(f, TYPE_FIELD) == F.lit(TYPE_HEADER), F.lit(False))
    )
    said = F.struct(*[F.get("fields", at).alias(name) for name, at in (("date", DATE_FIELD), ("type", TYPE_FIELD), ("location", LOCATION_FIELD))])
    delivery = F.struct("arrived_at", "file_name", "line_no", "said")
    deliveries = kept.select(F.get("fields", 0).alias("report_id"), "arrived_at", "file_name", "line_no", said.alias("said"))
    per_report = deliveries.groupBy("report_id").agg(
        F.min(delivery).alias("first"), F.max(delivery).alias("last"), F.min("said").alias("low"), F.max("said").alias("high")
    )
    return per_report.where(F.col("low") != F.col("high")).select(
        "report_id", *[F.col(f"first.said.{c}").alias(f"first_{c}") for c in ("date", "type", "location")],
        "last.said.date", "last.said.type", "last.said.location", "last.file_name", "last.line_no",
        F.extract(F.lit("DAY"), F.col("last.arrived_at") - F.col("first.arrived_at")).cast("int").alias("lag_days"),
    )


REPORT_CORRECTIONS_SQL = f"""
WITH deliveries AS (
  SELECT f[1] AS report_id, f[3] AS date, f[6] AS type, f[8] AS location, arrived_at, file_name, line_no
  FROM (SELECT *, {QUOTED_FIELDS_DUCKDB} AS f FROM (
    SELECT file_name, line_no, arrived_at, value FROM incident_lines UNION ALL
    SELECT file_name, line_no, arrived_at, value FROM incident_resends) u) s
  WHERE len(f) >= 8 AND f[6] IS DISTINCT FROM 'Primary Type'),
firsts AS (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY arrived_at, file_name, line_no) = 1),
lasts AS (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1),
changed AS (
  SELECT DISTINCT d.report_id FROM deliveries d JOIN firsts a USING (report_id)
  WHERE d.date <> a.date OR d.type <> a.type OR d.location <> a.location)
SELECT report_id, a.date AS first_date, a.type AS first_type, a.location AS first_location, b.date, b.type, b.location,
       b.file_name, b.line_no, CAST(floor(epoch(b.arrived_at - a.arrived_at) / 86400) AS INTEGER) AS lag_days
FROM changed JOIN firsts a USING (report_id) JOIN lasts b USING (report_id)
"""
