"""Incident jobs over the ``incident_lines`` table (one row per delivered file line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans import incidents, reports
from tallyline.plans.hot_spots import hot_spots
from tallyline.sources.incident_lines import (
    DATE_FIELD,
    DATE_HEADER,
    LOCATION_FIELD,
    TYPE_FIELD,
    TYPE_HEADER,
    drop_header_rows,
    incident_dates,
    incident_locations,
    short_incident_lines,
)
from tallyline.sources.tables import read_table, shared_folder

LOCATION = "RESIDENCE"
TOP_K = 3
PLAIN_POSITION = 7


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_lines")


RAW_LINES_SQL = "SELECT value FROM incident_lines"


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line as stored, one row per line."""
    return _lines(spark, folder).select("value")


def type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incident lines per primary type."""
    return incidents.type_counts(_lines(spark, folder))


def type_counts_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Incident type counts, largest first."""
    return incidents.type_counts_sorted(_lines(spark, folder))


def dates_and_types(spark: SparkSession, folder: str, short_dir: str | None = None) -> DataFrame:
    """Date and primary type of each incident line, headers dropped.

    Lines too short to hold both are stored in ``short_dir``, which must not exist yet (by default a
    fresh folder under the session's checkpoint folder).
    """
    lines = _lines(spark, folder)
    short = short_incident_lines(lines, TYPE_FIELD + 1, DATE_FIELD, DATE_HEADER)
    short.write.parquet(short_dir or shared_folder(spark, "short-incident-lines"))
    return incident_dates(lines)


def types_and_locations(spark: SparkSession, folder: str, short_dir: str | None = None) -> DataFrame:
    """Primary type and location of each incident line, headers dropped; see :func:`dates_and_types`."""
    lines = _lines(spark, folder)
    short = short_incident_lines(lines, LOCATION_FIELD + 1, TYPE_FIELD, TYPE_HEADER)
    short.write.parquet(short_dir or shared_folder(spark, "short-incident-lines"))
    return incident_locations(lines)


def headerless_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident line that is not a header."""
    return drop_header_rows(_lines(spark, folder)).select("file_name", "line_no", "value")


def monthly_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per month and primary type."""
    return incidents.monthly_counts_by_type(_lines(spark, folder))


def top_types_at_location(spark: SparkSession, folder: str, location: str = LOCATION,
                          k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent types at one location."""
    return incidents.top_types_at_location(_lines(spark, folder), location, k)


def lines_at_location(spark: SparkSession, folder: str, location: str = LOCATION) -> DataFrame:
    """Incident lines whose location equals ``location`` exactly."""
    return incidents.lines_at_location(_lines(spark, folder), location)


def incident_month_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ``yyyyMM`` month of each incident line's date."""
    return incidents.incident_month_keys(_lines(spark, folder))


def plain_field(spark: SparkSession, folder: str, position: int = PLAIN_POSITION) -> DataFrame:
    """One field of each line by a plain split on every comma."""
    return incidents.plain_field(_lines(spark, folder), position)


def incident_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival month, incident lines by days between incident date and file arrival."""
    return incidents.incident_arrival_lag(_lines(spark, folder))


def repeated_incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids delivered more than once."""
    return incidents.repeated_incident_reports(_lines(spark, folder))


def report_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and type, distinct report ids next to delivered lines."""
    return incidents.report_counts_by_type(_lines(spark, folder))


def report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that a later delivery changed, over the incident lines and those sent again."""
    return incidents.report_corrections(_lines(spark, folder).unionByName(read_table(spark, folder, "incident_resends")))


def resend_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each report sent again, with its last earlier delivery and the fields that changed since."""
    return reports.resend_changes(_lines(spark, folder), read_table(spark, folder, "incident_resends"))


def near_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and type, incidents and how many closely followed another in space and time."""
    lines = _lines(spark, folder).unionByName(read_table(spark, folder, "incident_resends"))
    return reports.near_repeats(reports.merged_deliveries(reports.single_deliveries(lines)))


def call_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """The places where calls to the patrols crowd together."""
    return hot_spots(read_table(spark, folder, "patrol_calls"))
