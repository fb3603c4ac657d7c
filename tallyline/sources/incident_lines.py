"""Field access for incident-report lines.

Incident files are comma-separated with a header line (``report_id,case_ref,Date,...``) that
also recurs mid-file.  Lines are split with the quote-aware splitter; text is never trimmed or
case-folded, so near-miss values (``'residence'``, ``'RESIDENCE '``) stay distinct.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import plain_fields, quoted_fields, with_column_where

# Zero-based positions of the fields the reports read, and the header labels found there.
DATE_FIELD = 2
TYPE_FIELD = 5
LOCATION_FIELD = 7
DATE_HEADER = "Date"
TYPE_HEADER = "Primary Type"


def incident_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the split line as ``fields`` (array of strings)."""
    return lines.withColumn("fields", quoted_fields(value_col))


def _is_header(fields: Column, position: int, label: str) -> Column:
    # A header holds its label at the given position; a line too short to have it is no header.
    return F.coalesce(F.get(fields, position) == F.lit(label), F.lit(False))


def split_where(lines: DataFrame, keep: Callable[[Column], Column], value_col: str = "value",
                quoted: bool = True) -> DataFrame:
    """Lines whose split ``fields`` satisfy ``keep``, with ``fields`` added; each line is split once.

    ``quoted=False`` splits at every comma, quotes being ordinary characters.
    """
    fields = quoted_fields(value_col) if quoted else plain_fields(value_col)
    return with_column_where(lines, "fields", fields, keep)


def drop_header_rows(lines: DataFrame, position: int = DATE_FIELD, label: str = DATE_HEADER,
                     value_col: str = "value", quoted: bool = True) -> DataFrame:
    """Remove every line whose field ``position`` is exactly ``label``, wherever it occurs.

    Other columns are unchanged; lines too short to hold the field (blank lines included) stay.
    """
    return split_where(lines, lambda f: ~_is_header(f, position, label), value_col, quoted).drop("fields")


def _well_formed(lines: DataFrame, width: int, header_position: int, header_label: str,
                 value_col: str, quoted: bool) -> DataFrame:
    return split_where(
        lines, lambda f: (F.size(f) >= width) & ~_is_header(f, header_position, header_label), value_col, quoted
    )


def incident_dates(lines: DataFrame, value_col: str = "value", quoted: bool = True) -> DataFrame:
    """``date`` (field 2) and ``type`` (field 5) of every non-header line holding six fields."""
    kept = _well_formed(lines, TYPE_FIELD + 1, DATE_FIELD, DATE_HEADER, value_col, quoted)
    return kept.select(
        F.get("fields", DATE_FIELD).alias("date"), F.get("fields", TYPE_FIELD).alias("type")
    )


def incident_locations(lines: DataFrame, value_col: str = "value", quoted: bool = True) -> DataFrame:
    """``type`` (field 5) and ``location`` (field 7) of every non-header line holding eight fields."""
    kept = _well_formed(lines, LOCATION_FIELD + 1, TYPE_FIELD, TYPE_HEADER, value_col, quoted)
    return kept.select(
        F.get("fields", TYPE_FIELD).alias("type"), F.get("fields", LOCATION_FIELD).alias("location")
    )


def short_incident_lines(lines: DataFrame, width: int, header_position: int = DATE_FIELD,
                         header_label: str = DATE_HEADER, value_col: str = "value") -> DataFrame:
    """Non-header lines with fewer than ``width`` fields, set aside with file_name, line_no, value."""
    short = split_where(
        lines, lambda f: (F.size(f) < width) & ~_is_header(f, header_position, header_label), value_col
    )
    return short.select("file_name", "line_no", value_col)
