"""Readers and writers: Parquet tables, raw text lines, typed ingest of delimited records."""

from tallyline.sources.tables import read_table, scan_text_lines, shared_folder
from tallyline.sources.retail_feeds import (
    FEEDS,
    FEED_NAMES,
    ingest_feed,
    parse_feed_lines,
    quarantine_lines,
)
from tallyline.sources.incident_lines import (
    DATE_FIELD,
    LOCATION_FIELD,
    TYPE_FIELD,
    drop_header_rows,
    incident_dates,
    incident_fields,
    incident_locations,
    short_incident_lines,
)
from tallyline.sources.render import render_delimited, write_lines

__all__ = [
    "DATE_FIELD",
    "FEEDS",
    "FEED_NAMES",
    "LOCATION_FIELD",
    "TYPE_FIELD",
    "drop_header_rows",
    "incident_dates",
    "incident_fields",
    "incident_locations",
    "ingest_feed",
    "parse_feed_lines",
    "quarantine_lines",
    "read_table",
    "render_delimited",
    "scan_text_lines",
    "shared_folder",
    "short_incident_lines",
    "write_lines",
]
