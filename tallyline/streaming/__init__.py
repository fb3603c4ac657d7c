"""Incremental incident counts with Structured Streaming."""

from tallyline.streaming.incident_counts import (
    COUNT_KEYS,
    current_counts,
    run_incident_counts,
    start_incident_counts,
)

__all__ = ["COUNT_KEYS", "current_counts", "run_incident_counts", "start_incident_counts"]
