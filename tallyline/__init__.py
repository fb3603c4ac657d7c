"""tallyline: batch and streaming analytics for store and incident-report data on Spark.

The library turns delivered comma-separated exports and incident files into typed tables and
answers reporting questions over them: which customers never ordered, who the top customers by
revenue are each month, how many incidents of each type occur per month, and which types are
most frequent at a location.

Layout:

* ``functions``  -- column expressions (month keys, quote-aware field splitting, strict numbers).
* ``sources``    -- table readers, typed ingest of delimited lines, header removal, rendering.
* ``operators``  -- joins, aggregates and rankings shared by the reports.
* ``plans``      -- the reports themselves, as DataFrame -> DataFrame functions and SQL text.
* ``streaming``  -- incremental incident counts with Structured Streaming.
* ``jobs``       -- runnable jobs that take a table folder and return or write results.

Everything is built from Spark's own expressions, so plans stay inside whole-stage code
generation and no rows pass through Python.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
