"""Incident reports kept as they stand, as files with first and repeated deliveries arrive.

Each micro-batch is reduced to one row per report, its latest delivery within the batch, and stored as a part of
a merged table (:mod:`tallyline.streaming.merged_table`).  An older delivery that arrives in a later file never
replaces a newer one, since the latest of all parts counts.  No state is kept between batches but the progress.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.plans.reports import CURRENT_DDL, merged_deliveries, single_deliveries
from tallyline.sources.tables import TABLE_SCHEMAS
from tallyline.streaming.merged_table import MergedTable, arriving, start_merging


def report_table(spark: SparkSession, sink: str) -> MergedTable:
    """The stored reports; ``read`` gives rows of ``CURRENT_DDL``."""
    return MergedTable(spark, sink, CURRENT_DDL, merged_deliveries)


def start_current_reports(spark: SparkSession, sources: list[tuple[str, str | None]], sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = False,
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep the reports delivered in ``sources``; see ``arriving`` and ``start_merging``."""
    lines = arriving(spark, sources, TABLE_SCHEMAS["incident_lines"], max_files_per_trigger)
    return start_merging(lines, single_deliveries, report_table(spark, sink), checkpoint, available_now, processing_time)
