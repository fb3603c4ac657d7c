"""Streaming jobs: results kept current from the incident and order files in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.plans.periods import DAYS_DDL, customers_by_period, daily_customers, merged_days
from tallyline.plans.reports import current_reports
from tallyline.sources.tables import TABLE_SCHEMAS, is_directory, shared_folder
from tallyline.streaming.customer_revenue import RevenueTables, arriving_records
from tallyline.streaming.incident_counts import current_counts, run_incident_counts
from tallyline.streaming.incident_reports import report_table, start_current_reports
from tallyline.streaming.merged_table import MergedTable, arriving, start_merging


def source_of(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name pattern by which a stream reads the table ``name``.

    A table written as a folder of part files is the source itself; a single file is picked out of the
    table folder by name.
    """
    table = os.path.join(folder, f"{name}.parquet")
    return (table, None) if is_directory(spark, table) else (folder, f"{name}.parquet")


def _run(spark: SparkSession, folder: str, counts: str, work_dir: str | None,
         max_files_per_trigger: int | None) -> DataFrame:
    work = work_dir or shared_folder(spark, f"incident-{counts}")
    sink, checkpoint = os.path.join(work, "counts"), os.path.join(work, "checkpoint")
    schema = StructType.fromDDL(TABLE_SCHEMAS["incident_lines"])
    source, glob = source_of(spark, folder, "incident_lines")
    run_incident_counts(spark, source, sink, checkpoint, counts, max_files_per_trigger=max_files_per_trigger,
                        file_glob=glob, schema=schema)
    return current_counts(spark, sink, counts)


def monthly_counts_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly incident counts per type, kept by a stream over the folder's incident lines.

    ``<folder>/incident_lines.parquet`` may be one file or a folder of part files.  Reusing
    ``work_dir`` resumes from the saved progress: only files not yet counted are read.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    return _run(spark, folder, "month_type", work_dir, max_files_per_trigger)


def location_type_counts_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running incident counts per (location, type) over ``<folder>/incident_lines.parquet``."""
    return _run(spark, folder, "location_type", work_dir, max_files_per_trigger)


def current_incidents(spark: SparkSession, folder: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each incident report by its latest delivery, kept by a stream over first deliveries and resends.

    Reusing ``work_dir`` resumes from the saved progress: only files not yet read are read.
    """
    work = work_dir or shared_folder(spark, "current-incidents")
    sources = [source_of(spark, folder, name) for name in ("incident_lines", "incident_resends")]
    sink = os.path.join(work, "reports")
    query = start_current_reports(spark, sources, sink, os.path.join(work, "checkpoint"), max_files_per_trigger, available_now=True)
    query.awaitTermination()
    return current_reports(report_table(spark, sink).read())


def current_customer_revenue(spark: SparkSession, folder: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly revenue per customer of the exports, kept right as corrections and deletions arrive.

    Reusing ``work_dir`` resumes from the saved progress: only files not yet read are read, and only what they change
    is counted anew.  ``<work_dir>/tables/malformed`` holds the lines that could not be read.
    """
    work = work_dir or shared_folder(spark, "customer-revenue")
    tables = RevenueTables(spark, os.path.join(work, "tables"))
    records = arriving_records(spark, source_of(spark, folder, "retail_lines"), source_of(spark, folder, "retail_changes"), max_files_per_trigger)
    tables.follow(records, os.path.join(work, "checkpoint")).awaitTermination()
    return tables.revenue()


def customers_in_periods(spark: SparkSession, folder: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Different customers in every period of whole months, from stored summaries of each day.

    ``<work_dir>/days`` holds the summaries, which answer any other period too.  Reusing ``work_dir`` takes in new order
    files without reading earlier ones again.
    """
    work = work_dir or shared_folder(spark, "customers-by-day")
    days = MergedTable(spark, os.path.join(work, "days"), DAYS_DDL, merged_days)
    orders = arriving(spark, [source_of(spark, folder, "shop_orders")], TABLE_SCHEMAS["shop_orders"], max_files_per_trigger)
    start_merging(orders, daily_customers, days, os.path.join(work, "checkpoint"), available_now=True).awaitTermination()
    return customers_by_period(days.read())
