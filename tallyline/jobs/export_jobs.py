"""Jobs over the ``retail_lines`` table: the second store's exports, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.numbers import parse_decimal_text, parse_whole_text
from tallyline.functions.text import plain_fields
from tallyline.plans import exports
from tallyline.sources.retail_feeds import ingest_feed, quarantine_lines
from tallyline.sources.tables import read_table, shared_folder

TOP_N = 5


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_lines")


def _ingest(spark: SparkSession, folder: str, feed: str, quarantine_dir: str | None) -> DataFrame:
    """Typed rows of a feed; its malformed lines are stored in ``quarantine_dir`` with their reason.

    The folder must not exist yet; without one, a fresh folder is made under the session's checkpoint
    folder.
    """
    lines = _lines(spark, folder)
    malformed = quarantine_lines(lines.where(F.col("feed") == feed))
    malformed.write.parquet(quarantine_dir or shared_folder(spark, f"malformed-{feed}"))
    return ingest_feed(lines, feed)


def ingest_orders(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed order rows from the orders feed."""
    return _ingest(spark, folder, "orders", quarantine_dir)


def ingest_customers(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed customer rows from the customers feed."""
    return _ingest(spark, folder, "customers", quarantine_dir)


def ingest_order_items(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed line items from the order_items feed."""
    return _ingest(spark, folder, "order_items", quarantine_dir)


def ingest_products(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed products from the products feed."""
    return _ingest(spark, folder, "products", quarantine_dir)


def ingest_categories(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed categories from the categories feed."""
    return _ingest(spark, folder, "categories", quarantine_dir)


def ingest_departments(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed departments from the departments feed."""
    return _ingest(spark, folder, "departments", quarantine_dir)


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line that fails its feed's schema, with the reason."""
    return quarantine_lines(_lines(spark, folder))


def load_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every feed into typed tables under ``out_dir`` and report counts per feed."""
    target = out_dir or shared_folder(spark, "retail-exports")
    return exports.load_retail_exports(spark, _lines(spark, folder), target)


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Inactive customers from the exported customer and order lines."""
    return exports.inactive_customers(_lines(spark, folder))


def top_customers_dense(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Dense monthly top customers from the exported lines."""
    return exports.top_customers_dense(_lines(spark, folder), n)


def top_customers_rank(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Rank-based monthly top customers from the exported lines."""
    return exports.top_customers_rank(_lines(spark, folder), n)


def top_customer_days(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Per-order-date monthly top customers from the exported lines."""
    return exports.top_customer_days(_lines(spark, folder), n)


def item_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and subtotal of each exported item line, cut at every comma; NULL when not a number."""
    items = _lines(spark, folder).where(F.col("feed") == "order_items")
    pieces = plain_fields("value")
    return items.select(
        "file_name", "line_no",
        parse_whole_text(F.get(pieces, 3), "int").alias("quantity"),
        parse_decimal_text(F.get(pieces, 4), "double").alias("subtotal"),
    )
