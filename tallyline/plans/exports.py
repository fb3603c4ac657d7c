"""Jobs over the second store's comma-separated exports.

The exports arrive as lines tagged with their feed.  Each feed is parsed by its own schema
(:mod:`tallyline.sources.retail_feeds`); malformed lines are set aside, never fatal.  The store
reports then run unchanged on the parsed tables.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import store
from tallyline.sources.retail_feeds import FEEDS, ingest_feed, parse_feed_lines, typed_rows
from tallyline.sources.tables import finish_run, new_run


def load_retail_exports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write each feed's well-formed lines as a typed Parquet table, and malformed ones to quarantine.

    Each run writes to a new folder in ``out_dir``, so that it can be repeated, also after one that broke;
    ``sources.tables.latest_run`` names the newest complete one.  Layout of that folder: ``_parsed`` (every line split and checked once, partitioned by
    feed), one folder per feed with its typed rows, and ``quarantine`` (feed, file_name,
    line_no, value, reason); the per-feed and quarantine writes run as concurrent jobs.
    The same input always gives the same tables.  Returns per-feed
    counts -- lines, accepted, malformed -- read from the written parsed table, so nothing is
    parsed twice.
    """
    folder = new_run(spark, out_dir)
    parsed_dir = os.path.join(folder, "_parsed")
    # Rebalancing by feed keeps each task to one feed folder -- without it every task writes a
    # file into every feed's folder -- while adaptive execution splits a large feed into
    # advisory-size partitions and merges small ones.
    parse_feed_lines(lines).select("feed", "file_name", "line_no", "value", "fields", "reason") \
        .hint("rebalance", "feed").write.partitionBy("feed").parquet(parsed_dir)
    parsed = spark.read.parquet(parsed_dir)
    writes = [
        (typed_rows(parsed.where(F.col("feed") == feed), feed), os.path.join(folder, feed)) for feed in FEEDS
    ]
    writes.append((
        parsed.where(F.col("reason").isNotNull()).select("feed", "file_name", "line_no", "value", "reason"),
        os.path.join(folder, "quarantine"),
    ))
    # The writes are independent jobs; submitting them together lets small feeds share the
    # cluster instead of queueing behind the largest one.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(df.write.parquet, path) for df, path in writes]:
            done.result()
    finish_run(spark, folder)
    return parsed.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.col("reason")).alias("malformed"),
    )


def _feeds(lines: DataFrame, *names: str) -> list[DataFrame]:
    return [ingest_feed(lines, name) for name in names]


def inactive_customers(lines: DataFrame) -> DataFrame:
    """Inactive customers computed from the customers and orders feeds."""
    customers, orders = _feeds(lines, "customers", "orders")
    return store.inactive_customers(customers, orders)


def top_customers_dense(lines: DataFrame, n: int = 5) -> DataFrame:
    """The dense monthly top-customers report from the order_items, orders and customers feeds."""
    items, orders, customers = _feeds(lines, "order_items", "orders", "customers")
    return store.top_customers_dense(items, orders, customers, n)


def top_customers_rank(lines: DataFrame, n: int = 5) -> DataFrame:
    """The rank-based monthly top-customers report from the exported feeds."""
    items, orders, customers = _feeds(lines, "order_items", "orders", "customers")
    return store.top_customers_rank(items, orders, customers, n)


def top_customer_days(lines: DataFrame, n: int = 5) -> DataFrame:
    """The per-order-date monthly top-customers report from the order_items and orders feeds."""
    items, orders = _feeds(lines, "order_items", "orders")
    return store.top_customer_days(items, orders, n)
