"""Table and folder access.

Paths always come from the caller.  Intermediate results that must survive the loss of an
executor are written under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never to a machine-local temporary directory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.retail_feeds import FEEDS

# Column layout of the tables the jobs read.  Declaring it spares a schema-inference job per
# read (one that opens file footers, which costs more the more files a table has).
TABLE_SCHEMAS = {
    "shop_customers": FEEDS["customers"].ddl,
    "shop_orders": FEEDS["orders"].ddl,
    "order_items": FEEDS["order_items"].ddl,
    "products": FEEDS["products"].ddl,
    "categories": FEEDS["categories"].ddl,
    "departments": FEEDS["departments"].ddl,
    "incident_lines": "file_name string, line_no bigint, arrived_at timestamp_ntz, value string",
    "incident_resends": "file_name string, line_no bigint, arrived_at timestamp_ntz, value string",
    "retail_lines": "feed string, file_name string, line_no bigint, value string",
    "retail_changes": "file_name string, line_no bigint, sent_at timestamp_ntz, feed string, action string, value string",
    "patrol_calls": "call_id bigint, called_at timestamp_ntz, topic string, lat double, lon double",
}


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``.

    The schema is ``schema`` if given, else the declared layout of a known table, else inferred
    from the files.
    """
    path = os.path.join(folder, f"{name}.parquet")
    declared = schema or TABLE_SCHEMAS.get(name)
    return (spark.read.schema(declared) if declared else spark.read).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files one row per line (column ``value``), nothing trimmed or split."""
    return spark.read.text(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the session's checkpoint directory.

    Used for written intermediate tables and streaming progress.  Each call gets a new folder,
    so concurrent or repeated runs never overwrite each other's files.
    """
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet to a new folder that all executors share, and read it from there.

    This cuts the lineage, and the rows survive the loss of an executor.
    """
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _hadoop_path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _runs(spark: SparkSession, out_dir: str) -> dict[int, str]:
    root, fs = _hadoop_path(spark, out_dir)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return {int(n.split("-")[1]): f"{out_dir}/{n}" for n in names if n.startswith("run-")}


def new_run(spark: SparkSession, out_dir: str) -> str:
    """A new folder in ``out_dir`` for the tables of one run, numbered after all earlier ones."""
    return f"{out_dir}/run-{max(_runs(spark, out_dir), default=0) + 1}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, folder: str) -> None:
    """Mark a run's folder as complete, once all its tables are written."""
    mark, fs = _hadoop_path(spark, f"{folder}/_COMPLETE")
    fs.create(mark, False).close()


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest complete run in ``out_dir``; broken ones are passed over."""
    for _, folder in sorted(_runs(spark, out_dir).items(), reverse=True):
        mark, fs = _hadoop_path(spark, f"{folder}/_COMPLETE")
        if fs.exists(mark):
            return folder
    return None
