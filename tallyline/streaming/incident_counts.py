"""Running incident counts kept current as incident files arrive.

Delivered files land in a source folder (Parquet rows of ``file_name, line_no, arrived_at,
value``).  The file source picks up new files in arrival (modification-time) order; lines are
parsed exactly as the batch reports parse them and counted per key with a streaming
aggregation whose running totals live in the checkpointed state store.  There is no watermark:
a line dated months earlier still adds to its own, older month.  The state holds one row per
key -- (month, type) or (location, type) -- so it stays small however many lines arrive.

Each micro-batch emits the complete current table, which ``foreachBatch`` writes to
``<sink>/version=<batch id>`` with overwrite: replaying a batch after a failure rewrites the
same version with the same rows.  Together with the checkpoint (offsets and state), every line
counts exactly once across stops and restarts.  :func:`current_counts` reads only the newest
committed version, so reading stays as cheap as the table is small, however long the stream
has run.  A running stream removes the versions that it wrote itself, except for the newest few.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.dates import month_key_us
from tallyline.sources.incident_lines import incident_dates, incident_locations

# By default Spark's file source skips new files that are a week older than the newest one seen.
MAX_FILE_AGE = "36500d"

# Versions of the result table that a running stream keeps, so that readers of an older one can finish.
KEPT_VERSIONS = 10

# Grouping keys of each running count.
COUNT_KEYS = {
    "month_type": ("month", "type"),
    "location_type": ("location", "type"),
}


def _keyed(lines: DataFrame, counts: str) -> DataFrame:
    if counts == "month_type":
        dated = incident_dates(lines)
        return dated.select(month_key_us("date").alias("month"), "type")
    if counts == "location_type":
        return incident_locations(lines).select("location", "type")
    raise ValueError(f"unknown count {counts!r}; expected one of {sorted(COUNT_KEYS)}")


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _folder_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def _delete_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path, True)


def start_incident_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          counts: str = "month_type", max_files_per_trigger: int | None = None,
                          available_now: bool = False, processing_time: str | None = None,
                          file_glob: str | None = None, schema=None,
                          files_per_version: int = 1) -> StreamingQuery:
    """Start the running count ``counts`` (``month_type`` or ``location_type``) over ``source``.

    ``source`` is the folder incident files land in; ``file_glob`` restricts which file names
    are read.  ``checkpoint`` holds the stream's progress and state and must persist between
    runs (and be reachable by every executor).  With ``available_now`` the query processes what
    has arrived and stops; otherwise it runs on ``processing_time`` triggers until stopped.
    Each version of the result table is written as ``files_per_version`` files.
    """
    if schema is None:
        probe = spark.read.option("pathGlobFilter", file_glob) if file_glob else spark.read
        schema = probe.parquet(source).schema
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", MAX_FILE_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source)
    keys = COUNT_KEYS[counts]
    running = _keyed(lines, counts).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    own_versions: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The table holds one row per key, so a few files suffice; the shuffle keeps the
        # stateful stage at its own parallelism (a coalesce would pull it into one task).
        path = os.path.join(sink, f"version={batch_id}")
        fresh = not _folder_exists(spark, path)
        batch.repartition(files_per_version).write.mode("overwrite").parquet(path)
        if fresh:
            own_versions.append(path)
        while len(own_versions) > KEPT_VERSIONS:
            _delete_folder(spark, own_versions.pop(0))

    writer = (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_incident_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        counts: str = "month_type", max_files_per_trigger: int | None = None,
                        file_glob: str | None = None, schema=None) -> None:
    """Process every file that has arrived in ``source`` and return when done."""
    query = start_incident_counts(spark, source, sink, checkpoint, counts,
                                  max_files_per_trigger=max_files_per_trigger, available_now=True,
                                  file_glob=file_glob, schema=schema)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_version(spark: SparkSession, sink: str) -> str | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(sink)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and name[len("version="):].isdigit():
            versions.append((int(name[len("version="):]), status.getPath()))
    for _, path in sorted(versions, reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            return path.toString()
    return None


def current_counts(spark: SparkSession, sink: str, counts: str = "month_type") -> DataFrame:
    """The result table: the newest committed version written by the stream (empty before any)."""
    keys = COUNT_KEYS[counts]
    schema = ", ".join(f"{k} string" for k in keys) + ", n bigint"
    latest = _latest_version(spark, sink)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)
