"""Each row next to the one before it in its group, however large the group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.sources.tables import checkpoint_root


def with_previous(df: DataFrame, group: str, order: list[str], columns: list[str], name: str = "previous", slices: int | None = None) -> DataFrame:
    """Add ``columns`` of the row before, by ``order`` within ``group``, as the struct ``name``; NULL for first rows.

    Rows are range-partitioned into slices by group and order, so that a large group spreads over many tasks, and
    each slice looks back within itself.  Its first row in a group takes the last row of the group's
    slice before.  At most one group crosses each border between slices, so these last rows are few enough to
    broadcast, whatever the data.  The sliced rows are checkpointed, which runs a job.
    """
    checkpoint_root(df.sparkSession)
    parts = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(parts, group, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    row = F.struct(*columns)
    crossing = sliced.groupBy(group).agg(F.min("_slice").alias("low"), F.max("_slice").alias("high")).where("low < high").select(F.col(group).alias("_group"))
    of_crossing = sliced.join(F.broadcast(crossing), F.col(group).eqNullSafe(F.col("_group")))
    last = of_crossing.groupBy("_group", "_slice").agg(F.max_by(row, F.struct(*order)).alias("last"))
    before = last.select("_group", F.col("_slice").alias("_at"), F.lag("last").over(Window.partitionBy("_group").orderBy("_slice")).alias("_before"))
    near = F.lag(row).over(Window.partitionBy(group, "_slice").orderBy(*order))
    joined = sliced.withColumn(name, near).join(F.broadcast(before), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at")), "left")
    return joined.withColumn(name, F.coalesce(name, "_before")).select(*df.columns, name)
