"""Ranking within groups and global top-k.

Filters on a rank against a literal let Catalyst insert a ``WindowGroupLimit`` on both sides of
the window's shuffle, so each map task forwards only the top of each group: a group the size of
a month of customers never travels whole.  Ties are never broken inside a rank: equal values
always share a rank, and a tie-breaker is only added to output sorts and top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.sources.tables import checkpoint_root

_RANKERS = {"rank": F.rank, "dense_rank": F.dense_rank}


def rank_within(df: DataFrame, partition: str, measure: str, kind: str = "dense_rank",
                name: str | None = None) -> DataFrame:
    """Add ``rank`` (gaps after ties: 1, 1, 3) or ``dense_rank`` (no gaps: 1, 1, 2) as ``int``.

    Values rank by ``measure`` descending (NULL last) within ``partition``; NULL partition keys
    form a group of their own.  See :func:`value_ranks` for how whole groups are ranked without
    gathering any group in one task.  The rows are checkpointed first, since both the ranks and the
    result are made from them.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    ranks = value_ranks(df, partition, measure, (kind,))
    if name and name != kind:
        ranks = ranks.withColumnRenamed(kind, name)
    on = df[partition].eqNullSafe(ranks["_rk_part"]) & df[measure].eqNullSafe(ranks["_rk_value"])
    return df.join(ranks, on, "inner").drop("_rk_part", "_rk_value")


def value_ranks(df: DataFrame, partition: str, measure: str, kinds: tuple[str, ...] = ("rank", "dense_rank"),
                slices: int | None = None) -> DataFrame:
    """Rank of every distinct ``measure`` value within its ``partition`` group, computed in slices.

    Returns ``_rk_part, _rk_value`` and one column per kind.  The rank of a value is one plus the
    number of rows with a larger value (``rank``) or one plus the number of larger distinct
    values (``dense_rank``).  Steps:

    1. rows are counted per (group, value) -- a map-side combined aggregate, so a value shared
       by a third of all rows becomes one row per task;
    2. the counts are range-partitioned by (group, value descending) into ``slices`` slices, so
       one large group spreads over many tasks and equal values never straddle two slices;
    3. the sliced counts are checkpointed to the session's shared checkpoint folder, so both
       uses below see the same slices (range bounds come from sampling) and a lost executor
       does not recompute them;
    4. running sums are taken inside each (group, slice), and each slice's offset -- the rows
       and values of the same group in earlier slices -- comes from a per-slice summary; only
       groups spread over several slices need one, at most ``2 * slices`` rows, which is small
       enough to broadcast by construction.

    Step 3 runs a job when this function is called.  Its files stay in the checkpoint folder
    unless the session enables ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    parts = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("_rk_value").desc_nulls_last()
    counts = df.groupBy(F.col(partition).alias("_rk_part"), F.col(measure).alias("_rk_value")).agg(
        F.count(F.lit(1)).alias("_rk_rows")
    )
    checkpoint_root(df.sparkSession)
    sliced = counts.repartitionByRange(parts, F.col("_rk_part").asc_nulls_first(), order).withColumn(
        "_rk_slice", F.spark_partition_id()
    ).checkpoint(eager=True)
    local = Window.partitionBy("_rk_part", "_rk_slice").orderBy(order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    sliced = sliced.withColumn("_rk_rows_before", F.coalesce(F.sum("_rk_rows").over(before), F.lit(0))) \
        .withColumn("_rk_values_before", F.row_number().over(local) - 1)
    summary = sliced.groupBy("_rk_part", "_rk_slice").agg(
        F.sum("_rk_rows").alias("_rk_slice_rows"), F.count(F.lit(1)).alias("_rk_slice_values")
    ).withColumn("_rk_span", F.count(F.lit(1)).over(Window.partitionBy("_rk_part")))
    # Only a group spread over several slices needs offsets.  Each slice boundary is crossed by
    # at most one group, so at most 2 * slices (group, slice) rows remain: safe to broadcast
    # however many groups there are.
    earlier = Window.partitionBy("_rk_part").orderBy("_rk_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.where(F.col("_rk_span") > 1).select(
        F.col("_rk_part").alias("_rk_opart"), F.col("_rk_slice").alias("_rk_oslice"),
        F.coalesce(F.sum("_rk_slice_rows").over(earlier), F.lit(0)).alias("_rk_row_offset"),
        F.coalesce(F.sum("_rk_slice_values").over(earlier), F.lit(0)).alias("_rk_value_offset"),
    )
    joined = sliced.join(
        F.broadcast(offsets),
        sliced["_rk_part"].eqNullSafe(offsets["_rk_opart"]) & (sliced["_rk_slice"] == offsets["_rk_oslice"]),
        "left",
    ).fillna(0, ["_rk_row_offset", "_rk_value_offset"])
    formulas = {
        "rank": (F.col("_rk_row_offset") + F.col("_rk_rows_before") + 1).cast("int"),
        "dense_rank": (F.col("_rk_value_offset") + F.col("_rk_values_before") + 1).cast("int"),
    }
    return joined.select("_rk_part", "_rk_value", *[formulas[k].alias(k) for k in kinds])


def top_n_per_group(df: DataFrame, partition: str | list[str], measure: str, n: int,
                    kind: str = "dense_rank", also: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose rank by ``measure`` within ``partition`` is at most ``n``.

    ``kind="dense_rank"`` keeps every row holding one of the ``n`` largest distinct values;
    ``kind="rank"`` keeps the first ``n`` rows plus all ties with the last.  ``also`` adds other
    rank columns over the same window (for example the dense rank next to the rank).
    """
    parts = [partition] if isinstance(partition, str) else list(partition)
    w = Window.partitionBy(*parts).orderBy(F.col(measure).desc())
    ranked = df.withColumn(kind, _RANKERS[kind]().over(w).cast("int"))
    for extra in also:
        ranked = ranked.withColumn(extra, _RANKERS[extra]().over(w).cast("int"))
    return ranked.where(F.col(kind) <= F.lit(n))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order should end with a unique tie-breaker).

    Planned as ``TakeOrderedAndProject``: each partition keeps its own ``k`` best rows and only
    those reach the final merge.
    """
    return df.orderBy(*order).limit(k)
