"""Sliced whole-group ranking against Spark's single-task window ranking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from table_compare import normalize
from tallyline.operators.ranking import rank_within, top_k, top_n_per_group


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        month = rng.choice(["202001", "202002", None, "202003"])
        # A third of the rows share one value; a few values are NULL.
        value = 1 if rng.random() < 0.33 else (None if rng.random() < 0.02 else rng.randint(1, 400))
        rows.append((i, month, value))
    rows += [(5000, "202004", 10)]  # a group holding one row
    return spark.createDataFrame(rows, "id bigint, month string, value bigint")


@pytest.mark.parametrize("kind", ["rank", "dense_rank"])
@pytest.mark.parametrize("slices", [1, 7, 32])
def test_sliced_ranks_match_window(spark, skewed, kind, slices):
    from tallyline.operators import ranking

    ranks = ranking.value_ranks(skewed, "month", "value", (kind,), slices=slices)
    on = skewed["month"].eqNullSafe(ranks["_rk_part"]) & skewed["value"].eqNullSafe(ranks["_rk_value"])
    got = skewed.join(ranks, on).select("id", kind)
    w = Window.partitionBy("month").orderBy(F.col("value").desc())
    fn = F.rank() if kind == "rank" else F.dense_rank()
    want = skewed.select("id", fn.over(w).cast("int").alias(kind))
    assert normalize(got.collect()) == normalize(want.collect())


def test_rank_within_keeps_every_row(skewed):
    out = rank_within(skewed, "month", "value", "rank")
    assert out.count() == skewed.count()
    assert out.columns == ["id", "month", "value", "rank"]


def test_rank_within_reads_its_input_once(spark, tmp_path):
    spark.range(100).selectExpr("id % 3 AS part", "id").write.parquet(str(tmp_path / "rows"))
    out = rank_within(spark.read.parquet(str(tmp_path / "rows")), "part", "id", "rank")
    assert out.count() == 100
    assert "FileScan" not in out._jdf.queryExecution().executedPlan().toString()


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("m", i, v) for i, v in enumerate([9, 9, 8, 7, 7, 7, 6])], "g string, id int, v int")
    dense = top_n_per_group(df, "g", "v", 2, "dense_rank")
    assert sorted(r["id"] for r in dense.collect()) == [0, 1, 2]
    ranked = top_n_per_group(df, "g", "v", 3, "rank", also=("dense_rank",))
    assert sorted((r["id"], r["rank"], r["dense_rank"]) for r in ranked.collect()) == [(0, 1, 1), (1, 1, 1), (2, 3, 2)]
    first = top_k(df, [F.col("v").desc(), F.col("id")], 4).collect()
    assert [r["id"] for r in first] == [0, 1, 2, 3]


def test_many_small_groups(spark):
    from tallyline.operators import ranking

    rng = random.Random(3)
    rows = [(i, f"g{rng.randint(0, 499)}", rng.randint(0, 5)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id bigint, grp string, value bigint")
    ranks = ranking.value_ranks(df, "grp", "value", ("rank", "dense_rank"), slices=16)
    on = df["grp"].eqNullSafe(ranks["_rk_part"]) & df["value"].eqNullSafe(ranks["_rk_value"])
    got = df.join(ranks, on).select("id", "rank", "dense_rank")
    w = Window.partitionBy("grp").orderBy(F.col("value").desc())
    want = df.select("id", F.rank().over(w).cast("int").alias("rank"), F.dense_rank().over(w).cast("int").alias("dense_rank"))
    assert normalize(got.collect()) == normalize(want.collect())
