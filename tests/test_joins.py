"""Join operators on small tables with NULL keys and repeated keys on both sides."""

from __future__ import annotations

from table_compare import normalize
from tallyline.operators import anti_join, anti_join_distinct, left_outer_join


def _tables(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n"), (4, "d")], "k bigint, name string")
    right = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None), (14, 9)], "id bigint, k bigint")
    return left, right


def test_left_outer_join_matches_plain_outer_join(spark):
    left, right = _tables(spark)
    got = left_outer_join(left, right, "k", "k", ["id"]).select("k", "name", "id")
    r = right.withColumnRenamed("k", "rk")
    want = left.join(r, left["k"] == r["rk"], "left").select("k", "name", "id")
    assert normalize(got.collect()) == normalize(want.collect())


def test_anti_join_keeps_repeats_and_null_keys(spark):
    left, right = _tables(spark)
    got = anti_join_distinct(left, right, "k", "k")
    assert normalize(got.collect()) == normalize([(None, "n"), (4, "d")])


def test_anti_join_splits_a_hot_left_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        left = spark.range(0, 200_000, 1, 8).selectExpr("id", "case when id % 3 = 0 then id else 7 end as key", "uuid() as text")
        rows = anti_join(left, spark.range(100, 1000).withColumnRenamed("id", "known"), "key", "known")
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 200_000 - 300
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
