"""Stages of the corpus pipeline on repeated and missing ids."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline


def test_rows_with_repeated_and_missing_ids(spark, tmp_path):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcd"]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (5, texts[2]), (7, texts[3]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[2], rows[5], rows[6], rows[7]]))
    leaking = spark.createDataFrame([(None, f"see {item} here"), (None, texts[0]), (3, item), (3, texts[1])], "doc_id long, text string")
    clean = corpus_pipeline.without_benchmarks(spark, leaking, str(tmp_path))
    assert {r["text"] for r in clean.collect()} == {texts[0], texts[1]}


def test_leaving_out_few_copies_shuffles_no_texts(spark, tmp_path):
    """The list of rows to keep is too long to send to every task here; that of the rows to drop is not."""
    rows = [(k, " ".join(f"{k}w{i}" for i in range(6))) for k in range(4000)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6000")
    try:
        kept = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(map(tuple, kept.collect())) == rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _batch_sizes(docs):
    return docs.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")


@pytest.fixture
def own_batch_size(spark):
    """The session's own setting, put back after a test."""
    before = spark.conf.get(corpus_pipeline.BATCH_SETTING, None)
    yield before
    spark.conf.unset(corpus_pipeline.BATCH_SETTING) if before is None else spark.conf.set(corpus_pipeline.BATCH_SETTING, before)


def test_long_texts_reach_a_stage_in_small_batches(spark, tmp_path, monkeypatch, own_batch_size):
    monkeypatch.setattr(corpus_pipeline.secret_scan, "without_secrets", _batch_sizes)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id doc_id", "repeat('word ', 1000) text")
    sizes = [r["size"] for r in dict(corpus_pipeline.STAGES)["secret_scan"](spark, docs, str(tmp_path)).collect()]
    assert sum(sizes) > 15_000_000
    assert max(sizes) < 2_500_000


def test_a_run_leaves_the_session_as_it_was(spark, tmp_path, monkeypatch, own_batch_size):
    spark.createDataFrame([(1, "a few plain words")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [s for s in corpus_pipeline.STAGES if s[0] == "secret_scan"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) == own_batch_size
    spark.conf.set(corpus_pipeline.BATCH_SETTING, "1m")
    corpus_pipeline.run(spark, str(tmp_path))
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == "1m"
