"""The command-line job runner."""

from __future__ import annotations

import os
import tempfile

from tallyline.jobs.__main__ import main


def test_runs_a_job_and_writes_its_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["incident_jobs.top_types_at_location", sf001, out, "--location=STREET", "--k=2"]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 2 and all(r["n"] > 0 for r in rows)


def test_passes_options_as_job_arguments(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "month")
    assert main(["store_jobs.top_customers_in_month", sf001, out, "--month=202306", "--n=1"]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {r["month"] for r in rows} == {"202306"} and {r["dense_rank"] for r in rows} == {1}


def test_rejects_unknown_modules(capsys):
    assert main(["os.getcwd", "/nowhere"]) == 2
    assert "MODULE.JOB" in capsys.readouterr().out
