"""Run one job: ``python -m tallyline.jobs MODULE.JOB FOLDER [OUTPUT] [--option=value ...]``.

``MODULE`` is one of ``store_jobs``, ``incident_jobs``, ``export_jobs`` or ``stream_jobs`` and
``JOB`` a function of it, e.g. ``store_jobs.top_customers_dense``.  FOLDER holds the input
tables as ``<table>.parquet``.  With OUTPUT the result is written there as Parquet (a folder that does not exist yet);
without it the first rows are shown.  Options become keyword arguments of the job, such as
``--n=10``, ``--month=202306``, ``--out_dir=/exports/typed`` for ``export_jobs.load_exports`` or
``--work_dir=/streams/monthly`` to resume a stream from its saved progress.  Cluster settings (master, executors, the shared
``spark.checkpoint.dir``) come from ``spark-submit``; adaptive execution is switched on here.
"""

from __future__ import annotations

import importlib
import sys

from pyspark.sql import SparkSession

MODULES = ("store_jobs", "incident_jobs", "export_jobs", "stream_jobs")


def _option(text: str) -> tuple[str, object]:
    name, _, value = text[2:].partition("=")
    return name, int(value) if value.lstrip("-").isdigit() and name != "month" else value


def main(argv: list[str]) -> int:
    options = dict(_option(a) for a in argv if a.startswith("--"))
    argv = [a for a in argv if not a.startswith("--")]
    if len(argv) not in (2, 3) or "." not in argv[0] or argv[0].split(".")[0] not in MODULES:
        print(__doc__)
        return 2
    module_name, job_name = argv[0].split(".", 1)
    job = getattr(importlib.import_module(f"tallyline.jobs.{module_name}"), job_name)
    spark = (
        SparkSession.builder.appName(f"tallyline {argv[0]}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )
    result = job(spark, argv[1], **options)
    if len(argv) == 3:
        result.write.parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
