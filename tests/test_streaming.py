"""Streaming incident counts: arrival in batches, late lines, stop and resume without double counts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from table_compare import normalize
from tallyline.plans.incidents import monthly_counts_by_type
from tallyline.sources.incident_lines import incident_locations
from tallyline.streaming import current_counts, incident_counts, run_incident_counts

SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, value string"
HEADER = "report_id,case_ref,Date,address,code,Primary Type,detail,Location"


def _file(name, day, records):
    # Invented incident file: a header, then one line per (date, type, location) record.
    arrived = dt.datetime(2021, 1, day, 12, 0, 0)
    lines = [HEADER] + [f"{i},c{i},{d},addr,0,{t},\"x, y\",{loc}" for i, (d, t, loc) in enumerate(records)]
    return [(name, n + 1, arrived, v) for n, v in enumerate(lines)]


FILES = [
    _file("in/a.csv", 1, [("01/01/2021 10:00:00 AM", "THEFT", "STREET"), ("01/01/2021 11:00:00 AM", "THEFT", "RESIDENCE")]),
    _file("in/b.csv", 2, [("01/02/2021 10:00:00 AM", "ARSON", "STREET"), ("06/15/2020 10:00:00 AM", "THEFT", "STREET")]),
    _file("in/c.csv", 3, [("01/03/2021 10:00:00 AM", "THEFT", "STREET"), ("bad date", "FRAUD", "STREET"), ("x", "", "")]),
]


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_stage", name))
    staged = os.path.join(folder, "_stage", name)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.replace(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def test_counts_follow_arrivals_and_resume(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")

    _land(spark, landing, FILES[0], "a")
    _land(spark, landing, FILES[1], "b")
    run_incident_counts(spark, landing, sink, checkpoint, "month_type", max_files_per_trigger=1, file_glob="*.parquet")
    first = {(r["month"], r["type"]): r["n"] for r in current_counts(spark, sink).collect()}
    assert first == {("202101", "THEFT"): 2, ("202101", "ARSON"): 1, ("202006", "THEFT"): 1}

    # A stop, then a new file: only the new file is read, and the late month keeps its count.
    _land(spark, landing, FILES[2], "c")
    run_incident_counts(spark, landing, sink, checkpoint, "month_type", file_glob="*.parquet")
    run_incident_counts(spark, landing, sink, checkpoint, "month_type", file_glob="*.parquet")
    got = normalize(current_counts(spark, sink).collect())
    every_line = spark.createDataFrame([r for f in FILES for r in f], SCHEMA)
    expected = normalize(monthly_counts_by_type(every_line).collect())
    assert got == expected


def test_location_type_counts(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for name, rows in zip("abc", FILES):
        _land(spark, landing, rows, name)
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    run_incident_counts(spark, landing, sink, checkpoint, "location_type", file_glob="*.parquet")
    got = normalize(current_counts(spark, sink, "location_type").collect())
    every_line = spark.createDataFrame([r for f in FILES for r in f], SCHEMA)
    expected = normalize(incident_locations(every_line).groupBy("location", "type").count().collect())
    assert got == expected


def test_stop_while_running_then_resume(spark):
    import time

    from tallyline.streaming import start_incident_counts

    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    many = [_file(f"in/{i}.csv", 1 + i % 28, [(f"0{1 + i % 9}/1{i % 9}/2021 10:00:00 AM", t, "STREET")
                                             for t in ("THEFT", "ARSON", "THEFT")]) for i in range(8)]
    for i, rows in enumerate(many):
        _land(spark, landing, rows, f"f{i}")
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")

    query = start_incident_counts(spark, landing, sink, checkpoint, "month_type", max_files_per_trigger=1,
                                  processing_time="0 seconds", file_glob="*.parquet")
    deadline = time.time() + 120
    while len(query.recentProgress) < 3 and time.time() < deadline:
        time.sleep(0.2)
    query.stop()

    run_incident_counts(spark, landing, sink, checkpoint, "month_type", file_glob="*.parquet")
    got = normalize(current_counts(spark, sink).collect())
    every_line = spark.createDataFrame([r for f in many for r in f], SCHEMA)
    assert got == normalize(monthly_counts_by_type(every_line).collect())


def test_stream_job_reads_a_table_written_as_a_folder(spark):
    from tallyline.jobs import stream_jobs

    folder = tempfile.mkdtemp(prefix="tables-")
    every_line = spark.createDataFrame([r for f in FILES for r in f], SCHEMA)
    every_line.withColumn("arrived_at", every_line["arrived_at"].cast("timestamp_ntz")).repartition(3) \
        .write.parquet(os.path.join(folder, "incident_lines.parquet"))
    got = normalize(stream_jobs.monthly_counts_stream(spark, folder).collect())
    assert got == normalize(monthly_counts_by_type(every_line).collect())


def test_counts_before_any_batch_are_empty(spark):
    sink = os.path.join(tempfile.mkdtemp(prefix="stream-"), "sink")
    empty = current_counts(spark, sink, "location_type")
    assert empty.columns == ["location", "type", "n"] and empty.count() == 0


def test_file_with_an_old_modification_time_is_counted(spark, tmp_path):
    landing, sink, progress = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "progress")
    os.makedirs(landing)
    _land(spark, landing, FILES[0], "a")
    run_incident_counts(spark, landing, sink, progress, file_glob="*.parquet")
    _land(spark, landing, FILES[1], "b")
    path = os.path.join(landing, "b.parquet")
    ten_days_ago = os.path.getmtime(path) - 10 * 86_400
    os.utime(path, (ten_days_ago, ten_days_ago))
    run_incident_counts(spark, landing, sink, progress, file_glob="*.parquet")
    got = {(r["month"], r["type"]): r["n"] for r in current_counts(spark, sink).collect()}
    assert got == {("202101", "THEFT"): 2, ("202101", "ARSON"): 1, ("202006", "THEFT"): 1}


def test_only_the_newest_versions_are_kept(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incident_counts, "KEPT_VERSIONS", 2)
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sink")
    os.makedirs(landing)
    for name in "abcde":
        _land(spark, landing, FILES[0], name)
    run_incident_counts(spark, landing, sink, str(tmp_path / "progress"), max_files_per_trigger=1, file_glob="*.parquet")
    assert len([f for f in os.listdir(sink) if f.startswith("version=")]) == 2
    assert {r["type"]: r["n"] for r in current_counts(spark, sink).collect()} == {"THEFT": 10}
