"""Current reports, resends and near repeats, on invented deliveries and against plain searches."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from tallyline.operators.sequences import with_previous
from tallyline.plans.reports import current_reports, near_repeats, resend_changes
from tallyline.streaming.incident_reports import report_table, start_current_reports

LINES = "file_name string, line_no bigint, arrived_at timestamp_ntz, value string"
START = datetime(2020, 1, 1)


def line(file, number, day, report, date="01/01/2020 09:00:00 AM", kind="THEFT", place="STREET", rest=""):
    return file, number, START + timedelta(days=day), f'{report},x,{date},"a, b",x,{kind},x,{place}{rest}'


def test_previous_rows_across_slices(spark):
    """A group of 500 rows crosses many slices; ties in the order are told apart by the second column."""
    rng = random.Random(2)
    rows = [(group, rng.randrange(100), i) for i, group in enumerate(["hot"] * 500 + [None] * 40 + list("abcdefghij") * 3)]
    got = with_previous(spark.createDataFrame(rows, "g string, a int, b int").repartition(7), "g", ["a", "b"], ["b"], slices=23).collect()
    want = {}
    for group in {r[0] for r in rows}:
        ordered = sorted(r[1:] for r in rows if r[0] == group)
        want |= {b: before for (_, b), before in zip(ordered, [None, *(b for _, b in ordered)], strict=False)}
    assert {r["b"]: r["previous"] and r["previous"]["b"] for r in got} == want
    assert len(got) == len(rows)


def test_resends_find_the_delivery_before(spark):
    lines = spark.createDataFrame([line("a", 1, 0, "A"), line("a", 2, 5, "B"), ("a", 3, START, "A,too short"), line("b", 1, 3, "A", kind="FRAUD")], LINES)
    resends = spark.createDataFrame([
        line("r", 1, 3, "A", kind="FRAUD"), line("r", 2, 4.5, "A", kind="FRAUD", rest=",more"), line("r", 3, 1, "B"), line("r", 4, 9, "C"),
        line("r", 5, 9, "Primary", kind="Primary Type"),
    ], LINES)
    assert sorted(map(tuple, resend_changes(lines, resends).collect())) == [
        ("r", 1, "A", "b", 1, 0, []), ("r", 2, "A", "r", 1, 129_600, [8]), ("r", 3, "B", None, None, None, None), ("r", 4, "C", None, None, None, None),
    ]


def metres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


@pytest.mark.parametrize("centre", [(10.0, 20.0), (-63.2, 179.9995), (89.9995, 0.0)])
def test_near_repeats_equal_all_pairs(spark, centre):
    """Also across the date line, beside the pole, and with a crowded spot."""
    rng = random.Random(centre[0])
    rows = []
    for i in range(300):
        lat = min(90, round(centre[0] + rng.uniform(-0.004, 0.004), 6))
        lon = round((centre[1] + rng.uniform(-0.004, 0.004) * (40 if centre[0] > 80 else 1) + 180) % 360 - 180, 6)
        at = START + timedelta(seconds=rng.randrange(100 * 86_400)) if i % 5 else START + timedelta(days=14 * (i % 7))
        rows.append((str(i), rng.choice("ABC"), at, *((lat, lon) if i % 3 else centre)))
    merged = spark.createDataFrame(
        [(i, (START, "f", 1, at.strftime("%m/%d/%Y %I:%M:%S %p"), kind, "", f"{lat:.6f}", f"{lon:.6f}"), 1) for i, kind, at, lat, lon in rows]
        + [("x", (START, "f", 1, "13/01/2020 09:00:00 AM", "A", "", "10.0", "20.0"), 1), ("y", (START, "f", 1, None, "A", "", None, "20.0"), 1)],
        "report_id string, latest struct<arrived_at:timestamp_ntz,file_name:string,line_no:long,date:string,type:string,location:string,lat:string,lon:string>, deliveries long")
    want = {}
    for _, kind, at, *place in rows:
        n = want.setdefault((at.strftime("%Y%m"), kind), [0, 0])
        n[0] += 1
        n[1] += any(k == kind and timedelta() < at - then <= timedelta(14) and metres(place, other) <= 200 for _, k, then, *other in rows)
    assert {(r[0], r[1]): [r[2], r[3]] for r in near_repeats(merged).collect()} == want


def test_current_reports_survive_stops_and_any_file_order(spark, tmp_path):
    """Files arrive newest first, one per batch; the stream stops in between, and a batch is stored twice."""
    rng = random.Random(8)
    rows = [line(f"f{i % 9}", i, rng.randrange(30), f"R{rng.randrange(40)}", kind=rng.choice(["THEFT", "FRAUD"])) for i in range(300)]
    first, second, sink, progress = (str(tmp_path / name) for name in ("first", "second", "sink", "progress"))

    def deliver(files):
        for k in files:
            part = [r for r in rows if r[0] == f"f{k}"]
            spark.createDataFrame(part, LINES).coalesce(1).write.mode("append").parquet(first if k % 2 else second)

    def run():
        query = start_current_reports(spark, [(first, None), (second, None)], sink, progress, max_files_per_trigger=1, available_now=True)
        query.awaitTermination()

    deliver([8, 7, 6, 5])
    run()
    deliver([4, 3, 2, 1, 0])
    run()
    table = report_table(spark, sink)
    got = {r["report_id"]: tuple(r)[1:] for r in current_reports(table.read()).collect()}
    want = {}
    for report in {r[3].split(",")[0] for r in rows}:
        own = sorted((r[2], r[0], r[1], r[3]) for r in rows if r[3].startswith(report + ","))
        _, file, number, value = own[-1]
        want[report] = ("01/01/2020 09:00:00 AM", "FRAUD" if "FRAUD" in value else "THEFT", "STREET", file, number, len(own))
    assert got == want


def test_merged_table_folds_and_ignores_repeats(spark, tmp_path):
    from pyspark.sql import functions as F

    from tallyline.streaming.merged_table import MergedTable

    def table():
        return MergedTable(spark, str(tmp_path / "t"), "k int, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), fold_after=2)

    current = table()
    assert current.read().count() == 0
    for number in range(9):
        current = table() if number == 4 else current
        for _ in range(2 if number in (3, 5, 8) else 1):
            current.add(spark.createDataFrame([(number % 2, 1), (7, number)], "k int, n long"), number)
        assert {r["k"]: r["n"] for r in current.read().collect()}[7] == sum(range(number + 1))
    assert {r["k"]: r["n"] for r in table().read().collect()} == {0: 5, 1: 4, 7: 36}
