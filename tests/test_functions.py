"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.functions import (
    entries_at_top_values,
    is_iso_date_on_or_after,
    join_with_space,
    month_key_iso,
    month_key_us,
    parse_decimal_text,
    parse_whole_text,
    plain_fields,
    quoted_fields,
    slice_text,
    unit_price,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_month_key_iso(spark):
    texts = ["2019-02-30 10:00:00", "2020-12-01", " 2019-02-03", "03/02/2019 10:00", "", None,
             "2019-13-01", "2019-00-01", "2019-2-01", "2019-12"]
    got = _one(spark, [(t,) for t in texts], "d string", month_key_iso("d"))
    assert got == ["201902", "202012", None, None, None, None, None, None, None, "201912"]


def test_month_key_us(spark):
    texts = ["01/05/2020 09:00:00 AM", "2020-01-05 09:00:00", "13/45/2020 10:00:00 AM",
             "02/30/2020 01:00:00 PM", "02/29/2020", "02/29/2019", "1/5/2020 09:00", "", None, "01/05/202"]
    got = _one(spark, [(t,) for t in texts], "d string", month_key_us("d"))
    assert got == ["202001", None, None, None, "202002", None, None, None, None, None]


def test_iso_date_on_or_after(spark):
    texts = ["2023-01-01 00:00:00", "2022-12-31 23:59:59", "2023-02-30 10:00", "01/02/2023", "", None,
             "2024-06-01T10:00:00.000Z"]
    got = _one(spark, [(t,) for t in texts], "d string", is_iso_date_on_or_after("d", "2023-01-01"))
    assert got == [True, False, False, False, False, False, True]


def test_quoted_fields(spark):
    lines = ['a,b,c', '1,"x, y",z', '"a""b",c,', '', '"unclosed,x', ',', 'ab"c,d', ' a , b ']
    got = _one(spark, [(t,) for t in lines], "v string", quoted_fields("v"))
    assert got == [["a", "b", "c"], ["1", "x, y", "z"], ['a"b', "c", ""], [""], ["unclosed,x"],
                   ["", ""], ['ab"c', "d"], [" a ", " b "]]


def test_plain_fields_keep_quotes_and_trailing_empties(spark):
    got = _one(spark, [('1,"x, y",z,',)], "v string", plain_fields("v"))
    assert got == [["1", '"x', ' y"', "z", ""]]


def test_whole_and_decimal_parsing(spark):
    texts = ["12", " 12 ", "+7", "-3", "12.0", "1a", "", None, "9223372036854775808", "3000000000"]
    assert _one(spark, [(t,) for t in texts], "t string", parse_whole_text("t", "bigint")) == [
        12, 12, 7, -3, None, None, None, None, None, 3000000000]
    assert _one(spark, [(t,) for t in texts], "t string", parse_whole_text("t", "int"))[-1] is None
    dec = ["1.5", " 2 ", ".5", "1e3", "NaN", "Infinity", "1.5d", "", "1e999", "-0.25", "abc"]
    assert _one(spark, [(t,) for t in dec], "t string", parse_decimal_text("t", "double")) == [
        1.5, 2.0, 0.5, 1000.0, None, None, None, None, None, -0.25, None]


def test_unit_price_rounds_half_away_from_zero(spark):
    rows = [(12.345, 1), (-12.345, 1), (0.01, 3), (10.0, 0), (None, 2), (0.05, 2), (-0.05, 2), (100.0, 3)]
    got = _one(spark, rows, "s double, q int", unit_price("s", "q"))
    # 12.345 as a two-decimal amount is 12.35 (cast rounds half up), so divide-by-1 keeps it.
    assert got == [Decimal("12.35"), Decimal("-12.35"), Decimal("0.00"), None, None,
                   Decimal("0.03"), Decimal("-0.03"), Decimal("33.33")]


def test_slice_and_join(spark):
    df = spark.createDataFrame([("2020-01-05", "Ané ", ""), ("20", None, "x"), ("", "a", "b")], "d string, f string, l string")
    got = df.select(slice_text("d", 1, 4).alias("y"), join_with_space("f", "l").alias("n")).collect()
    assert [tuple(r) for r in got] == [("2020", "Ané  "), ("20", None), ("", "a b")]


def test_entries_at_top_values_matches_window_cut(spark):
    entries = [(1, 10), (2, 10), (3, 9), (4, 8), (5, 7), (6, 6), (7, 6), (8, 1)]
    df = spark.createDataFrame([(entries,)], "e array<struct<id:bigint,v:bigint>>")
    top = df.select(entries_at_top_values("e", "v", 5).alias("t")).first()["t"]
    assert sorted((r["id"], r["v"]) for r in top) == [(1, 10), (2, 10), (3, 9), (4, 8), (5, 7), (6, 6), (7, 6)]
    assert [r["v"] for r in top] == sorted([r["v"] for r in top], reverse=True)
    few = df.select(entries_at_top_values(F.slice("e", 1, 2), "v", 5).alias("t")).first()["t"]
    assert len(few) == 2


def _python_iso_month(text):
    if text is None or len(text) < 7:
        return None
    head = text[:7]
    if len(head) == 7 and head[:4].isascii() and head[:4].isdigit() and head[4] == "-" \
            and head[5:].isascii() and head[5:].isdigit() and 1 <= int(head[5:]) <= 12:
        return head[:4] + head[5:]
    return None


def _python_us_month(text):
    import datetime as dt

    if text is None:
        return None
    head = text[:10]
    if len(head) != 10 or head[2] != "/" or head[5] != "/":
        return None
    mm, dd, yyyy = head[:2], head[3:5], head[6:]
    if not all(p.isascii() and p.isdigit() for p in (mm, dd, yyyy)):
        return None
    try:
        dt.date(int(yyyy), int(mm), int(dd))
    except ValueError:
        return None
    return yyyy + mm


def test_month_keys_match_plain_python_on_random_text(spark):
    import random

    rng = random.Random(5)
    pieces = ["2019", "2020", "0000", "9999", "-", "/", "01", "02", "12", "13", "00", "29", "30", "31",
              " ", "T", "Z", "1", "a", "10:00:00", "٣"]
    texts = [None, ""] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(1500)]
    # Well-shaped dates too, most of them real, some impossible.
    texts += [f"{rng.randint(1, 12):02d}/{rng.randint(1, 31):02d}/{rng.randint(1990, 2030)} 10:00:00 AM" for _ in range(500)]
    texts += [f"{rng.randint(1990, 2030)}-{rng.randint(0, 13):02d}-{rng.randint(1, 31):02d} 10:00:00" for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = df.select("d", month_key_iso("d").alias("iso"), month_key_us("d").alias("us")).collect()
    for r in got:
        assert r["iso"] == _python_iso_month(r["d"]), r["d"]
        assert r["us"] == _python_us_month(r["d"]), r["d"]


def _python_fields(line):
    """Plain-Python statement of the splitting rules, for comparison."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            # Anything between the closing quote and the next comma is not part of any field.
            while i < n and line[i] != ",":
                i += 1
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # the comma
        if i == n:
            fields.append("")
            return fields


def test_quoted_fields_match_plain_python_on_random_lines(spark):
    import random

    rng = random.Random(9)
    lines = ["".join(rng.choice('a,,"" b') for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", quoted_fields("v").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _python_fields(line), line


def test_cents_are_exact_and_convert_back(spark):
    from tallyline.functions import cents, money_from_cents

    values = [177.45, 0.1, 0.2, 0.3, -12.34, 500.0, None, 0.07, 99999999.99]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select(cents("v").alias("c"), money_from_cents(cents("v")).alias("back")).collect()
    assert [r["c"] for r in rows] == [17745, 10, 20, 30, -1234, 50000, None, 7, 9999999999]
    assert [r["back"] for r in rows] == values
