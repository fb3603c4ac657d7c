"""Row comparison helpers and a DuckDB runner for the tests."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    """Rows as plain tuples with floats rounded, sorted so that order does not matter."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def ordered(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


class Duck:
    """DuckDB over a folder of Parquet tables, each registered as a view under its name."""

    def __init__(self, folder: str):
        self.con = duckdb.connect()
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                self.con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")

    def rows(self, sql: str):
        return self.con.execute(sql).fetchall()
