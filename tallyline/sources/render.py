"""Rendering rows as comma-separated text lines, and storing them as text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEEDS_QUOTES = '[,"\r\n]'


def _plain_digits(c: Column) -> Column:
    # Floating-point values as positional decimals (no exponent), trailing zeros removed; values
    # beyond that range, NaN and infinities keep Spark's own text.
    digits = c.try_cast("decimal(38,12)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(digits, r"0+$", ""), r"\.$", "")
    return F.coalesce(plain, c.cast("string"))


def _render_field(c: Column, type_name: str) -> Column:
    text = _plain_digits(c) if type_name in ("double", "float") else c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text), F.lit(""))


def render_delimited(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One ``value`` line per row: the columns joined by commas.

    Numbers are written as plain digits, NULL as an empty field, and text unchanged -- except that
    a field holding a comma, double quote or line break is wrapped in double quotes with inner
    quotes doubled.  Spaces are kept.  Reading the lines back with
    :func:`tallyline.functions.quoted_fields` returns the original values (NULL text as ``''``).
    """
    cols = columns or df.columns
    types = dict(df.dtypes)
    return df.select(F.concat_ws(",", *[_render_field(F.col(c), types[c]) for c in cols]).alias("value"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a one-column DataFrame of lines as text files in the folder ``path``."""
    lines.write.mode(mode).text(path)
