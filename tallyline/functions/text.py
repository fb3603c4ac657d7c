"""Field splitting and small text helpers.

Delimited records are split on the JVM with a single regular expression, so parsing stays in
generated code and scales with the number of input partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field per match, each introduced by the comma in front of it (a comma is prepended to the
# line).  A field opening with a double quote runs to its closing quote -- a doubled quote inside
# does not close it -- or to the end of the line when it is never closed; any other field runs to
# the next comma.  The repeats are possessive: one that may step back costs stack for every character.
_QUOTED_FIELD = r',("(?:[^"]|"")*+"?|[^,]*)'
# The inside of a quoted field: drop the opening quote and, if present, the closing one.
_QUOTED_INNER = r'^"((?:[^"]|"")*+)"?$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted_fields(line: Column | str) -> Column:
    """Split a comma-separated line into its fields, honouring double quotes.

    Enclosing quotes are removed and a doubled quote inside a quoted field reads as one quote.
    Text is never trimmed; an empty field is ``''`` and a blank line is one empty field.
    """
    text = _col(line)
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_QUOTED_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.regexp_extract(f, _QUOTED_INNER, 1), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    # A line without any double quote splits exactly as a plain split at every comma, which is
    # much cheaper than the regular expression; most delivered lines take this path.
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(unquoted)


def plain_fields(line: Column | str) -> Column:
    """Split at every comma, quotes being ordinary characters; trailing empty fields are kept."""
    return F.split(_col(line), ",", -1)


def field_at(fields: Column, position: int) -> Column:
    """Zero-based field of an array, NULL when the array is shorter."""
    return F.get(fields, position)


def slice_text(text: Column | str, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1`` counted from 1 (fewer if the text is shorter)."""
    if start < 1:
        raise ValueError("start counts from 1")
    return F.substring(_col(text), start, length)


def join_with_space(first: Column | str, second: Column | str) -> Column:
    """``first + ' ' + second`` untrimmed; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(second))


# DuckDB form of :func:`quoted_fields` over a column named ``value`` (lists count from 1), used
# by the check queries that state results independently of Spark.
QUOTED_FIELDS_DUCKDB = r"""list_transform(
    regexp_extract_all(',' || value, ',("(?:[^"]|"")*"?|[^,]*)', 1),
    lambda x: CASE WHEN starts_with(x, '"')
                   THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"?$', 1), '""', '"') ELSE x END)"""


def with_column_where(df: DataFrame, name: str, expr: Column, keep: Callable[[Column], Column]) -> DataFrame:
    """Add ``expr`` as column ``name`` and keep the rows where ``keep(value)`` holds.

    ``expr`` is evaluated once per row.  A plain ``withColumn`` followed by ``where`` lets the
    optimizer push the predicate below the projection, copying ``expr`` into every reference --
    costly when ``expr`` is a regular-expression split referenced many times.  Here the value is
    bound inside a one-element array and filtered by a lambda, so there is no filter to push.
    """
    bound = F.filter(F.array(F.struct(expr.alias(name))), lambda s: keep(s[name]))
    return df.select("*", F.inline(bound))
