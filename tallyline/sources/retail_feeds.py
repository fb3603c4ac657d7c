"""Typed ingest of the store's comma-separated exports.

Each export line belongs to a *feed* (customers, orders, order_items, products, categories,
departments) whose fields come in a fixed order.  A line is split with
:func:`tallyline.functions.quoted_fields`; it is *malformed* when it has fewer fields than the
feed lists (``too_few_fields``) or when an integer field, trimmed of spaces, is not a whole number
in range, or a decimal field is not a finite number (``bad_number``).  Extra fields are ignored
and text is kept exactly as written.

Malformed lines are never fatal: they are routed to a quarantine with their file name, line
number, raw text and reason, and every well-formed line becomes one typed row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import parse_decimal_text, parse_whole_text
from tallyline.functions.text import QUOTED_FIELDS_DUCKDB, plain_fields, quoted_fields

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
UNKNOWN_FEED = "unknown_feed"

_WHOLE_TYPES = {"bigint", "int"}
_DECIMAL_TYPES = {"double", "float"}


@dataclass(frozen=True)
class Feed:
    """The field names and Spark types of one export feed, in file order."""

    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.fields)


# Field layout of each export feed, in file order (types are Spark SQL type names).
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("customers", (
            ("customer_id", "bigint"), ("customer_fname", "string"), ("customer_lname", "string"),
            ("customer_email", "string"), ("customer_password", "string"),
            ("customer_street", "string"), ("customer_city", "string"),
            ("customer_state", "string"), ("customer_zipcode", "string"),
        )),
        Feed("orders", (
            ("order_id", "bigint"), ("order_date", "string"),
            ("order_customer_id", "bigint"), ("order_status", "string"),
        )),
        Feed("order_items", (
            ("order_item_id", "bigint"), ("order_item_order_id", "bigint"),
            ("order_item_product_id", "bigint"), ("order_item_quantity", "int"),
            ("order_item_subtotal", "double"), ("order_item_product_price", "double"),
        )),
        Feed("products", (
            ("product_id", "bigint"), ("product_category_id", "string"),
            ("product_name", "string"), ("product_description", "string"),
            ("product_price", "float"), ("product_image", "string"),
        )),
        Feed("categories", (
            ("category_id", "bigint"), ("category_department_id", "bigint"),
            ("category_name", "string"),
        )),
        Feed("departments", (("department_id", "bigint"), ("department_name", "string"))),
    )
}
FEED_NAMES = tuple(FEEDS)


def _typed_field(fields: Column, position: int, type_name: str) -> Column:
    raw = F.get(fields, position)
    if type_name in _WHOLE_TYPES:
        return parse_whole_text(raw, type_name)
    if type_name in _DECIMAL_TYPES:
        return parse_decimal_text(raw, type_name)
    return raw


def _reason(feed: Feed, fields: Column) -> Column:
    numeric_ok = F.lit(True)
    for i, (_, t) in enumerate(feed.fields):
        if t in _WHOLE_TYPES or t in _DECIMAL_TYPES:
            numeric_ok = numeric_ok & _typed_field(fields, i, t).isNotNull()
    return (
        F.when(F.size(fields) < feed.width, F.lit(TOO_FEW_FIELDS))
        .when(~numeric_ok, F.lit(BAD_NUMBER))
    )


def _feed_reason(fields: Column, feed_col: str) -> Column:
    reason = F.lit(UNKNOWN_FEED)
    for feed in reversed(FEEDS.values()):
        reason = F.when(F.col(feed_col) == feed.name, _reason(feed, fields)).otherwise(reason)
    return reason


def _checked(lines: DataFrame, reason_of, keep, value_col: str, quoted: bool = True) -> DataFrame:
    # Split each line once and bind fields and reason together, so neither filter nor reason
    # re-evaluates the split.
    fields = quoted_fields(value_col) if quoted else plain_fields(value_col)
    checked = F.transform(
        F.array(fields),
        lambda f: F.struct(f.alias("fields"), reason_of(f).alias("reason")),
    )
    kept = F.filter(checked, lambda p: keep(p["reason"]))
    return lines.select("*", F.inline(kept))


def parse_feed_lines(lines: DataFrame, feed_col: str = "feed", value_col: str = "value") -> DataFrame:
    """Add ``fields`` (the split line) and ``reason`` (NULL when well-formed) to export lines.

    Each line is checked against the schema of the feed named in ``feed_col``; lines of a feed
    with no known schema get ``unknown_feed``.  Other columns are carried through, so the result
    can be written once and both the typed tables and the quarantine derived from it.
    """
    return _checked(lines, lambda f: _feed_reason(f, feed_col), lambda r: F.lit(True), value_col)


def typed_rows(parsed: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed from the output of :func:`parse_feed_lines` (well-formed lines only)."""
    spec = FEEDS[feed]
    good = parsed.where(F.col("reason").isNull())
    return good.select(*[_typed_field(F.col("fields"), i, t).alias(n) for i, (n, t) in enumerate(spec.fields)])


def ingest_feed(lines: DataFrame, feed: str, feed_col: str = "feed", value_col: str = "value",
                on_malformed: str = "drop", quoted: bool = True) -> DataFrame:
    """Well-formed lines of one feed as typed rows, repeated lines kept.

    ``lines`` may hold several feeds; only rows whose ``feed_col`` equals ``feed`` are read, and
    the predicate reaches the Parquet scan.  ``on_malformed`` decides what happens to a
    malformed line: ``"drop"`` leaves it out (see :func:`quarantine_lines` for those lines),
    ``"fail"`` fails the job on the first one, raised on the executors with the line and its
    reason, and ``"keep"`` returns every line with the raw ``value`` and ``reason`` added and
    NULL in fields that could not be read.  ``quoted=False`` splits at every comma, quotes
    being ordinary characters.
    """
    if on_malformed not in ("drop", "fail", "keep"):
        raise ValueError("on_malformed must be 'drop', 'fail' or 'keep'")
    spec = FEEDS[feed]
    one_feed = lines.where(F.col(feed_col) == feed).select(value_col)
    keep = (lambda r: r.isNull()) if on_malformed == "drop" else (lambda r: F.lit(True))
    checked = _checked(one_feed, lambda f: _reason(spec, f), keep, value_col, quoted)
    if on_malformed == "fail":
        failure = F.raise_error(F.concat(F.lit(f"malformed {feed} line ("), F.col("reason"), F.lit("): "),
                                         F.col(value_col)))
        checked = checked.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failure.cast("boolean")))
    typed = [_typed_field(F.col("fields"), i, t).alias(n) for i, (n, t) in enumerate(spec.fields)]
    if on_malformed == "keep":
        return checked.select(*typed, value_col, "reason")
    return checked.select(*typed)


def quarantine_lines(lines: DataFrame, feed_col: str = "feed", value_col: str = "value") -> DataFrame:
    """Every malformed export line: feed, file_name, line_no, value unchanged, and the reason."""
    bad = _checked(lines, lambda f: _feed_reason(f, feed_col), lambda r: r.isNotNull(), value_col)
    return bad.select(F.col(feed_col).alias("feed"), "file_name", "line_no", value_col, "reason")


# --- DuckDB statements of the same parsing rules, for checks independent of Spark ----------

_WHOLE_DUCKDB = "regexp_full_match(trim({x}), '[+-]?[0-9]+') AND TRY_CAST(trim({x}) AS {t}) IS NOT NULL"
_DECIMAL_DUCKDB = (
    "regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim({x}) AS {t}))"
)
_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "float": "FLOAT", "string": "VARCHAR"}


def _duck_reason(feed: Feed) -> str:
    checks = []
    for i, (_, t) in enumerate(feed.fields):
        x = f"f[{i + 1}]"
        if t in _WHOLE_TYPES:
            checks.append("(" + _WHOLE_DUCKDB.format(x=x, t=_DUCK_TYPES[t]) + ")")
        elif t in _DECIMAL_TYPES:
            checks.append("(" + _DECIMAL_DUCKDB.format(x=x, t=_DUCK_TYPES[t]) + ")")
    ok = " AND ".join(checks) or "TRUE"
    return (f"CASE WHEN len(f) < {feed.width} THEN '{TOO_FEW_FIELDS}' "
            f"WHEN NOT coalesce({ok}, FALSE) THEN '{BAD_NUMBER}' END")


def _duck_parsed(feed: Feed, lines: str = "retail_lines") -> str:
    return (f"SELECT *, {_duck_reason(feed)} AS reason FROM "
            f"(SELECT *, {QUOTED_FIELDS_DUCKDB} AS f FROM {lines} WHERE feed = '{feed.name}') s")


def well_formed_sql(feed: str, lines: str) -> str:
    """DuckDB: the well-formed lines of ``feed`` in the table ``lines``, with their fields as the list ``f``."""
    return f"SELECT * FROM ({_duck_parsed(FEEDS[feed], lines)}) p WHERE reason IS NULL"


def typed_feed_sql(feed: str) -> str:
    """DuckDB: well-formed lines of ``feed`` as typed rows (the check of :func:`ingest_feed`)."""
    spec = FEEDS[feed]
    cols = ", ".join(
        f"f[{i + 1}] AS {n}" if t == "string" else f"CAST(trim(f[{i + 1}]) AS {_DUCK_TYPES[t]}) AS {n}"
        for i, (n, t) in enumerate(spec.fields)
    )
    return f"SELECT {cols} FROM ({_duck_parsed(spec)}) p WHERE reason IS NULL"


def quarantine_sql() -> str:
    """DuckDB: every malformed line of a known feed with its reason (the check of :func:`quarantine_lines`)."""
    parts = [f"SELECT feed, file_name, line_no, value, reason FROM ({_duck_parsed(f)}) p WHERE reason IS NOT NULL"
             for f in FEEDS.values()]
    return " UNION ALL ".join(parts)


def feed_counts_sql() -> str:
    """DuckDB: lines, accepted and malformed per known feed."""
    parts = [f"SELECT feed, reason FROM ({_duck_parsed(f)}) p" for f in FEEDS.values()]
    return (f"SELECT feed, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) "
            f"AS accepted, CAST(count(reason) AS BIGINT) AS malformed FROM ({' UNION ALL '.join(parts)}) u GROUP BY feed")


def as_store_tables_sql(query: str) -> str:
    """Run a store check query over the parsed feeds in place of the store's own tables."""
    return (f"WITH shop_customers AS ({typed_feed_sql('customers')}), shop_orders AS ({typed_feed_sql('orders')}), "
            f"order_items AS ({typed_feed_sql('order_items')}) {query}")


CAST_NUMERIC_SQL = """
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(trim(p[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[4]) AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(trim(p[5]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(p[5]) AS DOUBLE)) THEN TRY_CAST(trim(p[5]) AS DOUBLE) END AS subtotal
FROM (SELECT *, string_split(value, ',') AS p FROM retail_lines WHERE feed = 'order_items') s
"""
