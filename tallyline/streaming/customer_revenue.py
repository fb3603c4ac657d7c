"""Monthly revenue per customer, kept right as orders and items are added, corrected and deleted.

Exported records come first, later changes after them; the last record of an order or item counts, in whatever order
the files are read.  Each micro-batch stores the latest records it holds and works out, for the orders and items it
touches alone, what they counted before and count now.  The difference is added to the stored totals, so nothing else
is counted again.  All of this lies in merged tables (:mod:`tallyline.streaming.merged_table`), and a batch is always
compared with the state before it, so one that is repeated after a failure gives the same differences and counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.dates import month_key_iso
from tallyline.functions.numbers import cents, money_from_cents, parse_decimal_text, parse_whole_text
from tallyline.sources.retail_feeds import parse_feed_lines, well_formed_sql
from tallyline.sources.tables import TABLE_SCHEMAS
from tallyline.streaming.merged_table import MergedTable, arriving

_VERSION = "changed:boolean,sent_at:timestamp_ntz,file_name:string,line_no:bigint"
_SUMS = "cents decimal(38,0), items bigint"


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max("latest").alias("latest"))


def _summed(*key: str):
    return lambda rows: rows.groupBy(*key).agg(F.sum("cents").alias("cents"), F.sum("items").alias("items"))


def arriving_records(spark: SparkSession, exports: tuple[str, str | None], changes: tuple[str, str | None],
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Order and item lines of both sources as they arrive; an exported line puts its record and precedes all changes."""
    first = arriving(spark, [exports], TABLE_SCHEMAS["retail_lines"], max_files_per_trigger)
    first = first.withColumns({"changed": F.lit(False), "sent_at": F.lit(None).cast("timestamp_ntz"), "action": F.lit("put")})
    later = arriving(spark, [changes], TABLE_SCHEMAS["retail_changes"], max_files_per_trigger).withColumn("changed", F.lit(True))
    return first.unionByName(later).where(F.col("feed").isin("orders", "order_items"))


class RevenueTables:
    """The stored totals under ``folder``, and the records they come from."""

    def __init__(self, spark: SparkSession, folder: str):
        def table(name: str, schema: str, merge) -> MergedTable:
            return MergedTable(spark, f"{folder}/{name}", schema, merge)

        self.orders = table("orders", f"id bigint, latest struct<{_VERSION},kept:boolean,month:string,customer_id:bigint>", _latest)
        self.items = table("items", f"id bigint, latest struct<{_VERSION},kept:boolean,order_id:bigint,cents:decimal(38,0)>", _latest)
        self.order_sums = table("order_sums", f"id bigint, {_SUMS}", _summed("id"))
        self.totals = table("totals", f"month string, customer_id bigint, {_SUMS}", _summed("month", "customer_id"))
        self.malformed = table("malformed", "feed string, file_name string, line_no bigint, value string, reason string", DataFrame.distinct)

    def add(self, lines: DataFrame, number: int) -> None:
        """Take in the lines of batch ``number``; numbers rise, and a repeated batch holds the same lines."""
        parsed = parse_feed_lines(lines).persist()
        try:
            self.malformed.add(parsed.where("reason IS NOT NULL").select("feed", "file_name", "line_no", "value", "reason"), number)
            good = parsed.where("reason IS NULL AND action IN ('put', 'delete')")

            def records(feed: str, *said: Column) -> DataFrame:
                latest = F.struct("changed", "sent_at", "file_name", "line_no", (F.col("action") == "put").alias("kept"), *said)
                return good.where(F.col("feed") == feed).select(whole(0).alias("id"), latest.alias("latest"))

            def whole(position: int) -> Column:
                return parse_whole_text(F.get("fields", position), "bigint")

            subtotal = cents(parse_decimal_text(F.get("fields", 4))).cast("decimal(38,0)")
            self.orders.add(records("orders", month_key_iso(F.get("fields", 1)).alias("month"), whole(2).alias("customer_id")), number)
            self.items.add(records("order_items", whole(1).alias("order_id"), subtotal.alias("cents")), number)
        finally:
            parsed.unpersist()
        self.order_sums.add(self._changed_order_sums(number), number)
        self.totals.add(self._changed_totals(number), number)

    def _changed_order_sums(self, number: int) -> DataFrame:
        """What the items in batch ``number`` add to each order and take from it."""
        new = self.items.part(number)
        old = self.items.read(before=number).join(new.select("id"), "id", "left_semi")
        both = old.withColumn("old", F.lit(True)).union(new.withColumn("old", F.lit(False)))
        both = both.groupBy("id").agg(F.max(F.when(F.col("old"), F.col("latest"))).alias("before"), F.max("latest").alias("after"))
        moves = [F.struct(F.col(f"{at}.kept"), F.col(f"{at}.order_id").alias("id"), (F.col(f"{at}.cents") * sign).cast("decimal(38,0)").alias("cents"), F.lit(sign).cast("long").alias("items"))
                 for at, sign in (("before", -1), ("after", 1))]
        return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(F.inline(F.array(*moves))).where("kept").drop("kept")

    def _changed_totals(self, number: int) -> DataFrame:
        """What the orders that batch ``number`` touches add to the totals and take from them."""
        touched = self.orders.part(number).select("id").union(self.order_sums.part(number).select("id")).distinct()

        def rows(table: MergedTable) -> DataFrame:
            old = table.read(before=number).join(touched, "id", "left_semi")
            return old.withColumn("old", F.lit(True)).union(table.part(number).withColumn("old", F.lit(False)))

        both = rows(self.orders).unionByName(rows(self.order_sums), allowMissingColumns=True).groupBy("id").agg(*[
            f(F.when(F.col("old") | F.lit(after), F.col(c))).alias(f"{c}_{name}")
            for name, after in (("before", False), ("after", True)) for c, f in (("latest", F.max), ("cents", F.sum), ("items", F.sum))
        ])
        moves = [F.struct(F.col(f"latest_{at}.kept"), F.col(f"latest_{at}.month"), F.col(f"latest_{at}.customer_id"),
                          (F.col(f"cents_{at}") * sign).cast("decimal(38,0)").alias("cents"), (F.col(f"items_{at}") * sign).alias("items"))
                 for at, sign in (("before", -1), ("after", 1))]
        return both.select(F.inline(F.array(*moves))).where("kept AND items IS NOT NULL").drop("kept")

    def follow(self, records: DataFrame, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
        """Add every batch of ``arriving_records``: what has arrived, or on ``processing_time`` triggers until stopped."""
        writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.add)
        return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()

    def revenue(self) -> DataFrame:
        """Months and customers with items as of the last batch: month, customer_id, revenue, items."""
        return self.totals.read().where("items > 0").select("month", "customer_id", money_from_cents("cents").alias("revenue"), "items")


#: The same revenue from all lines at once, for DuckDB over ``retail_lines`` and ``retail_changes``.
CURRENT_REVENUE_SQL = f"""
WITH every_line AS (
  SELECT feed, 0 AS changed, NULL AS sent_at, file_name, line_no, 'put' AS action, value FROM retail_lines UNION ALL
  SELECT feed, 1, sent_at, file_name, line_no, action, value FROM retail_changes WHERE action IN ('put', 'delete')),
current_orders AS (
  SELECT CAST(trim(f[1]) AS BIGINT) AS order_id, CAST(trim(f[3]) AS BIGINT) AS customer_id, action,
         CASE WHEN regexp_matches(f[2], '^[0-9]{{4}}-(0[1-9]|1[0-2])') THEN replace(f[2][1:7], '-', '') END AS month
  FROM ({well_formed_sql("orders", "every_line")}) o
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed DESC, sent_at DESC, file_name DESC, line_no DESC) = 1),
current_items AS (
  SELECT CAST(trim(f[1]) AS BIGINT) AS item_id, CAST(trim(f[2]) AS BIGINT) AS order_id, CAST(trim(f[5]) AS DECIMAL(18, 2)) AS subtotal, action
  FROM ({well_formed_sql("order_items", "every_line")}) i
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed DESC, sent_at DESC, file_name DESC, line_no DESC) = 1)
SELECT month, customer_id, CAST(sum(subtotal) AS DOUBLE) AS revenue, CAST(count(*) AS BIGINT) AS items
FROM current_orders o JOIN current_items i USING (order_id) WHERE o.action = 'put' AND i.action = 'put' GROUP BY 1, 2
"""
