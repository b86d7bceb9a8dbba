"""Order tables over time: extended by new columns, read as of a time, compared between
times, and reconciled with their lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.documents import variant_type_name
from cairn.operators.changes import apply_changes
from cairn.operators.stored_tables import add_columns, append_without_nulls, read_stored, save_table
from cairn.tables import read_table

#: Orders placed before this time are in the table before its new columns are.
EXTENDED_AT = dt.datetime(2023, 1, 1)


def order_table_add_columns(spark: SparkSession, root: str, table: str = "orders_with_status", extended_at: dt.datetime = EXTENDED_AT) -> DataFrame:
    """Store early orders as ``table``, add a channel and a status to it, and go on loading.

    Orders stored before have no channel and are not filled, by the column's default. Later
    ones bring their channel, and the status only if they were served."""
    orders = read_table(spark, root, "order_header")
    early = F.col("order_ts") < F.lit(extended_at).cast("timestamp_ntz")
    save_table(orders.where(early).select("order_id", "order_ts", "order_total"), table)
    add_columns(spark, table, {"order_channel": "STRING", "order_filled": "BOOLEAN DEFAULT false"})
    served = F.when(F.col("served_ts").isNotNull(), F.lit(True)).alias("order_filled")
    append_without_nulls(orders.where(~early).select("order_id", "order_ts", "order_total", "order_channel", served), table, "order_filled")
    return read_stored(spark, table)


def _order_state(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str]]:
    base = read_table(spark, root, "order_header")
    return base, read_table(spark, root, "order_changes"), [c for c in base.columns if c != "order_id"]


def order_history_as_of(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 7, 1), offset_seconds: int | None = None) -> DataFrame:
    """Order headers as they stood at ``as_of``, or ``offset_seconds`` before the latest change, each with its last change."""
    base, changes, tracked = _order_state(spark, root)
    if offset_seconds is not None:
        latest = changes.agg(F.max("changed_at")).first()[0]
        as_of = latest - dt.timedelta(seconds=offset_seconds) if latest else as_of
    return apply_changes(base, changes, F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz"), "order_id", tracked)


def versions_diff(base: DataFrame, changes: DataFrame, key: str, from_ts: dt.datetime, to_ts: dt.datetime) -> DataFrame:
    """Rows that differ between two times: ``key``, ``kind``, ``changed_columns``, and the whole rows ``before`` and ``after``.

    Only rows with a change between the times can differ, so the others never leave the
    scan. Both states come from one pass over the changes: the last one up to each time."""
    tracked = [c for c in base.columns if c != key]
    start, end = (F.lit(t).cast("timestamp_ntz") for t in (from_ts, to_ts))
    change = F.struct("changed_at", "change_id", "op", F.struct(*tracked).alias("row"))
    states = (changes.where(F.col("changed_at") <= end).groupBy(key)
              .agg(F.max(F.when(F.col("changed_at") <= start, change)).alias("old"), F.max(change).alias("new"))
              .where(F.col("new.changed_at") > start))
    first = base.select(key, F.struct(*tracked).alias("first"))
    present = lambda c: F.when(F.col(f"{c}.op") != "D", F.col(f"{c}.row"))
    both = states.join(first, key, "left").select(key, F.when(F.col("old").isNull(), F.col("first")).otherwise(present("old")).alias("before"),
                                                  present("new").alias("after"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in tracked)))
    kind = (F.when(F.col("before").isNull() & F.col("after").isNotNull(), "added").when(F.col("before").isNotNull() & F.col("after").isNull(), "removed")
            .when(F.col("before").isNotNull() & (F.size(differing) > 0), "changed"))
    return (both.withColumn("kind", kind).where("kind IS NOT NULL")
            .select(key, "kind", F.when(F.col("kind") == "changed", F.array_join(differing, ",")).alias("changed_columns"), "before", "after"))


def order_versions_diff(spark: SparkSession, root: str, from_ts: dt.datetime = dt.datetime(2024, 4, 1),
                        to_ts: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Orders added, removed or corrected between two times, and which values changed."""
    base, changes, _ = _order_state(spark, root)
    return versions_diff(base, changes, "order_id", from_ts, to_ts).select(
        "order_id", "kind", "changed_columns", F.col("before.order_total").alias("total_before"), F.col("after.order_total").alias("total_after"))


def order_line_totals(documents: DataFrame, document: str = "document") -> DataFrame:
    """Per order: lines by the runtime type of their ``unit_price``, lines without a usable price, and the exact total.

    A price may be a number, text that reads as one, other text or JSON null. Each document
    is parsed once; amounts are exact, never floating-point numbers."""
    get = lambda v, path, kind: F.try_variant_get(v, path, kind)
    price = lambda v: F.try_variant_get(v, "$.unit_price", "variant")
    lines = documents.select(F.inline(F.transform(F.array(F.try_parse_json(document)), lambda v: F.struct(
        get(v, "$.order_id", "bigint").alias("order_id"), get(v, "$.quantity", "decimal(10,0)").alias("quantity"),
        variant_type_name(price(v)).alias("kind"), get(v, "$.unit_price", "decimal(27,4)").alias("unit_price")))))
    total = F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast("decimal(38,4)")
    return lines.groupBy("order_id").agg(
        F.count_if(F.col("kind").isin("INTEGER", "DECIMAL", "DOUBLE")).alias("number_lines"), F.count_if(F.col("kind") == "VARCHAR").alias("text_lines"),
        F.count_if(F.col("kind") == "NULL_VALUE").alias("null_lines"), F.count_if(F.col("unit_price").isNull()).alias("unpriced_lines"), total.alias("total"))


def check_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose amount is not the sum of their lines, orders without lines and lines without an order."""
    lines = (read_table(spark, root, "order_detail").dropDuplicates(["order_detail_id"])
             .groupBy("order_id").agg(F.sum("price").cast("decimal(38,4)").alias("lines_amount"), F.lit(True).alias("has_lines")))
    orders = read_table(spark, root, "order_header").select("order_id", "order_amount", F.lit(True).alias("has_order"))
    problem = (F.when(F.col("has_lines").isNull(), "no_lines").when(F.col("has_order").isNull(), "no_order")
               .when(~F.col("order_amount").eqNullSafe(F.col("lines_amount")), "amount"))
    return (orders.join(lines, "order_id", "full").withColumn("problem", problem).where("problem IS NOT NULL")
            .select("order_id", "problem", "order_amount", "lines_amount", (F.col("order_amount") - F.col("lines_amount")).cast("decimal(38,4)").alias("difference")))


# ----------------------------------------------------- reference SQL (DuckDB)

ORDER_TABLE_ADD_COLUMNS_SQL = """
SELECT order_id, order_ts, order_total, CASE WHEN order_ts >= TIMESTAMP '2023-01-01' THEN order_channel END AS order_channel,
       order_ts >= TIMESTAMP '2023-01-01' AND served_ts IS NOT NULL AS order_filled
FROM order_header
"""

#: Orders as they stood at the time ``{0}``.
ORDER_STATE_SQL = """
WITH last AS (SELECT * FROM order_changes WHERE changed_at <= {0} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT *, CAST(NULL AS BIGINT) AS last_change_id FROM order_header WHERE order_id NOT IN (SELECT order_id FROM last)
UNION ALL BY NAME SELECT * EXCLUDE (change_id, op, changed_at), change_id AS last_change_id FROM last WHERE op <> 'D'
"""

ORDER_HISTORY_AS_OF_SQL = ORDER_STATE_SQL.format("TIMESTAMP '2024-07-01'")

HEADER_COLUMNS = ["truck_id", "location_id", "customer_id", "discount_id", "shift_id", "shift_start_time", "shift_end_time", "order_channel", "order_ts",
                  "served_ts", "order_currency", "order_amount", "order_tax_amount", "order_discount_amount", "order_total"]

ORDER_VERSIONS_DIFF_SQL = f"""
WITH a AS ({ORDER_STATE_SQL.format("TIMESTAMP '2024-04-01'")}), b AS ({ORDER_STATE_SQL.format("TIMESTAMP '2024-07-01'")}),
d AS (SELECT coalesce(a.order_id, b.order_id) AS order_id, a.order_id IS NULL AS added, b.order_id IS NULL AS removed,
             concat_ws(',', {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in HEADER_COLUMNS)}) AS columns,
             a.order_total AS total_before, b.order_total AS total_after
      FROM a FULL JOIN b ON a.order_id = b.order_id)
SELECT order_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS kind,
       CASE WHEN NOT added AND NOT removed THEN columns END AS changed_columns, total_before, total_after
FROM d WHERE added OR removed OR columns <> ''
"""

CHECK_ORDER_AMOUNTS_SQL = """
WITH l AS (SELECT order_id, sum(price) AS lines_amount FROM (SELECT DISTINCT * FROM order_detail) GROUP BY order_id)
SELECT coalesce(o.order_id, l.order_id) AS order_id,
       CASE WHEN l.order_id IS NULL THEN 'no_lines' WHEN o.order_id IS NULL THEN 'no_order' ELSE 'amount' END AS problem,
       order_amount, lines_amount, order_amount - lines_amount AS difference
FROM order_header o FULL JOIN l ON o.order_id = l.order_id
WHERE l.order_id IS NULL OR o.order_id IS NULL OR order_amount IS DISTINCT FROM lines_amount
"""
