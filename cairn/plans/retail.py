"""Food-truck point-of-sale star schema: wide order lines, sales reports, loyalty
metrics, retention, statistics, order keys and the drink-order queue.

Join plan for the star: the two facts (``order_detail``, ``order_header``) are
joined on ``order_id`` with a shuffle; the fixed dimensions (``truck``, ``menu``,
``franchise``, ``locations``) are small, so Spark's size check broadcasts them;
``customer_loyalty`` grows, so it is joined to the headers, before the lines, with a left
join whose strategy Spark picks from its size. Reports aggregate before any join they can.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.clock import epoch_minute_of
from cairn.operators.dml import delete_rows
from cairn.operators.sequence import global_row_number, with_quantile_bucket
from cairn.tables import new_location, path_exists, read_table, write_and_reload


def _star(spark: SparkSession, root: str) -> DataFrame:
    """Order lines inner-joined to header, truck, menu, franchise and location, and left-joined to the member.

    Members are joined to the headers, which are fewer and narrower than the lines with
    all that belongs to them; lines are dealt out once."""
    od = read_table(spark, root, "order_detail").alias("od")
    oh = read_table(spark, root, "order_header").alias("oh")
    t = read_table(spark, root, "truck").alias("t")
    m = read_table(spark, root, "menu").alias("m")
    f = read_table(spark, root, "franchise").alias("f")
    loc = read_table(spark, root, "locations").alias("loc")
    cl = read_table(spark, root, "customer_loyalty").alias("cl")
    headers = oh.join(cl, F.col("oh.customer_id") == F.col("cl.customer_id"), "left")
    return (od.join(headers, F.col("od.order_id") == F.col("oh.order_id"))
            .join(t, F.col("oh.truck_id") == F.col("t.truck_id"))
            .join(m, F.col("od.menu_item_id") == F.col("m.menu_item_id"))
            .join(f, F.col("t.franchise_id") == F.col("f.franchise_id"))
            .join(loc, F.col("oh.location_id") == F.col("loc.location_id").cast("double")))


def orders_wide(spark: SparkSession, root: str, view: str = "orders_wide") -> DataFrame:
    """One row per order line with header, truck, menu item, franchise, location and
    loyalty member, plus the order date; published as the temporary view ``view``."""
    _wide_lines(spark, root).createOrReplaceTempView(view)
    return spark.table(view)


def _wide_lines(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).select(
        F.to_date("oh.order_ts").alias("date"), F.col("oh.order_id"), F.col("oh.truck_id"), F.col("oh.order_ts"),
        F.col("od.order_detail_id"), F.col("od.line_number"), F.col("m.truck_brand_name"), F.col("m.menu_type"),
        F.col("t.primary_city"), F.col("t.region"), F.col("t.country"), F.col("t.franchise_flag"),
        F.col("t.franchise_id"), F.col("f.first_name").alias("franchisee_first_name"),
        F.col("f.last_name").alias("franchisee_last_name"), F.col("loc.location_id"), F.col("oh.customer_id"),
        F.col("cl.first_name"), F.col("cl.last_name"), F.col("cl.e_mail"), F.col("cl.phone_number"),
        F.col("cl.children_count"), F.col("cl.gender"), F.col("cl.marital_status"), F.col("od.menu_item_id"),
        F.col("m.menu_item_name"), F.col("od.quantity"), F.col("od.unit_price"), F.col("od.price"),
        F.col("oh.order_amount"), F.col("oh.order_tax_amount"), F.col("oh.order_discount_amount"),
        F.col("oh.order_total"))


def city_daily_sales(spark: SparkSession, root: str, exclude_cities: list[str] | None = None,
                     start_year: int = 2020, end_year: int = 2023) -> DataFrame:
    """Daily sales per truck city, as the sales dashboard reports them: the order total
    is counted once per order line (of the wide order-line rows).

    The order lines only decide how many times each order counts, so they are reduced
    to one ``(order_id, lines)`` row per order before any join (map-side partial
    counts), and the dimension joins become filters on the order headers. The year
    range is a timestamp range, so it reaches the Parquet scan; the member join is
    left out because members are unique per id and the report uses none of their
    columns."""
    lo = dt.datetime(start_year, 1, 1)
    hi = dt.datetime(end_year + 1, 1, 1)
    menu_ids = read_table(spark, root, "menu").select("menu_item_id")
    lines = (read_table(spark, root, "order_detail").select("order_id", "menu_item_id")
             .join(menu_ids, "menu_item_id", "left_semi")
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines")))
    header = (read_table(spark, root, "order_header")
              .where((F.col("order_ts") >= F.lit(lo).cast("timestamp_ntz"))
                     & (F.col("order_ts") < F.lit(hi).cast("timestamp_ntz")))
              .select("order_id", "truck_id", "location_id", "order_ts", "order_total"))
    trucks = read_table(spark, root, "truck").select("truck_id", "primary_city", "franchise_id")
    if exclude_cities:
        trucks = trucks.where(~F.col("primary_city").isin(list(exclude_cities)))
    trucks = trucks.join(read_table(spark, root, "franchise").select("franchise_id"), "franchise_id", "left_semi")
    locs = read_table(spark, root, "locations").select(F.col("location_id").cast("double").alias("location_id"))
    orders = (header.join(locs, "location_id", "left_semi").join(trucks, "truck_id")
              .join(lines, "order_id"))
    return (orders.groupBy(F.to_date("order_ts").alias("date"), "primary_city")
            .agg(F.sum(F.col("order_total") * F.col("_lines")).cast("decimal(38,4)").alias("sum_orders")))


def loyalty_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per member who ordered: total sales and visited locations. Orders are reduced to
    one row per member before the join; anonymous orders never reach the shuffle."""
    per_member = (read_table(spark, root, "order_header").where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id")
                  .agg(F.sum("order_total").alias("total_sales"),
                       F.sort_array(F.collect_set("location_id")).alias("visited_location_ids")))
    cl = read_table(spark, root, "customer_loyalty")
    return cl.join(per_member, "customer_id").select(
        "customer_id", "city", "country", "first_name", "last_name", "phone_number", "e_mail",
        F.col("total_sales").cast("decimal(38,4)"), "visited_location_ids")


def order_retention_delete(spark: SparkSession, root: str, days: int = 180, out: str | None = None) -> DataFrame:
    """Delete orders more than ``days`` older than the newest one: write the rest, with
    all columns, as a new version of the order table and return its main columns. The
    newest time is one scalar, so the cutoff is a literal filter that reaches the scan."""
    oh = read_table(spark, root, "order_header")
    newest = oh.agg(F.max("order_ts")).first()[0]
    if newest is not None:
        oh = delete_rows(oh, F.col("order_ts") < F.lit(newest - dt.timedelta(days=days)).cast("timestamp_ntz"))
    stored = write_and_reload(oh, out or new_location(spark, "order_header"))
    return stored.select("order_id", "truck_id", "customer_id", "order_ts", "order_total")


def describe_order_lines(spark: SparkSession, root: str,
                         columns: tuple[str, ...] = ("quantity", "unit_price", "price")) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric order-line
    columns as numbers, from one aggregation pass."""
    od = read_table(spark, root, "order_detail")
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    one = od.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in columns)
    return one.select(F.expr(f"stack({len(columns)}, {parts}) AS (column_name, count, mean, stddev, min, max)")).select(
        "column_name", F.col("count").cast("bigint"), "mean", "stddev", "min", "max")


def winsorize(value: Column, up_bound, low_bound) -> Column:
    """Clamp ``value`` into [low_bound, up_bound] (upper bound given first); NULL stays
    NULL and values are not rounded."""
    up, low = F.lit(up_bound), F.lit(low_bound)
    return F.when(value > up, up).when(value < low, low).otherwise(value)


def winsorize_order_totals(spark: SparkSession, root: str, up_bound: float = 100,
                           low_bound: float = 5) -> DataFrame:
    """Order totals clamped into a band."""
    up, low = Decimal(str(up_bound)), Decimal(str(low_bound))
    oh = read_table(spark, root, "order_header")
    return oh.select("order_id", "order_total",
                     winsorize(F.col("order_total"), up, low).cast("decimal(38,4)").alias("order_total_clamped"))


def truck_age(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Age of each truck in years: calendar year of ``as_of`` (default today) minus
    its model year."""
    ref = F.lit(as_of) if as_of is not None else F.current_date()
    t = read_table(spark, root, "truck")
    return t.select("truck_id", "year", "make", "model", (F.year(ref) - F.col("year")).cast("bigint").alias("truck_age"))


def contact_directory(spark: SparkSession, root: str) -> DataFrame:
    """People with name and place from members and franchise owners, each distinct
    row once (NULLs compare equal, as ``distinct`` does)."""
    cols = ["first_name", "last_name", "city", "country"]
    return (read_table(spark, root, "customer_loyalty").select(*cols)
            .unionByName(read_table(spark, root, "franchise").select(*cols)).distinct())


def order_keys(order_header: DataFrame, start: int = 1, step: int = 2, buckets: int = 256) -> DataFrame:
    """``order_uid = start + step * (rank - 1)`` with rank over all orders by
    ``order_ts`` then ``order_id``. Ranks come from per-bucket row numbers plus bucket
    offsets; buckets are minute ranges cut at approximate quantiles, so they hold
    about equal numbers of orders and no window holds the whole table."""
    orders = order_header.select("order_id", "order_ts").withColumn("_minute", epoch_minute_of("order_ts").cast("double"))
    orders = with_quantile_bucket(orders, "_minute", "_bucket", buckets)
    ranked = global_row_number(orders, [F.col("order_ts"), F.col("order_id")], F.col("_bucket"), "_rank")
    return ranked.select("order_id", "order_ts",
                         (F.lit(start) + F.lit(step) * (F.col("_rank") - 1)).cast("bigint").alias("order_uid"))


def sequence_order_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every order with a new ordered key from a sequence starting at 1, step 2."""
    return order_keys(read_table(spark, root, "order_header"))


# ------------------------------------------------------------ drink order queue

def queue_defaults() -> dict[str, Column]:
    """Column defaults of the order queue: new orders are not filled."""
    return {"order_filled": F.lit(False)}


def insert_with_defaults(rows: DataFrame, columns: list[tuple[str, str]], defaults: dict[str, Column]) -> DataFrame:
    """Shape ``rows`` to a table's ``(name, type)`` columns, filling columns the rows
    lack from ``defaults`` (NULL when there is no default)."""
    out = []
    for name, typ in columns:
        if name in rows.columns:
            out.append(F.col(name).cast(typ).alias(name))
        else:
            out.append(defaults.get(name, F.lit(None)).cast(typ).alias(name))
    return rows.select(*out)


QUEUE_COLUMNS = [("order_uid", "bigint"), ("order_id", "bigint"), ("name_on_order", "string"),
                 ("ingredients", "string"), ("order_filled", "boolean"), ("order_ts", "timestamp_ntz")]


def fulfilment_rows(spark: SparkSession, root: str, max_picks: int = 5) -> DataFrame:
    """Orders with their first picked items joined into one ingredients text.

    Picks are the names of an order's first ``max_picks`` lines (by line number, then
    line id) whose item is on the menu, exact repeats once, sorted and space-joined.
    The row-number filter becomes a per-partition top-k before the shuffle
    (``WindowGroupLimit``), so an order with very many lines sends only its first
    lines across the network."""
    od = read_table(spark, root, "order_detail").dropDuplicates(["order_detail_id"])
    m = read_table(spark, root, "menu").select("menu_item_id", "menu_item_name")
    lines = od.join(m, "menu_item_id").select("order_id", "line_number", "order_detail_id", "menu_item_name")
    first = lines.withColumn("_rn", F.row_number().over(
        Window.partitionBy("order_id").orderBy("line_number", "order_detail_id"))).where(F.col("_rn") <= max_picks)
    picks = (first.groupBy("order_id")
             .agg(F.array_join(F.sort_array(F.collect_list("menu_item_name")), " ").alias("ingredients")))
    oh = read_table(spark, root, "order_header").select("order_id", "order_ts", "customer_id")
    keys = order_keys(read_table(spark, root, "order_header")).select("order_id", "order_uid")
    cl = read_table(spark, root, "customer_loyalty").select("customer_id", F.trim("first_name").alias("name_on_order"))
    return (oh.join(picks, "order_id").join(cl, "customer_id", "left").join(keys, "order_id")
            .select("order_uid", "order_id", "name_on_order", "ingredients", "order_ts"))


def drink_order_fulfilment(spark: SparkSession, root: str, queue: str | None = None) -> DataFrame:
    """Append orders that are not queued yet to the queue table (defaults fill omitted
    columns: not filled, order time from the order) and return the queue."""
    queue = queue or new_location(spark, "order_queue")
    rows = insert_with_defaults(fulfilment_rows(spark, root), QUEUE_COLUMNS, queue_defaults())
    if path_exists(spark, queue):
        rows = rows.join(spark.read.parquet(queue).select("order_id"), "order_id", "left_anti").select(*rows.columns)
    return write_and_reload(rows, queue, mode="append")


def mark_filled(queue: DataFrame, served_ids: DataFrame) -> DataFrame:
    """Merge served orders into the queue: matching rows get ``order_filled = true``;
    no rows are inserted or removed. Served ids are deduplicated first, so a source
    key can never multiply a target row."""
    s = served_ids.select("order_id").distinct().withColumn("_served", F.lit(True))
    return (queue.join(s, "order_id", "left")
            .withColumn("order_filled", F.coalesce(F.col("_served"), F.col("order_filled")))
            .drop("_served"))


def order_mark_filled(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mark queued orders as filled when the order was served; write the new queue."""
    queue = drink_order_fulfilment(spark, root)
    served = read_table(spark, root, "order_header").where(F.col("served_ts").isNotNull())
    updated = mark_filled(queue, served).select(*[c for c, _ in QUEUE_COLUMNS])
    stored = write_and_reload(updated, out or new_location(spark, "order_queue_filled"))
    return stored.select("order_id", "order_filled")


# ----------------------------------------------------- reference SQL (DuckDB)

ORDERS_WIDE_SQL = """
SELECT CAST(oh.order_ts AS DATE) AS date, oh.order_id, oh.truck_id, oh.order_ts, od.order_detail_id, od.line_number,
       m.truck_brand_name, m.menu_type, t.primary_city, t.region, t.country, t.franchise_flag, t.franchise_id,
       f.first_name AS franchisee_first_name, f.last_name AS franchisee_last_name, loc.location_id,
       oh.customer_id, cl.first_name, cl.last_name, cl.e_mail, cl.phone_number, cl.children_count, cl.gender,
       cl.marital_status, od.menu_item_id, m.menu_item_name, od.quantity, od.unit_price, od.price,
       oh.order_amount, oh.order_tax_amount, oh.order_discount_amount, oh.order_total
FROM order_detail od
JOIN order_header oh ON od.order_id = oh.order_id
JOIN truck t ON oh.truck_id = t.truck_id
JOIN menu m ON od.menu_item_id = m.menu_item_id
JOIN franchise f ON t.franchise_id = f.franchise_id
JOIN locations loc ON oh.location_id = CAST(loc.location_id AS DOUBLE)
LEFT JOIN customer_loyalty cl ON oh.customer_id = cl.customer_id
"""

CITY_DAILY_SALES_SQL = f"""
SELECT date, primary_city, CAST(sum(order_total) AS DECIMAL(38,4)) AS sum_orders
FROM ({ORDERS_WIDE_SQL}) w
WHERE year(date) BETWEEN 2020 AND 2023
GROUP BY date, primary_city
"""

LOYALTY_METRICS_SQL = """
SELECT cl.customer_id, cl.city, cl.country, cl.first_name, cl.last_name, cl.phone_number, cl.e_mail,
       CAST(sum(oh.order_total) AS DECIMAL(38,4)) AS total_sales,
       list_sort(list_distinct(list(oh.location_id) FILTER (WHERE oh.location_id IS NOT NULL)))
         AS visited_location_ids
FROM customer_loyalty cl JOIN order_header oh ON oh.customer_id = cl.customer_id
GROUP BY ALL
"""

ORDER_RETENTION_DELETE_SQL = """
SELECT order_id, truck_id, customer_id, order_ts, order_total FROM order_header
WHERE order_ts >= (SELECT max(order_ts) FROM order_header) - INTERVAL 180 DAY
"""

DESCRIBE_ORDER_LINES_SQL = """
SELECT 'quantity' AS column_name, count(quantity) AS count, avg(quantity::DOUBLE) AS mean,
       stddev_samp(quantity::DOUBLE) AS stddev, min(quantity)::DOUBLE AS min, max(quantity)::DOUBLE AS max
FROM order_detail
UNION ALL SELECT 'unit_price', count(unit_price), avg(unit_price::DOUBLE), stddev_samp(unit_price::DOUBLE),
       min(unit_price)::DOUBLE, max(unit_price)::DOUBLE FROM order_detail
UNION ALL SELECT 'price', count(price), avg(price::DOUBLE), stddev_samp(price::DOUBLE),
       min(price)::DOUBLE, max(price)::DOUBLE FROM order_detail
"""

WINSORIZE_ORDER_TOTALS_SQL = """
SELECT order_id, order_total,
       CAST(CASE WHEN order_total > 100 THEN 100 WHEN order_total < 5 THEN 5 ELSE order_total END
            AS DECIMAL(38,4)) AS order_total_clamped
FROM order_header
"""

TRUCK_AGE_SQL = """
SELECT truck_id, year, make, model, year(current_date) - year AS truck_age FROM truck
"""

CONTACT_DIRECTORY_SQL = """
SELECT first_name, last_name, city, country FROM customer_loyalty
UNION SELECT first_name, last_name, city, country FROM franchise
"""

SEQUENCE_ORDER_KEYS_SQL = """
SELECT order_id, order_ts, 1 + 2 * (row_number() OVER (ORDER BY order_ts, order_id) - 1) AS order_uid
FROM order_header
"""

DRINK_ORDER_FULFILMENT_SQL = f"""
WITH od AS (SELECT DISTINCT * FROM order_detail),
lines AS (
  SELECT od.order_id, m.menu_item_name,
         row_number() OVER (PARTITION BY od.order_id ORDER BY od.line_number, od.order_detail_id) AS rn
  FROM od JOIN menu m ON od.menu_item_id = m.menu_item_id),
picks AS (
  SELECT order_id, array_to_string(list_sort(list(menu_item_name)), ' ') AS ingredients
  FROM lines WHERE rn <= 5 GROUP BY order_id),
keys AS ({SEQUENCE_ORDER_KEYS_SQL})
SELECT k.order_uid, oh.order_id, trim(cl.first_name) AS name_on_order, p.ingredients,
       false AS order_filled, oh.order_ts
FROM order_header oh JOIN picks p ON p.order_id = oh.order_id
JOIN keys k ON k.order_id = oh.order_id
LEFT JOIN customer_loyalty cl ON cl.customer_id = oh.customer_id
"""

ORDER_MARK_FILLED_SQL = f"""
SELECT q.order_id,
       q.order_id IN (SELECT order_id FROM order_header WHERE served_ts IS NOT NULL) AS order_filled
FROM ({DRINK_ORDER_FULFILMENT_SQL}) q
"""
