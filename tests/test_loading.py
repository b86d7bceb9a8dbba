"""Loads, merges and reports where rows were once lost: late files, empty text, wide
headers, empty sources, repeated runs, session zones."""

import os
import time

import pytest
from pyspark.sql import functions as F

from cairn.functions.clock import wall_clock_text
from cairn.functions.geo import bbox_around, haversine_m
from cairn.plans import logs, retail
from cairn.streaming.files import ingest_csv
from cairn.tables import read_table


def test_old_file_arriving_late_is_loaded_once(spark, tmp_path):
    folder, target, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    os.makedirs(folder)
    schema = spark.createDataFrame([], "a int, b string").schema
    for number, age in ((1, 0), (2, 30), (2, 0)):
        with open(f"{folder}/{number}.csv", "w") as file:
            file.write(f"a,b\n{number},x\n")
        then = time.time() - age * 86400
        os.utime(f"{folder}/{number}.csv", (then, then))
        ingest_csv(spark, folder, schema, target, progress)
    assert sorted(r["a"] for r in spark.read.parquet(target).collect()) == [1, 2]


@pytest.mark.parametrize("lng, lat, radius", [(179.99, 10.0, 5000.0), (-179.9, 0.0, 30000.0), (20.0, 89.95, 9000.0), (0.0, 0.0, 19e6)])
def test_box_holds_the_circle(spark, lng, lat, radius):
    points = spark.range(0, 40000).select((F.rand(1) * 360 - 180).alias("x"), (F.rand(2) * 180 - 90).alias("y"))
    close = points.select((F.pmod(F.lit(lng + 180) + (F.rand(3) - 0.5), F.lit(360.0)) - 180).alias("x"), F.least(F.lit(90.0), F.lit(lat) + (F.rand(4) - 0.5) / 5).alias("y"))
    inside = points.unionByName(close).where(haversine_m(F.col("x"), F.col("y"), F.lit(lng), F.lit(lat)) <= radius)
    west, east, south, north = bbox_around(lng, lat, radius)
    assert inside.count() > 0
    assert inside.where(~(F.col("x").between(west, east) & F.col("y").between(south, north))).count() == 0


def test_merge_takes_an_empty_source_first(spark, data_root, tmp_path):
    source = logs.logs_enhanced(spark, os.path.join(data_root, "sf0.001"))
    target = str(tmp_path / "curated")
    assert logs.merge_enhanced(target, source.limit(0)).count() == 0
    assert logs.merge_enhanced(target, source).count() == source.count()


def test_second_run_queues_no_order_again(spark, data_root, tmp_path):
    root, queue = os.path.join(data_root, "sf0.001"), str(tmp_path / "queue")
    first = retail.drink_order_fulfilment(spark, root, queue).count()
    assert retail.drink_order_fulfilment(spark, root, queue).count() == first > 0


def test_retention_writes_all_columns_and_wide_orders_are_a_view(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    kept = retail.order_retention_delete(spark, root, out=str(tmp_path / "orders"))
    stored = spark.read.parquet(str(tmp_path / "orders"))
    assert stored.columns == read_table(spark, root, "order_header").columns and stored.count() == kept.count()
    assert retail.orders_wide(spark, root).count() == spark.sql("SELECT count(*) FROM orders_wide").first()[0]


def test_members_join_orders_before_their_lines(spark, data_root):
    plan = retail.orders_wide(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 6 and "LeftOuter" in joins[-1]


def test_clock_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        time_in_gap = F.lit("2025-03-09 02:30:00.5").cast("timestamp_ntz")
        row = spark.range(1).select(wall_clock_text(time_in_gap).alias("a"), wall_clock_text(time_in_gap, 0).alias("b")).first()
        assert tuple(row) == ("2025-03-09 02:30:00.500", "2025-03-09 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
