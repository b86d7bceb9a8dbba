"""Jobs whose result is not a fixed statement: approximate counts, random splits,
model accuracy, exports, and independence from the number of partitions."""

import os

import duckdb
from pyspark.sql import functions as F

from cairn.plans import calendar, logs, trails
from tests.oracle import diff, duck


def _root(data_root, name):
    return os.path.join(data_root, name)


def test_daily_gamers_within_five_percent(spark, data_root):
    root = _root(data_root, "sf0.01")
    got = {r["event_date"]: r["gamers"] for r in logs.daily_gamers_approx(spark, root).collect()}
    con = duck(root)
    exact = dict(con.execute(f"""
        WITH t AS ({logs.TYPED_LOGS_SQL.replace("WHERE d->>'ip_address' IS NOT NULL", "")})
        SELECT CAST(datetime_iso8601 AS DATE), count(DISTINCT user_login) FROM t
        WHERE datetime_iso8601 IS NOT NULL AND user_login IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, round(0.05 * n))


def test_calendar_split_share_and_repeatability(spark, data_root):
    root = _root(data_root, "sf0.01")
    a = calendar.calendar_split(spark, root, seed=11)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = calendar.calendar_split(spark, root, seed=11)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    rows = a.count()
    test_share = a.where(F.col("split") == "test").count() / rows
    assert rows >= 500 and 0.06 <= test_share <= 0.14
    assert sorted(a.collect()) == sorted(b.collect())


def test_classifier_accuracy_floor(spark, data_root):
    acc = calendar.neighborhood_accuracy(spark, _root(data_root, "sf0.001")).first()
    assert acc["test_rows"] > 0 and acc["accuracy"] >= 0.9


def test_session_counts_do_not_depend_on_partitioning(spark, data_root):
    root = _root(data_root, "sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(logs.session_bucket_counts(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(logs.session_bucket_counts(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_lake_export_keeps_every_row_and_corrects_coordinates(spark, data_root):
    root = _root(data_root, "odd")
    out = trails.lake_export_trails(spark, root)
    assert out.where(F.col("exported_by").isNull()).count() == 0
    sql = """SELECT trail_name, sequence_2 AS point_seq, CAST(round(latitude, 8) AS DECIMAL(11,8)) AS lng,
                    CAST(round(longitude, 8) AS DECIMAL(11,8)) AS lat, elevation FROM trail_points"""
    assert diff(out.drop("exported_by"), duck(root), sql) is None


def test_geojson_export_parses_back_to_the_points(spark, data_root):
    import json

    root = _root(data_root, "sf0.001")
    docs = {r["sequence_1"]: json.loads(r["geojson"]) for r in trails.trail_geojson_export(spark, root).collect()}
    con = duckdb.connect()
    pts = con.execute(f"""SELECT sequence_1, list([latitude, longitude] ORDER BY sequence_2) FROM
        (SELECT DISTINCT * FROM read_parquet('{root}/trail_points.parquet')) GROUP BY 1""").fetchall()
    for seq, coords in pts:
        assert docs[seq]["type"] == "LineString"
        assert [[round(x, 8), round(y, 8)] for x, y in docs[seq]["coordinates"]] == \
               [[round(x, 8), round(y, 8)] for x, y in coords]


def test_city_sales_leave_out_cities_and_years(spark, data_root):
    from cairn.plans import retail

    root = _root(data_root, "sf0.01")
    city = spark.read.parquet(f"{root}/truck.parquet").select("primary_city").first()[0]
    got = retail.city_daily_sales(spark, root, exclude_cities=[city], start_year=2022, end_year=2022)
    sql = f"""SELECT date, primary_city, CAST(sum(order_total) AS DECIMAL(38,4))
              FROM ({retail.ORDERS_WIDE_SQL}) w
              WHERE year(date) = 2022 AND primary_city <> '{city.replace("'", "''")}' GROUP BY ALL"""
    assert diff(got, duck(root), sql) is None
