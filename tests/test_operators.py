"""Operators against brute-force versions on small inputs built here, odd rows
included (NULLs, ties, repeats, a key holding most rows)."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cairn.functions.clock import minutes_crossed
from cairn.functions.geo import haversine_m, parse_wkt_point
from cairn.operators.changes import TRACKED, apply_changes, apply_last, last_changes
from cairn.operators.polyline_distance import pair_distances
from cairn.operators.sequence import global_row_number, with_next
from cairn.plans.logs import enhance
from cairn.plans.text import apply_text_model


def test_enhance_computes_address_number_and_local_time_once(spark):
    typed = spark.createDataFrame([("1.2.3.4", "a", "login", dt.datetime(2025, 1, 1, 12))],
                                  "ip_address string, user_login string, user_event string, datetime_iso8601 timestamp_ntz")
    ranges = spark.createDataFrame([(16909056, 16909064, "x", "y", "US", "America/Denver")],
                                   "start_ip_int long, end_ip_int long, city string, region string, country string, timezone string")
    found = enhance(typed, ranges).where("game_event_ltz IS NOT NULL")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("convert_timezone(") == 1
    assert [r["loc_hour"] for r in found.collect()] == [5]


def _lead_reference(pdf):
    pdf = pdf.sort_values(["k", "t"])
    pdf["nv"] = pdf.groupby("k")["v"].shift(-1)
    pdf["has"] = pdf.groupby("k")["t"].shift(-1).notna()
    return pdf


@pytest.mark.parametrize("whole", [0, 500, 5000])
def test_with_next_matches_lead_with_a_hot_key(spark, whole):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        k = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 30)}"
        rows.append((k, i * 7 + rnd.randint(0, 6), rnd.choice([None, 1.5, 2.5, 3.5])))
    df = spark.createDataFrame(rows, "k string, t long, v double")
    out = with_next(df, ["k"], ["t"], ["v"], chunk=F.floor(F.col("t") / 500), whole=whole).toPandas()
    ref = _lead_reference(pd.DataFrame(rows, columns=["k", "t", "v"]))
    m = out.merge(ref, on=["k", "t"])
    assert len(m) == len(rows)
    assert (m["has_next"] == m["has"]).all()
    same = (m["next_v"].isna() & m["nv"].isna()) | (m["next_v"] == m["nv"])
    assert same.all()


def test_with_next_keeps_keys_with_few_rows_whole(spark):
    # Rows without a chunk still lead to the next one: only the chunks of busy keys are looked at.
    rows = spark.range(600).selectExpr("IF(id < 500, 'busy', CAST(id % 50 AS string)) AS k", "id AS t")
    out = with_next(rows, ["k"], ["t"], ["t"], chunk=F.when(F.col("k") == "busy", F.col("t")), whole=100)
    assert {(r["t"], r["next_t"]) for r in out.where("has_next").collect()} == (
        {(t, t + 1) for t in range(499)} | {(t, t + 50) for t in range(500, 550)})


def test_global_row_number_equals_a_global_window(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50) * 1.0) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, d double")
    fast = global_row_number(df, [F.col("d"), F.col("id")], F.floor(F.col("d") / 7), "rank")
    slow = df.withColumn("rank", F.row_number().over(Window.orderBy("d", "id")))
    assert sorted(fast.select("id", "rank").collect()) == sorted(slow.select("id", "rank").collect())


def test_minutes_crossed_counts_boundaries_and_ignores_session_zone(spark):
    rows = [(dt.datetime(2025, 3, 9, 1, 59, 59), dt.datetime(2025, 3, 9, 3, 0, 1), 61),
            (dt.datetime(2025, 1, 1, 10, 0, 59), dt.datetime(2025, 1, 1, 10, 1, 1), 1),
            (dt.datetime(2025, 1, 1, 10, 0, 0), dt.datetime(2025, 1, 1, 10, 0, 59), 0)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, expected long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Denver"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select("expected", minutes_crossed("a", "b").alias("got")).collect()
            assert all(r["got"] == r["expected"] for r in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_wkt_points_and_distances(spark):
    cases = [("POINT(-105.0 39.75)", -105.0, 39.75), ("point ( -105.1   39.7 )", -105.1, 39.7),
             ("POINT(200 10)", None, None), ("POINT(1)", None, None), ("LINESTRING(1 2, 3 4)", None, None),
             (None, None, None)]
    df = spark.createDataFrame(cases, "t string, lng double, lat double")
    got = df.select("lng", "lat", parse_wkt_point(F.col("t")).alias("p")).collect()
    for r in got:
        if r["lng"] is None:
            assert r["p"] is None
        else:
            assert (r["p"]["lng"], r["p"]["lat"]) == (r["lng"], r["lat"])
    d = spark.range(1).select(haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()["d"]
    assert abs(d - 6_371_008.8 * math.pi / 180) < 1e-6
    n = spark.range(1).select(haversine_m(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert n is None


CHANGE_SCHEMA = ("change_id long, customer_id long, op string, changed_at timestamp_ntz, first_name string, "
                 "last_name string, city string, country string, e_mail string, phone_number string, "
                 "favourite_brand string")
BASE_SCHEMA = ("customer_id long, first_name string, last_name string, city string, country string, "
               "e_mail string, phone_number string, favourite_brand string")


def _change(cid, member, op, minute, name):
    vals = [None] * 7 if op == "D" else [name, "L", "C", "X", None, "555", None]
    return (cid, member, op, dt.datetime(2024, 1, 1, 0, minute), *vals)


def _replay(base, changes):
    state = {r[0]: (list(r[1:]), None) for r in base}
    for c in sorted(set(changes), key=lambda c: (c[3], c[0])):
        cid, member, op = c[0], c[1], c[2]
        if op == "D":
            state.pop(member, None)
        else:
            state[member] = (list(c[4:]), cid)
    return sorted((m, *vals, last) for m, (vals, last) in state.items())


def _changes_fixture():
    # Made-up members and changes: a late change (id 6 older than id 5), a repeated
    # row, a delete then re-insert, an update before the insert, a delete of a
    # never-seen member.
    base = [(1, "Ann", "A", "c", "x", None, "1", "b"), (2, "Bo", "B", "c", "x", None, "2", None)]
    changes = [_change(1, 1, "U", 5, "Ann2"), _change(2, 2, "D", 3, None), _change(3, 2, "I", 9, "Bo2"),
               _change(4, 3, "U", 1, "Cy"), _change(5, 3, "I", 8, "Cy2"), _change(6, 3, "U", 2, "late"),
               _change(6, 3, "U", 2, "late"), _change(7, 4, "D", 4, None), _change(8, 1, "D", 20, None),
               _change(9, 1, "I", 20, "Ann3")]
    return base, changes


def test_apply_changes_equals_replay(spark):
    base, changes = _changes_fixture()
    got = apply_changes(spark.createDataFrame(base, BASE_SCHEMA), spark.createDataFrame(changes, CHANGE_SCHEMA))
    got_rows = sorted(tuple(r) for r in got.select("customer_id", *TRACKED, "last_change_id").collect())
    assert got_rows == _replay(base, changes)


def test_change_waves_with_repeats_equal_one_pass(spark):
    base, changes = _changes_fixture()
    b = spark.createDataFrame(base, BASE_SCHEMA)
    deltas = None
    for wave in (changes[5:], changes[:6], changes[3:]):
        d = last_changes(spark.createDataFrame(wave, CHANGE_SCHEMA))
        deltas = d if deltas is None else deltas.unionByName(d)
    got = sorted(tuple(r) for r in apply_last(b, deltas).collect())
    assert got == _replay(base, changes)


def _brute_distance(a, b):
    def pseg(p, s1, s2):
        d = s2 - s1
        l2 = d @ d
        t = 0.0 if l2 == 0 else min(1.0, max(0.0, (p - s1) @ d / l2))
        return float(np.hypot(*(p - (s1 + t * d))))

    def cross(a1, a2, b1, b2):
        def o(p, q, r):
            return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return o(a1, a2, b1) * o(a1, a2, b2) < 0 and o(b1, b2, a1) * o(b1, b2, a2) < 0

    sa = list(zip(a, a[1:])) or [(a[0], a[0])]
    sb = list(zip(b, b[1:])) or [(b[0], b[0])]
    best = math.inf
    for a1, a2 in sa:
        for b1, b2 in sb:
            if cross(a1, a2, b1, b2):
                return 0.0
            best = min(best, pseg(a1, b1, b2), pseg(a2, b1, b2), pseg(b1, a1, a2), pseg(b2, a1, a2))
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pair_distance_equals_brute_force(spark, tmp_path, seed):
    rnd = np.random.default_rng(seed)
    lines = {0: np.cumsum(rnd.normal(0, 30, (60, 2)), axis=0),
             1: np.cumsum(rnd.normal(0, 30, (45, 2)), axis=0) + [400, 100 * seed - 150],
             2: np.array([[5000.0, 5000.0]])}
    rows = []
    for pair, (ia, ib) in enumerate([(0, 1), (1, 2), (0, 2)]):
        for side, pts in (("a", lines[ia]), ("b", lines[ib])):
            segs = list(zip(pts, pts[1:])) or [(pts[0], pts[0])]
            rows += [(pair, side, float(p[0]), float(p[1]), float(q[0]), float(q[1])) for p, q in segs]
    df = spark.createDataFrame(rows, "pair_id int, side string, x1 double, y1 double, x2 double, y2 double")
    got = {r["pair_id"]: r["distance"] for r in pair_distances(df, 5, str(tmp_path)).collect()}
    for pair, (ia, ib) in enumerate([(0, 1), (1, 2), (0, 2)]):
        assert got[pair] == pytest.approx(_brute_distance(lines[ia], lines[ib]), abs=1e-6)


def test_text_model_never_sees_null_prompts(spark):
    df = spark.createDataFrame([(1, "hello"), (2, None), (3, "world")], "id long, prompt string")

    def model(s):
        assert s.notna().all()
        return s.str.upper()

    out = apply_text_model(df, "prompt", model, lambda s: s.str.lower(), keep=["id"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "hello", "HELLO", "hello"), (2, None, None, None), (3, "world", "WORLD", "world")]


def test_quantile_buckets_are_monotone_and_balanced(spark):
    from cairn.operators.sequence import with_quantile_bucket

    rnd = random.Random(5)
    # Made-up values: a cluster of identical values plus a spread.
    vals = [5.0 if rnd.random() < 0.3 else rnd.random() * 100 for _ in range(4000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, d double")
    rows = with_quantile_bucket(df, "d", "b", 32).collect()
    pairs = sorted((r["d"], r["b"]) for r in rows)
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    sizes = {}
    for r in rows:
        if r["d"] != 5.0:
            sizes[r["b"]] = sizes.get(r["b"], 0) + 1
    assert max(sizes.values()) <= 4 * 4000 / 32


def test_row_changes_follow_sql_semantics(spark):
    from cairn.operators.dml import add_column, delete_rows, insert_rows, update_rows

    df = spark.createDataFrame([(1, 10, "a"), (2, None, "b"), (3, 30, None)], "id long, qty int, tag string")
    kept = sorted(r["id"] for r in delete_rows(df, F.col("qty") > 15).collect())
    assert kept == [1, 2]
    up = update_rows(df, {"qty": F.col("qty") / 4}, F.col("tag").isNotNull()).orderBy("id").collect()
    assert [r["qty"] for r in up] == [3, None, 30]
    assert dict(update_rows(df, {"qty": F.lit(1.5)}).dtypes)["qty"] == "int"
    wide = add_column(df, "filled", "boolean", False)
    assert {r["filled"] for r in wide.collect()} == {False}
    more = insert_rows(df, spark.createDataFrame([(4, "d")], "id long, tag string"))
    assert more.count() == 4 and more.where("id = 4").first()["qty"] is None
