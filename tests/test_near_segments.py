"""Places near segments against measuring every pair, also where longitudes start over and close to the poles."""

import math
import random

import pytest

from cairn.functions.geo import METRES_PER_DEGREE, parse_wkt_line
from cairn.plans import trails
from pyspark.sql import functions as F


def wrap(degrees):
    return (degrees + 180) % 360 - 180


def distance(place, a, b):
    """Least distance from a place to the way from a to b, over the sides from which the place can see it."""
    wide, step = METRES_PER_DEGREE * math.cos(math.radians(place[1])), wrap(b[0] - a[0])
    best = math.inf
    for turn in (-360, 0, 360):
        x, y = (wrap(a[0] - place[0]) + turn) * wide, (a[1] - place[1]) * METRES_PER_DEGREE
        dx, dy = step * wide, (b[1] - a[1]) * METRES_PER_DEGREE
        t = max(0, min(1, -(x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        best = min(best, math.hypot(x + t * dx, y + t * dy))
    return best


@pytest.mark.parametrize("lng,lat,spread,max_m", [(-105, 39.7, 0.2, 2000), (180, 10, 0.3, 3000), (-180, -60, 0.2, 500), (20, 89.7, 0.25, 4000), (0, -89.9, 0.09, 30000)])
def test_nearest_trails(spark, lng, lat, spread, max_m):
    chance = random.Random(f"{lng} {lat}")
    wide = spread / max(math.cos(math.radians(lat)), 0.01)
    somewhere = lambda: (wrap(lng + chance.uniform(-wide, wide)), lat + chance.uniform(-spread, spread))
    places = [(i, f"place {i}", *somewhere()) for i in range(150)]
    points = []
    for trail in range(12):
        at = somewhere()
        for n in range(chance.choice([1, 2, 15])):
            points.append((trail, f"trail {trail}", n, *at))
            at = (wrap(at[0] + chance.uniform(-wide, wide) / 10), at[1] + chance.uniform(-spread, spread) / 20 if abs(at[1]) < 89.9 - spread else at[1])
    # One trail has a single very long segment.
    points += [(50, "long", 0, wrap(lng - 2 * wide), lat - spread / 3), (50, "long", 1, wrap(lng + 2 * wide), lat + spread / 3)]
    found = trails.nearest_trails(spark.createDataFrame(places, "id long, name string, lng double, lat double"),
                                  spark.createDataFrame(points, "sequence_1 long, trail_name string, point_seq long, lng double, lat double"), max_m)
    expected = {}
    for place in places:
        ways = [(distance(place[2:], a[3:], (b if b[0] == a[0] else a)[3:]), a[0]) for a, b in zip(points, points[1:] + points[-1:])]
        if min(ways)[0] <= max_m:
            expected[place[0]] = min(ways)
    got = {r["id"]: (r["distance_m"], r["sequence_1"]) for r in found.collect()}
    assert got.keys() == expected.keys() and len(got) > 5
    assert all(abs(got[i][0] - expected[i][0]) < 1e-3 and got[i][1] == expected[i][1] for i in got)


def test_places_amid_many_trails_meet_only_close_ones(spark, monkeypatch):
    met, plain = [], trails.segments_near_points

    def counted(places, segments, reach):
        near = plain(places, segments, reach)
        met.append(near.count())
        return near

    monkeypatch.setattr(trails, "segments_near_points", counted)
    # Trails of one point each on a grid of 100 m, made up for the test, every one there twice.
    points = spark.range(800).selectExpr("id AS sequence_1", "'t' AS trail_name", "0L AS point_seq", "id % 20 / 1111.95 AS lng", "id div 20 % 20 / 1111.95 AS lat")
    places = spark.range(100).selectExpr("id", "'p' AS name", "id % 10 / 555.975 AS lng", "id div 10 / 555.975 AS lat")
    found = trails.nearest_trails(places, points, 2000.0).collect()
    assert {r["id"]: r["sequence_1"] for r in found} == {i: i % 10 * 2 + i // 10 * 40 for i in range(100)}
    assert sum(met) < 100 * 12


def test_wkt_lines(spark):
    good = {"LINESTRING(1 2, 3 4)": 2, "\n linestring ( -1.5 2e1 ,\t.5 -3. ) ": 2, "LineString(180 90)": 1}
    bad = [None, "", "LINESTRING(1 2, 3 4", "LINESTRING()", "LINESTRING(1 2,)", "LINESTRING(1 2 3)", "LINESTRING(1, 2)", "LINESTRING(1 NaN)", "POINT(1 2)",
           "LINESTRING(1 2d)", "LINESTRING(181 2, 3 4)", "LINESTRING(1 2, 3 -90.1)", "LINESTRING(1 2) x"]
    points, fault = parse_wkt_line(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "text string").select("text", fault.alias("fault"), F.size(points).alias("n")).collect()
    assert {r["text"]: r["n"] for r in rows if r["fault"] is None} == good
    assert {r["text"] for r in rows if r["fault"]} == set(bad)
