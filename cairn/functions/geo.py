"""Geographic expressions on longitude/latitude columns (degrees; metres out).

Points are plain ``lng``/``lat`` double columns (longitude first); shapes are built
as WKT or GeoJSON text. Distances are great-circle on a sphere of radius
6,371,008.8 m (the mean Earth radius).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
# Metres per degree of latitude on that sphere (pi * R / 180), used for planar work.
METRES_PER_DEGREE = 111_195.08

_WKT_POINT = r"^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"


def parse_wkt_point(text: Column) -> Column:
    """``struct<lng double, lat double>`` from WKT ``POINT(x y)`` text (keyword in any
    case, any whitespace); NULL when the text is NULL, does not parse, or the point is
    outside [-180, 180] x [-90, 90]."""
    x = F.regexp_extract(text, _WKT_POINT, 1).try_cast("double")
    y = F.regexp_extract(text, _WKT_POINT, 2).try_cast("double")
    ok = text.rlike(_WKT_POINT) & x.between(-180.0, 180.0) & y.between(-90.0, 90.0)
    return F.when(ok, F.struct(x.alias("lng"), y.alias("lat")))


_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_WKT_LINE = r"(?is)^\s*LINESTRING\s*\((.*)\)\s*$"


def parse_wkt_line(text: Column) -> tuple[Column, Column]:
    """Points and fault of WKT ``LINESTRING(x y, x y, ...)`` text, in any case and with any white space.

    The points are an array of ``struct<lng double, lat double>``. The fault is NULL for a line
    whose points all lie in [-180, 180] x [-90, 90]; otherwise it says what is wrong."""
    pairs = F.split(F.regexp_extract(text, _WKT_LINE, 1), ",")
    pair = rf"^\s*({_NUMBER})\s+({_NUMBER})\s*$"
    points = F.transform(pairs, lambda p: F.struct(F.regexp_extract(p, pair, 1).try_cast("double").alias("lng"), F.regexp_extract(p, pair, 2).try_cast("double").alias("lat")))
    fault = (F.when(text.isNull(), "no text").when(~text.rlike(_WKT_LINE), "not a closed LINESTRING")
             .when(F.exists(pairs, lambda p: ~p.rlike(pair)), "a point is not two numbers")
             .when(F.exists(points, lambda p: (F.abs(p["lng"]) > 180) | (F.abs(p["lat"]) > 90)), "a point is out of range"))
    return points, fault


def haversine_m(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two points."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding overshoot; a NULL input stays NULL (least() would skip it).
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.when(a > 1.0, F.lit(1.0)).otherwise(a)))


def fmt8(x: Column) -> Column:
    """A number in plain notation with exactly 8 decimals."""
    return F.format_string("%.8f", x)


def wkt_point(lng: Column, lat: Column) -> Column:
    """``POINT(lng lat)`` with 8-decimal numbers."""
    return F.concat(F.lit("POINT("), fmt8(lng), F.lit(" "), fmt8(lat), F.lit(")"))


def bbox_around(lng: float, lat: float, radius_m: float) -> tuple[float, float, float, float]:
    """A lng/lat box that contains every point within ``radius_m`` of (lng, lat); a cheap
    prefilter before the exact distance test. It spans all longitudes where the circle
    holds a pole or crosses longitude 180."""
    dlat = math.degrees(radius_m / EARTH_RADIUS_M)
    if abs(lat) + dlat >= 89.9:
        return -180.0, 180.0, lat - dlat, lat + dlat
    dlng = dlat / math.cos(math.radians(abs(lat) + dlat))
    if abs(lng) + dlng > 180.0:
        return -180.0, 180.0, lat - dlat, lat + dlat
    return lng - dlng, lng + dlng, lat - dlat, lat + dlat
