"""Hiking trails: lines, lengths, bounds, extent, GeoJSON, highest points, and trails
read from GeoJSON feature files.

A trail is one ``sequence_1`` with its name; its points are ordered by
``sequence_2``. The source swaps the coordinate columns, so ``lng`` is read from the
stored ``latitude`` and ``lat`` from the stored ``longitude``.

Scale: per-trail sequences are processed in blocks of ``BLOCK`` consecutive points, so
a trail with a huge share of all points is spread over many tasks. Segment lengths
use ``with_next`` over those blocks; text outputs are joined per block first and the
blocks concatenated in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.geo import METRES_PER_DEGREE, fmt8, haversine_m, parse_wkt_line
from cairn.operators.near_segments import segments_near_points
from cairn.operators.polyline_distance import pair_distances
from cairn.operators.sequence import with_next
from cairn.plans.places import place_points
from cairn.sources.files import list_files
from cairn.tables import new_location, read_table, write_and_reload

BLOCK = 4096
TRAIL_KEYS = ["sequence_1", "trail_name"]
#: Shares of the distance asked for, within which nearest trails are looked for one after the other.
SEARCH_STEPS = (1 / 16, 1 / 4, 1)


def trail_points(raw: DataFrame) -> DataFrame:
    """Distinct points ``(sequence_1, trail_name, point_seq, lng, lat, elevation)`` with
    the swapped coordinate columns put right."""
    return (raw.dropDuplicates(["sequence_1", "sequence_2"])
            .select("sequence_1", "trail_name", F.col("sequence_2").alias("point_seq"),
                    F.col("latitude").alias("lng"), F.col("longitude").alias("lat"), "elevation"))


def _points(spark: SparkSession, root: str) -> DataFrame:
    return trail_points(read_table(spark, root, "trail_points"))


def _block(seq: Column) -> Column:
    return F.floor(seq / F.lit(BLOCK)).cast("bigint")


def ordered_text(points: DataFrame, keys: list[str], seq: str, text: Column, sep: str) -> DataFrame:
    """Per key: ``_n`` (rows) and ``_text`` (``text`` of every row in ``seq`` order,
    joined by ``sep``), built block by block."""
    blocks = (points.select(*keys, F.col(seq), text.alias("_t"), _block(F.col(seq)).alias("_b"))
              .groupBy(*keys, "_b")
              .agg(F.count(F.lit(1)).alias("_bn"),
                   F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.col(seq), "_t"))),
                                            lambda x: x["_t"]), sep).alias("_bt")))
    return (blocks.groupBy(*keys)
            .agg(F.sum("_bn").cast("bigint").alias("_n"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_b", "_bt"))),
                                          lambda x: x["_bt"]), sep).alias("_text")))


def lines_wkt(points: DataFrame) -> DataFrame:
    """One WKT ``LINESTRING`` per trail, points in order, 8-decimal coordinates."""
    t = ordered_text(points, TRAIL_KEYS, "point_seq", F.concat(fmt8(F.col("lng")), F.lit(" "), fmt8(F.col("lat"))), ", ")
    return t.select("trail_name", "sequence_1", F.col("_n").alias("n_points"),
                    F.concat(F.lit("LINESTRING("), F.col("_text"), F.lit(")")).alias("wkt"))


def trail_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each trail's ordered points as one WKT line."""
    return lines_wkt(_points(spark, root)).select("sequence_1", "trail_name", "n_points", "wkt")


def lines_geojson(points: DataFrame) -> DataFrame:
    """One GeoJSON ``LineString`` document per trail."""
    pair = F.concat(F.lit("["), fmt8(F.col("lng")), F.lit(","), fmt8(F.col("lat")), F.lit("]"))
    t = ordered_text(points, TRAIL_KEYS, "point_seq", pair, ",")
    doc = F.concat(F.lit('{"type":"LineString","coordinates":['), F.col("_text"), F.lit("]}"))
    return t.select("sequence_1", "trail_name", doc.alias("geojson"))


def trail_geojson_export(spark: SparkSession, root: str) -> DataFrame:
    """Each trail as a GeoJSON LineString document."""
    return lines_geojson(_points(spark, root))


def lengths(points: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``n_points`` and ``length_m``, the haversine length along ``point_seq``
    (0 for one point). Consecutive points are paired with ``with_next`` over blocks."""
    nxt = with_next(points.select(*keys, "point_seq", "lng", "lat"), keys, ["point_seq"], ["lng", "lat"],
                    chunk=_block(F.col("point_seq")), materialize=False)
    seg = F.when(F.col("has_next"), haversine_m(F.col("lng"), F.col("lat"), F.col("next_lng"), F.col("next_lat")))
    return nxt.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"),
                                  F.coalesce(F.sum(seg), F.lit(0.0)).alias("length_m"))


def trail_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length in metres of every trail along its ordered points."""
    return lengths(_points(spark, root), TRAIL_KEYS).select("sequence_1", "trail_name", "n_points", "length_m")


def bounds(points: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: min and max of lng, lat and elevation."""
    return points.groupBy(*keys).agg(
        F.min("lng").alias("min_lng"), F.max("lng").alias("max_lng"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("elevation").alias("min_elevation"), F.max("elevation").alias("max_elevation"))


def trail_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box and elevation range of every trail."""
    return bounds(_points(spark, root), TRAIL_KEYS)


def extent(points: DataFrame) -> DataFrame:
    """One closed rectangle polygon around all points."""
    b = points.agg(F.min("lng").alias("min_lng"), F.max("lng").alias("max_lng"),
                   F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"))

    def corner(x: str, y: str) -> Column:
        return F.concat(fmt8(F.col(x)), F.lit(" "), fmt8(F.col(y)))

    ring = F.concat_ws(", ", corner("min_lng", "min_lat"), corner("max_lng", "min_lat"),
                       corner("max_lng", "max_lat"), corner("min_lng", "max_lat"), corner("min_lng", "min_lat"))
    return b.select("min_lng", "max_lng", "min_lat", "max_lat",
                    F.concat(F.lit("POLYGON(("), ring, F.lit("))")).alias("wkt"))


def trails_extent(spark: SparkSession, root: str) -> DataFrame:
    """One closed rectangle enclosing all trails."""
    return extent(_points(spark, root))


def top_points(points: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest points (ties by trail name, then point order). Planned as a
    per-partition top-k merged once (``TakeOrderedAndProject``)."""
    return (points.where(F.col("elevation").isNotNull())
            .orderBy(F.col("elevation").desc(), F.col("trail_name").asc(), F.col("point_seq").asc())
            .limit(k)
            .select("trail_name", "point_seq", "elevation", "lng", "lat"))


def trail_top_points(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The hundred highest trail points by elevation."""
    return top_points(_points(spark, root), k)


def export_points(raw: DataFrame, location: str) -> DataFrame:
    """Publish a typed extract of trail points (all rows, repeats kept) as Parquet at
    ``location``, coordinates put right and rounded to ``decimal(11,8)``, stamped with
    the exporting user."""
    out = raw.select("trail_name", F.col("sequence_2").alias("point_seq"),
                     F.round("latitude", 8).cast("decimal(11,8)").alias("lng"),
                     F.round("longitude", 8).cast("decimal(11,8)").alias("lat"), "elevation",
                     F.current_user().alias("exported_by"))
    out.write.mode("overwrite").parquet(location)
    return raw.sparkSession.read.parquet(location)


def lake_export_trails(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the trail extract to an open-format location and return what was written."""
    return export_points(read_table(spark, root, "trail_points"), location or new_location(spark, "trail_extract"))


def directory_listing(spark: SparkSession, folder: str, points: DataFrame) -> DataFrame:
    """Files of a folder (names relative to it, sizes; contents not read), each
    attached to its trail by the file name ``trail_<sequence_1>.json``."""
    files = list_files(spark, folder).withColumn(
        "_seq", F.regexp_extract("relative_path", r"^trail_([0-9]+)\.json$", 1).try_cast("bigint"))
    per_trail = points.groupBy("sequence_1", "trail_name").agg(F.count_distinct("point_seq").alias("n_points"))
    return files.join(per_trail, files["_seq"] == per_trail["sequence_1"], "left").select(
        "relative_path", "size", "trail_name", "n_points")


def adjacent_pair_segments(points: DataFrame) -> DataFrame:
    """Planar segments of each pair (trail, next higher trail): every trail is the
    polyline through its points; both are projected with
    ``x = lng * 111,195.08 * cos(mean lat of the pair's points)``, ``y = lat * 111,195.08``."""
    trails_ = points.groupBy("sequence_1").agg(F.sum("lat").alias("_slat"), F.count(F.lit(1)).alias("_n"))
    # One row per trail: the pairing window runs over the trail summary.
    pairs = trails_.select(F.col("sequence_1").alias("sequence_1_a"),
                           F.lead("sequence_1").over(Window.orderBy("sequence_1")).alias("sequence_1_b"),
                           "_slat", "_n",
                           F.lead("_slat").over(Window.orderBy("sequence_1")).alias("_slat_b"),
                           F.lead("_n").over(Window.orderBy("sequence_1")).alias("_n_b")).where(
        F.col("sequence_1_b").isNotNull())
    pairs = pairs.select("sequence_1_a", "sequence_1_b", F.cos(F.radians(
        (F.col("_slat") + F.col("_slat_b")) / (F.col("_n") + F.col("_n_b")))).alias("_cos"))
    nxt = with_next(points.select("sequence_1", "point_seq", "lng", "lat"), ["sequence_1"], ["point_seq"],
                    ["lng", "lat"], chunk=_block(F.col("point_seq")), materialize=False)
    seg = nxt.select("sequence_1", "lng", "lat", F.coalesce("next_lng", "lng").alias("lng2"),
                     F.coalesce("next_lat", "lat").alias("lat2"))
    k = F.lit(METRES_PER_DEGREE)
    sides = []
    for side, col in (("a", "sequence_1_a"), ("b", "sequence_1_b")):
        j = seg.join(pairs, seg["sequence_1"] == pairs[col])
        sides.append(j.select("sequence_1_a", "sequence_1_b", F.lit(side).alias("side"),
                              (F.col("lng") * k * F.col("_cos")).alias("x1"), (F.col("lat") * k).alias("y1"),
                              (F.col("lng2") * k * F.col("_cos")).alias("x2"), (F.col("lat2") * k).alias("y2")))
    return sides[0].unionByName(sides[1])


def pair_distance(points: DataFrame, scratch: str, levels: int | None = None) -> DataFrame:
    """Least distance in metres between each trail and the next higher trail."""
    segs = adjacent_pair_segments(points).withColumn(
        "pair_id", F.struct("sequence_1_a", "sequence_1_b"))
    d = pair_distances(segs.select("pair_id", "side", "x1", "y1", "x2", "y2"), levels, scratch)
    return d.select(F.col("pair_id.sequence_1_a").alias("sequence_1_a"),
                    F.col("pair_id.sequence_1_b").alias("sequence_1_b"), F.col("distance").alias("distance_m"))


def trail_pair_distance(spark: SparkSession, root: str) -> DataFrame:
    """Least distance between each trail and the next higher trail, 0 where they cross."""
    return pair_distance(_points(spark, root), new_location(spark, "trail_pairs"))


# ------------------------------------------------------- GeoJSON feature files

FEATURE_COLLECTION_SCHEMA = (
    "type string, crs struct<type:string,properties:struct<name:string>>, "
    "features array<struct<type:string,properties:struct<Name:string>,"
    "geometry:struct<type:string,coordinates:array<array<double>>>>>")


def read_feature_points(spark: SparkSession, path: str) -> DataFrame:
    """Points of ``features[0]`` of every GeoJSON FeatureCollection file under ``path``:
    ``(feature_name, point_seq, lng, lat, crs)``, one row per coordinate pair."""
    docs = spark.read.schema(FEATURE_COLLECTION_SCHEMA).option("multiLine", True).json(path)
    first = docs.select(F.col("crs.properties.name").alias("crs"),
                        F.try_element_at("features", F.lit(1)).alias("_f"))
    return first.select(F.col("_f.properties.Name").alias("feature_name"), "crs",
                        F.posexplode("_f.geometry.coordinates").alias("point_seq", "_c")).select(
        "feature_name", (F.col("point_seq") + 1).cast("bigint").alias("point_seq"),
        F.col("_c")[0].alias("lng"), F.col("_c")[1].alias("lat"), "crs")


def trails_and_boundaries(points: DataFrame, feature_points: DataFrame) -> DataFrame:
    """Trails from point rows and from GeoJSON features in one table with length and
    bounds; ``source`` tells which input each trail came from."""
    p = points.select(F.col("trail_name").alias("feature_name"), "point_seq", "lng", "lat")
    parts = []
    for src, df in (("points", p), ("geojson", feature_points.select("feature_name", "point_seq", "lng", "lat"))):
        keys = ["feature_name"]
        ln = lengths(df, keys)
        bx = df.groupBy(*keys).agg(F.min("lng").alias("min_lng"), F.max("lng").alias("max_lng"),
                                   F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"))
        parts.append(ln.join(bx, keys).select("feature_name", F.lit(src).alias("source"), "length_m",
                                              "min_lng", "max_lng", "min_lat", "max_lat"))
    return parts[0].unionByName(parts[1])


def trail_segments(points: DataFrame) -> DataFrame:
    """``(sequence_1, trail_name, lng, lat, to_lng, to_lat)`` from each point to the next one of its trail; the last one leads to itself."""
    joined = with_next(points.select(*TRAIL_KEYS, "point_seq", "lng", "lat"), ["sequence_1"], ["point_seq"], ["lng", "lat"],
                       chunk=_block(F.col("point_seq")), materialize=False)
    return joined.select(*TRAIL_KEYS, "lng", "lat", F.coalesce("next_lng", "lng").alias("to_lng"), F.coalesce("next_lat", "lat").alias("to_lat"))


def nearest_trails(places: DataFrame, points: DataFrame, max_m: float) -> DataFrame:
    """Each place (``id``, ``name``, ``lng``, ``lat``) at most ``max_m`` metres from a trail, with the nearest one (ties: the lowest number).

    The search widens in steps. Whoever has a trail within a step has its nearest one there, so
    only places with few trails around are compared with all that lie within ``max_m``."""
    spark, line = places.sparkSession, ["lng", "lat", "to_lng", "to_lat"]
    # Of trails that share a segment, the lowest number is the nearest.
    segments = trail_segments(points).groupBy(*line).agg(F.min(F.struct(*TRAIL_KEYS)).alias("trail")).select(*line, "trail.*")
    segments = write_and_reload(segments, new_location(spark, "trail_segments"))
    left, found = places.select("id", "name", "lng", "lat"), []
    for step in SEARCH_STEPS:
        near = segments_near_points(left, segments, max_m * step)
        best = F.min(F.struct("distance_m", "segment.sequence_1", "segment.trail_name")).alias("best")
        near = near.groupBy("point.id", "point.name").agg(best).select("id", "name", "best.sequence_1", "best.trail_name", "best.distance_m")
        found.append(write_and_reload(near, new_location(spark, "nearest_trails")))
        settled = found[-1].select(F.col("id").alias("_id"), F.col("name").alias("_name"))
        left = left.join(settled, F.col("id").eqNullSafe(F.col("_id")) & F.col("name").eqNullSafe(F.col("_name")), "left_anti")
    return reduce(DataFrame.unionByName, found)


def trail_segments_near_places(spark: SparkSession, root: str, max_m: float = 2000.0) -> DataFrame:
    """Places within a distance of any trail, each with its nearest trail."""
    places = place_points(read_table(spark, root, "places")).where("lng IS NOT NULL")
    return nearest_trails(places, _points(spark, root), max_m)


def load_wkt_lines(lines: DataFrame, target: str, rejected: str) -> DataFrame:
    """Load trails delivered as WKT lines (``sequence_1``, ``text``) into the point table at ``target``, one row per point.

    A malformed line is set aside whole: it goes to the table at ``rejected`` with its text and the reason."""
    spark = lines.sparkSession
    points, fault = parse_wkt_line(F.col("text"))
    # The fault is settled in a projection of its own, before any line is taken apart.
    judged = lines.select("sequence_1", "text", fault.alias("reason"))
    judged.where("reason IS NOT NULL").write.mode("append").parquet(rejected)
    good = judged.where("reason IS NULL").select("sequence_1", F.posexplode(points).alias("place", "point"))
    good.select("sequence_1", (F.col("place") + 1).cast("bigint").alias("point_seq"), "point.lng", "point.lat").write.mode("append").parquet(target)
    return spark.read.parquet(target)


# ----------------------------------------------------- reference SQL (DuckDB)

def _psd(px: str, py: str, x1: str, y1: str, x2: str, y2: str) -> str:
    """SQL for the planar distance from point (px, py) to segment (x1, y1)-(x2, y2)."""
    dx, dy = f"({x2}-{x1})", f"({y2}-{y1})"
    t = (f"greatest(0.0, least(1.0, CASE WHEN {dx}*{dx}+{dy}*{dy} > 0 THEN (({px}-{x1})*{dx}+({py}-{y1})*{dy})"
         f"/({dx}*{dx}+{dy}*{dy}) ELSE 0.0 END))")
    return f"sqrt(pow({px}-({x1}+{t}*{dx}), 2) + pow({py}-({y1}+{t}*{dy}), 2))"



TRAIL_POINTS_SQL = """
SELECT DISTINCT sequence_1, trail_name, sequence_2 AS point_seq, latitude AS lng, longitude AS lat, elevation
FROM trail_points
"""

TRAIL_LINES_SQL = f"""
SELECT sequence_1, trail_name, count(*) AS n_points,
       'LINESTRING(' || string_agg(printf('%.8f', lng) || ' ' || printf('%.8f', lat), ', ' ORDER BY point_seq)
         || ')' AS wkt
FROM ({TRAIL_POINTS_SQL}) GROUP BY sequence_1, trail_name
"""

HAVERSINE_SQL = """
2 * 6371008.8 * asin(sqrt(least(1.0::DOUBLE,
  pow(sin(radians(lat2 - lat) / 2), 2) + cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng) / 2), 2))))
"""

TRAIL_LENGTHS_SQL = f"""
WITH p AS (
  SELECT *, lead(lng) OVER w AS lng2, lead(lat) OVER w AS lat2
  FROM ({TRAIL_POINTS_SQL}) WINDOW w AS (PARTITION BY sequence_1 ORDER BY point_seq))
SELECT sequence_1, trail_name, count(*) AS n_points, coalesce(sum(CASE WHEN lng2 IS NOT NULL THEN {HAVERSINE_SQL} END), 0.0) AS length_m
FROM p GROUP BY sequence_1, trail_name
"""

TRAIL_BOUNDS_SQL = f"""
SELECT sequence_1, trail_name, min(lng) AS min_lng, max(lng) AS max_lng, min(lat) AS min_lat, max(lat) AS max_lat,
       min(elevation) AS min_elevation, max(elevation) AS max_elevation
FROM ({TRAIL_POINTS_SQL}) GROUP BY sequence_1, trail_name
"""

TRAILS_EXTENT_SQL = f"""
WITH b AS (SELECT min(lng) AS min_lng, max(lng) AS max_lng, min(lat) AS min_lat, max(lat) AS max_lat
           FROM ({TRAIL_POINTS_SQL}))
SELECT min_lng, max_lng, min_lat, max_lat,
       'POLYGON((' || printf('%.8f %.8f', min_lng, min_lat) || ', ' || printf('%.8f %.8f', max_lng, min_lat) || ', '
       || printf('%.8f %.8f', max_lng, max_lat) || ', ' || printf('%.8f %.8f', min_lng, max_lat) || ', '
       || printf('%.8f %.8f', min_lng, min_lat) || '))' AS wkt
FROM b
"""

TRAIL_TOP_POINTS_SQL = f"""
SELECT trail_name, point_seq, elevation, lng, lat FROM ({TRAIL_POINTS_SQL})
WHERE elevation IS NOT NULL ORDER BY elevation DESC, trail_name, point_seq LIMIT 100
"""

TRAIL_PAIR_DISTANCE_SQL = f"""
WITH p AS ({TRAIL_POINTS_SQL}),
t AS (SELECT sequence_1, sum(lat) AS slat, count(*) AS n FROM p GROUP BY sequence_1),
pr AS (SELECT sequence_1 AS a, lead(sequence_1) OVER (ORDER BY sequence_1) AS b, slat,
              lead(slat) OVER (ORDER BY sequence_1) AS slat_b, n, lead(n) OVER (ORDER BY sequence_1) AS n_b FROM t),
pairs AS (SELECT a, b, cos(radians((slat + slat_b) / (n + n_b))) AS c FROM pr WHERE b IS NOT NULL),
s AS (SELECT sequence_1, lng, lat,
             coalesce(lead(lng) OVER w, lng) AS lng2, coalesce(lead(lat) OVER w, lat) AS lat2
      FROM p WINDOW w AS (PARTITION BY sequence_1 ORDER BY point_seq)),
sa AS (SELECT pairs.a, pairs.b, lng * 111195.08 * c AS x1, lat * 111195.08 AS y1,
              lng2 * 111195.08 * c AS x2, lat2 * 111195.08 AS y2 FROM s JOIN pairs ON s.sequence_1 = pairs.a),
sb AS (SELECT pairs.a, pairs.b, lng * 111195.08 * c AS x1, lat * 111195.08 AS y1,
              lng2 * 111195.08 * c AS x2, lat2 * 111195.08 AS y2 FROM s JOIN pairs ON s.sequence_1 = pairs.b),
ab AS (SELECT sa.a, sa.b, sa.x1 AS ax1, sa.y1 AS ay1, sa.x2 AS ax2, sa.y2 AS ay2,
              sb.x1 AS bx1, sb.y1 AS by1, sb.x2 AS bx2, sb.y2 AS by2 FROM sa JOIN sb ON sa.a = sb.a AND sa.b = sb.b),
d AS (
  SELECT a, b,
    CASE WHEN ((ax2-ax1)*(by1-ay1) - (ay2-ay1)*(bx1-ax1)) * ((ax2-ax1)*(by2-ay1) - (ay2-ay1)*(bx2-ax1)) < 0
          AND ((bx2-bx1)*(ay1-by1) - (by2-by1)*(ax1-bx1)) * ((bx2-bx1)*(ay2-by1) - (by2-by1)*(ax2-bx1)) < 0
         THEN 0.0 ELSE least(
      {_psd('ax1','ay1','bx1','by1','bx2','by2')}, {_psd('ax2','ay2','bx1','by1','bx2','by2')},
      {_psd('bx1','by1','ax1','ay1','ax2','ay2')}, {_psd('bx2','by2','ax1','ay1','ax2','ay2')}) END AS dist
  FROM ab)
SELECT a AS sequence_1_a, b AS sequence_1_b, min(dist) AS distance_m FROM d GROUP BY a, b
"""

TRAIL_SEGMENTS_NEAR_PLACES_SQL = r"""
WITH p AS (
  SELECT id, name, TRY_CAST(regexp_extract(coordinates, '^\s*(?i:point)\s*\(\s*(\S+)\s+(\S+?)\s*\)\s*$', 1) AS DOUBLE) AS x,
         TRY_CAST(regexp_extract(coordinates, '^\s*(?i:point)\s*\(\s*(\S+)\s+(\S+?)\s*\)\s*$', 2) AS DOUBLE) AS y FROM places),
t AS (SELECT DISTINCT ON (sequence_1, sequence_2) sequence_1, trail_name, sequence_2, latitude AS lng, longitude AS lat FROM trail_points),
s AS (SELECT *, coalesce(lead(lng) OVER w, lng) AS lng2, coalesce(lead(lat) OVER w, lat) AS lat2 FROM t
      WINDOW w AS (PARTITION BY sequence_1 ORDER BY sequence_2)),
c AS (SELECT p.id, p.name, s.sequence_1, s.trail_name, (s.lng - x) * 111195.08 * cos(radians(y)) AS ax, (s.lat - y) * 111195.08 AS ay,
             (s.lng2 - s.lng) * 111195.08 * cos(radians(y)) AS dx, (s.lat2 - s.lat) * 111195.08 AS dy
      FROM p JOIN s ON abs(s.lat - y) < 0.1 AND abs(s.lng - x) < 0.1 WHERE abs(x) <= 180 AND abs(y) <= 90),
k AS (SELECT *, CASE WHEN dx * dx + dy * dy > 0 THEN greatest(0, least(1, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) ELSE 0 END AS u FROM c),
d AS (SELECT id, name, sequence_1, trail_name, sqrt((ax + u * dx) ^ 2 + (ay + u * dy) ^ 2) AS distance_m FROM k)
SELECT id, name, sequence_1, trail_name, distance_m FROM d WHERE distance_m <= 2000
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, sequence_1) = 1
"""
