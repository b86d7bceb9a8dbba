"""Places near the trails: validated points, distance ranking, radius search,
competitor search and a stored distance table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.geo import bbox_around, haversine_m, parse_wkt_point, wkt_point
from cairn.operators.sequence import global_row_number, with_quantile_bucket
from cairn.tables import new_location, read_table, write_and_reload

ANCHOR = (-105.0, 39.75)


def place_points(places: DataFrame) -> DataFrame:
    """Places with ``lng`` and ``lat`` parsed from their WKT coordinates (NULL when
    missing, unparsable or out of range)."""
    p = parse_wkt_point(F.col("coordinates"))
    return places.withColumn("_p", p).withColumn("lng", F.col("_p.lng")).withColumn("lat", F.col("_p.lat")).drop("_p")


def places_points(spark: SparkSession, root: str) -> DataFrame:
    """Validated longitude, latitude and a normalized WKT point per place."""
    p = place_points(read_table(spark, root, "places"))
    return p.select("id", "lng", "lat", F.when(F.col("lng").isNotNull(), wkt_point(F.col("lng"), F.col("lat")))
                    .alias("wkt"))


def with_distance(places: DataFrame, lng: float, lat: float) -> DataFrame:
    """Places that have a point, with ``distance_m`` from (lng, lat)."""
    p = place_points(places).where(F.col("lng").isNotNull())
    return p.withColumn("distance_m", haversine_m(F.col("lng"), F.col("lat"), F.lit(lng), F.lit(lat)))


def places_distance_rank(spark: SparkSession, root: str, anchor_lng: float = ANCHOR[0],
                         anchor_lat: float = ANCHOR[1], bands: int = 256) -> DataFrame:
    """Places ordered by distance from a point, with rank 1.. (ties by id). Ranks come
    from per-band row numbers plus band offsets, with distance bands cut at
    approximate quantiles so each holds about the same number of places; no window
    holds the whole table."""
    d = with_distance(read_table(spark, root, "places"), anchor_lng, anchor_lat).select("id", "name", "distance_m")
    d = with_quantile_bucket(d, "distance_m", "_band", bands)
    return global_row_number(d, [F.col("distance_m"), F.col("id")], F.col("_band"), "rank").select(
        "id", "name", "distance_m", "rank")


def places_within_radius(spark: SparkSession, root: str, anchor_lng: float = ANCHOR[0],
                         anchor_lat: float = ANCHOR[1], radius_m: float = 1000.0) -> DataFrame:
    """Places within ``radius_m`` metres of a point: a bounding-box prefilter, then the
    exact great-circle test."""
    x0, x1, y0, y1 = bbox_around(anchor_lng, anchor_lat, radius_m)
    p = place_points(read_table(spark, root, "places"))
    near = p.where(F.col("lng").between(x0, x1) & F.col("lat").between(y0, y1))
    d = near.withColumn("distance_m", haversine_m(F.col("lng"), F.col("lat"), F.lit(anchor_lng), F.lit(anchor_lat)))
    return d.where(F.col("distance_m") <= radius_m).select("id", "name", "amenity", "distance_m")


COFFEE_AMENITIES = ["cafe", "fast_food", "restaurant"]
COFFEE_NAME_WORDS = ["coffee", "espresso", "roasters"]


def competitors(spark: SparkSession, root: str, anchor_lng: float = ANCHOR[0],
                anchor_lat: float = ANCHOR[1]) -> DataFrame:
    """Coffee competitors nearest first: a coffee-like name at a cafe, fast-food place
    or restaurant, or a cuisine list mentioning coffee."""
    name = F.lower(F.col("name"))
    by_name = F.col("amenity").isin(COFFEE_AMENITIES) & F.exists(
        F.array(*[F.lit(w) for w in COFFEE_NAME_WORDS]), lambda w: name.contains(w))
    by_cuisine = F.col("cuisine").contains("coffee")
    qualifies = F.coalesce(by_name, F.lit(False)) | F.coalesce(by_cuisine, F.lit(False))
    p = read_table(spark, root, "places").where(qualifies)
    return (with_distance(p, anchor_lng, anchor_lat).orderBy("distance_m", "id")
            .select("id", "name", "amenity", "cuisine", "distance_m"))


def refresh_distance_table(places: DataFrame, path: str, anchor_lng: float = ANCHOR[0],
                           anchor_lat: float = ANCHOR[1]) -> DataFrame:
    """Recompute the stored distance table from the current places and rewrite it."""
    d = with_distance(places, anchor_lng, anchor_lat).select("id", "distance_m")
    return write_and_reload(d, path)


def place_distance_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored table of every place's distance from the anchor, as of this refresh."""
    return refresh_distance_table(read_table(spark, root, "places"), out or new_location(spark, "place_distance"))


# ----------------------------------------------------- reference SQL (DuckDB)

PLACE_POINTS_SQL = r"""
WITH m AS (
  SELECT *, regexp_extract(coordinates, '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', ['x', 'y']) AS g
  FROM places),
n AS (SELECT *, TRY_CAST(nullif(g.x, '') AS DOUBLE) AS x, TRY_CAST(nullif(g.y, '') AS DOUBLE) AS y FROM m)
SELECT * EXCLUDE (g, x, y),
       CASE WHEN x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 THEN x END AS lng,
       CASE WHEN x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 THEN y END AS lat
FROM n
"""

PLACE_DISTANCE_SQL = f"""
SELECT *, 2 * 6371008.8 * asin(sqrt(least(1.0::DOUBLE, pow(sin(radians(39.75 - lat) / 2), 2)
          + cos(radians(lat)) * cos(radians(39.75)) * pow(sin(radians(-105.0 - lng) / 2), 2)))) AS distance_m
FROM ({PLACE_POINTS_SQL}) WHERE lng IS NOT NULL
"""

PLACES_POINTS_SQL = f"""
SELECT id, lng, lat, CASE WHEN lng IS NOT NULL THEN printf('POINT(%.8f %.8f)', lng, lat) END AS wkt
FROM ({PLACE_POINTS_SQL})
"""

PLACES_DISTANCE_RANK_SQL = f"""
SELECT id, name, distance_m, row_number() OVER (ORDER BY distance_m, id) AS rank FROM ({PLACE_DISTANCE_SQL})
"""

PLACES_WITHIN_RADIUS_SQL = f"""
SELECT id, name, amenity, distance_m FROM ({PLACE_DISTANCE_SQL}) WHERE distance_m <= 1000
"""

COMPETITORS_SQL = f"""
SELECT id, name, amenity, cuisine, distance_m FROM ({PLACE_DISTANCE_SQL})
WHERE coalesce(amenity IN ('cafe', 'fast_food', 'restaurant')
               AND (lower(name) LIKE '%coffee%' OR lower(name) LIKE '%espresso%' OR lower(name) LIKE '%roasters%'),
               false)
   OR coalesce(cuisine LIKE '%coffee%', false)
"""

PLACE_DISTANCE_TABLE_SQL = f"SELECT id, distance_m FROM ({PLACE_DISTANCE_SQL})"
