"""Points near line segments, joined through a grid instead of all pairs.

The grid has bands of latitude, each cut into cells of longitude. A cell is at least as
high and wide as the distance asked for, measured at the band's end nearer to a pole, so
whatever lies near a point is in its cell or a neighbouring one. Bands close to a pole
have few cells, at the pole one, and cells go round at longitude 180.

Points sit in one cell. Segments are put into every cell that they may be near to; long
ones are cut into pieces first, so that a segment does not fill its whole bounding box.
The join is an equi-join on the cell, which Spark can split where a cell is crowded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.geo import METRES_PER_DEGREE

#: Smallest height of a band in metres, and length of a segment's pieces in bands.
LEAST_BAND_M, PIECE_BANDS = 100.0, 4


def short_way(degrees: Column) -> Column:
    """A difference in longitude, brought into [-180, 180)."""
    return F.pmod(degrees + 180.0, F.lit(360.0)) - 180.0


def cells_in_band(band: Column, height: float) -> Column:
    """How many cells go round the earth in a band, each at least ``height`` degrees of latitude wide."""
    farthest = F.greatest(F.abs(band * height - 90.0), F.abs((band + 1) * height - 90.0))
    return F.greatest(F.floor(360.0 / height * F.cos(F.radians(F.least(farthest, F.lit(90.0))))), F.lit(1)).cast("long")


def band_of(lat: Column, height: float) -> Column:
    return F.floor((lat + 90.0) / height).cast("long")


def cell_of(lng: Column, cells: Column) -> Column:
    """Number of a cell, counted on beyond longitude 180 and below -180."""
    return F.floor((lng + 180.0) / 360.0 * cells).cast("long")


def segment_distance(lng: Column, lat: Column, segment: str, middle: Column) -> Column:
    """Metres from a point to the nearest one of a segment, on a plane that touches the earth at the point.

    ``middle`` is a longitude on the segment near the point. It settles from which side the
    segment is seen where longitudes start over."""
    s = lambda name: F.col(f"{segment}.{name}")
    wide = METRES_PER_DEGREE * F.cos(F.radians(lat))
    x, y = (short_way(middle - lng) - (middle - s("lng"))) * wide, (s("lat") - lat) * METRES_PER_DEGREE
    dx, dy = s("d_lng") * wide, s("d_lat") * METRES_PER_DEGREE
    square = dx * dx + dy * dy
    along = F.when(square > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(x * dx + y * dy) / square))).otherwise(0.0)
    return F.sqrt(F.pow(x + along * dx, 2) + F.pow(y + along * dy, 2))


def segments_near_points(points: DataFrame, segments: DataFrame, max_m: float) -> DataFrame:
    """Pairs of a point and a segment at most ``max_m`` metres apart, as structs ``point`` and ``segment``, with ``distance_m``.

    ``points`` has ``lng`` and ``lat``. ``segments`` has ``lng``, ``lat``, ``to_lng`` and
    ``to_lat``; both ends may be the same, and longitudes go the short way round. A pair can
    come more than once, if the segment was cut."""
    height = max(max_m, LEAST_BAND_M) / METRES_PER_DEGREE * (1 + 1e-9)
    placed = points.select(F.struct("*").alias("point"), band_of(F.col("lat"), height).alias("band"))
    cells = cells_in_band(F.col("band"), height)
    placed = placed.select("point", "band", F.pmod(cell_of(F.col("point.lng"), cells), cells).alias("cell"))

    ends = segments.withColumns({"d_lng": short_way(F.col("to_lng") - F.col("lng")), "d_lat": F.col("to_lat") - F.col("lat")})
    pieces = F.ceil(F.greatest(F.abs("d_lng"), F.abs("d_lat"), F.lit(height)) / (PIECE_BANDS * height)).cast("int")
    cut = ends.select(F.struct("*").alias("segment"), pieces.alias("pieces")).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    at = lambda name, piece: F.col(f"segment.{name}") + F.col(f"segment.d_{name}") * piece / F.col("pieces")
    cut = cut.select("segment", *(at(name, F.col("piece") + end).alias(f"{name}_{end}") for name in ("lng", "lat") for end in (0, 1)))
    low, high = F.least("lat_0", "lat_1") - height, F.greatest("lat_0", "lat_1") + height
    cut = cut.withColumn("band", F.explode(F.sequence(band_of(low, height), band_of(high, height))))
    first, last = (cell_of(F.col("west"), cells) - 1).alias("first"), (cell_of(F.col("east"), cells) + 1)
    cut = cut.select("segment", "band", F.least("lng_0", "lng_1").alias("west"), F.greatest("lng_0", "lng_1").alias("east"))
    cut = cut.select("segment", "band", ((F.col("west") + F.col("east")) / 2).alias("middle"), cells.alias("cells"), first, last.alias("last"))
    # Where a band has few cells, a piece reaches round it; each cell then counts once.
    reach = F.least(F.col("last"), F.col("first") + F.col("cells") - 1)
    cut = cut.withColumn("cell", F.explode(F.sequence(F.col("first"), reach))).withColumn("cell", F.pmod("cell", "cells"))
    near = placed.join(cut, ["band", "cell"]).select(
        "point", "segment", segment_distance(F.col("point.lng"), F.col("point.lat"), "segment", F.col("middle")).alias("distance_m"))
    return near.where(F.col("distance_m") <= max_m)
