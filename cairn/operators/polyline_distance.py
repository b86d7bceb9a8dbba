"""Least planar distance between pairs of polylines, without comparing every segment
of one line with every segment of the other.

Segments of both lines of a pair are placed in a quadtree over the pair's bounding
square. Starting from the root cells, each level pairs the children of surviving
(cell of A, cell of B) pairs and keeps only those whose geometry boxes are no
farther apart than the best distance found so far between representative vertices
(a real vertex-to-vertex distance, so a valid upper bound). Pruned pairs cannot
hold the minimum, so the final exact segment-to-segment step only sees nearby
segments. Work per level follows the geometry near the closest approach, not the
product of the two lines' sizes. Each level's survivors are written to the shared
folder, which keeps plans short and lets a lost executor resume from stored data.
The final segment-to-segment distances run as a vectorized pandas UDF: the same
geometry as one Column expression grows large enough to slow query planning.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cairn.tables import write_and_reload


@F.pandas_udf(DoubleType())
def segment_distance(ax1: pd.Series, ay1: pd.Series, ax2: pd.Series, ay2: pd.Series,
                     bx1: pd.Series, by1: pd.Series, bx2: pd.Series, by2: pd.Series) -> pd.Series:
    """Least planar distance between segments A and B (0 when they cross), computed
    over Arrow batches with numpy: the minimum of the four endpoint-to-segment
    distances, or 0 for a proper crossing (touching gives 0 through the endpoint
    terms). A zero-length segment is a point."""
    a1 = np.stack([ax1.to_numpy(float), ay1.to_numpy(float)], axis=1)
    a2 = np.stack([ax2.to_numpy(float), ay2.to_numpy(float)], axis=1)
    b1 = np.stack([bx1.to_numpy(float), by1.to_numpy(float)], axis=1)
    b2 = np.stack([bx2.to_numpy(float), by2.to_numpy(float)], axis=1)

    def point_seg(p, s1, s2):
        d = s2 - s1
        len2 = np.einsum("ij,ij->i", d, d)
        with np.errstate(invalid="ignore", divide="ignore"):
            t = np.where(len2 > 0, np.einsum("ij,ij->i", p - s1, d) / len2, 0.0)
        t = np.clip(t, 0.0, 1.0)
        q = s1 + t[:, None] * d
        return np.hypot(p[:, 0] - q[:, 0], p[:, 1] - q[:, 1])

    def orient(p, q, r):
        return (q[:, 0] - p[:, 0]) * (r[:, 1] - p[:, 1]) - (q[:, 1] - p[:, 1]) * (r[:, 0] - p[:, 0])

    crossing = (orient(a1, a2, b1) * orient(a1, a2, b2) < 0) & (orient(b1, b2, a1) * orient(b1, b2, a2) < 0)
    near = np.minimum.reduce([point_seg(a1, b1, b2), point_seg(a2, b1, b2), point_seg(b1, a1, a2),
                              point_seg(b2, a1, a2)])
    return pd.Series(np.where(crossing, 0.0, near))


def _box_gap(a: str, b: str) -> Column:
    gx = F.greatest(F.lit(0.0), F.col(f"{b}_x0") - F.col(f"{a}_x1"), F.col(f"{a}_x0") - F.col(f"{b}_x1"))
    gy = F.greatest(F.lit(0.0), F.col(f"{b}_y0") - F.col(f"{a}_y1"), F.col(f"{a}_y0") - F.col(f"{b}_y1"))
    return F.sqrt(gx * gx + gy * gy)


def _cells(segs: DataFrame, level: int) -> DataFrame:
    """Per (pair, side, cell at ``level``): geometry box and one real vertex."""
    scale = F.pow(F.lit(2.0), F.lit(level)) / F.col("ext")
    cx = F.least(F.floor((F.col("mx") - F.col("ox")) * scale), F.pow(F.lit(2), F.lit(level)) - 1).cast("bigint")
    cy = F.least(F.floor((F.col("my") - F.col("oy")) * scale), F.pow(F.lit(2), F.lit(level)) - 1).cast("bigint")
    return (segs.withColumn("cx", cx).withColumn("cy", cy)
            .groupBy("pair_id", "side", "cx", "cy")
            .agg(F.least(F.min("x1"), F.min("x2")).alias("x0"), F.greatest(F.max("x1"), F.max("x2")).alias("x1"),
                 F.least(F.min("y1"), F.min("y2")).alias("y0"), F.greatest(F.max("y1"), F.max("y2")).alias("y1"),
                 F.min(F.struct("x1", "y1")).alias("rep")))


def _side(cells: DataFrame, side: str, p: str) -> DataFrame:
    return cells.where(F.col("side") == side).select(
        F.col("pair_id").alias(f"{p}_pair"), F.col("cx").alias(f"{p}_cx"), F.col("cy").alias(f"{p}_cy"), F.col("x0").alias(f"{p}_x0"),
        F.col("x1").alias(f"{p}_x1"), F.col("y0").alias(f"{p}_y0"), F.col("y1").alias(f"{p}_y1"),
        F.col("rep").alias(f"{p}_rep"))


def pair_distances(segments: DataFrame, levels: int | None, scratch: str, start_level: int = 3,
                   step: int = 2) -> DataFrame:
    """``(pair_id, distance)`` for segment rows ``(pair_id, side, x1, y1, x2, y2)`` with
    ``side`` in ('a', 'b'); coordinates are planar metres. The quadtree is refined
    from ``start_level`` to ``levels``, ``step`` levels at a time; without
    ``levels``, the depth follows the largest line (about one segment per finest
    cell)."""
    ext = segments.groupBy("pair_id").agg(
        F.least(F.min("x1"), F.min("x2")).alias("ox"), F.least(F.min("y1"), F.min("y2")).alias("oy"),
        F.greatest(F.max("x1"), F.max("x2")).alias("mxx"),
        F.greatest(F.max("y1"), F.max("y2")).alias("mxy"))
    ext = ext.select("pair_id", "ox", "oy", (F.greatest(F.col("mxx") - F.col("ox"), F.col("mxy") - F.col("oy"))
                                             * F.lit(1.000001) + F.lit(1e-6)).alias("ext"))
    segs = write_and_reload(
        segments.join(ext, "pair_id").withColumn("mx", (F.col("x1") + F.col("x2")) / 2)
        .withColumn("my", (F.col("y1") + F.col("y2")) / 2), f"{scratch}/segments")
    if levels is None:
        most = segs.groupBy("pair_id", "side").count().agg(F.max("count")).first()[0] or 1
        levels = max(1, min(20, math.ceil(math.log2(math.sqrt(most))) + 2))

    survivors = None
    first_level = min(start_level, levels)
    steps = list(range(first_level, levels + 1, step))
    if steps[-1] != levels:
        steps.append(levels)
    prev = None
    for level in steps:
        cells = _cells(segs, level)
        a, b = _side(cells, "a", "a"), _side(cells, "b", "b")
        if survivors is None:
            # Every cell pair of the first level: at most 4^level x 4^level per pair.
            cand = a.join(b, a["a_pair"] == b["b_pair"]).withColumn("bound", F.lit(None).cast("double"))
        else:
            k = 2 ** (level - prev)
            cand = survivors.join(a, (survivors["pair_id"] == a["a_pair"])
                                  & (F.floor(a["a_cx"] / k) == survivors["pa_cx"])
                                  & (F.floor(a["a_cy"] / k) == survivors["pa_cy"]))
            cand = cand.join(b, (cand["pair_id"] == b["b_pair"])
                             & (F.floor(b["b_cx"] / k) == cand["pb_cx"])
                             & (F.floor(b["b_cy"] / k) == cand["pb_cy"]))
            cand = cand.drop("pair_id", "pa_cx", "pa_cy", "pb_cx", "pb_cy")
        cand = (cand.withColumnRenamed("a_pair", "pair_id").drop("b_pair")
                .withColumn("lb", _box_gap("a", "b"))
                .withColumn("ub", F.sqrt(F.pow(F.col("a_rep.x1") - F.col("b_rep.x1"), 2)
                                         + F.pow(F.col("a_rep.y1") - F.col("b_rep.y1"), 2))))
        # The best upper bound per pair is a map-side combined minimum, then joined back.
        best = cand.groupBy("pair_id").agg(F.least(F.min("ub"), F.min("bound")).alias("_best"))
        cand = cand.join(best, "pair_id").withColumn("bound", F.col("_best")).drop("_best")
        survivors = write_and_reload(
            cand.where(F.col("lb") <= F.col("bound")).select(
                "pair_id", F.col("a_cx").alias("pa_cx"), F.col("a_cy").alias("pa_cy"),
                F.col("b_cx").alias("pb_cx"), F.col("b_cy").alias("pb_cy"), "bound"),
            f"{scratch}/survivors_{level}")
        prev = level
    survivors = survivors.drop("bound")

    final_scale = F.pow(F.lit(2.0), F.lit(levels)) / F.col("ext")
    top = F.pow(F.lit(2), F.lit(levels)) - 1
    placed = (segs.withColumn("cx", F.least(F.floor((F.col("mx") - F.col("ox")) * final_scale), top).cast("bigint"))
              .withColumn("cy", F.least(F.floor((F.col("my") - F.col("oy")) * final_scale), top).cast("bigint")))
    sa = placed.where(F.col("side") == "a").select("pair_id", F.col("cx").alias("pa_cx"), F.col("cy").alias("pa_cy"),
                                                   *[F.col(c).alias(f"a{c}") for c in ("x1", "y1", "x2", "y2")])
    sb = placed.where(F.col("side") == "b").select("pair_id", F.col("cx").alias("pb_cx"), F.col("cy").alias("pb_cy"),
                                                   *[F.col(c).alias(f"b{c}") for c in ("x1", "y1", "x2", "y2")])
    pairs = survivors.join(sa, ["pair_id", "pa_cx", "pa_cy"]).join(sb, ["pair_id", "pb_cx", "pb_cy"])
    d = segment_distance(*[F.col(f"{side}{c}") for side in ("a", "b") for c in ("x1", "y1", "x2", "y2")])
    return pairs.groupBy("pair_id").agg(F.min(d).alias("distance"))
