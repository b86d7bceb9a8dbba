"""Order-dependent operators that stay distributed when one key is huge.

``with_next`` is ``lead()`` over ``partitionBy(keys).orderBy(order)`` without putting a
huge key in one task: the rows of a key with many are cut into chunks by a column that never
decreases along the order (an hour number, a point-sequence block), ``lead`` runs per
(key, chunk), and the last row of each chunk takes the first row of the next
non-empty chunk of the same key from a small per-chunk summary. Other keys stay whole and need no summary.

``global_row_number`` numbers all rows of a table in one total order without a
single-partition window: rows are ranked within buckets of a monotone bucket column,
and each bucket's offset is the running count of the bucket summary, which has one
row per bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.tables import new_location, write_and_reload

#: Most rows of a key that are ordered together, in one task.
WHOLE_KEY_ROWS = 100_000


def with_next(df: DataFrame, keys: list[str], order: list[str], values: list[str],
              chunk: Column, prefix: str = "next_", materialize: bool = True,
              whole: int = WHOLE_KEY_ROWS) -> DataFrame:
    """Add ``<prefix><v>`` for each ``v`` in ``values`` (its value on the following row
    of the same key in ``order``) and ``has_next`` (false on the key's last row).

    ``chunk`` must be non-decreasing along ``order`` within a key (for example the
    hour of the first order column). Rows tying on every order column keep an
    arbitrary relative order, as ``lead`` does. Only keys of more than ``whole`` rows are cut.

    With ``materialize`` the input is first written to the shared folder, so the
    branches (rows, keys to cut and per-chunk heads) read stored rows instead of recomputing the
    input plan.
    """
    ck = "_chunk"
    base = df.withColumn(ck, chunk)
    if materialize:
        base = write_and_reload(base, new_location(df.sparkSession, "next_in_group"))
    # Few rows: one for every ``whole`` rows of the input at most.
    cut = F.broadcast(base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > whole))
    vals = F.struct(*[F.col(v).alias(v) for v in values])
    w = Window.partitionBy(*keys, ck).orderBy(*order)
    out = (base.join(cut, keys, "left").withColumn(ck, F.when(F.col("_n").isNotNull(), F.col(ck))).drop("_n")
           .withColumn("_lead", F.lead(vals).over(w)))

    head = F.min(F.struct(F.struct(*[F.col(c) for c in order]).alias("o"), vals.alias("v")))
    heads = base.join(cut, keys).groupBy(*keys, ck).agg(head.alias("_head"))
    wk = Window.partitionBy(*keys).orderBy(ck)
    nxt = heads.select(*keys, ck, F.lead(F.col("_head.v")).over(wk).alias("_next_head"))

    out = (out.join(nxt, on=[*keys, ck], how="left")
           .withColumn("_next", F.coalesce(F.col("_lead"), F.col("_next_head"))))
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_next.{v}"))
    return out.withColumn("has_next", F.col("_next").isNotNull()).drop(ck, "_lead", "_next_head", "_next")


def with_number(df: DataFrame, keys: list[str], order: list[str], chunk: Column, name: str) -> DataFrame:
    """Add ``name``: the row's position, from 1, among those of its key in ``order``.

    ``chunk`` is as for :func:`with_next`: rows are numbered within chunks, and each chunk
    starts after the rows of the earlier ones."""
    base = df.withColumn("_chunk", chunk)
    counts = base.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(*order)) + F.col("_before")
    return base.join(offsets, [*keys, "_chunk"]).withColumn(name, number.cast("bigint")).drop("_chunk", "_before")


def global_row_number(df: DataFrame, order: list[Column], bucket: Column, name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    ``bucket`` must be non-decreasing along ``order``; it should be fine enough that no
    bucket is too large for one task and coarse enough that the bucket summary (one
    row per bucket) is small.
    """
    bk = "_bucket"
    base = df.withColumn(bk, bucket)
    counts = base.groupBy(bk).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(bk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bk, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(bk).orderBy(*order)
    ranked = base.withColumn("_rn", F.row_number().over(within))
    return (ranked.join(offsets, on=bk, how="inner")
            .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop(bk, "_rn", "_offset"))


def with_quantile_bucket(df: DataFrame, value: str, name: str, buckets: int = 256,
                         error: float = 0.001) -> DataFrame:
    """Add ``name``: a bucket number for ``value`` (numeric, non-decreasing along the
    wanted order) from approximate quantiles, so buckets hold about equal row counts
    however the values cluster. Only the bucket boundaries travel to the driver;
    rows are placed by binary search (``Bucketizer``)."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(float(b) for b in df.approxQuantile(value, probs, error) if b is not None))
    if not bounds:
        return df.withColumn(name, F.lit(0).cast("bigint"))
    splits = [float("-inf"), *bounds, float("inf")]
    b = Bucketizer(splits=splits, inputCol=value, outputCol=name, handleInvalid="keep")
    return b.transform(df).withColumn(name, F.col(name).cast("bigint"))
