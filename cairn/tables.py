"""Table access and scratch locations.

Tables are Parquet files named ``<root>/<name>.parquet``. Jobs that must persist a
result write under the shared folder the session names in ``spark.checkpoint.dir``,
so every executor (and a restarted driver) can read it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    ``spread=True`` is for CPU-heavy row work (document parsing): when the files
    offer fewer splits than the cluster has cores (a small file with one row group),
    rows are dealt round-robin over all cores first. Large inputs already have more
    splits than cores and are left as they are."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Jobs never
    fall back to a machine-local temporary folder: on a cluster that would lose data
    when an executor goes away.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return base.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared dir for one job output."""
    return f"{shared_dir(spark)}/cairn/{name}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite",
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a reader over the written files.

    Writing cuts the lineage: downstream work reads stored files, so a lost executor
    recomputes from them instead of replaying the whole plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
