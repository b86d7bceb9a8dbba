"""Tables defined over folders of files that stay in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_table(spark: SparkSession, name: str, folder: str, fmt: str = "parquet") -> DataFrame:
    """Register table ``name`` over ``folder`` without copying files; partition
    folders (``key=value``) become columns."""
    spark.catalog.createTable(name, path=folder, source=fmt)
    if spark.table(name).columns and _partitioned(spark, name):
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def _partitioned(spark: SparkSession, name: str) -> bool:
    try:
        return any(c.isPartition for c in spark.catalog.listColumns(name))
    except Exception:
        return False


def refresh(spark: SparkSession, name: str) -> DataFrame:
    """See files added to the table's folder since it was defined or last refreshed."""
    if _partitioned(spark, name):
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return spark.table(name)
