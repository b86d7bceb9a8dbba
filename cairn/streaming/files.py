"""Continuous loading of delimited files: each arriving file name is loaded once with
the table's declared types into a Parquet table (file sink, exactly once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cairn.sources.delimited import CSV_OPTIONS
from cairn.streaming.common import ANY_AGE, run_available


def ingest_csv(spark: SparkSession, folder: str, schema: StructType, target: str, checkpoint: str,
               header: bool = True, every: str | None = None):
    """Load new comma files from ``folder`` into ``target``. A file already seen (same
    name, even if delivered again) is not read again."""
    stream = (spark.readStream.options(**CSV_OPTIONS, **ANY_AGE).schema(schema).option("header", str(header).lower())
              .csv(folder))
    return run_available(stream.writeStream.format("parquet").option("path", target)
                         .option("checkpointLocation", checkpoint), every)


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The table written by ``ingest_csv`` (only committed files, via the sink log)."""
    return spark.read.parquet(target)
