"""Continuous loyalty upserts: change files arriving in a folder are reduced, per
micro-batch, to each member's latest change, written to a folder named after the
batch id (a replayed batch overwrites its own output). The member table is the base
table with the latest change of every member over all batches applied; because the
latest change is a maximum by ``(changed_at, change_id)``, late and repeated changes
never override newer state and deletes stay in force. A batch costs work in
proportion to its own changes, not to the size of the member table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cairn.operators.changes import STATE_COLUMNS, apply_last, last_changes
from cairn.streaming.common import ANY_AGE, batch_versions, run_available
from cairn.tables import write_and_reload


def upsert_changes(spark: SparkSession, changes_folder: str, schema: StructType, latest: str, checkpoint: str,
                   every: str | None = None):
    """Record the latest change per member of every change file arriving in
    ``changes_folder`` under ``latest`` (restartable from ``checkpoint``)."""
    stream = spark.readStream.options(**ANY_AGE).schema(schema).parquet(changes_folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        last_changes(batch).write.mode("overwrite").parquet(f"{latest}/batch={batch_id}")

    return run_available(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), every)


def members(spark: SparkSession, base: DataFrame, latest: str) -> DataFrame:
    """Current members: ``base`` with every recorded latest change applied."""
    if not batch_versions(spark, latest, "batch"):
        return apply_last(base, spark.createDataFrame([], _LAST_SCHEMA))
    return apply_last(base, spark.read.parquet(latest).drop("batch"))


def write_members(spark: SparkSession, base: DataFrame, latest: str, out: str) -> DataFrame:
    """Write the current member table to ``out`` and return it as stored."""
    return write_and_reload(members(spark, base, latest).select(*STATE_COLUMNS), out)


_LAST_SCHEMA = ("customer_id bigint, _at timestamp_ntz, _id bigint, _op string, first_name string, "
                "last_name string, city string, country string, e_mail string, phone_number string, "
                "favourite_brand string")
