"""Load jobs: files in place to typed tables, with validation, all-or-nothing loads,
per-file audits, incremental loads of new files only, and truncate-and-reload.

Target tables are Parquet folders. Appends add files; a load that must replace a
table writes a new folder (Parquet files are never changed in place)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.sources.delimited import (read_by_header, read_csv, read_csv_strings, read_lines_skipping,
                                     read_records, split_fields, validate, with_record_status)
from cairn.sources.files import file_batches, list_files
from cairn.sources.logfiles import TYPED_COLUMNS, parse_log_files, read_log_files
from cairn.tables import path_exists


def append(df: DataFrame, target: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``target`` and return the whole table."""
    df.write.mode("append").parquet(target)
    return df.sparkSession.read.parquet(target)


def load_dialects(spark: SparkSession, sources: list[tuple[str, str, str, bool]], schema: StructType,
                  target: str) -> DataFrame:
    """Load each ``(dialect, path, separator, has_header)`` source by column position
    with one declared schema and append it, tagged with its dialect, to ``target``."""
    for dialect, path, sep, header in sources:
        rows = read_csv(spark, path, schema, sep=sep, header=header)
        rows.select(F.lit(dialect).alias("dialect"), *schema.fieldNames()).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def load_skipping_title_lines(spark: SparkSession, path: str, skip: int, sep: str,
                              positions: list[tuple[str, int, str]], target: str) -> DataFrame:
    """Skip ``skip`` title lines in every file, split fields by ``sep`` and load field
    ``pos`` (1-based, as it sits in the file) into each ``(column, pos, type)``;
    numbers are read with surrounding spaces ignored."""
    lines = read_lines_skipping(spark, path, skip).where(F.col("value") != "")
    n = max(p for _, p, _ in positions)
    fields = split_fields(F.col("value"), sep, n)
    cols = []
    for name, pos, typ in positions:
        f = fields[pos - 1]
        cols.append((F.trim(f).cast(typ) if typ != "string" else f).alias(name))
    return append(lines.select(*cols), target)


def truck_records_view(spark: SparkSession, path: str, view: str) -> DataFrame:
    """A temporary view over '^'-terminated, '='-separated truck records that cleans
    them on every read: ``truck_id`` (number), ``make``, ``model``."""
    rec = read_records(spark, path, "^", "=", ["truck_id", "make", "model"])
    rec.select(F.col("truck_id").cast("bigint").alias("truck_id"), "make", "model").createOrReplaceTempView(view)
    return spark.table(view)


def validate_files(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Dry run: every bad record of the comma files at ``path`` with column, value and
    reason. Nothing is written."""
    raw = read_csv_strings(spark, path, [n for n, _ in columns])
    return validate(raw, columns).select("record_key", "column_name", "value", "reason")


def load_all_or_nothing(spark: SparkSession, path: str, columns: list[tuple[str, str]], target: str) -> dict:
    """Load the comma files at ``path`` into ``target`` only if every record is good;
    one bad record cancels the load. Source files are never moved or removed.
    Returns ``status``, ``rows_loaded`` and ``target_rows``."""
    raw = read_csv_strings(spark, path, [n for n, _ in columns])
    if not validate(raw, columns).isEmpty():
        return {"status": "ABORTED", "rows_loaded": 0, "target_rows": spark.read.parquet(target).count()}
    typed = with_record_status(raw, columns).drop("_file", "_bad")
    typed.write.mode("append").parquet(target)
    loaded = typed.count()
    return {"status": "LOADED", "rows_loaded": loaded, "target_rows": spark.read.parquet(target).count()}


def load_with_audit(spark: SparkSession, path: str, columns: list[tuple[str, str]], target: str,
                    history: str) -> DataFrame:
    """Load good records, skip bad ones, and append one audit row per file to the load
    history: ``file_name, row_count, error_count, status, last_load_time``. The
    rows are staged once, so good rows and counts come from one scan."""
    raw = read_csv_strings(spark, path, [n for n, _ in columns])
    staged_path = f"{target}/_staging"
    with_record_status(raw, columns).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.where(~F.col("_bad")).drop("_file", "_bad").write.mode("append").parquet(f"{target}/data")
    audit = staged.groupBy(F.col("_file").alias("file_name")).agg(
        F.count_if(~F.col("_bad")).alias("row_count"), F.count_if("_bad").alias("error_count"))
    status = (F.when(F.col("error_count") == 0, "LOADED").when(F.col("row_count") == 0, "LOAD_FAILED")
              .otherwise("PARTIALLY_LOADED"))
    audit.select("file_name", "row_count", "error_count", status.alias("status"),
                 F.current_timestamp().alias("last_load_time")).write.mode("append").parquet(history)
    return spark.read.parquet(history)


def load_by_header(spark: SparkSession, path: str, columns: list[tuple[str, str]], target: str) -> DataFrame:
    """Load comma files whose header names the columns in a per-file order."""
    return append(read_by_header(spark, path, columns), target)


def load_tables(spark: SparkSession, sources: dict[str, tuple[str, StructType]], target_root: str) -> DataFrame:
    """Bulk-load several tables from comma files with one header line (quoted fields
    may hold line breaks) by column position with each table's declared schema, one
    typed Parquet table per name under ``target_root``. Returns rows loaded per table."""
    counts = []
    for name, (path, schema) in sources.items():
        out = f"{target_root}/{name}"
        read_csv(spark, path, schema, header=True, multi_line=True).write.mode("overwrite").parquet(out)
        counts.append(spark.read.parquet(out).agg(F.count(F.lit(1)).alias("rows_loaded"))
                      .select(F.lit(name).alias("table_name"), "rows_loaded"))
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def load_prefix(spark: SparkSession, prefix: str, schema: StructType, target: str) -> DataFrame:
    """Append every comma file under ``prefix`` (nested folders included, codec chosen
    per file by its extension) to ``target``."""
    return append(read_csv(spark, prefix, schema, header=True, recursive=True), target)


def load_csv_documents(spark: SparkSession, path: str, schema: StructType, doc_column: str,
                       target: str) -> DataFrame:
    """Load comma files whose ``doc_column`` holds JSON text; the column is stored as a
    parsed document (NULL stays NULL)."""
    rows = read_csv(spark, path, schema, header=True)
    return append(rows.withColumn(doc_column, F.parse_json(F.col(doc_column))), target)


# ------------------------------------------------------------- log file loads

def write_logs(files: DataFrame, typed: str, rejected: str, mode: str, **more: Column) -> None:
    """Write the rows of log files (``log_file_name``, ``text``) and the files rejected, both with the columns ``more``."""
    files = files.persist()  # Read once for both tables.
    for table, path in zip(parse_log_files(files), (typed, rejected)):
        table.withColumns(more).write.mode(mode).partitionBy(*more).parquet(path)
    files.unpersist()


def load_log_files(spark: SparkSession, folder: str, typed: str, rejected: str,
                   paths: list[str] | None = None) -> DataFrame:
    """Load log files (all under ``folder``, or only ``paths``) into the typed table,
    one row per array element, and record rejected files with a reason. Large folders are
    loaded in batches of files."""
    for batch in [paths] if paths else file_batches(spark, folder):
        write_logs(read_log_files(spark, folder, batch), typed, rejected, "append")
    return spark.read.parquet(typed).select(*TYPED_COLUMNS)


def loads_so_far(spark: SparkSession, loaded: str) -> tuple[int, int]:
    """Numbers of the first load since the table was last emptied and of the next one, from the list of loaded files."""
    if not path_exists(spark, loaded):
        return 0, 0
    first, last = spark.read.parquet(loaded).agg(F.min("load"), F.max("load")).first()
    return (0, 0) if last is None else (first, last + 1)


def stream_progress(spark: SparkSession, loaded: str, checkpoints: str) -> str:
    """Checkpoint folder for a stream over the table whose loaded files are listed at ``loaded``.

    It is a new one after the table was emptied and reloaded, so the stream starts anew."""
    return f"{checkpoints}/since-load-{loads_so_far(spark, loaded)[0]}"


def load_new_log_files(spark: SparkSession, folder: str, typed: str, rejected: str, loaded: str) -> DataFrame:
    """Incremental load: only files whose name is not in the loaded-file list at
    ``loaded`` are taken; their names are then added to it (rejected ones too, so each
    is reported once per first sight). A run with no new files adds nothing.

    Large folders are loaded in batches of files; one without new files is not read. Each
    load of a batch has a number and writes to a folder of its own. One that stopped before
    its files were listed has its number taken by the next, which writes over what it left."""
    load = loads_so_far(spark, loaded)[1]
    for batch in file_batches(spark, folder):
        new = list_files(spark, folder, paths=batch).select(F.col("relative_path").alias("log_file_name"))
        if path_exists(spark, loaded):
            new = new.join(spark.read.parquet(loaded), "log_file_name", "left_anti")
        new = new.persist()
        if not new.isEmpty():
            files = read_log_files(spark, folder, batch).join(new, "log_file_name", "left_semi")
            write_logs(files, f"{typed}/load={load}", f"{rejected}/load={load}", "overwrite")
            _list_loaded(new, load).write.mode("append").parquet(loaded)
            load += 1
        new.unpersist()
    return spark.read.parquet(typed).select(*TYPED_COLUMNS)


def _list_loaded(names: DataFrame, load: int) -> DataFrame:
    return names.select("log_file_name", F.current_timestamp().alias("loaded_at"), F.lit(load).cast("bigint").alias("load"))


def truncate_and_reload(spark: SparkSession, folder: str, typed: str, rejected: str,
                        loaded: str | None = None) -> DataFrame:
    """Empty the typed table and load every file again, forgetting earlier loads: the
    table is rewritten from the files alone, so no earlier row survives. The list of
    loaded files at ``loaded``, if given, is rewritten to match once the rows are there, so the
    next incremental load goes on from here, and :func:`stream_progress` gives streams over
    the table a new checkpoint. If the reload is interrupted, it has to be run again."""
    load = loads_so_far(spark, loaded)[1] if loaded else 0
    batches = list(file_batches(spark, folder))
    for number, batch in enumerate(batches):
        write_logs(read_log_files(spark, folder, batch), typed, rejected, "append" if number else "overwrite", load=F.lit(load))
    for number, batch in enumerate(batches if loaded else []):
        names = list_files(spark, folder, paths=batch).select(F.col("relative_path").alias("log_file_name"))
        _list_loaded(names, load).write.mode("append" if number else "overwrite").parquet(loaded)
    return spark.read.parquet(typed).select(*TYPED_COLUMNS)
