"""Tables that a session knows by name and that change while they are in use.

Names are passed as parameters of SQL statements, never pasted into their text. A column
can be added with a default: rows stored before read as the default without being written
anew, and so do later rows that leave the column out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.tables import new_location


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The table of that name as it is now."""
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": table})


def save_table(rows: DataFrame, table: str) -> DataFrame:
    """Save ``rows`` under a name, in place of any table that had it, with files in the shared folder."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").option("path", new_location(spark, table.replace("`", "").replace(".", "-"))).saveAsTable(table)
    return read_stored(spark, table)


def add_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> None:
    """Add columns, each given as its name with type and, where wanted, default: ``{"filled": "BOOLEAN DEFAULT false"}``."""
    listed = ", ".join(f"`{name.replace('`', '``')}` {definition}" for name, definition in columns.items())
    spark.sql(f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({listed})", args={"name": table})


def append_rows(rows: DataFrame, table: str) -> None:
    """Append ``rows`` by column name. Columns of the table that they lack take their defaults, or NULL without one."""
    listed = ", ".join(f"`{name.replace('`', '``')}`" for name in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO IDENTIFIER(:name) ({listed}) SELECT {listed} FROM {{rows}}", args={"name": table}, rows=rows)


def append_without_nulls(rows: DataFrame, table: str, column: str) -> None:
    """Append ``rows``, leaving ``column`` out where it is NULL, so that those take its default."""
    append_rows(rows.where(F.col(column).isNotNull()), table)
    append_rows(rows.where(F.col(column).isNull()).drop(column), table)
