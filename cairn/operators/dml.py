"""Row changes with SQL semantics, as transforms from an old table to a new one.

Parquet files are never changed in place: the result is written as a new version.
``delete_rows`` keeps rows whose condition is NULL (SQL deletes only rows where the
condition is true); ``update_rows`` casts each new value to the column's type, as an
UPDATE into a typed column does (rounding fractions for integer columns); ``add_column`` fills old rows with the default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE FROM t WHERE where``: drop rows where the condition is true."""
    return df.where(~F.coalesce(where, F.lit(False)))


def update_rows(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = expr [WHERE where]`` in one projection; every new value is
    cast to its column's type, fractions into integer columns rounded half away from
    zero rather than truncated."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        if name in assignments:
            value_in = assignments[name]
            if isinstance(types[name], IntegralType):
                value_in = F.round(value_in)
            new = value_in.cast(types[name])
            value = new if where is None else F.when(F.coalesce(where, F.lit(False)), new).otherwise(F.col(name))
            cols.append(value.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def add_column(df: DataFrame, name: str, data_type: str, default=None) -> DataFrame:
    """``ALTER TABLE ADD COLUMN name type [DEFAULT default]``: existing rows get the
    default (NULL without one)."""
    return df.withColumn(name, F.lit(default).cast(data_type))


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO t SELECT ...``: append rows by column name, repeats kept; columns
    the new rows lack are NULL."""
    return df.unionByName(rows, allowMissingColumns=True)
