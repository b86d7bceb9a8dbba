"""Loyalty members: apply the change feed, read members as of a time or just before
a change, and take independent snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.changes import TRACKED, apply_changes
from cairn.operators.sequence import with_next, with_number
from cairn.tables import new_location, read_table, write_and_reload

DEFAULT_AS_OF = dt.datetime(2024, 7, 1)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "customer_loyalty"), read_table(spark, root, "loyalty_changes")


def loyalty_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current members after the whole change feed, written as a new table version.
    Applying the same feed again yields the same state."""
    base, changes = _inputs(spark, root)
    return write_and_reload(apply_changes(base, changes), out or new_location(spark, "members"))


def members_as_of(base: DataFrame, changes: DataFrame, as_of: dt.datetime | None = None,
                  offset_seconds: int | None = None) -> DataFrame:
    """Members as they stood at ``as_of`` (changes with ``changed_at <= as_of`` apply),
    or ``offset_seconds`` back from the latest change."""
    if offset_seconds is not None:
        latest = changes.agg(F.max("changed_at")).first()[0]
        as_of = latest - dt.timedelta(seconds=offset_seconds)
    as_of = as_of or DEFAULT_AS_OF
    return apply_changes(base, changes, F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz"))


def loyalty_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  offset_seconds: int | None = None) -> DataFrame:
    """Members as they stood at a given time."""
    base, changes = _inputs(spark, root)
    return members_as_of(base, changes, as_of, offset_seconds)


def members_before_change(base: DataFrame, changes: DataFrame, change_id: int) -> DataFrame:
    """Members just before change ``change_id`` took effect: only changes ordered
    strictly before it by ``(changed_at, change_id)`` apply. The change's time is one
    scalar, read first, so the cut is a literal filter the scan can use."""
    row = changes.where(F.col("change_id") == F.lit(change_id)).agg(F.min("changed_at")).first()
    if row is None or row[0] is None:
        raise ValueError(f"change {change_id} does not exist")
    at = F.lit(row[0]).cast("timestamp_ntz")
    before = (F.col("changed_at") < at) | ((F.col("changed_at") == at) & (F.col("change_id") < F.lit(change_id)))
    return apply_changes(base, changes, before)


def default_change_id(changes: DataFrame, at: dt.datetime = DEFAULT_AS_OF) -> int:
    """The first change (lowest id) taking effect at or after ``at``."""
    return int(changes.where(F.col("changed_at") >= F.lit(at).cast("timestamp_ntz"))
               .agg(F.min("change_id")).first()[0])


def loyalty_before_change(spark: SparkSession, root: str, change_id: int | None = None) -> DataFrame:
    """Members as they stood just before one given change (default: the first change
    taking effect on or after 2024-07-01)."""
    base, changes = _inputs(spark, root)
    if change_id is None:
        change_id = default_change_id(changes)
    return members_before_change(base, changes, change_id)


def loyalty_snapshot(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     out: str | None = None) -> DataFrame:
    """Independent copy of the members as of a time, written to its own location, so
    later changes to the source or the copy do not affect the other."""
    base, changes = _inputs(spark, root)
    return write_and_reload(members_as_of(base, changes, as_of), out or new_location(spark, "members_snapshot"))


def member_periods(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Longest spans of time in which a member was present with the same profile.

    Changes of one moment take effect together, so only the last of them counts. Every member
    starts with the state before all changes, present or not, and a span begins wherever a
    state differs from the one before it."""
    present = lambda c: F.struct(F.lit(True).alias("present"), *[F.col(t) for t in TRACKED])
    last = F.max(F.struct("change_id", "op", *TRACKED)).alias("c")
    moments = changes.groupBy("customer_id", F.col("changed_at").alias("at")).agg(last).select("customer_id", "at", "c.*")
    moments = moments.select("customer_id", "at", F.when(F.col("op") != "D", present("c")).alias("state"))
    first = (changes.select("customer_id").distinct().join(base.select("customer_id", present("b").alias("state")), "customer_id", "full")
             .select("customer_id", F.lit(None).cast("timestamp_ntz").alias("at"), "state"))
    order = dict(keys=["customer_id"], order=["at"], chunk=F.coalesce(F.to_date("at"), F.lit("0001-01-01").cast("date")))
    states = with_next(first.unionByName(moments), values=["at", "state"], **order)
    begun = states.where(F.col("has_next") & ~F.col("state").eqNullSafe(F.col("next_state"))).select(
        "customer_id", F.col("next_at").alias("at"), F.col("next_state").alias("state"))
    spans = with_next(states.where("at IS NULL").select("customer_id", "at", "state").unionByName(begun), values=["at"], **order)
    return (with_number(spans.where("state IS NOT NULL"), name="period_no", **order)
            .select("customer_id", "period_no", F.col("at").alias("valid_from"), F.col("next_at").alias("valid_to"), *[f"state.{t}" for t in TRACKED]))


def loyalty_member_periods(spark: SparkSession, root: str) -> DataFrame:
    """Profile history of every member as validity periods, for joining facts to the profile of their time."""
    return member_periods(*_inputs(spark, root))


# ----------------------------------------------------- reference SQL (DuckDB)

_STATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM loyalty_changes WHERE {cond}),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c)
  WHERE rn = 1)
SELECT coalesce(l.customer_id, b.customer_id) AS customer_id,
       CASE WHEN l.change_id IS NULL THEN b.first_name ELSE l.first_name END AS first_name,
       CASE WHEN l.change_id IS NULL THEN b.last_name ELSE l.last_name END AS last_name,
       CASE WHEN l.change_id IS NULL THEN b.city ELSE l.city END AS city,
       CASE WHEN l.change_id IS NULL THEN b.country ELSE l.country END AS country,
       CASE WHEN l.change_id IS NULL THEN b.e_mail ELSE l.e_mail END AS e_mail,
       CASE WHEN l.change_id IS NULL THEN b.phone_number ELSE l.phone_number END AS phone_number,
       CASE WHEN l.change_id IS NULL THEN b.favourite_brand ELSE l.favourite_brand END AS favourite_brand,
       l.change_id AS last_change_id
FROM customer_loyalty b FULL JOIN last l ON b.customer_id = l.customer_id
WHERE l.change_id IS NULL OR l.op <> 'D'
"""

LOYALTY_UPSERT_SQL = _STATE_SQL.format(cond="true")
LOYALTY_AS_OF_SQL = _STATE_SQL.format(cond="changed_at <= TIMESTAMP '2024-07-01 00:00:00'")
LOYALTY_SNAPSHOT_SQL = LOYALTY_AS_OF_SQL

LOYALTY_BEFORE_CHANGE_SQL = _STATE_SQL.format(cond="""
  (changed_at, change_id) < (SELECT (changed_at, change_id) FROM loyalty_changes WHERE change_id =
     (SELECT min(change_id) FROM loyalty_changes WHERE changed_at >= TIMESTAMP '2024-07-01 00:00:00') LIMIT 1)""")

LOYALTY_MEMBER_PERIODS_SQL = """
WITH c AS (SELECT * FROM loyalty_changes QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1),
s AS (SELECT customer_id, CAST(NULL AS TIMESTAMP) AS since, row(first_name, last_name, city, country, e_mail, phone_number, favourite_brand) AS p FROM customer_loyalty
      UNION ALL SELECT DISTINCT customer_id, NULL, NULL FROM c WHERE customer_id NOT IN (SELECT customer_id FROM customer_loyalty)
      UNION ALL SELECT customer_id, changed_at, CASE WHEN op <> 'D' THEN row(first_name, last_name, city, country, e_mail, phone_number, favourite_brand) END FROM c),
b AS (SELECT * FROM s QUALIFY since IS NULL OR p::VARCHAR IS DISTINCT FROM (lag(p) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST))::VARCHAR),
e AS (SELECT *, lead(since) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST) AS valid_to FROM b)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST) AS period_no, since AS valid_from, valid_to,
       p[1] AS first_name, p[2] AS last_name, p[3] AS city, p[4] AS country, p[5] AS e_mail, p[6] AS phone_number, p[7] AS favourite_brand
FROM e WHERE p IS NOT NULL
"""
