"""Member state from a base table plus a change feed.

Rule: the base table is the state before the feed. Changes (exact repeats once) apply
in order of ``changed_at`` then ``change_id``; ``I`` or ``U`` sets every tracked
column to the change's values (NULLs included), creating the member if absent; ``D``
removes the member. Because an insert or update overwrites every tracked column,
the state of a member after any prefix of the feed is decided by the last applied
change alone, so the state is one aggregation (the max of a struct ordered by
``(changed_at, change_id)``, which Spark combines map-side) and one outer join with
the base table. There is no per-member replay and no unbounded group. The "latest change wins"
rule is a maximum, so it can be taken per batch and again over the batches: late
or repeated changes never override newer ones, whatever order batches arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRACKED = ["first_name", "last_name", "city", "country", "e_mail", "phone_number", "favourite_brand"]
STATE_COLUMNS = ["customer_id", *TRACKED, "last_change_id"]


def last_changes(changes: DataFrame, applies: Column | None = None, key: str = "customer_id", tracked: list[str] = TRACKED) -> DataFrame:
    """Per member (or other ``key``), the last applied change as columns ``_at``, ``_id``, ``_op`` and the
    tracked values. ``applies`` limits which changes count (for point-in-time reads); as
    nothing stands between it and the table, it reaches the scan. Repeated rows do not
    change a maximum."""
    c = changes if applies is None else changes.where(applies)
    last = F.max(F.struct(F.col("changed_at").alias("_at"), F.col("change_id").alias("_id"),
                          F.col("op").alias("_op"), *[F.col(t) for t in tracked]))
    return c.groupBy(key).agg(last.alias("_c")).select(key, "_c.*")


def apply_last(base: DataFrame, last: DataFrame, key: str = "customer_id", tracked: list[str] = TRACKED) -> DataFrame:
    """Members after applying per-member last changes (as from :func:`last_changes`,
    possibly several rows per member from separate batches: the latest by
    ``(changed_at, change_id)`` wins) to the base table."""
    top = F.max(F.struct("_at", "_id", "_op", *tracked))
    last = last.groupBy(key).agg(top.alias("_c")).select(key, "_c.*")
    b = base.select(key, *[F.col(t).alias(f"_b_{t}") for t in tracked])
    j = b.join(last, key, "full")
    changed = F.col("_id").isNotNull()
    kept = j.where(~changed | (F.col("_op") != "D"))
    return kept.select(key,
                       *[F.when(changed, F.col(t)).otherwise(F.col(f"_b_{t}")).alias(t) for t in tracked],
                       F.col("_id").alias("last_change_id"))


def apply_changes(base: DataFrame, changes: DataFrame, applies: Column | None = None, key: str = "customer_id",
                  tracked: list[str] = TRACKED) -> DataFrame:
    """Members present after the applied changes, with ``last_change_id`` (NULL when no
    change touched the member)."""
    return apply_last(base, last_changes(changes, applies, key, tracked), key, tracked)
