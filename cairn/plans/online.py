"""Who is online: game sessions from login and logout events, and gamers per hour.

A session adds one gamer at its login and takes one away at its logout. The balance is
swept hour by hour: inside an hour, changes are added up in time order; what earlier hours
leave over comes from one row per hour. So no window holds more than the moments of an
hour, however many gamers there are, and long sessions are not repeated for each hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.clock import hour_chunk_of
from cairn.functions.documents import typed_log_values, with_log_fields
from cairn.operators.sequence import with_next
from cairn.tables import new_location, read_table, write_and_reload


def hour_start(hour: Column) -> Column:
    """The ``timestamp_ntz`` at which an hour, counted from 1970, begins."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour.cast("int"))


def gamer_sessions(game_logs: DataFrame) -> DataFrame:
    """``(gamer, login, logout)``: from each login to the gamer's next event, if that is a logout.

    Logins and logouts at the same moment are one moment: it ends the session before it and
    begins the next. Events that repeat count once; those without gamer or readable time are left out."""
    when, event, gamer, _ = typed_log_values()
    events = (with_log_fields(game_logs, "raw_log", []).select(when.alias("at"), event.alias("event"), gamer.alias("gamer"))
              .where("at IS NOT NULL AND gamer IS NOT NULL AND event IN ('login', 'logout')"))
    moments = events.groupBy("gamer", "at").agg(F.bool_or(F.col("event") == "login").alias("login"), F.bool_or(F.col("event") == "logout").alias("logout"))
    followed = with_next(moments, ["gamer"], ["at"], ["at", "logout"], chunk=hour_chunk_of("at"))
    return followed.where("login AND next_logout").select("gamer", F.col("at").alias("login"), F.col("next_at").alias("logout"))


def balance_by_hour(sessions: DataFrame) -> DataFrame:
    """For each hour with a login or logout: the ``change`` in gamers online, the highest
    balance in it relative to its beginning, ``highest``, and ``started`` sessions."""
    change = lambda at, by, started: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"), F.lit(started).alias("started"))
    changes = sessions.select(F.inline(F.array(change("login", 1, 1), change("logout", -1, 0))))
    moments = changes.groupBy("at").agg(F.sum("by").alias("by"), F.sum("started").alias("started")).withColumn("hour", hour_chunk_of("at"))
    # The beginning of an hour is a moment, too, also if nobody comes or goes then.
    begins = moments.select("hour").distinct().select(hour_start(F.col("hour")).alias("at"), F.lit(0).alias("by"), F.lit(0).alias("started"), "hour")
    balance = F.sum("by").over(Window.partitionBy("hour").orderBy("at"))
    return (moments.unionByName(begins).withColumn("balance", balance)
            .groupBy("hour").agg(F.sum("by").alias("change"), F.max("balance").alias("highest"), F.sum("started").alias("started")))


def gamers_by_hour(sessions: DataFrame) -> DataFrame:
    """For each hour in which a session begins or ends: gamers of such sessions, ``at_ends``, and the
    change, ``through``, in the number of gamers who are online from before the hour until after it.

    A gamer's sessions don't overlap, so one online through a whole hour has no other session in it."""
    last = hour_chunk_of("last_moment")
    spans = (sessions.withColumn("last_moment", F.col("logout") - F.expr("INTERVAL '0.000001' SECOND"))
             .select("gamer", hour_chunk_of("login").alias("first"), last.alias("last")))
    at_ends = (spans.select("gamer", F.explode(F.array("first", "last")).alias("hour")).distinct()
               .groupBy("hour").agg(F.count("*").alias("at_ends")))
    step = lambda hour, by: F.struct(hour.alias("hour"), F.lit(by).alias("through"))
    through = (spans.where("last > first + 1").select(F.inline(F.array(step(F.col("first") + 1, 1), step(F.col("last"), -1))))
               .groupBy("hour").agg(F.sum("through").alias("through")))
    return at_ends.join(through, "hour", "full")


def online_by_hour(sessions: DataFrame) -> DataFrame:
    """One row for each hour in which anyone was online: ``hour_start``, ``gamers`` online at any
    moment of it, ``peak_gamers`` at one moment, and ``sessions_started``."""
    sessions = write_and_reload(sessions, new_location(sessions.sparkSession, "sessions"))
    counted = ["change", "highest", "started", "at_ends", "through"]
    hours = balance_by_hour(sessions).join(gamers_by_hour(sessions), "hour", "full").fillna(0, counted)
    # One row per hour: these windows are over the summary, not the sessions.
    order = Window.orderBy("hour")
    hours = hours.select("*", (F.sum("change").over(order) - F.col("change")).alias("before"), F.sum("through").over(order).alias("inside"),
                         F.lead("hour", 1).over(order).alias("next"))
    busy = hours.select("hour", (F.col("inside") + F.col("at_ends")).alias("gamers"), (F.col("before") + F.col("highest")).alias("peak"), "started")
    # Until the next of these hours, the same gamers stay online.
    quiet = (hours.where("inside > 0 AND next > hour + 1")
             .select(F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("inside").alias("gamers"),
                     (F.col("before") + F.col("change")).alias("peak"), F.lit(0).alias("started")))
    return (busy.where("gamers > 0").unionByName(quiet)
            .select(hour_start(F.col("hour")).alias("hour_start"), F.col("gamers").cast("bigint"), F.col("peak").cast("bigint").alias("peak_gamers"),
                    F.col("started").cast("bigint").alias("sessions_started")))


def online_gamers_hourly(spark: SparkSession, root: str) -> DataFrame:
    """How many gamers are online in each hour and at its busiest moment, for sizing game servers."""
    return online_by_hour(gamer_sessions(read_table(spark, root, "game_logs", spread=True)))


# ----------------------------------------------------- reference SQL (DuckDB)

#: Readable login and logout events, each once.
GAME_EVENTS_SQL = r"""
SELECT DISTINCT doc->>'user_login' AS gamer, doc->>'user_event' AS event, TRY_CAST(doc->>'datetime_iso8601' AS TIMESTAMP) AS at
FROM (SELECT CAST(raw_log AS JSON) AS doc FROM game_logs WHERE json_valid(raw_log) AND json_type(raw_log) = 'OBJECT')
WHERE doc->>'user_login' IS NOT NULL
  AND regexp_full_match(doc->>'datetime_iso8601', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
"""

ONLINE_GAMERS_HOURLY_SQL = f"""
WITH e AS MATERIALIZED ({GAME_EVENTS_SQL}),
ends AS (SELECT l.gamer, l.at AS login, min(o.at) AS logout FROM e l JOIN e o ON o.gamer = l.gamer AND o.event = 'logout' AND o.at > l.at
         WHERE l.event = 'login' GROUP BY ALL),
s AS MATERIALIZED (SELECT * FROM ends WHERE NOT EXISTS (
  SELECT 1 FROM e WHERE e.gamer = ends.gamer AND e.event = 'login' AND e.at > ends.login AND e.at < ends.logout)),
h AS MATERIALIZED (SELECT *, unnest(generate_series(date_trunc('hour', login), logout - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM s),
m AS (SELECT DISTINCT hour_start, greatest(hour_start, login) AS at FROM h),
p AS (SELECT m.hour_start, m.at, count(*) AS n FROM m JOIN h ON h.hour_start = m.hour_start AND h.login <= m.at AND h.logout > m.at GROUP BY ALL)
SELECT h.hour_start, count(DISTINCT gamer) AS gamers, (SELECT max(n) FROM p WHERE p.hour_start = h.hour_start) AS peak_gamers,
       count(*) FILTER (WHERE login >= h.hour_start) AS sessions_started
FROM h GROUP BY h.hour_start
"""
