"""Game-log pipeline: raw JSON documents to typed rows, location and local time,
session lengths and reports.

Layers: ``game_logs`` (raw documents) -> typed view (one row per document with an
address) -> enhanced rows (location from the IP range table, local time, weekday,
hour and time-of-day name) -> session gaps per gamer -> counts by band.

Scale notes: the range lookup is an equi-join on 65,536-address blocks (see
``cairn.operators.range_join``); the per-gamer "next event" step is split by hour so a
gamer holding a large share of all rows is spread over many tasks; every report
aggregates with map-side partial aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.clock import hour_chunk_of, minutes_crossed, time_of_day_name, utc_to_local, wall_clock_text
from cairn.functions.documents import has_key, is_json_object, typed_log_values, with_log_fields
from cairn.functions.network import ip_block, ipv4_to_int
from cairn.operators.dml import delete_rows
from cairn.operators.merge import insert_new
from cairn.operators.range_join import interval_join
from cairn.operators.sequence import with_next
from cairn.tables import new_location, path_exists, read_table, write_and_reload

ENHANCED_COLUMNS = ["ip_address", "gamer_name", "game_event_name", "game_event_utc", "city", "region",
                    "country", "gamer_ltz_name", "game_event_ltz", "dow_name", "loc_hour", "tod_name"]
ENHANCED_SCHEMA = ("ip_address string, gamer_name string, game_event_name string, game_event_utc timestamp_ntz, city string, "
                   "region string, country string, gamer_ltz_name string, game_event_ltz timestamp_ntz, dow_name string, "
                   "loc_hour int, tod_name string")

# Session-length bands by whole minutes, as (upper bound exclusive, label); the rest
# is the last label.
SESSION_BANDS = [(10, "< 10 mins"), (20, "10 to 19 mins"), (30, "20 to 29 mins"), (40, "30 to 39 mins")]
LONGEST_SESSION_BAND = "> 40 mins"


# ---------------------------------------------------------------- typed layer

def type_logs(game_logs: DataFrame) -> DataFrame:
    """One typed row per raw row whose document is a JSON object carrying a non-null
    ``ip_address`` (older-feed rows without an address and unparsable documents are
    left out; repeats are kept)."""
    fields = with_log_fields(game_logs, "raw_log", ["log_file_name", "log_file_row_id"])
    return (fields.where(F.col("_ip_address").isNotNull())
            .select("log_file_name", "log_file_row_id", *typed_log_values()))


def type_game_logs(spark: SparkSession, root: str) -> DataFrame:
    """Typed view over both feed versions of ``game_logs``."""
    return type_logs(read_table(spark, root, "game_logs", spread=True))


def add_ip_number(typed: DataFrame) -> DataFrame:
    """Add ``ip_int`` (IPv4 as an integer) and ``ip_block`` (its 65,536-address block)."""
    return (typed.withColumn("ip_int", ipv4_to_int(F.col("ip_address")))
            .withColumn("ip_block", ip_block(F.col("ip_int"))))


def ip_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Typed log rows with their integer address and block number."""
    return add_ip_number(type_game_logs(spark, root)).select(
        "log_file_name", "log_file_row_id", "ip_address", "ip_int", "ip_block")


def ip_range_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Location range of every distinct logged address (NULLs when no range holds it).
    Addresses are deduplicated before the join, so the join sees each address once."""
    ips = (type_game_logs(spark, root).select("ip_address").where(F.col("ip_address").isNotNull())
           .distinct().withColumn("ip_int", ipv4_to_int(F.col("ip_address"))))
    ranges = read_table(spark, root, "ip_locations").select(
        "start_ip", "end_ip", "start_ip_int", "end_ip_int", "city", "region", "country", "timezone")
    return (interval_join(ips, "ip_int", ranges, "start_ip_int", "end_ip_int", how="left")
            .select("ip_address", "ip_int", "start_ip", "end_ip", "city", "region", "country", "timezone"))


# ------------------------------------------------------------- enhanced layer

def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column that is computed once a row. Spark copies a plain column's expression into
    each filter and join key that uses it, but not one that comes from a generator."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def enhance(typed: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Enrich typed rows with place and zone (rows whose address is in no range are
    dropped) and with local time, weekday, local hour and time-of-day name. Works on
    batch and streaming frames alike."""
    ranges = ip_locations.select("start_ip_int", "end_ip_int", "city", "region", "country", "timezone")
    pts = with_once(typed, "ip_int", ipv4_to_int(F.col("ip_address")))
    joined = interval_join(pts, "ip_int", ranges, "start_ip_int", "end_ip_int", how="inner")
    joined = with_once(joined, "game_event_ltz", utc_to_local(F.col("datetime_iso8601"), F.col("timezone")))
    return (joined.select(
        F.col("ip_address"),
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        "city", "region", "country",
        F.col("timezone").alias("gamer_ltz_name"),
        "game_event_ltz")
        .withColumn("dow_name", F.dayname("game_event_ltz"))
        .withColumn("loc_hour", F.hour("game_event_ltz"))
        .withColumn("tod_name", time_of_day_name(F.col("loc_hour"))))


def enhanced_logs(spark: SparkSession, root: str) -> DataFrame:
    """Enhanced rows computed from ``game_logs`` and ``ip_locations`` (not stored)."""
    return enhance(type_game_logs(spark, root), read_table(spark, root, "ip_locations"))


def logs_enhanced(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the enhanced log table and return it as stored."""
    return write_and_reload(enhanced_logs(spark, root), out or new_location(spark, "logs_enhanced"))


# ------------------------------------------------------------------- sessions

def session_gaps(enhanced: DataFrame) -> DataFrame:
    """Per gamer, the minutes from each event to the next in local time, banded.

    Rows with a NULL gamer or local time are left out; a gamer's last event gives no
    row. The next-event step is chunked by local hour (see ``with_next``)."""
    ev = enhanced.where(F.col("gamer_name").isNotNull() & F.col("game_event_ltz").isNotNull()).select(
        "gamer_name", "game_event_ltz", "game_event_utc", "game_event_name", "tod_name")
    nxt = with_next(ev, ["gamer_name"], ["game_event_ltz", "game_event_utc", "game_event_name"],
                    ["game_event_ltz"], chunk=hour_chunk_of("game_event_ltz"))
    gaps = (nxt.where("has_next")
            .select("gamer_name", "tod_name", F.col("game_event_ltz").alias("login"),
                    F.col("next_game_event_ltz").alias("logout"))
            .withColumn("game_session_length", minutes_crossed("login", "logout")))
    band = None
    for upper, label in SESSION_BANDS:
        cond = F.col("game_session_length") < upper
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return gaps.withColumn("session_length", band.otherwise(LONGEST_SESSION_BAND))


def session_length_buckets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the curated session table and return it as stored."""
    return write_and_reload(session_gaps(enhanced_logs(spark, root)),
                            out or new_location(spark, "session_length_buckets"))


def bucket_counts(gaps: DataFrame) -> DataFrame:
    """Number of gaps per (session band, time-of-day name)."""
    return gaps.groupBy("session_length", "tod_name").agg(F.count(F.lit(1)).alias("sessions"))


def session_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """How long gamers stay, by local time of day."""
    return bucket_counts(session_gaps(enhanced_logs(spark, root)))


# -------------------------------------------------------------------- reports

def event_timeline(enhanced: DataFrame) -> DataFrame:
    """Per gamer: event count and all local event times, sorted, joined with ' / '.

    Built in two levels so no single task sorts a busy gamer's whole history: each
    (gamer, hour) chunk is sorted and joined first, then chunks are joined in order."""
    ev = (enhanced.where(F.col("gamer_name").isNotNull())
          .select("gamer_name",
                  wall_clock_text(F.col("game_event_ltz")).alias("_t"),
                  hour_chunk_of("game_event_ltz").alias("_chunk")))
    chunks = (ev.groupBy("gamer_name", "_chunk")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.array_join(F.sort_array(F.collect_list("_t")), " / ").alias("_txt"),
                   F.count("_t").alias("_nt")))
    parts = F.filter(F.sort_array(F.collect_list(F.struct("_chunk", "_txt", "_nt"))), lambda x: x["_nt"] > 0)
    return (chunks.groupBy("gamer_name")
            .agg(F.sum("_n").cast("bigint").alias("event_count"), parts.alias("_parts"))
            .select("gamer_name", "event_count",
                    F.when(F.size("_parts") > 0,
                           F.array_join(F.transform("_parts", lambda x: x["_txt"]), " / "))
                    .alias("login_and_logout")))


def gamer_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """All enhanced event local times of each gamer in one text."""
    return event_timeline(enhanced_logs(spark, root))


def saturday_evening_events(spark: SparkSession, root: str, gamer: str = "pixelmoth") -> DataFrame:
    """One gamer's events on Saturday early evening, local time."""
    return (enhanced_logs(spark, root)
            .where((F.col("gamer_name") == gamer) & (F.col("dow_name") == "Sat")
                   & (F.col("tod_name") == "Early evening"))
            .select("gamer_name", "game_event_name", "game_event_utc", "game_event_ltz", "city",
                    "gamer_ltz_name"))


def event_time_in_zone(spark: SparkSession, root: str, zone: str = "America/Denver") -> DataFrame:
    """Typed log events shown as wall-clock time in one zone, with date, weekday, hour."""
    local = utc_to_local(F.col("datetime_iso8601"), F.lit(zone))
    return (type_game_logs(spark, root)
            .select("log_file_name", "log_file_row_id", F.col("datetime_iso8601").alias("event_utc"),
                    local.alias("event_local"))
            .withColumn("local_date", F.to_date("event_local"))
            .withColumn("dow_name", F.dayname("event_local"))
            .withColumn("local_hour", F.hour("event_local")))


def daily_gamers_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct gamers per UTC day (HyperLogLog++, mergeable partial
    aggregates, so the shuffle carries one sketch per day and partition)."""
    fields = with_log_fields(read_table(spark, root, "game_logs", spread=True), "raw_log", [])
    ev = (fields.select(F.to_date(typed_log_values()[0]).alias("event_date"), F.col("_user_login").alias("user_login"))
          .where(F.col("event_date").isNotNull() & F.col("user_login").isNotNull()))
    return ev.groupBy("event_date").agg(F.approx_count_distinct("user_login", rsd).cast("bigint").alias("gamers"))


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per delivered log file (a row stored twice is one record)."""
    return (read_table(spark, root, "game_logs")
            .groupBy("log_file_name")
            .agg(F.count_distinct("log_file_row_id").alias("record_count"),
                 F.min("load_ts").alias("load_ts"),
                 F.max("log_file_row_id").alias("max_row_id")))


def logs_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Row counts between log layers, with the drop from the previous row layer.
    Raw, parsed and typed counts come from one scan with conditional counts."""
    raw = read_table(spark, root, "game_logs", spread=True)
    one = with_log_fields(raw, "raw_log", []).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count("_is_object").alias("parsed_rows"), F.count("_ip_address").alias("typed_with_ip"))
    layers = one.select(F.expr("stack(3, 0, 'raw_rows', raw_rows, 2, 'parsed_rows', parsed_rows, "
                               "3, 'typed_with_ip', typed_with_ip) AS (_i, layer, row_count)"))
    files = (raw.select("log_file_name").distinct()
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(1).alias("_i"), F.lit("raw_files").alias("layer"), "row_count"))
    enhanced = (enhanced_logs(spark, root).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(4).alias("_i"), F.lit("enhanced").alias("layer"), "row_count"))
    all_layers = layers.unionByName(files).unionByName(enhanced)
    row_layers = F.col("layer") != "raw_files"
    # Five rows: a global window here is over the summary, not the data.
    prev = F.lag("row_count").over(Window.partitionBy(row_layers).orderBy("_i"))
    return all_layers.select(
        "layer", F.col("row_count").cast("bigint"),
        F.when(row_layers, prev - F.col("row_count")).cast("bigint").alias("drop"))


def purge_gamer_logs(spark: SparkSession, root: str, gamer: str = "pixelmoth",
                     out: str | None = None) -> DataFrame:
    """Delete every raw row of one gamer and write the table as a new version. Rows
    whose gamer is unknown (unparsable document, NULL or absent login) stay."""
    cols = ["log_file_name", "log_file_row_id", "load_ts", "raw_log"]
    fields = with_log_fields(read_table(spark, root, "game_logs", spread=True), "raw_log", cols)
    kept = delete_rows(fields, F.col("_user_login") == F.lit(gamer))
    return write_and_reload(kept.select(*cols),
                            out or new_location(spark, "game_logs_purged"))


def logs_without_address(game_logs: DataFrame) -> DataFrame:
    """Rows whose document is a JSON object without an ``ip_address`` key."""
    raw = F.col("raw_log")
    return game_logs.where(is_json_object(raw) & ~has_key(raw, "ip_address"))




MERGE_KEYS = ["gamer_name", "game_event_utc", "game_event_name"]


def merge_enhanced(target: str, source: DataFrame) -> DataFrame:
    """Insert-only merge of ``source`` into the curated table at ``target`` on gamer,
    event name and UTC time: only rows without an equal key in the target are
    appended (a NULL key part never matches, so such rows are always inserted; source
    copies are not deduplicated). Existing rows are never updated or deleted.

    The target is partitioned by event date; equal keys share a date, so the merge
    reads only the date partitions the source touches."""
    spark = source.sparkSession
    src = source.select(*ENHANCED_COLUMNS).withColumn("event_date", F.to_date("game_event_utc"))
    rows = src
    if path_exists(spark, target):
        # Distinct event dates of the source: one value per day, a short list.
        dates = [r[0] for r in src.select("event_date").where(F.col("event_date").isNotNull()).distinct().collect()]
        current = spark.read.schema(src.schema).parquet(target).where(F.col("event_date").isin(dates)).select(*ENHANCED_COLUMNS)
        rows = insert_new(current, src, MERGE_KEYS)
    rows.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(target)
    return spark.read.schema(src.schema).parquet(target).select(*ENHANCED_COLUMNS)


def merge_logs_enhanced(spark: SparkSession, root: str, out: str | None = None, runs: int = 2) -> DataFrame:
    """Merge the enhanced rows into an initially empty curated table ``runs`` times;
    repeated runs add only rows whose key has a NULL part. The source is written once
    so every run merges the same stored rows."""
    source = logs_enhanced(spark, root)
    target = out or new_location(spark, "curated_logs")
    result = None
    for _ in range(runs):
        result = merge_enhanced(target, source)
    return result


# ----------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the raw tables
# registered as views under their own names. Tests run them with DuckDB.

TYPED_LOGS_SQL = r"""
WITH parsed AS (
  SELECT log_file_name, log_file_row_id, CAST(raw_log AS JSON) AS d
  FROM game_logs
  WHERE json_valid(raw_log) AND json_type(raw_log) = 'OBJECT'
)
SELECT log_file_name, log_file_row_id,
       CASE WHEN regexp_full_match(d->>'datetime_iso8601',
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
            THEN TRY_CAST(d->>'datetime_iso8601' AS TIMESTAMP) END AS datetime_iso8601,
       d->>'user_event' AS user_event, d->>'user_login' AS user_login, d->>'ip_address' AS ip_address
FROM parsed
WHERE d->>'ip_address' IS NOT NULL
"""

IP_NUMBER_SQL = r"""
CASE WHEN regexp_full_match(ip_address, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
      AND TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) <= 255
      AND TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) <= 255
      AND TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) <= 255
      AND TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) <= 255
     THEN TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216
        + TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536
        + TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256
        + TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) END
"""

TIME_OF_DAY_SQL = """
CASE WHEN h BETWEEN 0 AND 2 THEN 'Late at night' WHEN h BETWEEN 3 AND 5 THEN 'Toward morning'
     WHEN h BETWEEN 6 AND 8 THEN 'Early morning' WHEN h BETWEEN 9 AND 10 THEN 'Mid-morning'
     WHEN h BETWEEN 11 AND 12 THEN 'Late morning' WHEN h BETWEEN 13 AND 14 THEN 'Early afternoon'
     WHEN h BETWEEN 15 AND 16 THEN 'Mid-afternoon' WHEN h BETWEEN 17 AND 18 THEN 'Late afternoon'
     WHEN h BETWEEN 19 AND 20 THEN 'Early evening' WHEN h BETWEEN 21 AND 23 THEN 'Late evening' END
"""

ENHANCED_LOGS_SQL = f"""
WITH typed AS ({TYPED_LOGS_SQL}),
num AS (SELECT *, {IP_NUMBER_SQL} AS ip_int FROM typed),
j AS (
  SELECT n.ip_address, n.user_login AS gamer_name, n.user_event AS game_event_name,
         n.datetime_iso8601 AS game_event_utc, r.city, r.region, r.country, r.timezone AS gamer_ltz_name,
         timezone(r.timezone, timezone('UTC', n.datetime_iso8601)) AS game_event_ltz
  FROM num n JOIN ip_locations r ON n.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
),
h AS (SELECT *, strftime(game_event_ltz, '%a') AS dow_name, CAST(hour(game_event_ltz) AS INTEGER) AS h FROM j)
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country, gamer_ltz_name,
       game_event_ltz, dow_name, h AS loc_hour, {TIME_OF_DAY_SQL} AS tod_name
FROM h
"""

SESSION_LENGTH_BUCKETS_SQL = f"""
WITH e AS ({ENHANCED_LOGS_SQL}),
g AS (
  SELECT gamer_name, tod_name, game_event_ltz AS login,
         lead(game_event_ltz) OVER (PARTITION BY gamer_name
                                    ORDER BY game_event_ltz, game_event_utc, game_event_name) AS logout
  FROM e WHERE gamer_name IS NOT NULL AND game_event_ltz IS NOT NULL
),
m AS (SELECT *, date_diff('minute', login, logout) AS game_session_length FROM g WHERE logout IS NOT NULL)
SELECT gamer_name, tod_name, login, logout, game_session_length,
       CASE WHEN game_session_length < 10 THEN '< 10 mins' WHEN game_session_length < 20 THEN '10 to 19 mins'
            WHEN game_session_length < 30 THEN '20 to 29 mins' WHEN game_session_length < 40 THEN '30 to 39 mins'
            ELSE '> 40 mins' END AS session_length
FROM m
"""

SESSION_BUCKET_COUNTS_SQL = f"""
SELECT session_length, tod_name, count(*) AS sessions
FROM ({SESSION_LENGTH_BUCKETS_SQL}) b GROUP BY ALL
"""

IP_NORMALIZE_SQL = f"""
WITH typed AS ({TYPED_LOGS_SQL}), num AS (SELECT *, {IP_NUMBER_SQL} AS ip_int FROM typed)
SELECT log_file_name, log_file_row_id, ip_address, ip_int, ip_int // 65536 AS ip_block FROM num
"""

IP_RANGE_LOOKUP_SQL = f"""
WITH typed AS ({TYPED_LOGS_SQL}),
ips AS (SELECT DISTINCT ip_address FROM typed WHERE ip_address IS NOT NULL),
num AS (SELECT ip_address, {IP_NUMBER_SQL} AS ip_int FROM ips)
SELECT n.ip_address, n.ip_int, r.start_ip, r.end_ip, r.city, r.region, r.country, r.timezone
FROM num n LEFT JOIN ip_locations r ON n.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
"""

GAMER_EVENT_TIMELINE_SQL = f"""
WITH e AS ({ENHANCED_LOGS_SQL})
SELECT gamer_name, count(*) AS event_count,
       string_agg(strftime(game_event_ltz, '%Y-%m-%d %H:%M:%S.%g'), ' / ' ORDER BY game_event_ltz)
         AS login_and_logout
FROM e WHERE gamer_name IS NOT NULL GROUP BY gamer_name
"""

SATURDAY_EVENING_EVENTS_SQL = f"""
WITH e AS ({ENHANCED_LOGS_SQL})
SELECT gamer_name, game_event_name, game_event_utc, game_event_ltz, city, gamer_ltz_name
FROM e WHERE gamer_name = 'pixelmoth' AND dow_name = 'Sat' AND tod_name = 'Early evening'
"""

EVENT_TIME_IN_ZONE_SQL = f"""
WITH typed AS ({TYPED_LOGS_SQL}),
l AS (SELECT log_file_name, log_file_row_id, datetime_iso8601 AS event_utc,
             timezone('America/Denver', timezone('UTC', datetime_iso8601)) AS event_local FROM typed)
SELECT log_file_name, log_file_row_id, event_utc, event_local, CAST(event_local AS DATE) AS local_date,
       strftime(event_local, '%a') AS dow_name, CAST(hour(event_local) AS INTEGER) AS local_hour
FROM l
"""

FILE_ROW_COUNTS_SQL = """
SELECT log_file_name, count(DISTINCT log_file_row_id) AS record_count, min(load_ts) AS load_ts,
       max(log_file_row_id) AS max_row_id
FROM game_logs GROUP BY log_file_name
"""

LOGS_RECONCILE_SQL = f"""
WITH c AS (
  SELECT count(*) AS raw_rows,
         count(DISTINCT log_file_name) AS raw_files,
         count(*) FILTER (WHERE CASE WHEN json_valid(raw_log) THEN json_type(raw_log) = 'OBJECT' END) AS parsed_rows
  FROM game_logs),
t AS (SELECT count(*) AS typed_with_ip FROM ({TYPED_LOGS_SQL})),
e AS (SELECT count(*) AS enhanced FROM ({ENHANCED_LOGS_SQL}))
SELECT 'raw_rows' AS layer, raw_rows AS row_count, CAST(NULL AS BIGINT) AS "drop" FROM c
UNION ALL SELECT 'raw_files', raw_files, NULL FROM c
UNION ALL SELECT 'parsed_rows', parsed_rows, raw_rows - parsed_rows FROM c
UNION ALL SELECT 'typed_with_ip', typed_with_ip, parsed_rows - typed_with_ip FROM c, t
UNION ALL SELECT 'enhanced', enhanced, typed_with_ip - enhanced FROM t, e
"""

PURGE_GAMER_LOGS_SQL = """
SELECT log_file_name, log_file_row_id, load_ts, raw_log FROM game_logs
WHERE NOT coalesce(CASE WHEN json_valid(raw_log) AND json_type(raw_log) = 'OBJECT'
                        THEN CAST(raw_log AS JSON)->>'user_login' = 'pixelmoth' END, false)
"""

MERGE_LOGS_ENHANCED_SQL = f"""
WITH e AS ({ENHANCED_LOGS_SQL})
SELECT * FROM e
UNION ALL SELECT * FROM e WHERE gamer_name IS NULL OR game_event_utc IS NULL OR game_event_name IS NULL
"""
