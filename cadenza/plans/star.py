"""Star-table builds from the staging tables.

* ``artists`` and ``songs``: the whole first staged record (smallest id) of each id.
* ``users``: each listener's profile as of their latest play (ties: the later staged row).
* ``time``: one row per distinct play second with calendar parts.
* ``songplays``: every (play, catalog record) pair whose song title and artist name are
  equal, numbered by play then record. The fact joins the staging tables, not the
  deduplicated dimensions, so duplicate catalog records multiply plays by design.

Values are narrowed to the warehouse types with errors on overflow; staging has already
quarantined records that would not fit, so a build fails only on inconsistent input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import functions as cf
from cadenza.operators.dedup import first_per_key, last_per_key
from cadenza.operators.joins import BroadcastLimit, catalog_join
from cadenza.operators.serial import assign_serial
from cadenza.plans.staging import STAGE_SONG_FILES_SQL, STAGED_PLAYS_WIDE_SQL
from cadenza.schema import ARTISTS, SONGPLAY_FILES, SONGPLAYS, SONGS, TIME, USERS


def build_artists(song_staging: DataFrame) -> DataFrame:
    """Artist dimension: the first staged record of each artist id, coordinates narrowed."""
    first = first_per_key(
        song_staging.select("artist_id", "id", "artist_name", "artist_location",
                            "artist_latitude", "artist_longitude"),
        ["artist_id"], ["id"])
    return first.select(
        cf.bounded_text(F.col("artist_id"), 18, "artist_id").alias("artist_id"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        cf.narrow_decimal(F.col("artist_latitude"), 7, 5, "latitude").alias("latitude"),
        cf.narrow_decimal(F.col("artist_longitude"), 8, 5, "longitude").alias("longitude"),
    ).select(*ARTISTS.columns)


def build_songs(song_staging: DataFrame) -> DataFrame:
    """Song dimension: the first staged record of each song id, year and duration narrowed."""
    first = first_per_key(
        song_staging.select("song_id", "id", "title", "artist_id", "year", "duration"),
        ["song_id"], ["id"])
    return first.select(
        cf.bounded_text(F.col("song_id"), 18, "song_id").alias("song_id"),
        "title",
        cf.bounded_text(F.col("artist_id"), 18, "artist_id").alias("artist_id"),
        cf.narrow_short(F.col("year"), "year").alias("year"),
        cf.narrow_decimal(F.col("duration"), 9, 5, "duration").alias("duration"),
    ).select(*SONGS.columns)


def build_users(log_staging: DataFrame) -> DataFrame:
    """User dimension: profile and level from each user's latest play (ties: larger id)."""
    latest = last_per_key(
        log_staging.select("user_id", "ts", "id", "first_name", "last_name", "gender", "level"),
        ["user_id"], ["ts", "id"])
    return latest.select(
        "user_id", "first_name", "last_name", "gender",
        cf.bounded_text(F.col("level"), 4, "level").alias("level"),
    ).select(*USERS.columns)


def time_rows(seconds: DataFrame, column: str = "ts") -> DataFrame:
    """Calendar rows for a column of distinct wall-clock seconds."""
    parts = cf.calendar_columns(F.col(column), "short")
    return seconds.select(F.col(column).alias("start_time"),
                          *[c.alias(k) for k, c in parts.items()]).select(*TIME.columns)


def build_time(log_staging: DataFrame) -> DataFrame:
    """Time dimension: one row per distinct play second (UTC wall time)."""
    distinct = log_staging.select("ts").filter(F.col("ts").isNotNull()).distinct()
    return time_rows(distinct)


def build_time_in_zone(log_staging: DataFrame, zone: str) -> DataFrame:
    """Time dimension in the wall-clock time of ``zone``; DST repeats collapse to one row."""
    local = log_staging.select(cf.to_zone(F.col("ts"), zone).alias("ts"))
    return time_rows(local.filter(F.col("ts").isNotNull()).distinct())


def resolve_plays(log_staging: DataFrame, song_staging: DataFrame,
                  limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """Every (play, catalog record) pair with equal title and artist name, unnumbered.

    Columns: the play's fields prefixed ``p_`` where they clash, ``p_id``, ``s_id``, the
    record's ``song_id``, ``artist_id`` and ``duration``. Extra play columns (for example
    ``length``) pass through.
    """
    plays = log_staging.withColumnRenamed("id", "p_id")
    catalog = song_staging.select(F.col("id").alias("s_id"), "title", "artist_name", "song_id",
                                  "artist_id", F.col("duration").alias("s_duration"))
    return catalog_join(plays, catalog, ["song", "artist"], ["title", "artist_name"],
                        salt_source=["p_id"], limit=limit)


def fact_rows(resolved: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Fact columns of resolved pairs; a non-integer session id of a matched play fails."""
    return resolved.select(
        "p_id", "s_id",
        F.col("ts").alias("start_time"),
        "user_id",
        cf.bounded_text(F.col("level"), 4, "level").alias("level"),
        cf.bounded_text(F.col("song_id"), 18, "song_id").alias("song_id"),
        cf.bounded_text(F.col("artist_id"), 18, "artist_id").alias("artist_id"),
        cf.int_from_text(F.col("session_id"), "session_id").alias("session_id"),
        "location", "user_agent", *(extra or []))


def resolved_facts(log_staging: DataFrame, song_staging: DataFrame,
                   limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """The fact table's rows without ``songplay_id``, for reports: nothing is sorted or written."""
    return fact_rows(resolve_plays(log_staging, song_staging, limit)).drop("p_id", "s_id")


def build_songplays(log_staging: DataFrame, song_staging: DataFrame, start: int = 1,
                    limit: BroadcastLimit = BroadcastLimit(),
                    extra: list[str] | None = None) -> DataFrame:
    """Fact table: resolved pairs numbered ``start..`` by play id, then catalog record id."""
    facts = fact_rows(resolve_plays(log_staging, song_staging, limit), extra)
    numbered = assign_serial(facts, ["p_id", "s_id"], "songplay_id", start=start)
    return numbered.select(*SONGPLAYS.columns, *(extra or []))


def songplays_by_file(log_staging: DataFrame, song_staging: DataFrame, start: int = 1,
                      limit: BroadcastLimit = BroadcastLimit()) -> dict[str, DataFrame]:
    """The fact table, and the range of numbers that each log file's rows have in it."""
    facts = build_songplays(log_staging, song_staging, start, limit, extra=["source_path"])
    ranges = facts.groupBy(F.col("source_path").alias("path")).agg(F.min("songplay_id").alias("first"), F.max("songplay_id").alias("last"))
    return {SONGPLAYS.name: facts.drop("source_path"), SONGPLAY_FILES.name: ranges}


def count_resolved_plays(songplays: DataFrame) -> DataFrame:
    """The load check: fact rows with an artist id (all of them, as the column is NOT NULL)."""
    return songplays.agg(F.count_if(F.col("artist_id").isNotNull()).cast("long").alias("plays"))


# ---------------------------------------------------------------------------------------
# The same builds stated as DuckDB SQL over the landing tables, for cross-checking.

BUILD_ARTISTS_SQL = f"""
SELECT artist_id, artist_name AS name, artist_location AS location,
  CAST(artist_latitude AS DECIMAL(7,5)) AS latitude,
  CAST(artist_longitude AS DECIMAL(8,5)) AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY id) AS rn
      FROM ({STAGE_SONG_FILES_SQL}) s) x
WHERE rn = 1
"""

BUILD_SONGS_SQL = f"""
SELECT song_id, title, artist_id, CAST(year AS SMALLINT) AS year,
  CAST(duration AS DECIMAL(9,5)) AS duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY id) AS rn
      FROM ({STAGE_SONG_FILES_SQL}) s) x
WHERE rn = 1
"""

BUILD_USERS_SQL = f"""
SELECT user_id, first_name, last_name, gender, level
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, id DESC) AS rn
      FROM ({STAGED_PLAYS_WIDE_SQL}) p) x
WHERE rn = 1
"""

BUILD_TIME_SQL = f"""
SELECT DISTINCT ts AS start_time, CAST(hour AS SMALLINT) AS hour, CAST(day AS SMALLINT) AS day,
  CAST(week AS SMALLINT) AS week, CAST(month AS SMALLINT) AS month,
  CAST(year AS SMALLINT) AS year, weekday
FROM ({STAGED_PLAYS_WIDE_SQL}) p
"""

# Time dimension in the wall-clock time of America/New_York (the zone the registered job uses).
BUILD_TIME_IN_ZONE_SQL = f"""
WITH w AS (
  SELECT DISTINCT timezone('America/New_York', timezone('UTC', ts)) AS t
  FROM ({STAGED_PLAYS_WIDE_SQL}) p
)
SELECT t AS start_time, CAST(hour(t) AS SMALLINT) AS hour, CAST(day(t) AS SMALLINT) AS day,
  CAST(week(t) AS SMALLINT) AS week, CAST(month(t) AS SMALLINT) AS month,
  CAST(year(t) AS SMALLINT) AS year, isodow(t) < 6 AS weekday
FROM w
"""

# Resolved (play, record) pairs with the fact columns and the play's logged length.
SONGPLAY_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY p.id, s.id) AS BIGINT) AS songplay_id,
  p.ts AS start_time, p.user_id, p.level, s.song_id, s.artist_id,
  CAST(p.session_id AS INTEGER) AS session_id, p.location, p.user_agent,
  p.length, s.duration AS s_duration
FROM ({STAGED_PLAYS_WIDE_SQL}) p
JOIN ({STAGE_SONG_FILES_SQL}) s ON p.song = s.title AND p.artist = s.artist_name
"""

BUILD_SONGPLAYS_SQL = f"""
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location,
  user_agent
FROM ({SONGPLAY_PAIRS_SQL}) f
"""

COUNT_RESOLVED_PLAYS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS plays FROM ({BUILD_SONGPLAYS_SQL}) f WHERE artist_id IS NOT NULL
"""
