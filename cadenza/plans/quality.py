"""Data-quality reports over raw and staged inputs.

These find what a load would reject, drop or mis-resolve: duplicate and late log lines,
conflicting catalog records, ambiguous artist names, plays that match nothing, invalid
session ids and suspicious name matches. All are aggregations or joins against
pre-aggregated key sets, so hot keys never concentrate in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza import functions as cf
from cadenza.operators.dedup import rows_at_max
from cadenza.operators.groups import connected_groups
from cadenza.operators.joins import BroadcastLimit, catalog_join, join_bounded
from cadenza.plans.staging import (
    CLASSIFIED_LOG_LINES_SQL,
    CLASSIFIED_SONG_FILES_SQL,
    LIST_JSON_FILES_SQL,
    STAGE_SONG_FILES_SQL,
    STAGED_PLAYS_WIDE_SQL,
    is_selected_path,
)
from cadenza.plans.star import SONGPLAY_PAIRS_SQL


def catalog_pairs(song_staging: DataFrame) -> DataFrame:
    """Distinct (title, artist_name) pairs of the catalog with their record counts."""
    return (song_staging.filter(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
            .groupBy(F.col("title").alias("_cz_title"), F.col("artist_name").alias("_cz_artist"))
            .agg(F.count(F.lit(1)).alias("matches")))


def _with_matches(plays: DataFrame, song_staging: DataFrame, limit: BroadcastLimit) -> DataFrame:
    """Plays with the number of catalog records matching their song and artist (0 if none).

    The catalog side is first reduced to one row per (title, artist) pair; it is broadcast
    when it fits, otherwise joined with the plays' hot pairs salted.
    """
    pairs = catalog_pairs(song_staging)
    salt = [c for c in plays.columns if c in ("source_path", "line_no")] or plays.columns
    joined = catalog_join(plays, pairs, ["song", "artist"], ["_cz_title", "_cz_artist"],
                          salt_source=salt, limit=limit, how="left")
    return joined.drop("_cz_title", "_cz_artist").withColumn(
        "matches", F.coalesce(F.col("matches"), F.lit(0)).cast("long"))


def match_plays_to_catalog(plays: DataFrame, song_staging: DataFrame,
                           limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """For every staged play, the number of catalog records with its exact title and artist."""
    return _with_matches(plays.select("source_path", "line_no", "song", "artist"),
                         song_staging, limit).select("source_path", "line_no", "matches")


def unmatched_plays(plays: DataFrame, song_staging: DataFrame,
                    limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """(song, artist) pairs of plays matching no catalog record, with plays and users."""
    m = _with_matches(plays.select("source_path", "line_no", "song", "artist", "user_id"), song_staging, limit)
    return (m.filter(F.col("matches") == 0).groupBy("song", "artist")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users")))


def suggest_catalog_matches(unmatched: DataFrame, song_staging: DataFrame,
                            limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """Catalog songs that unmatched plays may have meant: names equal but for case and outer white space.

    ``unmatched`` comes from :func:`unmatched_plays`. One row per pair as played and distinct ``song_id, title,
    artist_name``, with the pair's number of plays.
    """
    records = (song_staging.select("song_id", "title", "artist_name").distinct()
               .withColumns({"_title": cf.folded_name(F.col("title")), "_artist": cf.folded_name(F.col("artist_name"))}))
    pairs = unmatched.select("song", "artist", "plays", cf.folded_name(F.col("song")).alias("_title"),
                             cf.folded_name(F.col("artist")).alias("_artist"))
    return (join_bounded(pairs, records, ["_title", "_artist"], "inner", limit)
            .select("song", "artist", "song_id", "title", "artist_name", "plays"))


def invalid_session_ids(plays: DataFrame, song_staging: DataFrame,
                        limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """Plays whose session id is not an int, and whether each matches the catalog."""
    bad = plays.filter(F.col("session_id").isNotNull() & ~cf.is_int_text(F.col("session_id")))
    m = _with_matches(bad.select("source_path", "line_no", "session_id", "song", "artist"),
                      song_staging, limit)
    return m.select("source_path", "line_no", "session_id", (F.col("matches") > 0).alias("matched"))


def length_mismatches(facts_with_length: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Fact rows whose logged length differs from the record's duration by over ``tolerance`` s."""
    d = facts_with_length.select(
        "songplay_id", "song_id", F.col("length").cast("double").alias("length"),
        F.col("s_duration").cast("double").alias("duration"))
    d = d.filter(F.col("length").isNotNull() & F.col("duration").isNotNull())
    d = d.withColumn("delta", F.col("length") - F.col("duration"))
    return d.filter(F.abs(F.col("delta")) > F.lit(tolerance))


def latest_play_per_user(plays: DataFrame) -> DataFrame:
    """Every play at its user's greatest ts (ties all kept)."""
    cols = ["user_id", "source_path", "line_no", "ts", "level"]
    return rows_at_max(plays.select(*cols), ["user_id"], "ts").select(*cols)


def latest_play_ties(plays: DataFrame) -> DataFrame:
    """Users whose latest second holds two or more plays, and whether their levels differ."""
    latest = rows_at_max(plays.select("user_id", "ts", "level"), ["user_id"], "ts")
    return (latest.groupBy("user_id")
            .agg(F.max("ts").alias("latest_ts"), F.count(F.lit(1)).alias("tied_plays"),
                 (F.countDistinct("level") > 1).alias("levels_differ"))
            .filter(F.col("tied_plays") >= 2))


def user_level_history(plays: DataFrame) -> DataFrame:
    """Every change of a user's level between consecutive plays with a level.

    Plays are ordered per user by (ts, id). To keep one busy user from landing in a single
    task, the order is scanned in minute segments: a window finds the previous level within
    each (user, minute), and a much smaller window over per-segment last levels (at most one
    row per user and minute) supplies the previous level for each segment's first play.
    """
    p = (plays.filter(F.col("level").isNotNull())
         .select("user_id", "source_path", "line_no", "ts", "id", "level",
                 F.date_trunc("minute", F.col("ts")).alias("_cz_seg")))
    in_seg = Window.partitionBy("user_id", "_cz_seg").orderBy("ts", "id")
    p = p.withColumn("_cz_prev", F.lag("level").over(in_seg))
    seg_last = p.groupBy("user_id", "_cz_seg").agg(
        F.max_by("level", F.struct("ts", "id")).alias("_cz_last"))
    seg_prev = seg_last.withColumn(
        "_cz_prev_seg", F.lag("_cz_last").over(Window.partitionBy("user_id").orderBy("_cz_seg"))
    ).select("user_id", "_cz_seg", "_cz_prev_seg")
    joined = p.join(seg_prev, ["user_id", "_cz_seg"], "left")
    prev = F.coalesce(F.col("_cz_prev"), F.col("_cz_prev_seg"))
    return (joined.filter(prev.isNotNull() & (prev != F.col("level")))
            .select("user_id", "source_path", "line_no", F.col("ts").alias("changed_at"),
                    prev.alias("from_level"), F.col("level").alias("to_level")))


def song_id_conflicts(song_staging: DataFrame) -> DataFrame:
    """Song ids in two or more staged records: how they differ and which record is kept."""
    fields = ["artist_id", "artist_name", "artist_location", "artist_latitude",
              "artist_longitude", "title", "year", "duration"]
    return (song_staging.groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("title").alias("titles"),
                 F.min_by("source_path", "id").alias("kept_path"),
                 (F.countDistinct(F.struct(*fields)) == 1).alias("identical"))
            .filter(F.col("records") >= 2))


def artist_name_variants(song_staging: DataFrame) -> DataFrame:
    """Artist ids staged with two or more distinct names (sorted by code point)."""
    return (song_staging.groupBy("artist_id")
            .agg(F.array_sort(F.collect_set("artist_name")).alias("names"),
                 F.count(F.lit(1)).alias("records"))
            .filter(F.size("names") >= 2))


def duplicate_event_lines(lines: DataFrame) -> DataFrame:
    """Non-empty log line texts occurring two or more times, with first position and copies.

    Candidates are found on two 64-bit hashes of the text, so the first shuffle moves 16
    bytes per line instead of the text; only candidate lines are then grouped exactly.
    """
    nonempty = lines.filter(F.col("line") != "")
    h = nonempty.select("path", "line_no", "line",
                        F.xxhash64("line").alias("_cz_h1"), F.hash("line").alias("_cz_h2"))
    repeated = (h.groupBy("_cz_h1", "_cz_h2").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= 2).select("_cz_h1", "_cz_h2"))
    candidates = h.join(repeated, ["_cz_h1", "_cz_h2"], "left_semi")
    return (candidates.groupBy("line")
            .agg(F.min(F.struct("path", "line_no")).alias("first"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select(F.col("first.path").alias("first_path"),
                    F.col("first.line_no").alias("first_line_no"), "copies"))


def quarantine_by_file(song_rejected: DataFrame, line_rejected: DataFrame) -> DataFrame:
    """Rejected song files and log lines per source file and reason, to find bad producers."""
    songs = song_rejected.groupBy(F.lit("song_files").alias("source"), "path", "reason").agg(
        F.count(F.lit(1)).alias("rows"))
    lines = line_rejected.groupBy(F.lit("log_lines").alias("source"), "path", "reason").agg(
        F.count(F.lit(1)).alias("rows"))
    return songs.unionByName(lines)


def file_date(path_col) -> F.Column:
    """The YYYY-MM-DD date in a log file's name."""
    name = F.element_at(F.split(path_col, "/"), -1)
    return F.try_to_date(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_event_lines(plays: DataFrame) -> DataFrame:
    """Plays found in a log file dated after the UTC day they happened."""
    d = plays.select("source_path", "line_no", "ts",
                     F.datediff(file_date(F.col("source_path")), F.to_date("ts")).alias("days_late"))
    return d.filter(F.col("days_late") > 0).select("source_path", "line_no", "ts",
                                                   F.col("days_late").cast("int"))


def data_quality_summary(song_files: DataFrame, song_classified: DataFrame,
                         line_classified: DataFrame, plays: DataFrame, song_staging: DataFrame,
                         limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """Counts of everything a load rejects or drops, by source and reason."""
    not_selected = song_files.filter(~is_selected_path(F.col("path")))
    parts = [
        not_selected.groupBy(F.lit("song_files").alias("source"),
                             F.lit("not_selected").alias("reason")).count(),
        song_classified.filter(F.col("reason").isNotNull())
        .groupBy(F.lit("song_files").alias("source"), "reason").count(),
        line_classified.filter(F.col("reason").isNotNull())
        .groupBy(F.lit("log_lines").alias("source"), "reason").count(),
        line_classified.filter(F.col("reason").isNull() & ~F.col("is_play"))
        .groupBy(F.lit("log_lines").alias("source"), F.lit("not_a_play").alias("reason")).count(),
        _with_matches(plays.select("source_path", "line_no", "song", "artist"), song_staging, limit)
        .filter(F.col("matches") == 0)
        .groupBy(F.lit("log_lines").alias("source"), F.lit("unmatched_play").alias("reason")).count(),
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "source", "reason", F.col("count").cast("long").alias("rows"))


def duplicate_artist_groups(songs: DataFrame) -> DataFrame:
    """Artist ids that share names, directly or through other ids, as candidates for a merge into one id."""
    groups = connected_groups(songs, "artist_id", "artist_name")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    records = songs.groupBy("artist_id").agg(F.count("*").alias("records"))
    return (groups.join(sizes, "group_id").join(records, "artist_id")
            .select("artist_id", "group_id", "group_size", "records"))


# ---------------------------------------------------------------------------------------
# The same reports stated as DuckDB SQL over the landing tables, for cross-checking.

_PLAYS = f"({STAGED_PLAYS_WIDE_SQL}) p"
_MATCHES = f"""
SELECT p.*, coalesce(c.n, 0) AS matches
FROM {_PLAYS}
LEFT JOIN (SELECT title, artist_name, count(*) AS n FROM ({STAGE_SONG_FILES_SQL}) s
           GROUP BY 1, 2) c ON p.song = c.title AND p.artist = c.artist_name
"""

MATCH_PLAYS_TO_CATALOG_SQL = f"""
SELECT source_path, line_no, CAST(matches AS BIGINT) AS matches FROM ({_MATCHES}) m
"""

UNMATCHED_PLAYS_SQL = f"""
SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS users
FROM ({_MATCHES}) m WHERE matches = 0 GROUP BY 1, 2
"""

INVALID_SESSION_IDS_SQL = f"""
SELECT source_path, line_no, session_id, matches > 0 AS matched FROM ({_MATCHES}) m
WHERE session_id IS NOT NULL
  AND NOT (regexp_full_match(session_id, '-?[0-9]+') AND TRY_CAST(session_id AS INTEGER) IS NOT NULL)
"""

LENGTH_MISMATCHES_SQL = f"""
SELECT songplay_id, song_id, length, CAST(s_duration AS DOUBLE) AS duration,
  length - CAST(s_duration AS DOUBLE) AS delta
FROM ({SONGPLAY_PAIRS_SQL}) f
WHERE length IS NOT NULL AND s_duration IS NOT NULL
  AND abs(length - CAST(s_duration AS DOUBLE)) > 1
"""

LATEST_PLAY_PER_USER_SQL = f"""
SELECT user_id, source_path, line_no, ts, level
FROM (SELECT *, max(ts) OVER (PARTITION BY user_id) AS mx FROM {_PLAYS}) x WHERE ts = mx
"""

LATEST_PLAY_TIES_SQL = f"""
SELECT user_id, max(ts) AS latest_ts, count(*) AS tied_plays, count(DISTINCT level) > 1 AS levels_differ
FROM ({LATEST_PLAY_PER_USER_SQL}) l GROUP BY 1 HAVING count(*) >= 2
"""

USER_LEVEL_HISTORY_SQL = f"""
SELECT user_id, source_path, line_no, ts AS changed_at, prev AS from_level, level AS to_level
FROM (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, id) AS prev
      FROM {_PLAYS} WHERE level IS NOT NULL) x
WHERE prev IS NOT NULL AND prev <> level
"""

SONG_ID_CONFLICTS_SQL = f"""
SELECT song_id, count(*) AS records, count(DISTINCT title) AS titles,
  arg_min(source_path, id) AS kept_path,
  count(DISTINCT (artist_id, artist_name, artist_location, artist_latitude, artist_longitude,
                  title, year, duration)) = 1 AS identical
FROM ({STAGE_SONG_FILES_SQL}) s GROUP BY 1 HAVING count(*) >= 2
"""

ARTIST_NAME_VARIANTS_SQL = f"""
SELECT artist_id, list_sort(list_distinct(list(artist_name))) AS names, count(*) AS records
FROM ({STAGE_SONG_FILES_SQL}) s GROUP BY 1
HAVING count(DISTINCT artist_name) >= 2
"""

DUPLICATE_EVENT_LINES_SQL = """
SELECT arg_min(path, (path, line_no)) AS first_path,
  arg_min(line_no, (path, line_no)) AS first_line_no, count(*) AS copies
FROM log_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""

LATE_EVENT_LINES_SQL = f"""
SELECT source_path, line_no, ts, CAST(fd - CAST(ts AS DATE) AS INTEGER) AS days_late
FROM (SELECT *, CAST(regexp_extract(regexp_extract(source_path, '[^/]*$'),
                                    '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS fd
      FROM {_PLAYS}) x
WHERE CAST(ts AS DATE) < fd
"""

DATA_QUALITY_SUMMARY_SQL = f"""
SELECT source, reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'song_files' AS source, 'not_selected' AS reason FROM song_files
  WHERE path NOT IN ({LIST_JSON_FILES_SQL})
  UNION ALL
  SELECT 'song_files', reason FROM ({CLASSIFIED_SONG_FILES_SQL}) c WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'log_lines', reason FROM ({CLASSIFIED_LOG_LINES_SQL}) c WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'log_lines', 'not_a_play' FROM ({CLASSIFIED_LOG_LINES_SQL}) c
  WHERE reason IS NULL AND NOT is_play
  UNION ALL
  SELECT 'log_lines', 'unmatched_play' FROM ({_MATCHES}) m WHERE matches = 0
) x GROUP BY 1, 2
"""

QUARANTINE_BY_FILE_SQL = f"""
SELECT 'song_files' AS source, source_path AS path, reason, count(*) AS rows
FROM ({CLASSIFIED_SONG_FILES_SQL}) c WHERE reason IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'log_lines' AS source, source_path AS path, reason, count(*) AS rows
FROM ({CLASSIFIED_LOG_LINES_SQL}) c WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""

DUPLICATE_ARTIST_GROUPS_SQL = f"""
WITH RECURSIVE s AS (SELECT artist_id, artist_name FROM ({STAGE_SONG_FILES_SQL}) x),
l AS (SELECT DISTINCT a.artist_id AS a, b.artist_id AS b FROM s a JOIN s b USING (artist_name)),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a, min(b) AS group_id, count(*) AS group_size FROM r GROUP BY 1 HAVING count(*) > 1)
SELECT artist_id, group_id, group_size, count(*) AS records FROM s JOIN g ON a = artist_id GROUP BY 1, 2, 3
"""
