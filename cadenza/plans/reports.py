"""Analytics over the loaded warehouse and the staged plays.

Every report is an aggregation with map-side combine, so a hot user, song or artist is
reduced per partition before any shuffle. Top-k reports use ``orderBy(...).limit(k)``,
which Spark runs as a per-partition top-k followed by a merge; joins to dimensions happen
after the aggregation or the limit, on at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.dedup import first_per_key
from cadenza.operators.joins import BroadcastLimit, join_bounded
from cadenza.plans.staging import CLASSIFIED_LOG_LINES_SQL, STAGED_PLAYS_WIDE_SQL
from cadenza.plans.star import BUILD_ARTISTS_SQL, BUILD_SONGPLAYS_SQL, BUILD_SONGS_SQL, BUILD_TIME_SQL


def daily_plays_by_level(songplays: DataFrame) -> DataFrame:
    """Resolved plays and distinct listeners per day and level."""
    return (songplays.groupBy(F.to_date("start_time").alias("play_date"), "level")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users")))


def hourly_play_counts(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Resolved plays by hour of day and weekday flag, through the time dimension.

    Plays are counted per second first, so the join to ``time`` sees one row per second.
    """
    per_second = songplays.groupBy("start_time").agg(F.count(F.lit(1)).alias("n"))
    joined = per_second.join(time.select("start_time", "hour", "weekday"), "start_time")
    return joined.groupBy("hour", "weekday").agg(F.sum("n").cast("long").alias("plays"))


def _ranked(top: DataFrame, order: list) -> DataFrame:
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs(songplays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played song ids (ties: smaller id), with titles."""
    counts = songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("song_id").asc()]
    top = counts.orderBy(*order).limit(k)
    named = top.join(songs.select("song_id", "title"), "song_id", "left")
    return _ranked(named, order).select("rank", "song_id", "title", "plays")


def top_artists(songplays: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artist ids (ties: smaller id), with names and distinct listeners.

    Listeners are counted for these ``k`` artists only.
    """
    counts = songplays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("artist_id").asc()]
    top = counts.orderBy(*order).limit(k)
    listeners = (songplays.join(F.broadcast(top.select("artist_id")), "artist_id", "left_semi")
                 .groupBy("artist_id").agg(F.countDistinct("user_id").alias("listeners")))
    named = top.join(listeners, "artist_id").join(artists.select("artist_id", "name"), "artist_id", "left")
    return _ranked(named, order).select("rank", "artist_id", "name", "plays", "listeners")


def plays_per_session(songplays: DataFrame) -> DataFrame:
    """Plays, distinct songs and time span per (user, session)."""
    return (songplays.groupBy("user_id", "session_id")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("song_id").alias("songs"),
                 F.min("start_time").alias("first_play"), F.max("start_time").alias("last_play")))


def daily_active_users(plays: DataFrame) -> DataFrame:
    """Distinct listeners and plays per UTC date over all staged plays."""
    return (plays.groupBy(F.to_date("ts").alias("play_date"))
            .agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("plays")))


def weekly_retention(plays: DataFrame) -> DataFrame:
    """Share of each week's new listeners who play again in each later week that has plays."""
    active = plays.select("user_id", F.to_date(F.date_trunc("week", "ts")).alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    new = first.groupBy("cohort_week").agg(F.count("*").alias("new_users"))
    weeks = active.agg(F.collect_set("week").alias("weeks"))  # one row, a value for each calendar week
    later = F.filter("weeks", lambda w: w > F.col("cohort_week"))
    pairs = new.join(F.broadcast(weeks), F.size("weeks") > 0).select("cohort_week", "new_users", F.explode(later).alias("week"))
    back = (active.join(first, "user_id").filter(F.col("week") > F.col("cohort_week"))
            .groupBy("cohort_week", "week").agg(F.count("*").alias("back")))
    returned = F.coalesce("back", F.lit(0)).cast("long")
    return pairs.join(back, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "new_users",
        returned.alias("returned"), (returned / F.col("new_users")).alias("share"))


def new_users_per_day(plays: DataFrame) -> DataFrame:
    """Users by date and level of their first play (smallest ts, ties by smallest id)."""
    first = plays.groupBy("user_id").agg(
        F.min_by(F.struct("ts", "level"), F.struct("ts", "id")).alias("f"))
    return (first.groupBy(F.to_date("f.ts").alias("first_date"), F.col("f.level").alias("level"))
            .agg(F.count(F.lit(1)).alias("users")))


def songs_by_release_year(songs: DataFrame) -> DataFrame:
    """Songs, distinct artists and total duration per release year (NULL year its own group)."""
    return (songs.groupBy("year")
            .agg(F.count(F.lit(1)).alias("songs"), F.countDistinct("artist_id").alias("artists"),
                 F.sum("duration").cast("decimal(19,5)").alias("total_duration")))


def plays_by_location(songplays: DataFrame) -> DataFrame:
    """Plays, listeners and artists per listener location text."""
    return (songplays.groupBy("location")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"),
                 F.countDistinct("artist_id").alias("artists")))


def songs_without_plays(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """Catalog songs that no fact row references."""
    played = songplays.select("song_id").distinct()
    return songs.join(played, "song_id", "left_anti").select("song_id", "title", "artist_id", "year")


def page_counts(classified_lines: DataFrame) -> DataFrame:
    """Lines and distinct truthy users per (page, auth) over lines holding one JSON object.

    A user given as a number and as a digit string of the same integer counts once.
    """
    parsed = classified_lines.filter(F.coalesce(F.col("reason") != "not_one_object", F.lit(True)))
    user_key = F.coalesce(F.col("user_id").cast("string"), F.col("user_id_text"))
    return (parsed.groupBy("page", "auth")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct(F.when(F.col("user_id_text").isNotNull(), user_key)).alias("users")))


def user_activity_summary(plays: DataFrame) -> DataFrame:
    """Per listener: plays, distinct songs and days active, first and last play, paid share."""
    return (plays.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("song", "artist").alias("songs"),
                 F.countDistinct(F.to_date("ts")).alias("active_days"),
                 F.min("ts").alias("first_play"), F.max("ts").alias("last_play"),
                 (F.count_if(F.col("level") == "paid") / F.count(F.lit(1))).alias("paid_share")))


def listening_sessions(plays: DataFrame, gap_minutes: int = 30, segment: str = "hour") -> DataFrame:
    """A user's plays split into sessions wherever consecutive plays are over ``gap_minutes`` apart.

    One row per session: ``session_no`` (1.. per user, in time order), first and last play
    time, and the number of plays. Plays are ordered by (ts, id). The per-user order is
    processed in time segments (default: hours): windows run within (user, segment), and a
    small window over one row per (user, segment) carries the previous segment's last play
    and the running session count across segments, so no user is sorted in a single task.
    """
    gap = gap_minutes * 60
    p = plays.select("user_id", "ts", "id", F.date_trunc(segment, "ts").alias("_cz_seg"))
    in_seg = Window.partitionBy("user_id", "_cz_seg").orderBy("ts", "id")
    by_seg = Window.partitionBy("user_id").orderBy("_cz_seg")
    seg_last = (p.groupBy("user_id", "_cz_seg").agg(F.max("ts").alias("_cz_last"))
                .withColumn("_cz_prev_seg_last", F.lag("_cz_last").over(by_seg))
                .select("user_id", "_cz_seg", "_cz_prev_seg_last"))
    p = p.join(seg_last, ["user_id", "_cz_seg"])
    prev = F.coalesce(F.lag("ts").over(in_seg), F.col("_cz_prev_seg_last"))
    seconds = F.timestamp_diff("SECOND", prev, F.col("ts"))
    p = p.withColumn("_cz_start", F.when(prev.isNull() | (seconds > gap), 1).otherwise(0))
    p = p.withColumn("_cz_in_seg", F.sum("_cz_start").over(in_seg.rowsBetween(Window.unboundedPreceding, 0)))
    seg_starts = (p.groupBy("user_id", "_cz_seg").agg(F.sum("_cz_start").alias("_cz_n"))
                  .withColumn("_cz_before", F.coalesce(F.sum("_cz_n").over(
                      by_seg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .select("user_id", "_cz_seg", "_cz_before"))
    numbered = p.join(seg_starts, ["user_id", "_cz_seg"]).withColumn(
        "session_no", (F.col("_cz_before") + F.col("_cz_in_seg")).cast("long"))
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("plays")))


def approx_daily_listeners(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners per day (``rsd`` relative std. deviation)."""
    return (plays.groupBy(F.to_date("ts").alias("play_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def approx_top_songs(songplays: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs holding at least ``share`` of all fact rows, with their play counts.

    Counts come from a partial aggregation per song (bounded memory per task), so the
    estimate is exact; the threshold is applied against the total row count.
    """
    total = songplays.count()
    counts = songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("c"))
    return (counts.filter(F.col("c") >= F.lit(total * share))
            .select("song_id", F.col("c").cast("double").alias("plays_estimate")))


def approx_duration_quantiles(songplays: DataFrame, songs: DataFrame, accuracy: int = 100_000,
                              limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """Approximate p50, p90 and p99 of played songs' durations, per level."""
    durations = songs.select("song_id", F.col("duration").cast("double").alias("duration")) \
        .filter(F.col("duration").isNotNull())
    joined = join_bounded(songplays.select("song_id", "level"), durations, "song_id", "inner", limit)
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("level").agg(q.alias("q"))
            .select("level", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def upgrade_funnel(classified_lines: DataFrame, limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """Listeners who open the upgrade page, submit an upgrade and then play on the paid level, by week of the first step.

    Each step must be at or after the one before, in whatever week. Of the paid plays only each user's latest
    one matters, and of the views the earliest, so both are reduced in the tasks that read them.
    """
    lines = classified_lines.filter(
        (F.col("reason").isNull() | (F.col("reason") != "not_one_object"))
        & F.col("user_id_text").isNotNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    paid = F.col("reason").isNull() & F.col("is_play") & (F.col("level") == "paid")
    users = (lines.groupBy("user_id")
             .agg(F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("viewed"), F.max(F.when(paid, F.col("ts"))).alias("paid"))
             .filter(F.col("viewed").isNotNull()))
    submits = lines.filter(F.col("page") == "Submit Upgrade").select("user_id", "ts")
    first = (join_bounded(submits, users.select("user_id", "viewed"), "user_id", "inner", limit)
             .filter(F.col("ts") >= F.col("viewed")).groupBy("user_id").agg(F.min("ts").alias("submitted")))
    steps = users.join(first, "user_id", "left")
    return (steps.groupBy(F.date_trunc("week", "viewed").cast("date").alias("week_start"))
            .agg(F.count("*").alias("viewed_users"), F.count("submitted").alias("submitted_users"),
                 F.count_if(F.col("paid") >= F.col("submitted")).alias("paying_users")))


def song_transitions(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often each song is followed by each other one within ``gap_minutes``, by the same listener.

    Time is cut into stretches of that length. A play's successor lies in its own stretch or the next, so each play is
    also looked at from the stretch before. Windows thus hold one listener's plays of an hour, however busy they are.
    """
    known = plays.filter(F.col("song").isNotNull() & F.col("artist").isNotNull()).select("user_id", "ts", "song", "artist", "id")
    single = first_per_key(known, ["user_id", "ts", "song", "artist"], ["id"])
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    home = F.floor(seconds / (60 * gap_minutes))
    seen = single.withColumn("home", home).withColumn("stretch", F.explode(F.array(F.col("home"), F.col("home") - 1)))
    following = F.lead(F.struct("ts", "song", "artist")).over(Window.partitionBy("user_id", "stretch").orderBy("ts", "id"))
    pairs = (seen.withColumn("next", following)
             .filter((F.col("home") == F.col("stretch"))
                     & (F.col("next.ts") <= F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col("ts")))))
    counts = (pairs.groupBy("song", "artist", F.col("next.song").alias("next_song"), F.col("next.artist").alias("next_artist"))
              .agg(F.count("*").alias("transitions"), F.countDistinct("user_id").alias("listeners")))
    total = counts.groupBy("song", "artist").agg(F.sum("transitions").alias("total"))
    return (counts.join(total, ["song", "artist"])
            .select(*counts.columns, (F.col("transitions") / F.col("total")).alias("share")))


def peak_listeners(plays: DataFrame, longest: int = 10_000) -> DataFrame:
    """The most people who listen in the same second of each day, and the first such second.

    A play lasts for its ``length``; plays without one below ``longest`` seconds are left out. Plays are cut at full hours
    and a listener's overlaps removed, so each window holds at most an hour's seconds, however many people listen.
    """
    start = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    on = (plays.filter((F.col("length") > 0) & (F.col("length") < longest))
          .select("user_id", start.alias("start"), (start + F.ceil("length")).alias("end")))
    cut = on.select("user_id", "start", "end", F.explode(F.sequence(F.floor(F.col("start") / 3600), F.floor((F.col("end") - 1) / 3600))).alias("hour"))
    parts = (cut.groupBy("user_id", "hour", F.greatest("start", F.col("hour") * 3600).alias("start"))
             .agg(F.max(F.least("end", (F.col("hour") + 1) * 3600)).alias("end")))
    heard = F.max("end").over(Window.partitionBy("user_id", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    alone = parts.select("hour", F.greatest("start", heard).alias("start"), "end").filter(F.col("start") < F.col("end"))
    changes = (alone.select("hour", F.explode(F.array(F.struct(F.col("start").alias("second"), F.lit(1).alias("change")),
                                                      F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("hour", "c.second").agg(F.sum("c.change").alias("change")))
    listeners = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    moment = F.timestamp_add("SECOND", F.col("second"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return (changes.select(moment.alias("moment"), F.col("second"), listeners.alias("listeners")).filter(F.col("listeners") > 0)
            .groupBy(F.to_date("moment").alias("play_date"))
            .agg(F.max("listeners").alias("peak"), F.max_by("moment", F.struct("listeners", -F.col("second"))).alias("peak_at")))


# ---------------------------------------------------------------------------------------
# The exact reports stated as DuckDB SQL over the landing tables, for cross-checking.

_FACTS = f"({BUILD_SONGPLAYS_SQL}) f"
_PLAYS = f"({STAGED_PLAYS_WIDE_SQL}) p"

DAILY_PLAYS_BY_LEVEL_SQL = f"""
SELECT CAST(start_time AS DATE) AS play_date, level, count(*) AS plays,
  count(DISTINCT user_id) AS users
FROM {_FACTS} GROUP BY 1, 2
"""

HOURLY_PLAY_COUNTS_SQL = f"""
SELECT t.hour, t.weekday, count(*) AS plays
FROM {_FACTS} JOIN ({BUILD_TIME_SQL}) t ON f.start_time = t.start_time
GROUP BY 1, 2
"""

TOP_SONGS_SQL = f"""
WITH c AS (SELECT song_id, count(*) AS plays FROM {_FACTS} GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, song_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, r.song_id, s.title, plays
FROM r LEFT JOIN ({BUILD_SONGS_SQL}) s ON r.song_id = s.song_id WHERE rank <= 10
"""

TOP_ARTISTS_SQL = f"""
WITH c AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
           FROM {_FACTS} GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, r.artist_id, a.name, plays, listeners
FROM r LEFT JOIN ({BUILD_ARTISTS_SQL}) a ON r.artist_id = a.artist_id WHERE rank <= 10
"""

PLAYS_PER_SESSION_SQL = f"""
SELECT user_id, session_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
  min(start_time) AS first_play, max(start_time) AS last_play
FROM {_FACTS} GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(ts AS DATE) AS play_date, count(DISTINCT user_id) AS users, count(*) AS plays
FROM {_PLAYS} GROUP BY 1
"""

WEEKLY_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM {_PLAYS}),
     born AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1),
     weeks AS (SELECT DISTINCT week FROM active)
SELECT b.cohort_week, CAST((w.week - b.cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS new_users,
       count(a.user_id) AS returned, count(a.user_id) / count(*) AS share
FROM born b JOIN weeks w ON w.week > b.cohort_week
LEFT JOIN active a ON a.user_id = b.user_id AND a.week = w.week GROUP BY 1, 2
"""

NEW_USERS_PER_DAY_SQL = f"""
SELECT CAST(ts AS DATE) AS first_date, level, count(*) AS users
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, id) AS rn FROM {_PLAYS}) x
WHERE rn = 1 GROUP BY 1, 2
"""

SONGS_BY_RELEASE_YEAR_SQL = f"""
SELECT year, count(*) AS songs, count(DISTINCT artist_id) AS artists,
  CAST(sum(duration) AS DECIMAL(19,5)) AS total_duration
FROM ({BUILD_SONGS_SQL}) s GROUP BY 1
"""

PLAYS_BY_LOCATION_SQL = f"""
SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners,
  count(DISTINCT artist_id) AS artists
FROM {_FACTS} GROUP BY 1
"""

SONGS_WITHOUT_PLAYS_SQL = f"""
SELECT song_id, title, artist_id, year FROM ({BUILD_SONGS_SQL}) s
WHERE song_id NOT IN (SELECT song_id FROM {_FACTS})
"""

PAGE_COUNTS_SQL = f"""
SELECT page, auth, count(*) AS lines,
  count(DISTINCT CASE WHEN user_id_text IS NOT NULL
                      THEN coalesce(CAST(user_id AS VARCHAR), user_id_text) END) AS users
FROM ({CLASSIFIED_LOG_LINES_SQL}) c
WHERE reason IS NULL OR reason <> 'not_one_object'
GROUP BY 1, 2
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS plays,
  count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS songs,
  count(DISTINCT CAST(ts AS DATE)) AS active_days, min(ts) AS first_play, max(ts) AS last_play,
  count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM {_PLAYS} GROUP BY 1
"""

LISTENING_SESSIONS_SQL = f"""
WITH o AS (
  SELECT user_id, ts, id, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, id) AS prev FROM {_PLAYS}
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, ts) > 1800 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM o
)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, min(ts) AS session_start,
  max(ts) AS session_end, count(*) AS plays
FROM s GROUP BY 1, 2
"""

UPGRADE_FUNNEL_SQL = f"""
WITH l AS (
  SELECT * FROM ({CLASSIFIED_LOG_LINES_SQL}) c
  WHERE coalesce(reason, '') <> 'not_one_object' AND user_id_text IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
), v AS (SELECT user_id, min(ts) AS viewed FROM l WHERE page = 'Upgrade' GROUP BY 1),
s AS (SELECT v.user_id, viewed, min(ts) AS submitted
      FROM v LEFT JOIN l ON l.user_id = v.user_id AND page = 'Submit Upgrade' AND ts >= viewed GROUP BY 1, 2)
SELECT CAST(date_trunc('week', viewed) AS DATE) AS week_start, count(*) AS viewed_users, count(submitted) AS submitted_users,
  count(*) FILTER (EXISTS (SELECT 1 FROM {_PLAYS} WHERE p.user_id = s.user_id AND p.level = 'paid' AND p.ts >= submitted)) AS paying_users
FROM s GROUP BY 1
"""

SONG_TRANSITIONS_SQL = f"""
WITH d AS (
  SELECT user_id, ts, song, artist, min(id) AS id FROM {_PLAYS} WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2, 3, 4
), n AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, id)
), t AS (
  SELECT song, artist, next_song, next_artist, count(*) AS transitions, count(DISTINCT user_id) AS listeners
  FROM n WHERE next_ts <= ts + INTERVAL 30 MINUTE GROUP BY 1, 2, 3, 4
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY song, artist) AS share FROM t
"""

PEAK_LISTENERS_SQL = f"""
WITH s AS (
  SELECT DISTINCT user_id, ts + to_seconds(unnest(range(CAST(ceil(length) AS BIGINT)))) AS t
  FROM {_PLAYS} WHERE length > 0 AND length < 10000
), n AS (SELECT t, count(*) AS listeners FROM s GROUP BY 1)
SELECT CAST(t AS DATE) AS play_date, listeners AS peak, t AS peak_at
FROM n QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY listeners DESC, t) = 1
"""
