"""Runnable jobs: each takes a session and a landing folder and returns a DataFrame.

The landing folder holds the raw tables described in :mod:`cadenza.sources.tables`. Jobs
that write (the warehouse builds and maintenance jobs) use a fresh warehouse under the
shared work directory unless one is passed in. Parameters that a job needs (a cutoff
date, a user id, a zone) have defaults here and can be passed explicitly.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza import sources
from cadenza.operators.merge import unseen_rows
from cadenza.plans import incremental, maintenance, quality, reconcile, refresh, reports, star
from cadenza.plans import staging as st
from cadenza.plans.warehouse import Warehouse, validate_star
from cadenza.schema import SONG_STAGING
from cadenza.session import work_dir

# Example parameters of the parameterised jobs.
DEFAULT_EVENT_CUTOFF = "2024-12-15"
DEFAULT_CATALOG_CUTOFF = "2024-06-01 00:00:00"
DEFAULT_BACKFILL_CUTOFF = "2024-09-01 00:00:00"
DEFAULT_ZONE = "America/New_York"
DEFAULT_USER = 7


def _songs(spark: SparkSession, landing: str) -> st.StageResult:
    return st.stage_song_files(sources.song_files(spark, landing))


def _logs(spark: SparkSession, landing: str) -> st.StageResult:
    return st.stage_event_logs(sources.log_lines(spark, landing))


def _loaded(spark: SparkSession, landing: str, validate: bool = True) -> Warehouse:
    """A warehouse freshly refreshed from the landing folder."""
    wh = Warehouse.scratch(spark)
    refresh.full_refresh(spark, sources.song_files(spark, landing), sources.log_lines(spark, landing), wh,
                         validate=validate)
    return wh


# --- discovery, validation and staging -----------------------------------------------


def list_json_files(spark: SparkSession, landing: str) -> DataFrame:
    return st.select_json_files(sources.song_files(spark, landing)).select("path")


def validate_song_files(spark: SparkSession, landing: str) -> DataFrame:
    return st.validate_song_files(sources.song_files(spark, landing))


def validate_event_lines(spark: SparkSession, landing: str) -> DataFrame:
    return st.validate_event_lines(sources.log_lines(spark, landing))


def stage_song_files(spark: SparkSession, landing: str) -> DataFrame:
    return _songs(spark, landing).rows


def stage_event_logs(spark: SparkSession, landing: str) -> DataFrame:
    return _logs(spark, landing).rows


def stage_events_untyped(spark: SparkSession, landing: str) -> DataFrame:
    return st.stage_events_untyped(_logs(spark, landing))


def filter_next_song_plays(spark: SparkSession, landing: str) -> DataFrame:
    return st.filter_next_song_plays(sources.log_lines(spark, landing))


def apply_file_transform(spark: SparkSession, landing: str) -> DataFrame:
    """Example per-file transform: song id and title of each readable catalog file."""
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("song_id", T.StringType()),
                           T.StructField("title", T.StringType())])
    files = st.select_json_files(sources.song_files(spark, landing))
    return sources.apply_file_transform(files, song_id_and_title, schema)


def song_id_and_title(path: str, body: str):
    """One (path, song_id, title) row for a file holding one JSON object, else none."""
    try:
        record = json.loads(body)
    except ValueError:
        return []
    if not isinstance(record, dict):
        return []
    return [(path, *(v if v is None or isinstance(v, str) else json.dumps(v)
                     for v in (record.get("song_id"), record.get("title"))))]


def tsv_round_trip_song_staging(spark: SparkSession, landing: str) -> DataFrame:
    rows = _songs(spark, landing).rows
    folder = work_dir(spark, "tsv")
    sources.export_delimited(rows, folder)
    return sources.load_delimited(spark, folder, SONG_STAGING)


# --- star tables --------------------------------------------------------------------


def reset_warehouse(spark: SparkSession, landing: str) -> DataFrame:
    """Drop a loaded warehouse and recreate its tables empty; returns their columns."""
    warehouse = _loaded(spark, landing)
    warehouse.reset()
    return warehouse.describe()


def _write_one(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    wh = Warehouse.scratch(spark)
    wh.ensure()
    return wh.publish({name: df}, validate=False, layout=False)[name]


def build_artists(spark: SparkSession, landing: str) -> DataFrame:
    return _write_one(spark, "artists", star.build_artists(_songs(spark, landing).ordered))


def build_songs(spark: SparkSession, landing: str) -> DataFrame:
    return _write_one(spark, "songs", star.build_songs(_songs(spark, landing).ordered))


def build_users(spark: SparkSession, landing: str) -> DataFrame:
    return _write_one(spark, "users", star.build_users(_logs(spark, landing).ordered))


def build_time(spark: SparkSession, landing: str) -> DataFrame:
    return _write_one(spark, "time", star.build_time(_logs(spark, landing).ordered))


def build_time_in_zone(spark: SparkSession, landing: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return star.build_time_in_zone(_logs(spark, landing).ordered, zone)


def build_songplays(spark: SparkSession, landing: str) -> DataFrame:
    plays, songs = _logs(spark, landing).ordered, _songs(spark, landing).ordered
    return _write_one(spark, "songplays", star.build_songplays(plays, songs))


def count_resolved_plays(spark: SparkSession, landing: str) -> DataFrame:
    return star.count_resolved_plays(_facts(spark, landing))


def warehouse_full_refresh(spark: SparkSession, landing: str) -> DataFrame:
    wh = Warehouse.scratch(spark)
    return refresh.full_refresh(spark, sources.song_files(spark, landing),
                                sources.log_lines(spark, landing), wh,
                                quarantine_dir=f"{wh.location}/_quarantine")


def warehouse_refresh_in_zone(spark: SparkSession, landing: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rebuild the warehouse in the wall-clock time of a zone; returns the fact table."""
    wh = Warehouse.scratch(spark)
    refresh.full_refresh(spark, sources.song_files(spark, landing), sources.log_lines(spark, landing), wh,
                         quarantine_dir=f"{wh.location}/_quarantine", zone=zone)
    return wh.table("songplays")


def check_primary_keys(spark: SparkSession, landing: str) -> DataFrame:
    return validate_star(_loaded(spark, landing, validate=False).tables()).primary_keys


def check_fact_not_null(spark: SparkSession, landing: str) -> DataFrame:
    return validate_star(_loaded(spark, landing, validate=False).tables()).fact_not_null


def check_foreign_keys(spark: SparkSession, landing: str) -> DataFrame:
    return validate_star(_loaded(spark, landing, validate=False).tables()).foreign_keys


def cluster_songplays(spark: SparkSession, landing: str) -> DataFrame:
    """Write songplays clustered by start_time and songs by artist_id; return songplays."""
    plays, songs = _logs(spark, landing).ordered, _songs(spark, landing).ordered
    wh = Warehouse.scratch(spark)
    wh.ensure()
    tables = {"songplays": star.build_songplays(plays, songs), "songs": star.build_songs(songs)}
    return wh.publish(tables, validate=False)["songplays"]  # which lays tables out by their cluster keys


def lookup_plays_by_user(spark: SparkSession, landing: str, user_id: int = DEFAULT_USER) -> DataFrame:
    return build_songplays(spark, landing).filter(F.col("user_id") == F.lit(user_id))


def lookup_songs_by_artist(spark: SparkSession, landing: str, artist_id: str | None = None) -> DataFrame:
    """Songs of one artist; by default the artist of the smallest song id in the catalog."""
    songs = build_songs(spark, landing)
    if artist_id is None:
        first = songs.orderBy("song_id").select("artist_id").limit(1).collect()
        artist_id = first[0][0] if first else ""
    return songs.filter(F.col("artist_id") == F.lit(artist_id))


def preview_songplays(spark: SparkSession, landing: str, n: int = 5) -> DataFrame:
    plays, songs = _logs(spark, landing).ordered, _songs(spark, landing).ordered
    return star.build_songplays(plays, songs).orderBy("songplay_id").limit(n)


# --- incremental loads and maintenance --------------------------------------------------


def upsert_users(spark: SparkSession, landing: str, cutoff: str = DEFAULT_EVENT_CUTOFF) -> DataFrame:
    before, after = incremental.split_by_file_date(sources.log_lines(spark, landing), cutoff)
    wh = Warehouse.scratch(spark)
    wh.ensure()
    wh.publish({"users": star.build_users(st.stage_event_logs(before).ordered)}, validate=False)
    changed = incremental.upsert_users(wh.table("users"), st.stage_event_logs(after).ordered)
    return wh.publish({"users": changed}, validate=False)["users"]


def _after_event_load(spark: SparkSession, landing: str, cutoff: str) -> tuple[Warehouse, DataFrame]:
    """A warehouse of the logs up to ``cutoff``, with the later ones loaded as a batch, and the batch's fact rows."""
    files = sources.song_files(spark, landing)
    before, after = incremental.split_by_file_date(sources.log_lines(spark, landing), cutoff)
    wh = Warehouse.scratch(spark)
    refresh.full_refresh(spark, files, before, wh)
    return wh, incremental.load_event_batch(wh, files, after, quarantine_dir=f"{wh.location}/_quarantine/log_lines")


def incremental_event_load(spark: SparkSession, landing: str,
                           cutoff: str = DEFAULT_EVENT_CUTOFF) -> DataFrame:
    return _after_event_load(spark, landing, cutoff)[1]


def _after_catalog_load(spark: SparkSession, landing: str, cutoff: str) -> dict[str, DataFrame]:
    """Songs and artists of the catalog before ``cutoff``, with the later files loaded as a batch."""
    files = st.select_json_files(sources.song_files(spark, landing))
    before, after = incremental.split_by_modified(files, cutoff)
    wh = Warehouse.scratch(spark)
    wh.ensure()
    stored = st.stage_song_files(before).ordered
    wh.publish({"songs": star.build_songs(stored), "artists": star.build_artists(stored)}, validate=False)
    return incremental.load_catalog_batch(wh, after, quarantine_dir=f"{wh.location}/_quarantine/song_files")


def incremental_catalog_load(spark: SparkSession, landing: str,
                             cutoff: str = DEFAULT_CATALOG_CUTOFF) -> DataFrame:
    return _after_catalog_load(spark, landing, cutoff)["songs"]


def reconcile_warehouse(spark: SparkSession, landing: str, event_cutoff: str = DEFAULT_EVENT_CUTOFF,
                        catalog_cutoff: str = DEFAULT_CATALOG_CUTOFF) -> DataFrame:
    """Compare tables kept by incremental loads with a full rebuild; the differing rows are written out."""
    wh, _ = _after_event_load(spark, landing, event_cutoff)
    stored = {**wh.tables(), **_after_catalog_load(spark, landing, catalog_cutoff)}
    songs, plays = _songs(spark, landing).ordered, _logs(spark, landing).ordered
    facts = star.resolved_facts(plays, songs).withColumn("songplay_id", F.lit(None).cast("long"))
    rebuilt = {"songs": star.build_songs(songs), "artists": star.build_artists(songs), "users": star.build_users(plays),
               "time": star.build_time(plays), "songplays": facts}
    return reconcile.reconcile(stored, rebuilt, work_dir(spark, "differences"))


def backfill_songplays(spark: SparkSession, landing: str, cutoff: str = DEFAULT_BACKFILL_CUTOFF) -> DataFrame:
    """Load all logs with the catalog as it was at ``cutoff``, then add what later catalog files match."""
    files = st.select_json_files(sources.song_files(spark, landing))
    before, after = incremental.split_by_modified(files, cutoff)
    lines, wh = sources.log_lines(spark, landing), Warehouse.scratch(spark)
    refresh.full_refresh(spark, before, lines, wh)
    return incremental.backfill_songplays(wh, lines, after, quarantine_dir=f"{wh.location}/_quarantine/song_files")


def check_batch_keys(spark: SparkSession, landing: str, event_cutoff: str = DEFAULT_EVENT_CUTOFF,
                     catalog_cutoff: str = DEFAULT_BACKFILL_CUTOFF) -> DataFrame:
    """Keys that new songs and fact rows would use before their parents are stored."""
    files = st.select_json_files(sources.song_files(spark, landing))
    old_files, new_files = incremental.split_by_modified(files, catalog_cutoff)
    old_lines, new_lines = incremental.split_by_file_date(sources.log_lines(spark, landing), event_cutoff)
    old_songs, old_plays = st.stage_song_files(old_files).ordered, st.stage_event_logs(old_lines).ordered
    stored = {"songs": star.build_songs(old_songs), "artists": star.build_artists(old_songs),
              "users": star.build_users(old_plays), "time": star.build_time(old_plays)}
    new_songs = unseen_rows(stored["songs"], star.build_songs(st.stage_song_files(new_files).ordered), ["song_id"], ["song_id"])
    facts = star.resolved_facts(st.stage_event_logs(new_lines).ordered, st.stage_song_files(files).ordered)
    return incremental.missing_batch_keys(stored, {"songs": new_songs, "songplays": facts})


def delete_artists_restricted(spark: SparkSession, landing: str) -> DataFrame:
    wh = _loaded(spark, landing)
    return maintenance.delete_artists_restricted(wh, sources.artist_removals(spark, landing))


def rename_artist_ids_cascade(spark: SparkSession, landing: str) -> DataFrame:
    wh = _loaded(spark, landing)
    return maintenance.rename_artist_ids_cascade(wh, sources.artist_key_changes(spark, landing))


# --- reports ------------------------------------------------------------------------


def _facts(spark: SparkSession, landing: str) -> DataFrame:
    """Fact rows without numbers, which no report needs."""
    return star.resolved_facts(_logs(spark, landing).ordered, _songs(spark, landing).ordered)


def daily_plays_by_level(spark: SparkSession, landing: str) -> DataFrame:
    return reports.daily_plays_by_level(_facts(spark, landing))


def hourly_play_counts(spark: SparkSession, landing: str) -> DataFrame:
    plays, songs = _logs(spark, landing).ordered, _songs(spark, landing).ordered
    return reports.hourly_play_counts(star.resolved_facts(plays, songs), star.build_time(plays))


def top_songs(spark: SparkSession, landing: str) -> DataFrame:
    songs = _songs(spark, landing).ordered
    facts = star.resolved_facts(_logs(spark, landing).ordered, songs)
    return reports.top_songs(facts, star.build_songs(songs))


def top_artists(spark: SparkSession, landing: str) -> DataFrame:
    songs = _songs(spark, landing).ordered
    facts = star.resolved_facts(_logs(spark, landing).ordered, songs)
    return reports.top_artists(facts, star.build_artists(songs))


def plays_per_session(spark: SparkSession, landing: str) -> DataFrame:
    return reports.plays_per_session(_facts(spark, landing))


def daily_active_users(spark: SparkSession, landing: str) -> DataFrame:
    return reports.daily_active_users(_logs(spark, landing).ordered)


def weekly_retention(spark: SparkSession, landing: str) -> DataFrame:
    return reports.weekly_retention(_logs(spark, landing).ordered)


def new_users_per_day(spark: SparkSession, landing: str) -> DataFrame:
    return reports.new_users_per_day(_logs(spark, landing).ordered)


def songs_by_release_year(spark: SparkSession, landing: str) -> DataFrame:
    return reports.songs_by_release_year(star.build_songs(_songs(spark, landing).ordered))


def page_counts(spark: SparkSession, landing: str) -> DataFrame:
    return reports.page_counts(st.classify_log_lines(sources.log_lines(spark, landing)))


def approx_daily_listeners(spark: SparkSession, landing: str) -> DataFrame:
    return reports.approx_daily_listeners(_logs(spark, landing).ordered)


def approx_top_songs(spark: SparkSession, landing: str) -> DataFrame:
    return reports.approx_top_songs(_facts(spark, landing))


def approx_duration_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    songs = _songs(spark, landing).ordered
    facts = star.resolved_facts(_logs(spark, landing).ordered, songs)
    return reports.approx_duration_quantiles(facts, star.build_songs(songs))


def songs_without_plays(spark: SparkSession, landing: str) -> DataFrame:
    songs = _songs(spark, landing).ordered
    facts = star.resolved_facts(_logs(spark, landing).ordered, songs)
    return reports.songs_without_plays(star.build_songs(songs), facts)


def plays_by_location(spark: SparkSession, landing: str) -> DataFrame:
    return reports.plays_by_location(_facts(spark, landing))


# --- data quality ----------------------------------------------------------------------


def data_quality_summary(spark: SparkSession, landing: str) -> DataFrame:
    files = sources.song_files(spark, landing)
    songs, logs = st.stage_song_files(files), _logs(spark, landing)
    return quality.data_quality_summary(files, songs.classified, logs.classified, logs.ordered, songs.ordered)


def user_level_history(spark: SparkSession, landing: str) -> DataFrame:
    return quality.user_level_history(_logs(spark, landing).ordered)


def length_mismatches(spark: SparkSession, landing: str) -> DataFrame:
    logs, songs = _logs(spark, landing), _songs(spark, landing)
    facts = star.build_songplays(logs.ordered, songs.ordered, extra=["length", "s_duration"])
    return quality.length_mismatches(facts)


def latest_play_ties(spark: SparkSession, landing: str) -> DataFrame:
    return quality.latest_play_ties(_logs(spark, landing).ordered)


def latest_play_per_user(spark: SparkSession, landing: str) -> DataFrame:
    return quality.latest_play_per_user(_logs(spark, landing).ordered)


def invalid_session_ids(spark: SparkSession, landing: str) -> DataFrame:
    return quality.invalid_session_ids(_logs(spark, landing).ordered, _songs(spark, landing).ordered)


def match_plays_to_catalog(spark: SparkSession, landing: str) -> DataFrame:
    return quality.match_plays_to_catalog(_logs(spark, landing).ordered, _songs(spark, landing).ordered)


def unmatched_plays(spark: SparkSession, landing: str) -> DataFrame:
    return quality.unmatched_plays(_logs(spark, landing).ordered, _songs(spark, landing).ordered)


def song_id_conflicts(spark: SparkSession, landing: str) -> DataFrame:
    return quality.song_id_conflicts(_songs(spark, landing).ordered)


def artist_name_variants(spark: SparkSession, landing: str) -> DataFrame:
    return quality.artist_name_variants(_songs(spark, landing).ordered)


def duplicate_event_lines(spark: SparkSession, landing: str) -> DataFrame:
    return quality.duplicate_event_lines(sources.log_lines(spark, landing))


def late_event_lines(spark: SparkSession, landing: str) -> DataFrame:
    return quality.late_event_lines(_logs(spark, landing).ordered)


def quarantine_by_file(spark: SparkSession, landing: str) -> DataFrame:
    songs, logs = _songs(spark, landing), _logs(spark, landing)
    return quality.quarantine_by_file(songs.rejected, logs.rejected)


def user_activity_summary(spark: SparkSession, landing: str) -> DataFrame:
    return reports.user_activity_summary(_logs(spark, landing).ordered)


def listening_sessions(spark: SparkSession, landing: str) -> DataFrame:
    return reports.listening_sessions(_logs(spark, landing).ordered)


def upgrade_funnel(spark: SparkSession, landing: str) -> DataFrame:
    return reports.upgrade_funnel(_logs(spark, landing).classified)


def song_transitions(spark: SparkSession, landing: str) -> DataFrame:
    return reports.song_transitions(_logs(spark, landing).ordered)


def peak_listeners(spark: SparkSession, landing: str) -> DataFrame:
    return reports.peak_listeners(_logs(spark, landing).ordered)


def duplicate_artist_groups(spark: SparkSession, landing: str) -> DataFrame:
    return quality.duplicate_artist_groups(_songs(spark, landing).ordered)


def suggest_catalog_matches(spark: SparkSession, landing: str) -> DataFrame:
    songs = _songs(spark, landing).ordered
    return quality.suggest_catalog_matches(quality.unmatched_plays(_logs(spark, landing).ordered, songs), songs)
