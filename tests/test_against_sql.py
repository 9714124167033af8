"""Each exact job against its DuckDB statement over the sf0.01 landing tables."""

import os

import pytest

from cadenza.plans import jobs, quality, reports, star
from cadenza.plans import staging as st
from compare import assert_same, duck

JOBS = [
    "list_json_files", "validate_song_files", "validate_event_lines", "stage_song_files",
    "stage_event_logs", "filter_next_song_plays", "stage_events_untyped", "build_artists",
    "build_songs", "build_users", "build_time", "build_time_in_zone", "build_songplays",
    "count_resolved_plays",
    "daily_plays_by_level", "hourly_play_counts", "top_songs", "top_artists", "plays_per_session",
    "daily_active_users", "new_users_per_day", "songs_by_release_year", "plays_by_location",
    "songs_without_plays", "page_counts", "match_plays_to_catalog", "unmatched_plays",
    "invalid_session_ids", "length_mismatches", "latest_play_per_user", "latest_play_ties",
    "user_level_history", "song_id_conflicts", "artist_name_variants", "duplicate_event_lines",
    "late_event_lines", "data_quality_summary", "quarantine_by_file", "user_activity_summary",
    "listening_sessions", "weekly_retention", "upgrade_funnel", "song_transitions",
    "peak_listeners", "duplicate_artist_groups",
]


def statement(name: str) -> str:
    for module in (st, star, reports, quality):
        sql = getattr(module, name.upper() + "_SQL", None)
        if sql:
            return sql
    raise KeyError(name)


@pytest.fixture(scope="module")
def landing(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(landing):
    return duck(landing)


@pytest.mark.parametrize("name", JOBS)
def test_job_equals_statement(spark, landing, con, name):
    assert_same(getattr(jobs, name)(spark, landing), con, statement(name))
