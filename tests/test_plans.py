"""Physical plans: JVM-only execution, partitioned row-level windows, pruned scans."""

import contextlib
import io
import os
import re

import pytest

from cadenza.plans import jobs, staging, star

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def landing(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["stage_event_logs", "build_songplays", "top_artists", "user_level_history",
                                  "listening_sessions", "duplicate_event_lines", "match_plays_to_catalog",
                                  "data_quality_summary"])
def test_no_python_in_plan(spark, landing, name):
    text = plan_text(getattr(jobs, name)(spark, landing))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_file_transform_is_the_python_step(spark, landing):
    assert "MapInPandas" in plan_text(jobs.apply_file_transform(spark, landing))


@pytest.mark.parametrize("name", ["user_level_history", "listening_sessions"])
def test_row_level_windows_are_partitioned_by_user(spark, landing, name):
    text = plan_text(getattr(jobs, name)(spark, landing))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", text)
    # The serial-key offsets window runs over one row per partition, not over rows.
    row_level = [s for s in specs if not s.startswith("_cz_part")]
    assert row_level
    for spec in row_level:
        assert spec.startswith("user_id"), spec


def test_rows_are_numbered_only_where_ids_are_a_result(spark, landing, monkeypatch):
    logs, songs = jobs._logs(spark, landing), jobs._songs(spark, landing)

    def number(*args, **kwargs):
        raise AssertionError("rows are sorted and numbered for nothing")

    monkeypatch.setattr(jobs, "_logs", lambda *args: logs)
    monkeypatch.setattr(jobs, "_songs", lambda *args: songs)
    monkeypatch.setattr(staging, "assign_serial", number)
    monkeypatch.setattr(star, "assign_serial", number)
    for name in ("build_artists", "build_songs", "build_users", "build_time", "build_time_in_zone", "count_resolved_plays",
                 "stage_events_untyped", "daily_plays_by_level", "hourly_play_counts", "top_songs", "top_artists",
                 "plays_per_session", "daily_active_users", "new_users_per_day", "approx_daily_listeners",
                 "approx_top_songs", "approx_duration_quantiles", "songs_without_plays", "plays_by_location",
                 "data_quality_summary", "user_level_history", "latest_play_ties", "latest_play_per_user",
                 "invalid_session_ids", "match_plays_to_catalog", "unmatched_plays", "song_id_conflicts",
                 "artist_name_variants", "late_event_lines", "quarantine_by_file", "user_activity_summary",
                 "listening_sessions"):
        getattr(jobs, name)(spark, landing)


def test_landing_scans_read_only_needed_columns(spark, landing):
    text = plan_text(jobs.list_json_files(spark, landing))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<path:string>"]
    text = plan_text(jobs.validate_song_files(spark, landing))
    assert "ReadSchema: struct<path:string,body:string>" in text
    assert "StringEndsWith(path,.json)" in text
