"""Jobs without a single SQL statement, checked by exact answers, round trips and rules."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cadenza import sources
from cadenza.plans import incremental, jobs, refresh, reports
from cadenza.plans import staging as st
from cadenza.plans import star
from cadenza.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def landing(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def staged(spark, landing):
    songs = st.stage_song_files(sources.song_files(spark, landing)).rows
    plays = st.stage_event_logs(sources.log_lines(spark, landing)).rows
    return songs, plays, star.build_songplays(plays, songs)


def test_approx_daily_listeners_within_bounds(spark, staged):
    _, plays, _ = staged
    exact = {r.play_date: r.users for r in reports.daily_active_users(plays).collect()}
    est = {r.play_date: r.users_estimate for r in reports.approx_daily_listeners(plays).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_approx_top_songs_bounds(spark, staged):
    _, _, facts = staged
    n = facts.count()
    counts = {r.song_id: r["count"] for r in facts.groupBy("song_id").count().collect()}
    got = {r.song_id: r.plays_estimate for r in reports.approx_top_songs(facts).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.02 * counts[s] for s in got)


def test_approx_duration_quantiles_bounds(spark, staged):
    songs, _, facts = staged
    dims = star.build_songs(songs)
    got = {r.level: r for r in reports.approx_duration_quantiles(facts, dims).collect()}
    pairs = facts.join(dims.select("song_id", "duration"), "song_id").filter(F.col("duration").isNotNull())
    by_level = {}
    for r in pairs.select("level", F.col("duration").cast("double")).collect():
        by_level.setdefault(r.level, []).append(r.duration)
    assert set(got) == set(by_level)
    for level, values in by_level.items():
        values.sort()
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = next(v for i, v in enumerate(values) if i + 1 >= q * len(values))
            assert abs(getattr(got[level], field) - exact) <= 0.02 * exact


def test_tsv_round_trip_keeps_every_value(spark, landing):
    staged = jobs.stage_song_files(spark, landing)
    back = jobs.tsv_round_trip_song_staging(spark, landing)
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in staged.dtypes]
    assert sorted(map(tuple, staged.select(*norm).collect()), key=repr) == \
        sorted(map(tuple, back.collect()), key=repr)


def test_tsv_round_trip_of_awkward_text(spark, tmp_path):
    # Made-up values with separators, quotes, backslashes and line breaks.
    rows = [(1, 'a\tb', 'line1\nline2', '"quoted"', 'back\\slash', ''), (2, None, ' lead', 'trail ', '夜', 'x')]
    schema = "id long, a string, b string, c string, d string, e string"
    df = spark.createDataFrame(rows, schema)
    sources.export_delimited(df, str(tmp_path / "tsv"))
    back = sources.load_delimited(spark, str(tmp_path / "tsv"), df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, 'a\tb', 'line1\nline2', '"quoted"', 'back\\slash', None),
                                        (2, None, ' lead', 'trail ', '夜', 'x')]


def test_cluster_lookup_and_preview_keep_rows(spark, landing, staged):
    _, _, facts = staged
    expected = sorted(map(tuple, facts.collect()))
    assert sorted(map(tuple, jobs.cluster_songplays(spark, landing).collect())) == expected
    user_rows = jobs.lookup_plays_by_user(spark, landing, 7).collect()
    assert sorted(map(tuple, user_rows)) == sorted(map(tuple, facts.filter("user_id = 7").collect()))
    preview = jobs.preview_songplays(spark, landing).collect()
    assert len(preview) == 5 and set(map(tuple, preview)) <= set(expected)


def test_apply_file_transform_matches_python(spark, landing):
    files = st.select_json_files(sources.song_files(spark, landing)).collect()
    expected = sorted(tuple(r) for f in files for r in jobs.song_id_and_title(f.path, f.body))
    got = sorted(map(tuple, jobs.apply_file_transform(spark, landing).collect()))
    assert got == expected


def test_upsert_users_rules(spark, landing):
    before, after = incremental.split_by_file_date(sources.log_lines(spark, landing), "2024-12-15")
    stored = star.build_users(st.stage_event_logs(before).rows)
    batch = star.build_users(st.stage_event_logs(after).rows)
    merged = {r.user_id: tuple(r) for r in jobs.upsert_users(spark, landing).collect()}
    for r in batch.collect():
        assert merged[r.user_id] == tuple(r)
    batch_ids = {r.user_id for r in batch.collect()}
    for r in stored.collect():
        if r.user_id not in batch_ids:
            assert merged[r.user_id] == tuple(r)
    again = incremental.upsert_users(
        incremental.upsert_users(stored, st.stage_event_logs(after).rows), st.stage_event_logs(after).rows)
    assert {r.user_id: tuple(r) for r in again.collect()} == merged


def test_incremental_event_load_continues_and_is_idempotent(spark, landing):
    files = sources.song_files(spark, landing)
    before, after = incremental.split_by_file_date(sources.log_lines(spark, landing), "2024-12-15")
    wh = Warehouse.scratch(spark)
    refresh.full_refresh(spark, files, before, wh)
    stored_max = wh.table("songplays").agg(F.max("songplay_id")).first()[0]
    stored_rows = sorted(map(tuple, wh.table("songplays").collect()))
    appended = incremental.load_event_batch(wh, files, after)
    got = sorted(map(tuple, appended.collect()))
    expected = star.build_songplays(st.stage_event_logs(after).rows, st.stage_song_files(files).rows,
                                    start=stored_max + 1)
    assert got == sorted(map(tuple, expected.collect()))
    total = wh.table("songplays").count()
    incremental.load_event_batch(wh, files, after)
    assert wh.table("songplays").count() == total
    kept = wh.table("songplays").filter(F.col("songplay_id") <= stored_max)
    assert sorted(map(tuple, kept.collect())) == stored_rows


def test_incremental_catalog_load_only_adds(spark, landing):
    songs = jobs.incremental_catalog_load(spark, landing)
    files = st.select_json_files(sources.song_files(spark, landing))
    old, new = incremental.split_by_modified(files, jobs.DEFAULT_CATALOG_CUTOFF)
    stored = {r.song_id: tuple(r) for r in star.build_songs(st.stage_song_files(old).rows).collect()}
    got = {r.song_id: tuple(r) for r in songs.collect()}
    assert all(got[k] == v for k, v in stored.items())
    batch_first = star.build_songs(st.stage_song_files(new).rows)
    for r in batch_first.collect():
        if r.song_id not in stored:
            assert got[r.song_id] == tuple(r)
    assert len(got) == len(set(stored) | {r.song_id for r in batch_first.collect()})


def test_song_id_and_title_transform_is_total():
    assert jobs.song_id_and_title("p", "{") == []
    assert jobs.song_id_and_title("p", "[1]") == []
    assert jobs.song_id_and_title("p", json.dumps({"song_id": "S", "title": "T"})) == [("p", "S", "T")]


def test_time_in_zone_matches_python_zone_rules(spark, staged):
    from zoneinfo import ZoneInfo

    _, plays, _ = staged
    zone = ZoneInfo("America/New_York")
    utc = dt.timezone.utc
    expected = set()
    for r in plays.select("ts").distinct().collect():
        wall = r.ts.replace(tzinfo=utc).astimezone(zone).replace(tzinfo=None)
        iso = wall.isocalendar()
        expected.add((wall, wall.hour, wall.day, iso[1], wall.month, wall.year, wall.weekday() < 5))
    got = {tuple(r) for r in star.build_time_in_zone(plays, "America/New_York").collect()}
    assert got == expected
    assert sorted(map(tuple, star.build_time_in_zone(plays, "UTC").collect())) == \
        sorted(map(tuple, star.build_time(plays).collect()))


@pytest.mark.parametrize("name", ["check_primary_keys", "check_fact_not_null", "check_foreign_keys"])
def test_fresh_load_has_no_violations(spark, landing, name):
    assert getattr(jobs, name)(spark, landing).count() == 0


def test_lookup_songs_by_artist(spark, landing, staged):
    songs, _, _ = staged
    dims = star.build_songs(songs)
    artist = dims.orderBy("song_id").first().artist_id
    got = sorted(map(tuple, jobs.lookup_songs_by_artist(spark, landing).collect()))
    assert got == sorted(map(tuple, dims.filter(F.col("artist_id") == artist).collect()))
    assert jobs.lookup_songs_by_artist(spark, landing, " " + artist.lower()).count() == 0
