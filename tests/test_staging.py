"""Staging rules on small landing rows: selection, rejection reasons, typing and ids."""

import datetime as dt

import pytest

from cadenza.plans import staging as st
from cadenza.plans import star
from golden import EVENT_LINES, SONG_FILES, line_rows, song_rows

PLAY = ('{{"userId":{user},"page":"NextSong","ts":{ts},"song":"S","artist":"A","firstName":"F",'
        '"lastName":"L","gender":"F","level":{level},"sessionId":{session},"location":"X",'
        '"userAgent":{agent}}}')


def play(user='"1"', ts=1541106106000, level='"free"', session='1', agent='"a"'):
    return PLAY.format(user=user, ts=ts, level=level, session=session, agent=agent)


def files_df(spark, files):
    return spark.createDataFrame(song_rows(files), "path string, body string")


def lines_df(spark, lines):
    return spark.createDataFrame(line_rows(lines), "path string, line_no int, line string")


def reasons(df, key="path"):
    return {r[key]: r.reason for r in df.collect()}


SONG = ('{"song_id":"S1","title":"T","artist_id":"A1","artist_name":"N","artist_location":"L",'
        '"artist_latitude":1.5,"artist_longitude":2.5,"year":2000,"duration":100.0}')


def test_song_selection_and_reasons(spark):
    files = {
        "a/ok.json": SONG,
        "a/two.json": SONG + " " + SONG,
        "a/empty.json": "",
        "a/array.json": "[" + SONG + "]",
        "a/noyear.json": SONG.replace(',"year":2000', ""),
        "a/nullkey.json": SONG.replace('"song_id":"S1"', '"song_id":""'),
        "a/zerokey.json": SONG.replace('"artist_id":"A1"', '"artist_id":0'),
        "a/long.json": SONG.replace('"S1"', '"S' + "1" * 18 + '"'),
        "a/dur.json": SONG.replace("100.0", "12000.25"),
        "a/lat.json": SONG.replace("1.5", "99.999996"),
        "a/lon.json": SONG.replace("2.5", "-1000.0"),
        "a/yearbig.json": SONG.replace("2000", "40000"),
        "a/yearstr.json": SONG.replace("2000", '"1999"'),
        "a/nullyear.json": SONG.replace("2000", "null"),
        "a/notes.txt": "x",
        "a/_hidden.json": SONG,
        ".ipynb_checkpoints/c.json": SONG,
        "a/UPPER.JSON": SONG,
    }
    got = reasons(st.validate_song_files(files_df(spark, files)))
    assert got == {
        "a/two.json": "not_one_object", "a/empty.json": "not_one_object",
        "a/array.json": "not_one_object", "a/noyear.json": "missing_key",
        "a/nullkey.json": "null_key", "a/zerokey.json": "null_key", "a/long.json": "out_of_range",
        "a/dur.json": "out_of_range", "a/lat.json": "out_of_range", "a/lon.json": "out_of_range",
        "a/yearbig.json": "out_of_range",
    }
    staged = st.stage_song_files(files_df(spark, files)).rows
    by_path = {r.source_path: r for r in staged.collect()}
    assert set(by_path) == {"a/ok.json", "a/yearstr.json", "a/nullyear.json"}
    assert by_path["a/yearstr.json"].year == 1999
    assert by_path["a/nullyear.json"].year is None
    assert [r.id for r in staged.orderBy("source_path").collect()] == [1, 2, 3]


def test_song_text_is_kept_exactly(spark):
    # Made-up title with a tab, newline, backslash, quote and non-Latin letters.
    body = SONG.replace('"T"', '"a\\tb\\nc\\\\d \\"q\\" 夜明け 🎵"')
    row = st.stage_song_files(files_df(spark, {"x.json": body})).rows.first()
    assert row.title == 'a\tb\nc\\d "q" 夜明け 🎵'


def test_strict_mode_fails_on_any_rejection(spark):
    files = {"a.json": SONG, "b.json": "{"}
    with pytest.raises(st.StagingError):
        st.stage_song_files(files_df(spark, files), mode=st.STRICT)
    lines = [play(), "{"]
    with pytest.raises(st.StagingError):
        st.stage_event_logs(lines_df(spark, lines), mode=st.STRICT)


def test_line_reasons(spark):
    lines = [
        play(),
        "",
        '{"page":"NextSong"}',
        '{"userId":"1"}',
        '{"userId":"","ts":1}',
        '{"userId":"1","page":"NextSong","ts":1}',
        play(user='"u1234"'),
        play(ts='"1541106106000"'),
        play(level='"premium"'),
        play() + play(),
        '{"userId":"1","page":"Home"}',
        play(user="0"),
    ]
    got = {r.line_no: r.reason for r in st.validate_event_lines(lines_df(spark, lines)).collect()}
    assert got == {2: "not_one_object", 3: "missing_user_id", 4: "missing_page",
                   6: "missing_field", 7: "bad_user_id", 8: "bad_ts", 9: "bad_level",
                   10: "not_one_object"}
    plays = st.stage_event_logs(lines_df(spark, lines)).rows
    assert [r.line_no for r in plays.collect()] == [1]


def test_play_typing(spark):
    lines = [play(user='"0"', agent="null", session='"abc"'), play(user="7", agent='"\\"\\""', session="0")]
    rows = st.stage_event_logs(lines_df(spark, lines)).rows.orderBy("id").collect()
    assert [(r.id, r.user_id, r.user_agent, r.session_id) for r in rows] == [
        (1, 0, None, "abc"), (2, 7, None, None)]


def test_repeated_lines_each_stage(spark):
    lines = [play(), play(), play()]
    plays = st.stage_event_logs(lines_df(spark, lines)).rows
    assert plays.count() == 3
    assert star.build_time(plays).count() == 1


def test_latest_play_tie_goes_to_later_row(spark):
    lines = [play(level='"free"', ts=1541106106000), play(level='"paid"', ts=1541106106400)]
    users = star.build_users(st.stage_event_logs(lines_df(spark, lines)).rows).collect()
    assert [(u.user_id, u.level) for u in users] == [(1, "paid")]


def test_bad_session_id_fails_only_when_matched(spark):
    catalog = files_df(spark, {"s.json": SONG.replace('"T"', '"S"').replace('"N"', '"A"')})
    songs = st.stage_song_files(catalog).rows
    unmatched = st.stage_event_logs(lines_df(spark, [play(session='"abc"').replace('"S"', '"Z"')])).rows
    assert star.build_songplays(unmatched, songs).count() == 0
    matched = st.stage_event_logs(lines_df(spark, [play(session='"abc"')])).rows
    with pytest.raises(Exception):
        star.build_songplays(matched, songs).collect()


def test_golden_rows_as_landing_tables(spark):
    files = {k: v for k, v in SONG_FILES.items()}
    songs = st.stage_song_files(files_df(spark, files)).rows
    plays = st.stage_event_logs(lines_df(spark, EVENT_LINES)).rows
    assert songs.count() == 5 and plays.count() == 5
    facts = star.build_songplays(plays, songs).orderBy("songplay_id").collect()
    assert [(f.songplay_id, f.user_id, f.song_id) for f in facts] == [
        (1, 7, "S1"), (2, 7, "S2"), (3, 8, "S3"), (4, 8, "S4"), (5, 9, "S1")]
    assert facts[0].start_time == dt.datetime(2018, 11, 1, 21, 1, 46)


def test_untyped_staging_keeps_text(spark):
    rows = st.stage_events_untyped(st.stage_event_logs(lines_df(spark, [play(user="7")]))).collect()
    assert (rows[0].user_id, rows[0].ts, rows[0].session_id) == ("7", "1541106106000", "1")


def test_staging_runs_in_methods_that_the_jvm_compiles(spark, monkeypatch):
    limit, seen = "spark.sql.codegen.hugeMethodLimit", []
    before, store = spark.conf.get(limit), st.reliable_checkpoint
    monkeypatch.setattr(st, "reliable_checkpoint", lambda df: seen.append(spark.conf.get(limit)) or store(df))
    assert st.stage_event_logs(lines_df(spark, [play()])).accepted.count() == 1
    assert seen == ["8000"] and spark.conf.get(limit) == before
