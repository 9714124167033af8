"""Readers, joins and reports against answers written by hand. Lines and names are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.joins import join_stored, salted_equi_join, store_for_join
from cadenza.plans import quality, reports, staging
from cadenza.sources.transform import apply_file_transform, register_file_transform


def test_transform_in_sql_equals_the_dataframe_form(spark):
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.IntegerType())])

    def words(path, body):
        return [(w, len(w)) for w in body.split()]

    files = spark.createDataFrame([("p", "some few words"), ("q", ""), ("r", "more")], "path string, body string")
    files.createOrReplaceTempView("text_files")
    register_file_transform(spark, "words_of", words, schema)
    got = spark.sql("SELECT t.* FROM text_files, LATERAL words_of(path, body) AS t").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, apply_file_transform(files, words, schema).collect()))
    assert len(got) == 4


def test_stored_join_needs_no_shuffle(spark):
    left = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 50)).alias("song"), "id")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), *((f"s{k}", k) for k in range(40)), (None, 9)], "title string, n int")
    keys = (["song"], ["title"], ["id"])
    store_for_join(left, right, *keys, "stored_left", "stored_right", 4)
    joined = join_stored(spark, "stored_left", "stored_right", ["song"], ["title"])
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    want = salted_equi_join(left, right, *keys, 4)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, want.select(*joined.columns).collect()))
    salts = spark.table("stored_left").filter("song = 'hot'").select("_cz_salt").distinct().count()
    assert salts == 4


def log(spark, *records):
    return spark.createDataFrame([("p", k, r if isinstance(r, str) else json.dumps(r)) for k, r in enumerate(records, 1)],
                                 "path string, line_no int, line string")


def play(user, minute, song="S", **other):
    return {"artist": "A", "song": song, "length": 1.5, "auth": "x", "firstName": "a", "lastName": "b", "gender": "F", "level": "free",
            "location": "c", "page": "NextSong", "sessionId": 1, "ts": 1_725_235_200_000 + 60_000 * minute, "userAgent": "d", "userId": user, **other}


def test_fractions_stay_fractions(spark):
    line = json.dumps(play("7", 0)).replace('"sessionId": 1', '"sessionId" : %s')
    lines = log(spark, *(line % n for n in ("7.0", "12.50", "1e3", "-7", "0.0", '"7"')), json.dumps(play(7, 1, song="sessionId\": 5.5")))
    rows = staging.stage_event_logs(lines).accepted.orderBy("line_no").collect()
    assert [r.session_id for r in rows] == ["7.0", "12.5", "1000.0", "-7", None, "7", "1"]


def test_upgrade_funnel_orders_its_steps(spark):
    day = 24 * 60
    lines = log(
        spark, {**play(1, 0), "page": "Submit Upgrade"}, {**play(1, 5), "page": "Upgrade"},  # submits before the view only
        {**play("2", 0), "page": "Upgrade"}, {**play(2, 0), "page": "Submit Upgrade"}, {**play(2, 0), "page": "Submit Upgrade"},
        play(2, 20 * day, level="paid"), play(2, 21 * day),
        {"userId": 3, "page": "Upgrade", "ts": 1_725_235_200_000 - 60_000}, {**play(3, 9), "page": "Submit Upgrade"}, play(3, 8, level="paid"),
        {**play("x", 0), "page": "Upgrade"}, {**play("", 0), "page": "Upgrade"}, {**play(4, 0), "page": "upgrade"}, "{")
    rows = reports.upgrade_funnel(staging.stage_event_logs(lines).classified).orderBy("week_start").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 8, 26), 1, 1, 0), (dt.date(2024, 9, 2), 2, 1, 1)]


def test_song_transitions(spark):
    lines = log(spark, play(1, 0, "X"), play(1, 0, "X"), play(1, 29, "Y"), play(1, 59, "X"), play(1, 90, "Y"), play(2, 0, "X"), play(2, 1, "X"),
                play(2, 2, None))
    rows = reports.song_transitions(staging.stage_event_logs(lines).ordered).collect()
    assert {(r.song, r.next_song): (r.transitions, r.listeners, r.share) for r in rows} == {
        ("X", "Y"): (1, 1, 0.5), ("Y", "X"): (1, 1, 1.0), ("X", "X"): (1, 1, 0.5)}


def test_suggested_matches_fold_names(spark):
    unmatched = spark.createDataFrame([("straße", " Ann", 3), ("a  b", "Ann", 1), ("é", "Ann", 2), (None, "Ann", 4)],
                                      "song string, artist string, plays long")
    songs = spark.createDataFrame([("1", "STRASSE", "ann "), ("2", "Straße ", "ANN"), ("2", "Straße ", "ANN"), ("3", "A B", "ann"),
                                   ("4", "e", "ann"), ("5", None, "ann")], "song_id string, title string, artist_name string")
    rows = quality.suggest_catalog_matches(unmatched, songs).collect()
    assert sorted(tuple(r) for r in rows) == [("straße", " Ann", "1", "STRASSE", "ann ", 3), ("straße", " Ann", "2", "Straße ", "ANN", 3)]
