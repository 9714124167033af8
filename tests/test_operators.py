"""Operators against brute-force results on small made-up tables."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from cadenza.operators import (
    BroadcastLimit,
    assign_serial,
    catalog_join,
    check_foreign_keys,
    check_not_null,
    check_primary_keys,
    delete_restrict,
    first_per_key,
    last_per_key,
    rows_at_max,
    update_cascade,
)
from cadenza.schema import Relationship


def test_assign_serial_is_dense_and_ordered(spark):
    rng = random.Random(3)
    keys = [(f"p{rng.randint(0, 40):02d}", rng.randint(1, 500)) for _ in range(3000)]
    keys = sorted(set(keys))
    shuffled = keys[:]
    rng.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "path string, line int").repartition(13)
    got = [(r.id, r.path, r.line) for r in assign_serial(df, ["path", "line"]).orderBy("id").collect()]
    assert got == [(i + 1, p, n) for i, (p, n) in enumerate(keys)]


def test_assign_serial_start_and_empty(spark):
    df = spark.createDataFrame([("b",), ("a",)], "k string")
    assert [(r.id, r.k) for r in assign_serial(df, ["k"], start=11).orderBy("id").collect()] == [
        (11, "a"), (12, "b")]
    assert assign_serial(df.filter("false"), ["k"]).count() == 0


def test_first_and_last_per_key_keep_whole_rows(spark):
    rows = [("k", 1, None), ("k", 2, "x"), ("j", 5, "y"), ("j", 3, None), ("n", 1, "z")]
    df = spark.createDataFrame(rows, "key string, ord int, val string")
    first = {r.key: (r.ord, r.val) for r in first_per_key(df, ["key"], ["ord"]).collect()}
    assert first == {"k": (1, None), "j": (3, None), "n": (1, "z")}
    last = {r.key: (r.ord, r.val) for r in last_per_key(df, ["key"], ["ord"]).collect()}
    assert last == {"k": (2, "x"), "j": (5, "y"), "n": (1, "z")}


def test_rows_at_max_keeps_ties(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, 1, "d"), (2, 1, "d")]
    df = spark.createDataFrame(rows, "u int, ts int, v string")
    got = sorted(tuple(r) for r in rows_at_max(df, ["u"], "ts").collect())
    assert got == [(1, 5, "a"), (1, 5, "b"), (2, 1, "d"), (2, 1, "d")]


@pytest.mark.parametrize("limit", [BroadcastLimit(), BroadcastLimit(rows=0, bytes=0)])
def test_catalog_join_matches_brute_force(spark, limit):
    rng = random.Random(7)
    songs = ["s1", "s2", "s3", None]
    plays = [(i, rng.choice(songs[:2]) if i % 3 else "s1", "A" if i % 5 else None) for i in range(400)]
    plays += [(1000 + i, "s3", "A") for i in range(5)]
    catalog = [(1, "s1", "A", "S1"), (2, "s1", "A", "S1b"), (3, "s2", "A", "S2"), (4, None, "A", "SX"),
               (5, "s3", "B", "S3")]
    p = spark.createDataFrame(plays, "pid int, song string, artist string")
    c = spark.createDataFrame(catalog, "sid int, title string, artist_name string, song_id string")
    got = sorted((r.pid, r.sid) for r in catalog_join(p, c, ["song", "artist"], ["title", "artist_name"],
                                                        ["pid"], limit=limit, buckets=4).collect())
    expected = sorted((pid, sid) for (pid, s, a), (sid, t, n, _) in itertools.product(plays, catalog)
                      if s is not None and a is not None and s == t and a == n)
    assert got == expected
    left = catalog_join(p, c, ["song", "artist"], ["title", "artist_name"], ["pid"], limit=limit,
                        buckets=4, how="left")
    matched = {pid for pid, _ in expected}
    got_left = sorted((r.pid, r.sid) for r in left.collect())
    assert got_left == sorted(expected + [(pid, None) for pid, _, _ in plays if pid not in matched],
                              key=lambda x: (x[0], -1 if x[1] is None else x[1]))


def test_integrity_checks_find_planted_violations(spark):
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    child = spark.createDataFrame([(1, "a"), (2, "c"), (3, "c"), (4, None)], "id long, k string")
    pk = {tuple(r) for r in check_primary_keys({"p": parent}, {"p": "k"}).collect()}
    assert pk == {("p", None, 1), ("p", "b", 2)}
    fk = check_foreign_keys({"p": parent, "c": child}, [Relationship("c", "k", "p", "k")]).collect()
    assert [tuple(r) for r in fk] == [("c.k", "c", 2)]
    nn = check_not_null(child, "id", ["k"]).collect()
    assert [tuple(r) for r in nn] == [(4, "k")]


def test_delete_restrict_is_all_or_nothing(spark):
    artists = spark.createDataFrame([("A1",), ("A2",), ("A3",)], "artist_id string")
    songs = spark.createDataFrame([("S1", "A1")], "song_id string, artist_id string")
    doomed = spark.createDataFrame([("A1",), ("A3",), ("A9",)], "artist_id string")
    report, new_parent, applied = delete_restrict(artists, "artist_id", doomed, {"songs": (songs, "artist_id")})
    assert not applied and new_parent is artists
    assert {r.artist_id: (r.exists, r.blocked, r.deleted) for r in report.collect()} == {
        "A1": (True, True, False), "A3": (True, False, False), "A9": (False, False, False)}
    ok = spark.createDataFrame([("A3",), ("A9",)], "artist_id string")
    report, new_parent, applied = delete_restrict(artists, "artist_id", ok, {"songs": (songs, "artist_id")})
    assert applied
    assert sorted(r.artist_id for r in new_parent.collect()) == ["A1", "A2"]


def test_update_cascade_rewrites_children(spark):
    tables = {
        "artists": spark.createDataFrame([("A1",), ("A2",)], "artist_id string"),
        "songs": spark.createDataFrame([("S1", "A1"), ("S2", "A1"), ("S3", "A2")], "song_id string, artist_id string"),
        "songplays": spark.createDataFrame([(1, "A1"), (2, "A1"), (3, "A1"), (4, "A2")], "songplay_id long, artist_id string"),
    }
    key_map = spark.createDataFrame([("A1", "A9")], "old_key string, new_key string")
    out = update_cascade(tables, "artists", "artist_id", key_map, {"songs": "artist_id", "songplays": "artist_id"})
    assert sorted(r.artist_id for r in out["artists"].collect()) == ["A2", "A9"]
    assert out["songs"].filter(F.col("artist_id") == "A9").count() == 2
    assert out["songplays"].filter(F.col("artist_id") == "A9").count() == 3


def test_conform_count_and_preview(spark):
    from cadenza.operators import conform, count_rows, preview
    from cadenza.schema import SONGS
    df = spark.createDataFrame([("S1", "T", "A1", 1999, 201.123455)],
                               "song_id string, title string, artist_id string, year int, duration double")
    row = conform(df.select("song_id", "title", "artist_id", "year",
                            F.col("duration").cast("decimal(38,18)").alias("duration")), SONGS).first()
    assert (row.year, str(row.duration)) == (1999, "201.12346")
    too_long = df.withColumn("song_id", F.lit("S" * 19))
    with pytest.raises(Exception):
        conform(too_long, SONGS).collect()
    assert count_rows(df, F.col("year") > 2000).first().rows == 0
    assert count_rows(df).first().rows == 1
    assert preview(df.union(df), 1, ["song_id"]).count() == 1


def test_stage_dataset_types_and_numbers(spark):
    from pyspark.sql.types import IntegerType, StructField, StructType

    from cadenza.plans.staging import stage_dataset, stage_untyped
    raw = spark.createDataFrame([("b", "2"), ("a", "1")], "path string, v string")
    schema = StructType([StructField("v", IntegerType())])
    staged = stage_dataset(raw, schema, lambda d: d, ["path"], name="tmp_stage_v")
    assert [tuple(r) for r in spark.table("tmp_stage_v").orderBy("id").collect()] == [(1, "a", 1), (2, "b", 2)]
    with pytest.raises(Exception):
        stage_dataset(raw, schema, lambda d: d, ["path"], name="tmp_stage_v")
    spark.catalog.dropTempView("tmp_stage_v")
    assert staged.schema["v"].dataType.simpleString() == "int"
    text = stage_untyped(raw, ["v"], lambda d: d, ["path"])
    assert text.schema["v"].dataType.simpleString() == "string"


def test_listening_sessions_match_brute_force(spark):
    import datetime as dt

    from cadenza.plans.reports import listening_sessions
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows, i = [], 0
    for user in (1, 2, 3):
        t = base
        for _ in range(rng.randint(5, 60)):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 90, 600]), seconds=rng.choice([0, 1]))
            i += 1
            rows.append((user, t, i))
            if rng.random() < 0.1:
                i += 1
                rows.append((user, t, i))
    df = spark.createDataFrame(rows, "user_id int, ts timestamp_ntz, id long")
    got = sorted(tuple(r) for r in listening_sessions(df).collect())
    expected = []
    for user in (1, 2, 3):
        mine = sorted((t, k) for u, t, k in rows if u == user)
        n, start, last, count = 0, None, None, 0
        for t, _ in mine:
            if last is None or (t - last).total_seconds() > 1800:
                if last is not None:
                    expected.append((user, n, start, last, count))
                n, start, count = n + 1, t, 0
            last, count = t, count + 1
        expected.append((user, n, start, last, count))
    assert got == sorted(expected)
