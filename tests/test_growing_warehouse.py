"""Loads that add to a warehouse: stored files stay, repeats add nothing, and a stop at any step loses nothing.

Songs and plays are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from cadenza.plans import incremental, jobs, maintenance, refresh
from cadenza.plans.reconcile import reconcile
from cadenza.plans.warehouse import IntegrityError, Warehouse


def song(path, k, modified="2024-01-01 00:00:00"):
    body = {"num_songs": 1, "artist_id": f"A{k}", "artist_name": f"Artist {k}", "artist_location": "", "artist_latitude": None,
            "artist_longitude": None, "song_id": f"S{k}", "title": f"Song {k}", "duration": 100.5, "year": 0}
    return path, json.dumps(body), modified


def play(path, line, user, k, ts=1_700_000_000_000, **other):
    body = {"artist": f"Artist {k}", "song": f"Song {k}", "length": 100.5, "auth": "Logged In", "firstName": "A", "lastName": "B",
            "gender": "F", "level": "free", "location": "X", "page": "NextSong", "sessionId": 1, "ts": ts + line * 60_000,
            "userAgent": "Agent", "userId": user, **other}
    return path, line, json.dumps(body)


def files(spark, rows):
    return spark.createDataFrame(rows, "path string, body string, modified_at string").withColumn(
        "modified_at", F.col("modified_at").cast("timestamp_ntz"))


def lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def keys(df):
    return sorted((r.user_id, r.song_id, r.start_time) for r in df.collect())


@pytest.fixture
def loaded(spark):
    """A catalog of one song, and three plays of which one finds it."""
    wh = Warehouse.scratch(spark)
    catalog, logs = files(spark, [song("a.json", 1)]), lines(spark, [play("log", k, 7, k) for k in (1, 2, 3)])
    refresh.full_refresh(spark, catalog, logs, wh)
    return wh, catalog, logs


def stored_files(wh, name="songplays"):
    return set(wh.spark.table(wh.qualified(name)).inputFiles())


def test_backfill_appends_each_match_once(spark, loaded):
    wh, catalog, logs = loaded
    before, old = stored_files(wh), wh.table("songplays").collect()
    later = files(spark, [song("b.json", 2), song("c.json", 1), ("d.json", "{", "2024-01-01")])
    added = incremental.backfill_songplays(wh, logs, later)
    assert [(r.songplay_id, r.song_id) for r in added.orderBy("songplay_id").collect()] == [(2, "S1"), (3, "S2")]
    assert before < stored_files(wh) and set(old) < set(wh.table("songplays").collect())
    assert incremental.backfill_songplays(wh, logs, later).count() == 0
    assert sorted(r.song_id for r in wh.table("songs").collect()) == ["S1", "S2"]
    every = catalog.unionByName(later).unionByName(files(spark, [song("e.json", 3)]))
    assert incremental.load_event_batch(wh, every, logs.unionByName(lines(spark, [play("log", 4, 8, 2), play("log", 5, 8, 3)]))).count() == 1
    assert incremental.backfill_songplays(wh, logs, every).count() == 1  # of the loaded lines given, one plays song 3
    assert wh.next_key() == 6


def test_stop_at_any_step_loses_nothing(spark, loaded, monkeypatch):
    wh, _, logs = loaded
    apply = Warehouse._attach
    for step in (1, 3):
        calls = []

        def stops(self, *args):
            if len(calls) == step:
                raise KeyboardInterrupt
            calls.append(args)
            apply(self, *args)

        monkeypatch.setattr(Warehouse, "_attach", stops)
        with pytest.raises(KeyboardInterrupt):
            incremental.backfill_songplays(wh, logs, files(spark, [song(f"x{step}.json", 10 + step)]))
        monkeypatch.setattr(Warehouse, "_attach", apply)
        incremental.load_catalog_batch(wh, files(spark, [song(f"y{step}.json", 20 + step)]))
    assert sorted(r.song_id for r in wh.table("songs").collect()) == ["S1", "S11", "S13", "S21", "S23"]


def test_stopped_refresh_keeps_a_whole_warehouse(spark, loaded, monkeypatch):
    wh, _, logs = loaded
    catalog = files(spark, [song("a.json", 1), song("b.json", 2)])
    apply, calls = Warehouse._point, []

    def stops(self, *args):
        if len(calls) == 2:
            raise KeyboardInterrupt
        calls.append(args)
        apply(self, *args)

    monkeypatch.setattr(Warehouse, "_point", stops)
    with pytest.raises(KeyboardInterrupt):
        refresh.full_refresh(spark, catalog, logs, wh)
    monkeypatch.setattr(Warehouse, "_point", apply)
    tables = wh.tables()
    assert {n: df.count() for n, df in tables.items()} == {"songplays": 2, "users": 1, "songs": 2, "artists": 2, "time": 3}
    removal = spark.createDataFrame([("A1",)], "artist_id string")
    assert maintenance.delete_artists_restricted(wh, removal).first().blocked


def test_added_rows_are_checked_alone(spark, loaded):
    wh, _, _ = loaded
    fact = wh.table("songplays")
    for broken in (fact, fact.withColumn("songplay_id", F.lit(9)).withColumn("user_id", F.lit(99)),
                   fact.withColumn("songplay_id", F.lit(9)).withColumn("song_id", F.lit(None).cast("string"))):
        with pytest.raises(IntegrityError):
            wh.insert_select("songplays", broken)
    with pytest.raises(IntegrityError):  # a parent of stored rows would go
        wh.publish({"users": wh.table("users").limit(0)})
    wh.insert_select("songplays", fact.withColumn("songplay_id", F.lit(9)))
    assert wh.next_key() == 10


def test_reload_replaces_the_rows_of_redelivered_files_only(spark):
    wh, catalog = Warehouse.scratch(spark), files(spark, [song("a.json", 1), song("b.json", 2)])
    first = [play("x", 1, 7, 1), play("x", 2, 8, 2), play("y", 1, 7, 2), play("z", 1, 7, 9, 1_700_009_000_000, level="paid")]
    refresh.full_refresh(spark, catalog, lines(spark, first), wh)
    later = play("x", 3, 9, 1)
    incremental.load_event_batch(wh, catalog, lines(spark, [*first, later]))  # the file's rows now have two ranges of numbers
    assert wh.table("songplays").count() == 4
    now = lines(spark, [play("x", 1, 7, 2), ("x", 2, "{"), play("y", 1, 7, 2), first[3], play("new", 1, 5, 1)])
    paths = spark.createDataFrame([("x",), ("x",)], "path string")
    for number in (5, 6):  # a repeat leaves the same rows
        facts = incremental.reload_log_files(wh, catalog, now, paths)
        assert [(r.songplay_id, r.user_id, r.song_id) for r in facts.orderBy("songplay_id").collect()] == [(3, 7, "S2"), (number, 7, "S2")]
    assert [tuple(r)[::4] for r in wh.table("users").collect()] == [(7, "paid")]  # files that aren't loaded yet stay out
    assert wh.table("time").count() == 2
    assert incremental.load_event_batch(wh, catalog, now).count() == 1


def test_missing_batch_keys(spark, loaded):
    wh, _, _ = loaded
    fact = wh.table("songplays").withColumn("user_id", F.lit(99))
    found = incremental.missing_batch_keys(wh.tables(), {"songplays": fact.unionByName(fact)})
    assert [tuple(r) for r in found.collect()] == [("songplays.user_id", "99", 2)]


def test_refresh_in_zone(spark):
    zone = "America/New_York"
    # Two plays an hour apart that fall on the same wall time when clocks go back.
    rows = [play("log", 0, 7, 1, 1_730_611_800_000, level="paid"), play("log", 0, 7, 1, 1_730_615_400_000)]
    logs = lines(spark, [(p, k, text) for k, (p, _, text) in enumerate(rows, 1)])
    wh, utc = Warehouse.scratch(spark), Warehouse.scratch(spark)
    refresh.full_refresh(spark, files(spark, [song("a.json", 1)]), logs, wh, zone=zone)
    refresh.full_refresh(spark, files(spark, [song("a.json", 1)]), logs, utc)
    assert [str(r.start_time) for r in wh.table("songplays").collect()] == ["2024-11-03 01:30:00"] * 2
    assert wh.table("time").count() == 1 and utc.table("time").count() == 2
    assert wh.table("users").first().level == "free"
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {wh.qualified('songplays')}").collect()}
    assert properties["load_check.plays"] == "2"


def test_reconcile_pairs_equal_rows(spark, tmp_path, loaded):
    tables = loaded[0].tables()
    three = tables["songplays"].unionByName(tables["songplays"]).unionByName(tables["songplays"])
    changed = tables["users"].withColumn("level", F.lit("paid"))
    found = reconcile({**tables, "songplays": three, "users": changed}, {**tables, "songplays": three.limit(2)}, str(tmp_path / "out"))
    rows = {r.table_name: tuple(r)[1:] for r in found.collect()}
    assert rows == {"songplays": (3, 2, 0, 1), "users": (1, 1, 1, 1), "songs": (1, 1, 0, 0), "artists": (1, 1, 0, 0), "time": (3, 3, 0, 0)}
    assert spark.read.parquet(str(tmp_path / "out" / "users")).count() == 2


def test_backfilled_warehouse_equals_a_full_build(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.001")
    added = jobs.backfill_songplays(spark, landing)
    every = jobs.build_songplays(spark, landing).drop("songplay_id")
    assert 0 < added.count() < every.count()
    assert added.drop("songplay_id").exceptAll(every).count() == 0


def test_lookup_skips_row_groups(spark):
    wh = Warehouse.scratch(spark)
    wh.ensure()
    users = F.concat_ws("-", F.col("id") * 7919 % 100_000, F.lit("song"))
    rows = spark.range(200_000).select(
        (F.col("id") + 1).alias("songplay_id"), F.lit("2024-01-01").cast("timestamp_ntz").alias("start_time"),
        (F.col("id") * 2).cast("int").alias("user_id"), F.lit("free").alias("level"), F.substring(users, 1, 18).alias("song_id"),
        F.lit("A").alias("artist_id"), F.lit(1).alias("session_id"), F.lit("X").alias("location"), F.lit("Y").alias("user_agent"))
    wh.publish({"songplays": rows}, validate=False)

    def read(user):
        found = wh.table("songplays").filter(F.col("user_id") == user)
        count = len(found.collect())
        plan, scanned = found._jdf.queryExecution().executedPlan(), 0
        leaves = plan.collectLeaves()
        for k in range(leaves.size()):
            scanned += leaves.apply(k).metrics().apply("numOutputRows").value()
        return count, scanned

    assert read(2000)[0] == 1 and read(2000)[1] > 0
    assert read(2001) == (0, 0)  # within the range of stored ids, but not among them


def test_backfill_types_only_lines_that_name_its_songs(spark):
    batch = files(spark, [song("late.json", 77)])
    log = lines(spark, [play("x.json", 1, "1", 77), play("x.json", 2, "1", 78), ("x.json", 3, "{broken")])
    kept = incremental.lines_naming(log, incremental.stage_song_files(batch).ordered)
    assert [tuple(r) for r in kept.collect()] == [tuple(log.first())]


def test_reload_stores_only_profiles_of_other_files(spark, monkeypatch):
    wh = Warehouse.scratch(spark)
    catalog = files(spark, [song("1.json", 1)])
    log = lines(spark, [play("a.json", 1, "1", 1), play("b.json", 1, "2", 1)])
    refresh.full_refresh(spark, catalog, log, wh)
    staged, stage = [], incremental.stage_event_logs
    monkeypatch.setattr(incremental, "stage_event_logs", lambda *a, **k: staged.append(stage(*a, **k)) or staged[-1])
    facts = incremental.reload_log_files(wh, catalog, log, log.filter("path = 'b.json'"))
    assert facts.count() == 2 and wh.table("users").count() == 2
    whole = {r.source_path for s in staged if "song" in s.accepted.columns for r in s.accepted.collect()}
    assert whole == {"b.json"}
