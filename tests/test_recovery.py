"""Inputs and stops that once lost or doubled rows without a report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza import functions as cf
from cadenza.plans import staging
from cadenza.plans.quality import file_date
from cadenza.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from cadenza.sources.delimited import export_delimited, load_delimited


def test_carriage_returns_survive_a_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a\rb",), ("c\r\nd",), ("e\nf",)], "v string")
    export_delimited(df, str(tmp_path / "out"))
    assert sorted(r.v for r in load_delimited(spark, str(tmp_path / "out"), df.schema).collect()) == ["a\rb", "c\r\nd", "e\nf"]


def test_stopped_swap_is_finished(spark, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    warehouse.ensure()
    day = dt.datetime(2024, 1, 1)
    spec = WAREHOUSE_TABLES
    new = {"users": spark.createDataFrame([(7, "A", "B", "F", "free")], "user_id int, first_name string, last_name string, gender string, level string"),
           "time": spark.createDataFrame([(day, 0, 1, 1, 1, 2024, True)], "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday boolean")}
    new = {n: df.select(*[F.col(c) for c in spec[n].columns]) for n, df in new.items()}
    point, calls = Warehouse._point, []

    def stops(self, table, path):
        if calls:
            raise KeyboardInterrupt
        calls.append(table.name)
        point(self, table, path)

    monkeypatch.setattr(Warehouse, "_point", stops)
    with pytest.raises(KeyboardInterrupt):
        warehouse.publish(new)
    monkeypatch.setattr(Warehouse, "_point", point)
    assert warehouse.table("users").count() + warehouse.table("time").count() == 1
    Warehouse(spark, warehouse.location, warehouse.database).recover()
    assert (warehouse.table("users").count(), warehouse.table("time").count()) == (1, 1)


def test_odd_values_are_rejected_not_fatal(spark):
    one = lambda column: spark.range(1).select(column).first()[0]
    assert one(cf.is_int_text(F.lit("7\n"))) is False
    assert one(file_date(F.lit("log_data/notes.json"))) is None
    line = ('{"userId":"7","page":"NextSong","ts":%s,"song":null,"artist":null,"length":1.0,"auth":"x","firstName":"a",'
            '"lastName":"b","gender":"F","level":"free","sessionId":1,"location":"c","userAgent":"d"}')
    lines = spark.createDataFrame([("p", 1, line % 1730000000000000000), ("p", 2, line % 1730000000000000), ("p", 3, line % 1730000000000)],
                                  "path string, line_no int, line string")
    assert {(r.line_no, r.reason) for r in staging.validate_event_lines(lines).collect()} == {(1, "bad_ts"), (2, "bad_ts")}
    assert [r.ts for r in staging.staged_plays(staging.classify_log_lines(lines)).collect()] == [dt.datetime(2024, 10, 27, 3, 33, 20)]


def test_reset_leaves_empty_typed_tables(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.reset()
    columns = {(r.table_name, r.column_name): (r.data_type, r.nullable) for r in warehouse.describe().collect()}
    assert len(columns) == 31 and columns["users", "user_id"] == ("int", False)
    assert columns["songplays", "session_id"][1] and not columns["songplays", "artist_id"][1]
    assert all(t.count() == 0 for t in warehouse.tables().values())
