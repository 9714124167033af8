"""Column functions: strict JSON parsing, typed falsiness, time rounding and calendar parts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza import functions as cf
from cadenza.session import enable_duplicate_json_keys


def one(spark, text, expr):
    enable_duplicate_json_keys(spark)
    df = spark.createDataFrame([(text,)], "t string").select(cf.parse_wrapped(F.col("t")).alias("w"), "t")
    return df.select(expr(F.col("t"), F.col("w"))).first()[0]


@pytest.mark.parametrize("text,ok", [
    ('{"a":1}', True),
    ('  {"a":1}\n', True),
    ('{"a":1} {"b":2}', False),
    ('{"a":1}, {"b":2}', False),
    ('{"a":1}]x', False),
    ('{"a":1}][', False),
    ('{"a":1}, 0', False),
    ('[{"a":1}]', False),
    ('', False),
    ('   ', False),
    ('null', False),
    ('7', False),
    ('{"a":', False),
    ('{"a":1} junk', False),
])
def test_one_object(spark, text, ok):
    assert one(spark, text, cf.is_one_object) is ok


def test_repeated_key_keeps_last(spark):
    got = one(spark, '{"a":1,"a":2}', lambda t, w: cf.json_text(cf.field(cf.first_value(w), "a")))
    assert got == "2"


@pytest.mark.parametrize("value,text", [
    ('null', None), ('""', None), ('0', None), ('0.0', None), ('false', None), ('[]', None),
    ('{}', None), ('"0"', "0"), ('"x"', "x"), ('7', "7"), ('true', "true"), ('" a\\tb "', " a\tb "),
])
def test_falsy_values_become_null(spark, value, text):
    got = one(spark, '{"k":' + value + '}', lambda t, w: cf.json_text(cf.field(cf.first_value(w), "k")))
    assert got == text


def test_missing_key_differs_from_null(spark):
    missing = one(spark, '{"a":null}', lambda t, w: cf.field(cf.first_value(w), "b").isNull())
    present = one(spark, '{"a":null}', lambda t, w: cf.field(cf.first_value(w), "a").isNull())
    assert missing is True and present is False


@pytest.mark.parametrize("value,expected", [
    ('"1003"', 1003), ('1003', 1003), ('"u1234"', None), ('"0"', 0), ('2147483648', None),
    ('"-5"', -5), ('1.5', None), ('" 7"', None),
])
def test_json_int(spark, value, expected):
    got = one(spark, '{"k":' + value + '}', lambda t, w: cf.json_int(cf.field(cf.first_value(w), "k")))
    assert got == expected


@pytest.mark.parametrize("ms,expected", [
    (1541106106500, "2018-11-01 21:01:46"),
    (1541106107500, "2018-11-01 21:01:48"),
    (1541106106400, "2018-11-01 21:01:46"),
    (1541289599600, "2018-11-04 00:00:00"),
    (1609459199500, "2021-01-01 00:00:00"),
    (1609459198500, "2020-12-31 23:59:58"),
])
def test_epoch_rounding_half_even(spark, ms, expected):
    df = spark.createDataFrame([(ms,)], "ms long")
    got = df.select(cf.epoch_ms_to_timestamp(F.col("ms"))).first()[0]
    assert got == dt.datetime.fromisoformat(expected)


def test_calendar_parts(spark):
    df = spark.createDataFrame([(1609459199500,), (1546214400000,), (1735516800000,)], "ms long")
    ts = cf.epoch_ms_to_timestamp(F.col("ms"))
    parts = cf.calendar_columns(ts)
    got = [tuple(r) for r in df.select(*[c.alias(k) for k, c in parts.items()]).collect()]
    assert got == [
        (0, 1, 53, 1, 2021, True),
        (0, 31, 1, 12, 2018, True),
        (0, 30, 1, 12, 2024, True),
    ]


def test_zone_collapses_daylight_saving_repeat(spark):
    df = spark.createDataFrame([(1541309400000,), (1541313000000,)], "ms long")
    got = df.select(cf.epoch_ms_to_timestamp(F.col("ms"), "America/New_York").alias("t")).distinct().collect()
    assert [r.t for r in got] == [dt.datetime(2018, 11, 4, 1, 30)]


def test_strip_quotes(spark):
    df = spark.createDataFrame([('"Agent/1"',), ('""',), ('a"b',), (None,)], "u string")
    got = [r[0] for r in df.select(cf.empty_to_null(cf.strip_quotes(F.col("u")))).collect()]
    assert got == ["Agent/1", None, 'a"b', None]


def test_narrowing_raises_instead_of_clipping(spark):
    df = spark.createDataFrame([(10000.25,)], "d double").select(F.col("d").cast("decimal(38,18)").alias("d"))
    with pytest.raises(Exception):
        df.select(cf.narrow_decimal(F.col("d"), 9, 5, "duration")).collect()
    df2 = spark.createDataFrame([("premium",)], "l string")
    with pytest.raises(Exception):
        df2.select(cf.bounded_text(F.col("l"), 4, "level")).collect()
