"""Connected groups and simultaneous listeners, on rows made up for the tests."""

import datetime as dt
import random

from cadenza.operators.groups import connected_groups
from cadenza.plans.reports import peak_listeners


def test_groups_follow_long_chains(spark):
    ids = list(range(15))
    random.Random(1).shuffle(ids)
    chain = [(f"a{i:02}", f"n{k + d}") for k, i in enumerate(ids) for d in (0, 1)]  # each shares a name with the next
    rows = spark.createDataFrame([*chain, *chain[:5], ("b2", "x"), ("b1", "x"), ("c", "alone"), ("d", None), ("e", None)], "id string, name string")
    got = {r.id: r.group_id for r in connected_groups(rows, "id", "name").collect()}
    assert got == {**{f"a{i:02}": "a00" for i in ids}, "b1": "b1", "b2": "b1"}
    assert connected_groups(rows.limit(0), "id", "name").count() == 0


def test_peak_counts_each_listener_once_and_across_midnight(spark):
    day = dt.datetime(2024, 1, 1, 23, 59, 0)
    rows = [(1, day, 100.0), (1, day, 100.0), (1, day + dt.timedelta(seconds=50), 100.0),  # overlaps of one listener
            (2, day + dt.timedelta(seconds=59), 1.5), (3, day + dt.timedelta(seconds=61), 9000.0),
            (4, day, 0.0), (5, day, None), (6, day, 10000.0)]
    got = peak_listeners(spark.createDataFrame(rows, "user_id int, ts timestamp_ntz, length double"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (dt.date(2024, 1, 1), 2, day + dt.timedelta(seconds=59)), (dt.date(2024, 1, 2), 2, dt.datetime(2024, 1, 2, 0, 0, 0))]
