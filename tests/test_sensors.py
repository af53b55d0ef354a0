"""Sensor register, neighbours and the readings table, against plain-Python versions on small rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F

from airq.operators.sensors import nearest_sensors, neighbour_levels, sensor_identity, sensor_register
from airq.plans.readings_table import readings_by_day, readings_table, refresh_readings

T0 = dt.datetime(2025, 7, 1)


def _plain_nearest(rows, k):
    def apart(a, b):
        la, oa, lb, ob = map(math.radians, (*a[1:], *b[1:]))
        return math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2

    return {a[0]: {b[0] for b in sorted((b for b in rows if b is not a), key=lambda b: (apart(a, b), b[0]))[:k]} for a in rows}


def _nearest(spark, rows, k=5):
    got = {r[0]: set() for r in rows}
    for r in nearest_sensors(spark.createDataFrame(rows, "sensor_id string, latitude double, longitude double"), k).collect():
        assert r.neighbour not in got[r.sensor_id]
        got[r.sensor_id].add(r.neighbour)
    return got


def test_nearest_sensors_equal_a_full_comparison(spark):
    rnd = random.Random(7)
    spots = [(40 + rnd.gauss(0, 0.05), -83 + rnd.gauss(0, 0.05)) for _ in range(120)]  # a city
    spots += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(60)]  # anywhere
    spots += [(0.0, 0.0)] * 20  # many at one place
    spots += [(90.0, 10.0), (89.9, -170.0), (10.0, 179.99), (10.0, -179.99), (-90.0, 0.0)]  # poles and date line
    rows = [(f"s{i:03d}", *p) for i, p in enumerate(rnd.sample(spots, len(spots)))]
    assert _nearest(spark, rows) == _plain_nearest(rows, 5)


def test_few_sensors_are_all_neighbours(spark):
    rows = [("a", 1.0, 1.0), ("b", -60.0, 170.0), ("c", 1.0, 1.0)]
    assert _nearest(spark, rows) == {"a": {"b", "c"}, "b": {"a", "c"}, "c": {"a", "b"}}
    assert _nearest(spark, rows[:1]) == {"a": set()}


def test_identity_joins_spellings(spark):
    ids = ["MOD-000417", "mod 000417", "MOD/000417", "Éa", "éa", "--", "/"]
    df = spark.createDataFrame([(i,) for i in ids], "id string").select("id", sensor_identity("id").alias("same"))
    assert {r.id: r.same for r in df.collect()} == dict(zip(ids, ["mod000417"] * 3 + ["Éa", "éa", "--", "/"]))


def test_register_counts_each_row_once(spark):
    a = [("M-1", T0), ("m1", T0 + dt.timedelta(1)), ("m1", T0), (None, T0), ("unknown_sensor", T0), ("x", None)]
    b = [(" M-1 ", T0 - dt.timedelta(1)), ("--", T0), ("null", T0)]
    sources = [spark.createDataFrame(rows, "sensor_id string, event_ts timestamp_ntz") for rows in (a, b)]
    assert sorted(map(tuple, sensor_register(sources).collect())) == [
        ("--", 1, 1, 1, T0, T0), ("M-1", 2, 4, 2, T0 - dt.timedelta(1), T0 + dt.timedelta(1)),
    ]


def test_levels_beside_neighbours(spark):
    day = T0.date()
    rows = [
        ("A-1", T0, day, 10.0, 1.0, 1.0), ("a1", T0, day, 20.0, None, None), ("a1", T0, day, 30.0, 95.0, 0.0),
        ("b", T0, day, 40.0, 1.1, 1.0), ("c", T0, day, None, 1.2, 1.0), ("far", T0, day, 5.0, None, None),
    ]
    df = spark.createDataFrame(rows, "sensor_id string, event_ts timestamp_ntz, event_date date, pm25 double, latitude double, longitude double")
    assert sorted(map(tuple, neighbour_levels(df).collect())) == [("a1", day, 20.0, 1, 40.0), ("b", day, 40.0, 1, 20.0)]


def _lake(spark, files):
    event = lambda sensor, time: json.dumps({"sensor_id": sensor, "event_time": time, "pm25": 1.5})
    rows = [(name, event(*e) if isinstance(e, tuple) else e) for name, events in files.items() for e in events]
    return spark.createDataFrame(rows, "file_name string, line string")


def test_refresh_loads_each_file_once(spark, tmp_path):
    one = {"part-1": [("a", "2025-07-01 10:00:00"), ("a", "2025-07-01 10:00:00"), ("a", "soon"), "{cut"]}
    two = one | {"part-0": [("b", "2025-07-01 11:00:00"), ("b", "2025-07-02 11:00:00")], "_log/part-9": [("c", "2025-07-01 10:00:00")]}
    table = str(tmp_path / "table")
    assert readings_table(spark, table).count() == 0
    counts = lambda load: {str(r.event_date): (r.readings, r.added) for r in readings_by_day(spark, table, load).collect()}
    assert counts(refresh_readings(_lake(spark, one), table)) == {"2025-07-01": (2, 2), "None": (1, 1)}
    (tmp_path / "table" / "rows" / "load=00000001-stopped").mkdir(parents=True)  # as a run leaves it that stopped part-way
    second = refresh_readings(_lake(spark, two), table)
    after = {"2025-07-01": (3, 1), "2025-07-02": (1, 1), "None": (1, 0)}
    assert counts(second) == after
    assert refresh_readings(_lake(spark, two), table) is None
    assert counts(second) == after
    assert readings_table(spark, table).where(F.col("sensor_id") == "b").count() == 2
