"""Ten hand-written readings whose expected results tell the rule variants apart.

The rows are made up for the test: two sensors with clean readings, a reading
exactly at the threshold, a bad time, a missing sensor, two ids that sanitize
to the same serving key and a reading without any pollutant.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from airq.operators.indicators import headline_kpis, kpi_text
from airq.operators.lake import lake_events
from airq.operators.serving import as_table_rows, serving_load_counts, serving_rows, upsert
from airq.plans.batch import reports_from_readings
from airq.operators.readings import is_clean, typed_readings

ROWS = [
    ("01/15/2024 01:00:00 AM", "A", "10", "20", "41.5", "-87.5"),
    ("01/15/2024 01:00:00 PM", "A", "35", None, "41.5", "-87.5"),
    ("2024-01-16 08:00:00", "A", "45", "30", None, None),
    ("2024-01-16T09:00:00", "B", "50", "10", "41.75", None),
    ("01/16/2024 10:00:00", "B", "70", None, None, "-87.75"),
    ("junk", "B", "90", "40", None, None),
    ("2024-01-15", None, "15", "5", None, None),
    ("2024-01-16 11:00:00", "C 1", "5", "8", "42.0", "-88.0"),
    ("2024-01-16 11:00:00", "C/1", "7", None, "42.0", "-88.0"),
    ("2024-01-16 12:00:00", "D", None, None, "41.0", "-87.0"),
]
HEADER = ["time", "datasourceid", "pm2_5ConcMassIndividual.value", "no2ConcIndividual.value", "latitude", "longitude"]


@pytest.fixture(scope="module")
def export(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"`{h}` string" for h in HEADER))


@pytest.fixture(scope="module")
def reports(export):
    out = reports_from_readings(typed_readings(export), is_clean())
    return {name: {tuple(r) for r in df.collect()} for name, (df, _, _) in out.items()}


def _line(time, sensor, pm25, no2):
    fields = [""] * 43
    fields[0], fields[1], fields[22], fields[24] = sensor or "", time, no2 or "", pm25 or ""
    return ",".join(fields)


def test_daily_mean_clean_scope(reports):
    got = {str(d): v for d, v in reports["avg_pm25_by_day"]}
    assert got == pytest.approx({"2024-01-15": 22.5, "2024-01-16": 35.4})


def test_top_pm25_ranking(reports):
    assert sorted(reports["top_pm25_sensors"]) == [(1, "B", 60.0), (2, "A", 30.0), (3, "C/1", 7.0), (4, "C 1", 5.0)]


def test_sensor_summary(reports):
    got = {r[0]: r[1:] for r in reports["sensor_map_data"]}
    assert got["A"] == (None, 30.0, 25.0, 41.5, -87.5)
    assert got["B"] == (None, 60.0, 10.0, 41.75, -87.75)
    assert got["C/1"][2] is None and set(got) == {"A", "B", "C 1", "C/1"}


def _lake_lines(spark):
    lines = []
    for t, s, p, n, lat, lon in ROWS:
        ev = {"event_time": t, "ingestion_time": "2024-01-20T00:00:00+00:00", "sensor_id": s}
        for k, v in (("pm25", p), ("no2", n), ("latitude", lat), ("longitude", lon)):
            if v is not None:
                ev[k] = float(v)
        lines.append(("lake/events/part-00000.json", json.dumps(ev)))
    lines.append(("lake/events/_spark_metadata/0", "v1"))
    return spark.createDataFrame(lines, "file_name string, line string")


def test_serving_load_counts_and_keys(spark):
    events = lake_events(_lake_lines(spark))
    counts = serving_load_counts(events).first()
    assert (counts.written, counts.skipped) == (8, 2)
    rows = serving_rows(events)
    empty = spark.createDataFrame([], "row_key string, sensor_id string, m struct<pm25:double,no2:double>, "
                                  "l struct<latitude:double,longitude:double>, t struct<date:string,hour:string>, loaded_at timestamp")
    import datetime as dt

    table = upsert(empty, as_table_rows(rows, dt.datetime(2024, 2, 1)))
    got = {r.row_key: r for r in table.collect()}
    assert len(got) == 7
    assert got["C_1_20240116T110000"].sensor_id == "C/1"
    assert got["A_20240115T130000"].t.hour == "13"
    again = upsert(table, as_table_rows(rows, dt.datetime(2024, 2, 2)))
    assert {r.row_key: (r.sensor_id, r.m, r.l, r.t) for r in again.collect()} == {
        k: (v.sensor_id, v.m, v.l, v.t) for k, v in got.items()
    }


def test_live_kpis(spark):
    events = spark.createDataFrame(
        [(s, float(p) if p else None) for _, s, p, _, _, _ in ROWS], "sensor_id string, pm25 double"
    )
    k = headline_kpis(events).first()
    assert (k.events, k.sensors, k.exceedances) == (10, 5, 4)
    assert k.avg_pm25 == pytest.approx(327 / 9)
    text = kpi_text(headline_kpis(events)).first()
    assert text.avg_pm25_text == "36.33" and text.events_text == "10"


def test_kpi_text_grouping(spark):
    df = spark.createDataFrame([(1234567, 0, None, 1000)], "events long, sensors long, avg_pm25 double, exceedances long")
    r = kpi_text(df).first()
    assert (r.events_text, r.sensors_text, r.avg_pm25_text, r.exceedances_text) == ("1,234,567", "0", "n/a", "1,000")


def test_typed_readings_keep_every_row(export):
    assert typed_readings(export).count() == len(ROWS)
    assert typed_readings(export).where(F.col("event_ts").isNull()).count() == 1
