"""Episodes, the serving audit, lake compaction, hourly means and jobs started from the command line."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from airq.functions.text import start_of_hour
from airq.operators.indicators import exceedance_episodes
from airq.operators.messages import live_events
from airq.plans import batch, lake
from airq.plans.publish import canonical_events
from airq.plans.tables import table
from airq.streaming import jobs
from pyspark.sql import functions as F


def test_episodes_equal_a_walk_over_each_sensor(spark, sf_small):
    rows = batch.clean_export_readings(spark, sf_small).where("pm25 is not null").select("sensor_id", "event_ts", "pm25").collect()
    levels: dict = {}
    for sensor, at, pm25 in rows:
        levels[sensor, at] = max(pm25, levels.get((sensor, at), pm25))
    want = set()
    for sensor, moments in groupby(sorted(levels), key=lambda k: k[0]):
        for high, run in groupby(moments, key=lambda k: levels[k] > 35):
            if high:
                run = list(run)
                want.add((sensor, run[0][1], run[-1][1], len(run), max(levels[k] for k in run)))
    got = [tuple(r) for r in batch.export_episodes(spark, sf_small).collect()]
    assert len(got) == len(want) and set(got) == want


def test_an_episode_goes_on_over_days_and_silence(spark):
    day = lambda d, pm25: ("a", dt.datetime(2025, 6, d), pm25)
    df = spark.createDataFrame([day(1, 36.0), day(4, 40.0), day(5, 35.0), day(9, 50.0)], "sensor_id string, event_ts timestamp_ntz, pm25 double")
    got = sorted(tuple(r) for r in exceedance_episodes(df).collect())
    assert got == [("a", dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 4), 2, 40.0), ("a", dt.datetime(2025, 6, 9), dt.datetime(2025, 6, 9), 1, 50.0)]


def test_audit_is_empty_after_a_load_and_full_before_one(spark, sf_small):
    rows = lake.serving_rows(lake.lake_scan(spark, sf_small))
    loaded = lake.serving_load(spark, sf_small)
    assert lake.serving_differences(rows, loaded).isEmpty()
    none = lake.serving_differences(rows, loaded.limit(0))
    assert {r.status for r in none.collect()} == {"missing"}
    assert none.count() == rows.select("row_key").distinct().count()
    other = loaded.withColumn("m", F.struct(F.lit(-1.0).alias("pm25"), F.lit(None).cast("double").alias("no2")))
    assert {r.status for r in lake.serving_differences(rows, other).collect()} == {"differs"}


def test_compaction_drops_repeats_alone(spark, sf_small):
    fields = lake.LAKE_SCHEMA.fieldNames()
    events = lake.lake_scan(spark, sf_small).where("raw_value is null").select(*fields)
    compact = lake.lake_compaction(spark, sf_small)
    timed = "ingestion_time is not null"
    assert compact.where(timed).count() == events.where(timed).distinct().count()
    assert compact.where(f"not ({timed})").count() == events.where(f"not ({timed})").count()
    assert compact.exceptAll(events).isEmpty() and events.subtract(compact).isEmpty()


def test_hourly_means_equal_the_batch_result(spark, sf_small):
    live = live_events(table(spark, sf_small, "sensor_messages"))
    want: dict = {}
    parsed = live.select(lake.clean_text("sensor_id"), lake.parse_event_ts("event_time"), "pm25")
    for sensor, at, pm25 in parsed.collect():
        if None not in (sensor, at, pm25):
            want.setdefault((sensor, at.replace(minute=0, second=0, microsecond=0)), []).append(pm25)
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.stream_hourly_pm25(spark, sf_small).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == (len(values), pytest.approx(sum(values) / len(values)))


def test_a_full_hour_does_not_depend_on_the_time_zone(spark):
    df = spark.sql("select timestamp_ntz'2025-03-09 02:30:15.5' as at")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert df.select(start_of_hour(F.col("at"))).first()[0] == dt.datetime(2025, 3, 9, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_headers_of_single_devices_can_be_published(spark):
    event = canonical_events(spark.createDataFrame([("d1", "-87.6")], "device_id string, lng string")).first()
    assert (event.sensor_id, event.longitude, event.pm25) == ("d1", -87.6, None)
