"""Live views, lake views, the second export and publishing against plain-Python
versions over the real tables."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airq.plans import lake, live, publish


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def _live_rows(spark, d):
    return {(r.topic, r.partition, r.offset): r for r in live.dedup_by_offset(spark, d).collect()}


def test_live_rankings_and_points(spark, d):
    rows = _live_rows(spark, d)
    assert len(rows) == spark.read.parquet(f"{d}/sensor_messages.parquet").select("topic", "partition", "offset").distinct().count()
    sums = defaultdict(list)
    exc = defaultdict(int)
    for r in rows.values():
        if r.sensor_id is not None:
            exc[r.sensor_id] += int(r.pm25 is not None and r.pm25 > 35.0)
            if r.pm25 is not None:
                sums[r.sensor_id].append(r.pm25)
    means = {k: math.fsum(v) / len(v) for k, v in sums.items()}
    want_top = sorted(means.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got_top = [(r.sensor_id, r.avg_pm25) for r in live.live_top_pm25_sensors(spark, d).orderBy("rank").collect()]
    assert [k for k, _ in got_top] == [k for k, _ in want_top]
    assert {r.sensor_id: r.exceedance for r in live.live_sensor_exceedances(spark, d).collect()} == dict(exc)
    want_exc_top = sorted(exc.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got_exc_top = [(r.sensor_id, r.exceedance) for r in live.live_top_exceedance_sensors(spark, d).orderBy("rank").collect()]
    assert got_exc_top == want_exc_top
    points = {(r.topic, r.partition, r.offset) for r in live.live_map_points(spark, d).collect()}
    assert points == {k for k, r in rows.items() if r.latitude is not None and r.longitude is not None}
    latest = [(r.topic, r.partition, r.offset) for r in live.latest_live_events(spark, d).orderBy("rank").collect()]
    order = sorted(rows, key=lambda k: (rows[k].timestamp, k[1], k[2]))
    assert latest == order[-50:]


def test_stream_live_rankings_equal_batch(spark, d):
    from airq.streaming import jobs

    got, want = (
        [tuple(r) for r in top(spark, d).orderBy("rank").collect()]
        for top in (jobs.stream_live_top_pm25_sensors, live.live_top_pm25_sensors)
    )
    assert len(got) == len(want)
    for a, b in zip(got, want):  # means are summed in another order
        assert all(x == pytest.approx(y, rel=1e-9) if isinstance(y, float) else x == y for x, y in zip(a, b))
    assert [tuple(r) for r in jobs.stream_live_top_exceedance_sensors(spark, d).orderBy("rank").collect()] == [
        tuple(r) for r in live.live_top_exceedance_sensors(spark, d).orderBy("rank").collect()
    ]


def test_offline_topic_positions(spark, d):
    from airq.schema import MESSAGE_SCHEMA
    from airq.session import scratch_dir

    folder = f"{scratch_dir(spark, 'test_publish')}/topic"
    raw = spark.read.parquet(f"{d}/air_measurements.parquet")
    publish.publish(publish.canonical_events(raw), "t", folder=folder)
    msgs = spark.read.schema(MESSAGE_SCHEMA).parquet(folder)
    assert msgs.count() == raw.count()
    assert msgs.select("topic", "partition", "offset").distinct().count() == raw.count()
    assert msgs.groupBy("key").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0


def test_readings_table_prunes_days(spark, d):
    table = lake.lake_to_readings_table(spark, d)
    one_day = table.where(F.col("event_date") == F.lit("2025-07-01").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert one_day.count() == table.where("event_date = date'2025-07-01'").count()
