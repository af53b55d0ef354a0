"""Streams that keep what they have seen: positions, the start, the serving table."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airq.functions.text import clean_text, parse_event_ts
from airq.operators.messages import POSITION, dead_letters, decode_payloads, live_events, to_lake_events
from airq.operators.serving import serving_rows
from airq.plans import live
from airq.plans.tables import table
from airq.schema import MESSAGE_SCHEMA
from airq.streaming import dashboard, positions, serving
from airq.streaming.epochs import latest_folder, latest_snapshot
from airq.streaming.ingest import message_stream, start_complete, start_live_events


def test_ranges_of_offsets_equal_a_set():
    rng = random.Random(1)
    starts = stops = np.empty(0, np.int64)
    seen: set[int] = set()
    for _ in range(200):
        offsets = [rng.randint(0, 300) for _ in range(rng.randint(0, 8))]
        want = [o in seen or o in offsets[:i] for i, o in enumerate(offsets)]
        starts, stops, repeated = positions.add_offsets(starts, stops, np.array(offsets, np.int64))
        seen |= set(offsets)
        assert repeated.tolist() == want
        ends = [o for o in sorted(seen) if o + 1 not in seen]
        assert stops.tolist() == [o + 1 for o in ends] and starts.tolist() == [o for o in sorted(seen) if o - 1 not in seen]


def deliver(spark, messages, topic, parts, order):
    """Write messages as the files of a topic, some positions again in a later file."""
    rows = messages.withColumn("part", F.pmod(F.hash("offset", *order), F.lit(parts))).persist()
    again = rows.where("offset % 5 = 0").withColumn("part", F.lit(parts))
    rows.union(again).repartition(parts, "part").select(MESSAGE_SCHEMA.fieldNames()).write.mode("append").parquet(topic)
    rows.unpersist()


def test_serving_rows_of_a_stream_equal_a_plain_upsert(spark, sf_small, tmp_path):
    messages = table(spark, sf_small, "sensor_messages")
    topic, out, existing = f"{tmp_path}/topic", f"{tmp_path}/out", f"{sf_small}/air_serving.parquet"
    run = lambda: serving.start_serving_load(message_stream(spark, topic, max_files_per_trigger=2), existing, out, f"{tmp_path}/ck", available_now=True).awaitTermination()
    deliver(spark, messages.where("offset % 3 != 1"), topic, 3, ["timestamp"])
    run()
    deliver(spark, messages.where("offset % 3 = 1"), topic, 3, ["timestamp"])
    run()

    arrival = ("timestamp", *POSITION)
    unique = messages.dropDuplicates(list(POSITION))
    events = to_lake_events(decode_payloads(unique, keep=arrival), keep=arrival).withColumn("raw_value", F.lit(None))
    rows = serving_rows(events, rank=arrival).collect()
    want = {r.row_key: (r.sensor_id, r.m, r.l, r.t) for r in table(spark, sf_small, "air_serving").collect()}
    old = dict(want)
    for r in sorted(rows, key=lambda r: (r.timestamp, r.topic, r.partition, r.offset)):
        want[r.row_key] = (r.sensor_id, (r.pm25, r.no2), (r.latitude, r.longitude), (r.date, r.hour))
    got = serving.serving_table(spark, out).collect()
    assert len(got) == len(want)
    assert {r.row_key: (r.sensor_id, r.m, r.l, r.t) for r in got} == want
    latest = table(spark, sf_small, "air_serving").agg(F.max("loaded_at")).first()[0]
    assert all((r.loaded_at > latest) or r.row_key in old for r in got)
    assert serving.serving_counts(spark, out) == (unique.count(), unique.count() - len(rows))


def test_a_micro_batch_that_runs_again_changes_nothing(spark, tmp_path):
    # The readings are made up for this test.
    say = lambda i, pm25: (None, json.dumps({"sensor_id": f"s{i % 40}", "event_time": "2025-06-01 10:00:00", "pm25": pm25}).encode(), "t", 0, i, dt.datetime(2025, 6, 1, 12, 0, i % 60), 0)
    batch = lambda start: spark.createDataFrame([say(i, float(i)) for i in range(start, start + 50)], MESSAGE_SCHEMA)
    spark.createDataFrame([], serving.ROWS).drop("position").write.parquet(f"{tmp_path}/table")
    write = serving.serving_writer(f"{tmp_path}/table", f"{tmp_path}/out")
    for epoch, start in ((0, 0), (1, 50), (1, 50), (2, 100), (2, 100)):
        write(batch(start), epoch)
    got = serving.serving_table(spark, f"{tmp_path}/out").collect()
    want = {f"s{i % 40}": float(i) for i in sorted(range(150), key=lambda i: (i % 60, i))}
    assert {r.sensor_id: r.m.pm25 for r in got} == want and len(got) == 40
    assert serving.serving_counts(spark, f"{tmp_path}/out") == (150, 0)
    assert "epoch-000000000001" in latest_folder(spark, f"{tmp_path}/out", before=2)


def test_the_dashboard_equals_its_batch_queries(spark, sf_small, tmp_path):
    topic, out = f"{tmp_path}/topic", f"{tmp_path}/out"
    run = lambda: dashboard.start_live_dashboard(message_stream(spark, topic, max_files_per_trigger=2), out, f"{tmp_path}/ck", available_now=True).awaitTermination()
    messages = table(spark, sf_small, "sensor_messages")
    deliver(spark, messages.where("offset % 2 = 1"), topic, 3, [])
    run()
    deliver(spark, messages.where("offset % 2 = 0"), topic, 3, [])
    run()
    panels, points = dashboard.read_dashboard(spark, out)
    found = {(r.panel, r["rank"]): r for r in panels.collect()}
    kpis = live.live_dashboard_kpis(spark, sf_small).first()
    assert [found["kpis", i].value for i in (1, 2, 3, 4)] == pytest.approx([float(x) for x in kpis])
    for panel, query in (("top_pm25", live.live_top_pm25_sensors), ("top_exceedances", live.live_top_exceedance_sensors)):
        want = query(spark, sf_small).collect()
        assert [found[panel, r["rank"]].sensor_id for r in want] == [r.sensor_id for r in want]
        assert [found[panel, r["rank"]].value for r in want] == pytest.approx([float(r[2]) for r in want])
    latest = live.latest_live_events(spark, sf_small).collect()
    shown = [found["latest", r["rank"]] for r in latest]
    assert [(r.partition, r.offset, r.sensor_id, r.value) for r in shown] == [(r.partition, r.offset, r.sensor_id, r.pm25) for r in latest]
    assert len(found) == 4 + 10 + 10 + 50
    assert sorted(map(str, points.collect())) == sorted(map(str, live.live_map_points(spark, sf_small).collect()))


def test_audit_counts_equal_plain_ones(spark, sf_small, tmp_path):
    messages = table(spark, sf_small, "sensor_messages").where("offset % 7 != 3")
    deliver(spark, messages, f"{tmp_path}/topic", 3, [])
    stream = dashboard.ingest_audit(message_stream(spark, f"{tmp_path}/topic", max_files_per_trigger=1))
    start_complete(stream, f"{tmp_path}/out", f"{tmp_path}/ck", True, None, "audit").awaitTermination()
    rows = spark.read.parquet(f"{tmp_path}/topic")
    dead = {(r.partition, r.offset) for r in dead_letters(rows).collect()}
    decoded = decode_payloads(rows.dropDuplicates(list(POSITION)))
    good = [r for r in decoded.withColumns({"s": clean_text("sensor_id"), "at": parse_event_ts("event_time")}).collect() if (r.partition, r.offset) not in dead]
    for r in latest_snapshot(spark, f"{tmp_path}/out").collect():
        offsets = [m.offset for m in rows.where(F.col("partition") == r.partition).select("offset").collect()]
        mine = [m for m in good if m.partition == r.partition]
        assert (r.deliveries, r.messages) == (len(offsets), len(set(offsets)))
        assert r.missing_offsets == max(offsets) - min(offsets) + 1 - len(set(offsets)) > 0
        assert r.undecodable == sum(p == r.partition for p, _ in dead)
        assert (r.no_sensor, r.no_time) == (sum(m.s is None for m in mine), sum(m["at"] is None for m in mine))
        assert r.no_measure == sum(m.pm25 is None and m.no2 is None for m in mine)


def test_messages_from_before_the_start_stay_out(spark, sf_small, tmp_path):
    messages = table(spark, sf_small, "sensor_messages")
    topic = f"{tmp_path}/topic"

    def run(start):
        stream = message_stream(spark, topic)
        if start:
            stream = positions.from_latest(stream, spark.read.parquet(topic), f"{tmp_path}/{start}/start")
        start_live_events(stream, f"{tmp_path}/{start}/events", f"{tmp_path}/{start}/ck", available_now=True).awaitTermination()

    old = messages.where("partition != 2 and offset < 90")
    old.write.parquet(topic)
    run("latest")
    for more in (messages.where("offset < 150"), messages):  # old messages come again, and a new partition appears
        more.write.mode("append").parquet(topic)
        run("latest")
    run(None)
    events = live_events(messages)
    after = events.where("partition = 2 or offset >= 90")
    for start, want in (("latest", after), (None, events)):
        got = spark.read.parquet(f"{tmp_path}/{start}/events").select(want.columns)
        assert got.count() == want.count() and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
