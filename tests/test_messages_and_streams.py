"""Topic messages: decoding, dead letters, de-duplication, snapshots, and the
streaming jobs checked against the batch operators over the real topic table,
split into several micro-batches and across a restart."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from airq.operators.indicators import headline_kpis
from airq.operators.messages import dead_letters, decode_live, decode_payloads, dedup_by_position, live_events, to_lake_events, topic_snapshot
from airq.session import scratch_dir
from airq.streaming import ingest
from airq.streaming.epochs import latest_snapshot


def _messages(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "sensor_messages.parquet"))


def _payloads(spark, values):
    # Made-up payloads for the test, including junk, a cut-off object and bad UTF-8.
    import datetime as dt

    rows = [(b"k", v, "t", 0, i, dt.datetime(2025, 6, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_decode_payloads_rules(spark):
    vals = [b'{"sensor_id": " s1 ", "pm25": NaN, "no2": Infinity, "latitude": "41.5"}', b"junk", b"", b'{"pm25": 1',
            b"\xff\xfe{}", None, b'[{"pm25": 1}]']
    rows = decode_payloads(_payloads(spark, vals)).orderBy("offset").collect()
    assert rows[0].sensor_id == " s1 " and rows[0].pm25 is None and rows[0].no2 == float("inf") and rows[0].latitude is None
    for r in rows[1:]:
        assert all(r[f] is None for f in ("event_time", "sensor_id", "pm25", "no2", "latitude"))
    lake = to_lake_events(decode_payloads(_payloads(spark, vals))).collect()
    assert [r.sensor_id for r in lake][1:] == ["unknown_sensor"] * 6
    assert lake[0].pm25_exceedance == 0


def test_live_decoding_and_dead_letters(spark):
    vals = [b'{"sensor_id": "s1", "pm25": "12.5", "no2": NaN}', b"junk", b"\xff{}", None, b'{"sensor_id": ""}']
    live = {r.offset: r for r in decode_live(_payloads(spark, vals)).collect()}
    assert live[0].pm25 == 12.5 and live[0].no2 is None and live[0].raw_value is None
    assert live[1].raw_value == "junk" and live[2].raw_value == "�{}" and live[3].raw_value is None
    assert live[4].sensor_id == "" and live[4].raw_value is None
    dead = {r.offset for r in dead_letters(_payloads(spark, vals)).collect()}
    assert dead == {1, 2, 3}


def test_dedup_by_position(spark):
    rows = [(b"k", b"{}", "t", 0, 1), (b"k", b"{}", "t", 0, 1), (b"k", b"{}", "t", 0, 2)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    assert dedup_by_position(df).count() == 2


def test_snapshot_is_prefix_per_partition(spark, data_root):
    msgs = _messages(spark, data_root)
    snap = topic_snapshot(msgs, 500).collect()
    assert len(snap) == 500
    for p in {r.partition for r in snap}:
        taken = sorted(r.offset for r in snap if r.partition == p)
        first = sorted(r.offset for r in msgs.where(F.col("partition") == p).orderBy("offset").limit(len(taken)).collect())
        assert taken == first


def _stage_topic(spark, msgs, parts):
    folder = f"{scratch_dir(spark, 'test_topic')}/{uuid.uuid4().hex}"
    msgs.repartition(parts, "offset").write.parquet(folder)
    return folder


def _rows(df, cols):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    rows = [tuple(norm(r[c]) for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_stream_ingest_equals_batch_over_micro_batches(spark, data_root):
    msgs = _messages(spark, data_root)
    topic = _stage_topic(spark, msgs, 4)
    root = scratch_dir(spark, "test_ingest")
    q = ingest.start_ingest(ingest.message_stream(spark, topic, max_files_per_trigger=1), f"{root}/lake", f"{root}/ck", available_now=True)
    q.awaitTermination()
    assert len(q.recentProgress) >= 4
    got = ingest.read_lake_output(spark, f"{root}/lake")
    want = to_lake_events(decode_payloads(msgs, keep=()))
    cols = ["sensor_id", "event_time", "ingestion_time", "pm25", "no2", "pm25_exceedance"]
    assert got.count() == msgs.count()
    assert _rows(got, cols) == _rows(want, cols)


def test_fanout_restart_counts_nothing_twice(spark, data_root):
    msgs = _messages(spark, data_root)
    topic = f"{scratch_dir(spark, 'test_fanout_topic')}/t"
    root = scratch_dir(spark, "test_fanout")
    msgs.where(F.col("partition") == 0).write.mode("append").parquet(topic)
    ingest.run_fanout(spark, lambda: ingest.message_stream(spark, topic, max_files_per_trigger=1), root)
    msgs.where(F.col("partition") != 0).write.mode("append").parquet(topic)
    ingest.run_fanout(spark, lambda: ingest.message_stream(spark, topic, max_files_per_trigger=1), root)
    events = to_lake_events(decode_payloads(msgs, keep=()))
    want_avg = _rows(ingest.sensor_averages(events), ["sensor_id", "avg_pm25", "avg_no2"])
    got_avg = _rows(latest_snapshot(spark, f"{root}/aggregations"), ["sensor_id", "avg_pm25", "avg_no2"])
    assert got_avg == want_avg
    got_exc = _rows(latest_snapshot(spark, f"{root}/exceedances"), ["sensor_id", "pm25_exceedance_count"])
    assert got_exc == _rows(ingest.sensor_exceedances(events), ["sensor_id", "pm25_exceedance_count"])
    assert ingest.read_lake_output(spark, f"{root}/lake").count() == msgs.count()


def test_stream_live_kpis_equal_batch(spark, data_root):
    msgs = _messages(spark, data_root)
    topic = _stage_topic(spark, msgs, 3)
    root = scratch_dir(spark, "test_live")
    ingest.start_live_state(ingest.message_stream(spark, topic, max_files_per_trigger=1), f"{root}/out", f"{root}/ck", available_now=True).awaitTermination()
    got = ingest.kpis_from_state(latest_snapshot(spark, f"{root}/out")).first()
    want = headline_kpis(live_events(msgs)).first()
    assert (got.events, got.sensors, got.exceedances) == (want.events, want.sensors, want.exceedances)
    assert got.avg_pm25 == pytest.approx(want.avg_pm25)


def test_dedup_within_watermark_keeps_each_position_once(spark, data_root):
    msgs = _messages(spark, data_root)
    topic = _stage_topic(spark, msgs, 2)
    root = scratch_dir(spark, "test_dedup")
    ingest.start_dedup_within_watermark(ingest.message_stream(spark, topic), f"{root}/out", f"{root}/ck", available_now=True).awaitTermination()
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == msgs.select("topic", "partition", "offset").distinct().count()


def test_live_kpis_with_bounded_dedup_state(spark, data_root):
    msgs = _messages(spark, data_root)
    topic = _stage_topic(spark, msgs, 2)
    root = scratch_dir(spark, "test_live_bounded")
    ingest.start_live_state(
        ingest.message_stream(spark, topic, max_files_per_trigger=1), f"{root}/out", f"{root}/ck",
        available_now=True, dedup_delay="10 minutes",
    ).awaitTermination()
    got = ingest.kpis_from_state(latest_snapshot(spark, f"{root}/out")).first()
    want = headline_kpis(live_events(msgs)).first()
    assert (got.events, got.sensors, got.exceedances) == (want.events, want.sensors, want.exceedances)


def test_quoted_infinity_is_not_a_number(spark):
    # Made-up payload: a bare and a quoted infinity side by side.
    rows = decode_payloads(_payloads(spark, [b'{"pm25": Infinity, "no2": "Infinity", "temperature": -Infinity}'])).collect()
    assert (rows[0].pm25, rows[0].no2, rows[0].temperature) == (float("inf"), None, float("-inf"))
