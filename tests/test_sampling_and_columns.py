"""Sampling properties, header normalization and alias binding, time-zone
independence, lake reads and plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airq.functions import day_text, hour_text, parse_event_ts, row_key
from airq.operators.columns import MissingColumnError, bind_columns, normalize_headers
from airq.operators.indicators import top_k
from airq.operators.lake import lake_events
from airq.operators.sampling import fixed_size_sample
from airq.plans.tables import row_identity


def _rows(spark, n):
    # Made-up rows: every tenth row blank, and each value appearing twice.
    data = [(None, "  ") if i % 10 == 0 else (f"v{i // 2}", "x") for i in range(n)]
    return spark.createDataFrame(data, "a string, b string")


def test_sample_size_repeatability_and_copies(spark):
    df = _rows(spark, 5000).withColumn("_id", F.monotonically_increasing_id())
    ident = [F.col("_id")]
    s1 = fixed_size_sample(df, 1234, 42, identity=ident, ignore=("_id",))
    s2 = fixed_size_sample(df, 1234, 42, identity=ident, ignore=("_id",))
    ids1 = sorted(r._id for r in s1.collect())
    assert len(ids1) == 1234
    assert ids1 == sorted(r._id for r in s2.collect())
    assert ids1 != sorted(r._id for r in fixed_size_sample(df, 1234, 7, identity=ident, ignore=("_id",)).collect())
    assert s1.where(F.col("a").isNull()).count() == 0
    counts = s1.groupBy("a").count().collect()
    assert max(r["count"] for r in counts) <= 2


def test_sample_small_input_and_bad_size(spark):
    df = _rows(spark, 50)
    assert fixed_size_sample(df, 1000, 42).count() == 45
    with pytest.raises(ValueError):
        fixed_size_sample(df, 0, 42)


def test_sample_of_the_export_is_exact(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "air_measurements.parquet")
    raw = spark.read.parquet(path)
    s = fixed_size_sample(raw, 1000, 42, identity=row_identity())
    assert s.count() == 1000


def test_normalize_headers():
    assert normalize_headers(["PM2.5", "pm2 5", "???", " Time "]) == ["pm2_5", "pm2_5_2", "column", "time"]


def test_bind_columns_rules():
    cols = ["node_id", "timestamp", "site_name", "pm2_5", "no2", "temp", "relative_humidity", "lat", "lon"]
    b = bind_columns(cols)
    assert (b["sensor_id"], b["time"], b["humidity"], b["latitude"]) == ("node_id", "timestamp", "relative_humidity", "lat")
    no_lat = bind_columns(["time", "datasourceid", "pm25", "no2", "relative_humidity"])
    assert no_lat["latitude"] is None and no_lat["humidity"] == "relative_humidity"
    with pytest.raises(MissingColumnError, match="available columns"):
        bind_columns(["time", "datasourceid", "pm25"])


def test_times_ignore_session_zone(spark):
    df = spark.createDataFrame([("03/09/2025 02:30:00 AM", "MOD 000417")], "t string, s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(day_text(parse_event_ts("t")), hour_text(parse_event_ts("t")), row_key("s", parse_event_ts("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(r) == ("2025-03-09", "02", "MOD_000417_20250309T023000")


def test_row_keys_share_sanitized_ids(spark):
    ids = ["MOD 000417", "MOD/000417", "MOD‑000417"]
    df = spark.createDataFrame([(i, "2025-06-01 10:00:00") for i in ids], "s string, t string")
    assert {r[0] for r in df.select(row_key("s", parse_event_ts("t"))).collect()} == {"MOD_000417_20250601T100000"}


def test_lake_strict_mode_fails_on_cut_line(spark):
    # Made-up lake lines: one complete event and one cut off mid-object.
    lines = spark.createDataFrame(
        [("lake/events/part-0.json", '{"sensor_id": "a", "pm25": 1.0}'), ("lake/events/part-0.json", '{"sensor_id": "b", "pm')],
        "file_name string, line string",
    )
    lenient = lake_events(lines).collect()
    assert [r.raw_value is None for r in lenient] == [True, False]
    with pytest.raises(Exception):
        lake_events(lines, strict=True).collect()


def test_top_k_plans_bounded_sort(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("sensor_id"), (F.col("id") % 7).cast("double").alias("m"))
    plan = top_k(df, "m", 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_indicator_results_missing_folder(spark):
    from airq.session import scratch_dir
    from airq.sources.files import read_indicator_results

    missing = f"{scratch_dir(spark, 'test_missing')}/none"
    assert read_indicator_results(spark, missing, "k", "v").count() == 0
    with pytest.raises(Exception):
        read_indicator_results(spark, missing, "k", "v", missing_ok=False)


def test_lake_strict_mode_accepts_a_quoted_number(spark):
    # Made-up lake line: well-formed, with a number written as text.
    lines = spark.createDataFrame([("lake/events/part-0.json", '{"sensor_id": "a", "pm25": "1.5"}')], "file_name string, line string")
    rows = lake_events(lines, strict=True).collect()
    assert rows[0].sensor_id == "a" and rows[0].pm25 is None and rows[0].raw_value is None
