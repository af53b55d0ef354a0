"""Inputs that once gave wrong results. All values are made up for the tests."""

from __future__ import annotations

from airq.functions.aggregates import mean
from airq.functions.json import is_json_object
from airq.functions.text import lenient_double
from airq.plans import publish
from airq.session import scratch_dir
from airq.sources.files import read_indicator_results


def test_only_one_whole_json_object_is_well_formed(spark):
    good = ['{"a":1}', ' {"a":NaN} ', "{}", '{"a":{"b":"]"}}']
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}}', "{'a':1}", '{"a":1},{"b":2}', "[1]", "", "7", '{"a":', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(is_json_object(df.t)).collect()] == [True] * len(good) + [False] * len(bad)


def test_mean_keeps_small_values(spark):
    got = spark.createDataFrame([(1e-7,), (2e-7,), (None,)], "x double").agg(mean("x")).first()[0]
    assert abs(got - 1.5e-7) < 1e-15


def test_a_line_separator_makes_a_number_null_or_is_trimmed(spark):
    df = spark.createDataFrame([("7.1 ",), ("7.1\x85x",), ("7.1",)], "t string")
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    assert got[1:] == [None, 7.1] and got[0] in (None, 7.1)


def test_keys_with_commas_stay_when_asked_for(spark):
    path = scratch_dir(spark, "commas")
    spark.createDataFrame([("MOD,1\t2.0",)], "value string").write.text(path)
    assert read_indicator_results(spark, path, "sensor_id", "x", commas=True).count() == 1
    assert read_indicator_results(spark, path, "sensor_id", "x").count() == 0


def test_publishing_twice_repeats_no_position(spark):
    folder = scratch_dir(spark, "topic")
    raw = spark.createDataFrame([(f"s{i % 4}", "2025-06-01 00:00:00", "1.0") for i in range(20)], "sensor_id string, time string, pm25 string")
    for _ in range(2):
        publish.publish(publish.canonical_events(raw), "t", folder)
    sent = spark.read.parquet(folder)
    assert sent.count() == 40 == sent.select("partition", "offset").distinct().count()
    assert sent.select("key", "partition").distinct().count() == 4
