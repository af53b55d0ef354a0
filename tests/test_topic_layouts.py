"""The streaming jobs read a message table that is one file or a folder of part files."""

from __future__ import annotations

import datetime as dt
import json
import shutil

import pytest

from airq.schema import MESSAGE_SCHEMA
from airq.streaming import jobs
from airq.streaming.serving import ROWS

JOBS = [
    "stream_ingest_to_lake",
    "stream_dedup_within_watermark",
    "stream_ingest_audit",
    "stream_hourly_pm25",
    "stream_live_dashboard",
    "stream_live_kpis",
    "stream_live_top_exceedance_sensors",
    "stream_live_top_pm25_sensors",
    "stream_sensor_exceedances",
    "stream_sensor_averages",
    "stream_serving_load",
]


def _write(spark, rows, schema, folder, name, parts):
    """The table as a folder of ``parts`` files in ``folder/parts``, and as a single file in ``folder/single``."""
    df = spark.createDataFrame(rows, schema)
    df.repartition(parts).write.parquet(f"{folder}/parts/{name}.parquet")
    df.coalesce(1).write.parquet(f"{folder}/{name}")
    (file,) = (folder / name).glob("part-*")
    (folder / "single").mkdir(exist_ok=True)
    shutil.copy(file, folder / "single" / f"{name}.parquet")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("layouts")
    at = dt.datetime(2025, 6, 1, 10)
    # Readings made up for this test; every fifth message is delivered twice.
    value = lambda i: json.dumps({"event_time": f"2025-06-01 {i % 5:02d}:00:00", "sensor_id": f"s{i % 4}", "pm25": float(i), "no2": 1.0, "latitude": 1.0, "longitude": 2.0})
    messages = [(None, value(i).encode(), "t", i % 2, i // 2, at + dt.timedelta(seconds=i), 0) for i in range(40)]
    _write(spark, messages + messages[::5], MESSAGE_SCHEMA, folder, "sensor_messages", 3)
    served = [("old_20240101T000000", "old", (1.0, None), (None, None), ("2024-01-01", "00"), at)]
    _write(spark, served, ROWS.rsplit(", position", 1)[0], folder, "air_serving", 1)
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_part_files_give_the_rows_of_a_single_file(spark, tables, job):
    def rows(layout):
        found = getattr(jobs, job)(spark, str(tables / layout))
        return sorted(map(str, found.drop("loaded_at").collect()))

    assert rows("parts") == rows("single") != []
