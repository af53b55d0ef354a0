"""Files with headers of their own: published rows and loaded fields against a plain reading, line by line."""

from __future__ import annotations

import csv
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airq.operators.columns import MissingColumnError, bind_columns, normalize_headers
from airq.operators.detect import  detect_and_load
from airq.plans import publish
from airq.plans.tables import table


def plain_files(rows, aliases):
    """(file, format, field texts) of every data line, from (file, place, line) rows."""
    files: dict[str, list] = {}
    for name, _, line in sorted(rows):
        if text := line.lstrip("﻿").strip(" \t\r\n"):
            files.setdefault(name, []).append(text)
    for name, (first, *rest) in files.items():
        if first.startswith("{"):
            for text in (first, *rest):
                yield name, "json", text
            continue
        names = normalize_headers(next(csv.reader([first])))
        bound = bind_columns(names, aliases, required=())
        for text in rest:
            if text != first:
                cells = next(csv.reader([text]))
                yield name, "csv", {f: cells[names.index(c)] if c and names.index(c) < len(cells) else None for f, c in bound.items()}


def counted(rows):
    return Counter(tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows)


def test_all_six_fields_of_detected_files(spark):
    # Made-up lines: two headers, a JSON file behind a blank line, cut-off and repeated lines.
    files = {
        "a": ["﻿Node ID,TIME,PM2.5,NO2,Lat,Lon\r", "s1,2025-06-01,1.5,2,40,-83\r", "Node ID,TIME,PM2.5,NO2,Lat,Lon", '"s,2",x'],
        "b": ["", "longitude,latitude,no2 value,pm25,date,Sensor.ID,more", "-83,40,NaN,7,06/01/2025,null,z", " "],
        "c": [" ", '{"timestamp":"t1","sensor_id":"s3","pm25":"4","no2":5.5,"latitude":null}', '{"event_time":"t2","timestamp":"t3"}', '{"cut'],
        "_d": ["no header"],
    }
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, at int, line string").repartition(4)
    got = sorted(map(tuple, detect_and_load(df, "at").collect()), key=str)
    assert got == sorted([
        ("a", "csv", "2025-06-01", "s1", 1.5, 2.0, 40.0, -83.0), ("a", "csv", "x", "s,2", None, None, None, None),
        ("b", "csv", "06/01/2025", None, 7.0, None, 40.0, -83.0),
        ("c", "json", "t1", "s3", 4.0, 5.5, None, None), ("c", "json", "t2", None, None, None, None, None), ("c", "json", None, None, None, None, None, None),
    ], key=str)
    with pytest.raises(MissingColumnError, match="d lacks time, sensor_id"):
        detect_and_load(df.withColumn("file_name", F.regexp_replace("file_name", "_", "")), "at")


def test_many_headers_give_one_plan(spark):
    def lines(headers):
        rows = [(f"f{i}", at, line) for i in range(headers) for at, line in enumerate([f"Sensor ID,x{i},time,pm25,no2,lat,lon", f"s{i},,t,{i},1,2,3"])]
        return spark.createDataFrame(rows, "file_name string, at int, line string")

    steps = [detect_and_load(lines(n), "at")._jdf.queryExecution().optimizedPlan().toString().count("\n") for n in (1, 3000)]
    assert steps[0] == steps[1]
    assert detect_and_load(lines(3000), "at").where("sensor_id = concat('s', cast(pm25 as int))").count() == 3000
