"""CSV files split over tasks against the reader that takes a whole file."""

from __future__ import annotations

import random

import pytest

from airq.sources.files import read_wide_csv
from airq.sources.split_csv import read_split_csv


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_split_files_give_the_rows_of_whole_ones(spark, tmp_path, end):
    rng = random.Random(7)

    def cell():
        text = "".join(rng.choices(["a", "é", " ", ",", '""', end, "\n", "1.5"], k=rng.randint(0, 8)))
        return f'"{text}"' if set(text) & set(',"\n\r') else text

    for name in ("one", "two", "three"):
        rows = [",".join(cell() for _ in range(rng.choice([3, 3, 3, 2, 4]))) for _ in range(300)]
        rows[rng.randrange(300)] = "long," + '"' + "line\n" * 200 + '",end'  # over several blocks
        rows[rng.randrange(300)] = ""
        (tmp_path / f"{name}.csv").write_bytes(end.join(["﻿Sensor ID,time,notes", *rows, ""]).encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    want = sorted(map(tuple, read_wide_csv(spark, str(tmp_path)).collect()), key=str)
    small = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        got = read_split_csv(spark, str(tmp_path))
        assert sorted(map(tuple, got.collect()), key=str) == want and got.columns == ["Sensor ID", "time", "notes"]
    finally:
        for key in small:
            spark.conf.unset(key)
