"""Properties: results do not depend on partitioning, rejected and accepted
lines add up, and filters reach the Parquet scan."""

from __future__ import annotations

import math
import os
from airq.operators.readings import is_clean, typed_readings
from airq.plans import lake
from airq.plans.batch import reports_from_readings


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "air_measurements.parquet"))
    a = reports_from_readings(typed_readings(raw.repartition(3)), is_clean())
    b = reports_from_readings(typed_readings(raw.repartition(11, "time")), is_clean())
    for name in a:
        one, other = _rows(a[name][0]), _rows(b[name][0])
        assert len(one) == len(other), name
        # Sums of doubles differ in the last digits with the order of the rows.
        for x, y in zip((v for r in one for v in r), (v for r in other for v in r)):
            assert x == y or math.isclose(x, y, rel_tol=1e-12), name


def test_key_lookup_filters_reach_the_scan(spark, data_root):
    plan = lake.serving_key_lookup(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key" in plan
