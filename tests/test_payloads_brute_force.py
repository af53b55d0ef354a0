"""Payload, lake-line and indicator results against plain-Python versions over
the real topic, lake and raw-line tables (and the odd tables)."""

from __future__ import annotations

import json
import math
import os

import pytest
from airq.operators.messages import  decode_payloads

NUMS = ("pm25", "no2", "temperature", "humidity", "latitude", "longitude")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def _obj(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return None if math.isnan(v) else v


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-12 * max(1.0, abs(b))
    return a == b


def test_decode_payloads(spark, tables):
    msgs = spark.read.parquet(f"{tables}/sensor_messages.parquet")
    got = decode_payloads(msgs, keep=("value",)).collect()
    for r in got:
        obj = _obj(r.value) or {}
        for f in ("event_time", "ingestion_time", "sensor_id"):
            v = obj.get(f)
            want = v if isinstance(v, str) else (None if v is None else json.dumps(v) if isinstance(v, (dict, list)) else str(v))
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                continue
            assert r[f] == want, (r.value, f)
        for f in NUMS:
            assert _same(r[f], _num(obj.get(f))), (r.value, f, r[f])
