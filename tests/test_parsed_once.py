"""JSON text is read into its fields once per row, however many of them there are."""

from __future__ import annotations

from airq.operators.lake import lake_events
from airq.operators.messages import decode_payloads


def _reads(df) -> int:
    """How often the plan reads the whole record, whose first field is the event time."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(StructField(event_time,")


def test_a_lake_line_is_read_once(spark):
    lines = spark.range(1).selectExpr("concat('part-', id) as file_name", "concat('{\"pm25\": ', id, '}') as line")
    assert _reads(lake_events(lines)) == 1


def test_a_payload_is_read_once(spark):
    messages = spark.range(1).selectExpr("cast(concat('{\"pm25\": ', id, '}') as binary) as value")
    assert _reads(decode_payloads(messages, keep=())) == 1
