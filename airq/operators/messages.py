"""Topic messages: payload decoding, dead letters, de-duplication, snapshots.

A message DataFrame has the columns a Kafka source delivers (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``). The same
functions run on a batch read and on a streaming read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.functions.json import is_json_object, json_number_text
from airq.functions.text import finite_or_null, lenient_double
from airq.operators.readings import exceedance_flag
from airq.schema import EVENT_FIELDS, EVENT_SCHEMA, PM25_THRESHOLD, UNKNOWN_SENSOR

POSITION = ("topic", "partition", "offset")
_NUMBER_FIELDS = EVENT_FIELDS[3:]
_CORRUPT = "_corrupt_record"


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes as text, or null when they are not valid UTF-8."""
    s = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def decode_payloads(messages: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Decode message values into the nine-field event record.

    Text fields are kept exactly; number fields take JSON numbers (NaN becomes
    null, infinities stay); a missing key, JSON null or a quoted number gives
    null. A null, non-UTF-8 or malformed value gives nine nulls.
    """
    payload = payload_text("value")
    event = F.from_json(F.when(is_json_object(payload), payload), EVENT_SCHEMA, {"allowNonNumericNumbers": "true"})
    # A projection of its own, so that each payload is parsed once and not once per field.
    parsed = messages.select(*keep, payload.alias("_text"), event.alias("_event"))
    text, ev = F.col("_text"), F.col("_event")
    return parsed.select(
        *keep,
        *[ev[f].alias(f) for f in EVENT_FIELDS[:3]],
        *[_json_number(ev[f], text, f).alias(f) for f in _NUMBER_FIELDS],
    )


def _json_number(value: Column, text: Column, field: str) -> Column:
    # The typed reader also accepts a quoted "Infinity"; read as text, a bare
    # token comes back quoted and a quoted one bare, which tells them apart.
    # The second read only runs for the rare infinite values.
    as_text = F.from_json(text, T.StructType([T.StructField(field, T.StringType())]))[field]
    quoted = F.isnan(value * F.lit(0.0)) & ~F.isnan(value) & ~as_text.startswith('"')
    return F.when(quoted, F.lit(None).cast("double")).otherwise(finite_or_null(value))


def to_lake_events(decoded: DataFrame, threshold: float = PM25_THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Default the sensor (null or empty becomes ``unknown_sensor``) and add the exceedance flag; ``keep`` names columns left as they are."""
    sensor = F.coalesce(F.nullif(F.col("sensor_id"), F.lit("")), F.lit(UNKNOWN_SENSOR))
    return decoded.select(
        *keep,
        "event_time",
        "ingestion_time",
        sensor.alias("sensor_id"),
        *_NUMBER_FIELDS,
        exceedance_flag("pm25", threshold).cast("int").alias("pm25_exceedance"),
    )


_LIVE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in ("sensor_id", "event_time", "pm25", "no2", "latitude", "longitude")]
    + [T.StructField(_CORRUPT, T.StringType())]
)


def decode_live(messages: DataFrame) -> DataFrame:
    """Lenient decoding for the live view; undecodable payloads are kept as ``raw_value``.

    Text fields are kept as written. Measures accept JSON numbers and quoted
    decimal text; anything else (NaN included) is null, infinities stay.
    ``raw_value`` holds the value text, invalid UTF-8 replaced by U+FFFD,
    when the payload is not one JSON object.
    """
    text = payload_text("value")
    parsed = F.from_json(text, _LIVE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true"})
    ok = is_json_object(text)
    return messages.select(
        *POSITION,
        "timestamp",
        F.when(ok, parsed["sensor_id"]).alias("sensor_id"),
        F.when(ok, parsed["event_time"]).alias("event_time"),
        *[F.when(ok, lenient_double(json_number_text(parsed[f]), ())).alias(f) for f in ("pm25", "no2", "latitude", "longitude")],
        F.when(~ok, F.make_valid_utf8(F.col("value").cast("string"))).alias("raw_value"),
    )


def dedup_by_position(messages: DataFrame) -> DataFrame:
    """One message per (topic, partition, offset): redeliveries collapse, equal payloads at two offsets stay."""
    return messages.dropDuplicates(list(POSITION))


def live_events(messages: DataFrame) -> DataFrame:
    """The de-duplicated, leniently decoded live event set."""
    return decode_live(dedup_by_position(messages))


def payload_is_object(value: Column | str = "value") -> Column:
    """True when the value is valid UTF-8 text holding one JSON object (NaN and Infinity allowed)."""
    return is_json_object(payload_text(value))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Distinct messages whose payload does not decode, with the payload as text.

    Undecodable means a null value, bytes that are not UTF-8, or text that is
    not one JSON object. ``raw_value`` replaces invalid UTF-8 with U+FFFD.
    """
    return (
        messages.where(~payload_is_object("value"))
        .dropDuplicates(list(POSITION))
        .select(*POSITION, "timestamp", F.make_valid_utf8(F.col("value").cast("string")).alias("raw_value"))
    )


def latest_events(live: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently arrived events, ranked oldest first (by timestamp, partition, offset)."""
    newest = live.orderBy(F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc(), F.col("topic").desc()).limit(n)
    arrival = Window.orderBy("timestamp", "partition", "offset", "topic")
    return newest.select(F.row_number().over(arrival).cast("int").alias("rank"), *live.columns)


def topic_snapshot(messages: DataFrame, n: int = 500) -> DataFrame:
    """At most ``n`` messages from the earliest offsets, a prefix of every partition.

    Ordering by offset across partitions and taking ``n`` is a bounded top-k:
    within a partition the rows kept are exactly those below some offset,
    so each partition contributes a prefix. Nothing is committed.
    """
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    return messages.select(*cols).orderBy("offset", "partition", "topic").limit(n)


def encode_events(events: DataFrame) -> DataFrame:
    """Message key and JSON value for canonical events: all nine keys, nulls written explicitly."""
    value = F.to_json(F.struct(*[F.col(f) for f in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select(F.col("sensor_id").cast("binary").alias("key"), value.cast("binary").alias("value"))
