"""Typed readings: the one projection every batch report starts from.

``typed_readings`` turns a text export (columns already bound by alias) into
the canonical reading; the filters below it are plain ``where`` clauses so
Catalyst can push them into the scan of a typed table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.functions.text import clean_text, lenient_double, parse_event_ts
from airq.operators.columns import bind_columns, bound_column, normalize_columns
from airq.schema import COLUMN_ALIASES, NULL_WORDS, PM25_THRESHOLD, READING_COLUMNS, REQUIRED_FIELDS


def reading_columns(b: Mapping[str, str | None], df: DataFrame, null_words=NULL_WORDS) -> list[Column]:
    """The canonical reading columns computed from bound raw text columns."""
    raw = {field: bound_column(df, b.get(field)) for field in COLUMN_ALIASES}
    ts = parse_event_ts(raw["time"], null_words)
    return [
        clean_text(raw["sensor_id"], null_words).alias("sensor_id"),
        clean_text(raw["sensor_name"], null_words).alias("sensor_name"),
        raw["time"].cast("string").alias("event_time"),
        ts.alias("event_ts"),
        ts.cast("date").alias("event_date"),
        lenient_double(raw["pm25"], null_words).alias("pm25"),
        lenient_double(raw["no2"], null_words).alias("no2"),
        lenient_double(raw["temperature"], null_words).alias("temperature"),
        lenient_double(raw["humidity"], null_words).alias("humidity"),
        lenient_double(raw["latitude"], null_words).alias("latitude"),
        lenient_double(raw["longitude"], null_words).alias("longitude"),
    ]


def typed_readings(
    raw: DataFrame,
    bindings: Mapping[str, str | None] | None = None,
    required=REQUIRED_FIELDS,
    null_words=NULL_WORDS,
) -> DataFrame:
    """Typed reading projection of a text export.

    Headers are normalized, fields bound by alias (unless ``bindings`` is
    given), ids and names cleaned, times parsed as wall-clock time and
    measures read as lenient doubles. One output row per input row.
    """
    df = normalize_columns(raw)
    b = bindings if bindings is not None else bind_columns(df.columns, required=required)
    return df.select(*reading_columns(b, df, null_words))


def is_clean() -> Column:
    """True for a reading with a sensor, a timestamp and at least one pollutant."""
    return (
        F.col("sensor_id").isNotNull()
        & F.col("event_ts").isNotNull()
        & (F.col("pm25").isNotNull() | F.col("no2").isNotNull())
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings with a sensor, a timestamp and at least one pollutant."""
    return readings.where(is_clean())


def located_readings(readings: DataFrame) -> DataFrame:
    """Readings that carry both coordinates."""
    return readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def threshold_readings(readings: DataFrame, threshold: float = PM25_THRESHOLD) -> DataFrame:
    """Readings whose PM2.5 is strictly above the threshold (null never is)."""
    return readings.where(F.col("pm25") > F.lit(threshold))


def exceedance_flag(pm25: Column | str = "pm25", threshold: float = PM25_THRESHOLD) -> Column:
    """1 when PM2.5 is above the threshold, else 0 (null gives 0)."""
    c = F.col(pm25) if isinstance(pm25, str) else pm25
    return F.when(c > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


__all__ = [
    "READING_COLUMNS",
    "clean_readings",
    "exceedance_flag",
    "located_readings",
    "reading_columns",
    "threshold_readings",
    "typed_readings",
]
