"""Data-quality counts of a text export: how many rows each check catches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.operators.readings import is_clean


def _stack(df: DataFrame) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("rows")) for n in df.columns])
    return df.select(F.explode(rows).alias("c")).select("c.*")


def export_quality_counts(raw: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per check: rows, clean rows, and rows missing each reading field.

    ``readings`` are the typed readings of ``raw``; their counts take one
    aggregation. Repeated rows (equal in every raw column to another row,
    each copy after the first counted) take a second aggregation over the
    raw rows, combined map-side so a row repeated very often is reduced
    before the shuffle.
    """
    checks = readings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_clean()).alias("clean_rows"),
        F.count_if(F.col("sensor_id").isNull()).alias("missing_sensor"),
        F.count_if(F.col("event_ts").isNull()).alias("unparsed_time"),
        F.count_if(F.col("pm25").isNull()).alias("missing_pm25"),
        F.count_if(F.col("no2").isNull()).alias("missing_no2"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_location"),
    )
    copies = (
        raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns])
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_rows"))
    )
    return _stack(checks).unionByName(_stack(copies))
