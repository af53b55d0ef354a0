"""The keyed serving table: one row per ``<sensor>_<yyyyMMddTHHmmss>`` key.

Rows keep their values in three families (``m`` measures, ``l`` location,
``t`` time text). Loading is an upsert: the new rows win per key, and the
merged table is written range-partitioned and sorted by key so a lookup by
sensor and time range is a pruned scan (Parquet min/max statistics on
``row_key`` skip every row group outside the range).
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.functions.text import clean_text, day_text, hour_text, parse_event_ts, row_key

EXPORT_COLUMNS = ("row_key", "pm25", "no2", "latitude", "longitude", "date", "hour")


def _servable(events: DataFrame) -> tuple[Column, Column, Column]:
    sensor = clean_text("sensor_id")
    ts = parse_event_ts("event_time")
    return sensor, ts, sensor.isNotNull() & ts.isNotNull()


def serving_rows(events: DataFrame, rank: tuple[str, ...] = ("ingestion_time",)) -> DataFrame:
    """Keyed serving rows from well-formed lake events with a sensor and a parseable time.

    Besides the seven exported cells the rows carry ``sensor_id`` (cleaned)
    and, for the upsert, what ranks rows of one key. Rows without a pollutant stay;
    rows sharing a key all stay.
    """
    ok = events.where(F.col("raw_value").isNull())
    sensor, ts, servable = _servable(ok)
    return ok.where(servable).select(
        row_key(sensor, ts).alias("row_key"),
        "pm25", "no2", "latitude", "longitude",
        day_text(ts).alias("date"),
        hour_text(ts).alias("hour"),
        sensor.alias("sensor_id"),
        *rank,
    )


def serving_export(rows: DataFrame) -> DataFrame:
    """The seven exported cells, in export order."""
    return rows.select(*EXPORT_COLUMNS)


def serving_load_counters() -> tuple[Column, Column]:
    """Aggregate expressions over lake events: rows written and lines skipped by the load."""
    sensor = clean_text("sensor_id")
    ts = parse_event_ts("event_time")
    ok = F.col("raw_value").isNull() & sensor.isNotNull() & ts.isNotNull()
    return F.count_if(ok).alias("written"), F.count_if(~ok).alias("skipped")


def serving_load_counts(events: DataFrame) -> DataFrame:
    """One row: rows written (before key collisions) and lines skipped; they add up to the lines read."""
    return events.agg(*serving_load_counters())


def as_table_rows(rows: DataFrame, loaded_at: _dt.datetime, rank: tuple[str, ...] = ("ingestion_time",)) -> DataFrame:
    """New serving rows in table form: key, sensor, three families and the load time."""
    return rows.select(
        "row_key",
        "sensor_id",
        F.struct("pm25", "no2").alias("m"),
        F.struct("latitude", "longitude").alias("l"),
        F.struct("date", "hour").alias("t"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        *rank,
    )


TABLE_COLUMNS = ("row_key", "sensor_id", "m", "l", "t", "loaded_at")


def winning_rows(new_rows: DataFrame) -> DataFrame:
    """One new row per key: the one with the latest ingestion time text, then the greatest sensor id."""
    best = F.max_by(F.struct(*TABLE_COLUMNS[1:]), F.struct("ingestion_time", "sensor_id"))
    return new_rows.groupBy("row_key").agg(best.alias("r")).select("row_key", "r.*")


def replace_rows(existing: DataFrame, winners: DataFrame) -> DataFrame:
    """The table with ``winners`` (one per key) in place of the old rows of their keys.

    Old rows are kept by a left anti join, which adaptive execution runs as a
    broadcast of the new keys when their measured size is small and as a
    sort-merge join beyond. ``winners`` is read twice, so write it first.
    """
    kept = existing.select(*TABLE_COLUMNS).join(winners.select("row_key"), "row_key", "left_anti")
    return kept.unionByName(winners)


def upsert(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new rows into the table: one row per key, a new row replaces an old one entirely."""
    return replace_rows(existing, winning_rows(new_rows))


def serving_differences(rows: DataFrame, served: DataFrame) -> DataFrame:
    """Keys of ``rows`` that the table ``served`` lacks (``missing``) or holds other values for (``differs``).

    Each key's winning row counts, as in a load. When several rows tie, it is
    enough that one of them is served: whether a row agrees is the last
    member of the rank, so one aggregate finds both.
    """
    values = {"pm25": "m", "no2": "m", "latitude": "l", "longitude": "l"}
    table = served.select("row_key", "loaded_at", F.lit(True).alias("found"), *[F.col(f"{family}.{v}").alias(f"served_{v}") for v, family in values.items()])
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"served_{v}"))
    joined = rows.join(table, "row_key", "left").withColumn("same", F.col("found").isNotNull() & same)
    best = joined.groupBy("row_key").agg(
        F.max(F.struct("ingestion_time", "sensor_id", "same")).alias("best"), F.max("found").alias("found"), F.max("loaded_at").alias("loaded_at")
    )
    status = F.when(F.col("found").isNull(), "missing").otherwise("differs")
    return best.where(~F.col("best.same")).select("row_key", status.alias("status"), "loaded_at")


def next_load_time(existing: DataFrame) -> _dt.datetime:
    """The time of a new load: now, or one second after the latest existing load when that is later."""
    latest = existing.agg(F.max("loaded_at").alias("latest"))
    return latest.select(
        F.greatest(F.current_timestamp(), F.col("latest") + F.expr("INTERVAL 1 SECOND"))
    ).first()[0]


def sanitized_id(sensor_id: str) -> str:
    """The key prefix of a sensor id: trimmed, each run outside ``[A-Za-z0-9_-]`` made one ``_``."""
    return re.sub(r"[^A-Za-z0-9_\-]+", "_", sensor_id.strip(" \t\r\n"))


def key_range(sensor_key: str, start: _dt.datetime, end: _dt.datetime) -> Column:
    """Rows of one sensor key whose time lies in ``[start, end)``, matched through the row key.

    The range bounds are plain string comparisons Parquet can push down; the
    pattern check drops keys of other sensors whose id merely starts the same.
    """
    prefix = sanitized_id(sensor_key)
    k = F.col("row_key")
    return (
        (k >= F.lit(f"{prefix}_{start:%Y%m%dT%H%M%S}"))
        & (k < F.lit(f"{prefix}_{end:%Y%m%dT%H%M%S}"))
        & k.rlike("^" + re.escape(prefix) + r"_[0-9]{8}T[0-9]{6}$")
    )


def key_lookup(table: DataFrame, sensor_key: str, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Serving rows of ``sensor_key`` with a time in ``[start, end)``, unchanged."""
    return table.where(key_range(sensor_key, start, end))


def first_rows(table: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest keys (code-point order), ranked from 1."""
    from pyspark.sql import Window

    top = table.orderBy("row_key").limit(n)
    return top.select(F.row_number().over(Window.orderBy("row_key")).cast("int").alias("rank"), *table.columns)
