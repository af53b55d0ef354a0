"""Pollution indicators over typed readings: daily means, per-sensor means,
exceedance counts, rankings, the sensor summary and the sensor map.

All aggregates are plain ``groupBy().agg()`` calls, so Spark plans them as a
partial (map-side) aggregate followed by a final one: a sensor that holds a
large share of the rows is reduced on every map task before the shuffle and
never lands whole in one task. Rankings are ``orderBy().limit(k)``, which
plans as a bounded top-k (``TakeOrderedAndProject``) rather than a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.functions.aggregates import mean
from airq.schema import PM25_THRESHOLD


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def daily_mean(
    readings: DataFrame, value: str = "pm25", day: str = "event_date", name: str | None = None, where: Column | None = None
) -> DataFrame:
    """Mean of ``value`` per calendar day over readings with both (a mean of readings, not of sensor means).

    ``where`` selects the readings that count. It is applied inside the
    aggregate rather than as a filter, so an expensive parse behind the
    selected columns runs once instead of again in a pushed-down filter.
    """
    ok = (where if where is not None else F.lit(True)) & F.col(value).isNotNull() & F.col(day).isNotNull()
    return (
        readings.groupBy(day)
        .agg(mean(F.when(ok, F.col(value))).alias(name or f"avg_{value}"), F.count_if(ok).alias("_n"))
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def mean_by_sensor(readings: DataFrame, value: str, key: str = "sensor_id", name: str | None = None) -> DataFrame:
    """Mean of ``value`` per sensor; sensors without a value are absent."""
    return (
        readings.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(mean(value).alias(name or f"avg_{value}"))
    )


def exceedance_counts(
    readings: DataFrame,
    keep_zeros: bool = False,
    threshold: float = PM25_THRESHOLD,
    key: str = "sensor_id",
    name: str = "exceedance_count",
) -> DataFrame:
    """Readings with PM2.5 strictly above ``threshold`` per sensor.

    With ``keep_zeros`` every sensor seen appears (0 when none exceed);
    otherwise sensors without an exceedance are left out and the filter runs
    before the shuffle.
    """
    keyed = readings.where(F.col(key).isNotNull())
    if keep_zeros:
        return keyed.groupBy(key).agg(F.count_if(F.col("pm25") > F.lit(threshold)).alias(name))
    return keyed.where(F.col("pm25") > F.lit(threshold)).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, measure: str, k: int = 10, key: str = "sensor_id", rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``measure``, ties by ``key`` ascending, ranked from 1.

    The limit is applied first, so the ranking window only ever sees ``k`` rows.
    """
    order = [F.col(measure).desc_nulls_last(), F.col(key).asc()]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), key, measure)


def first_non_null(value: Column | str, order: Sequence[Column | str]) -> Column:
    """The value from the earliest row (by ``order``, then by the value) where it is not null."""
    v = _c(value)
    packed = F.struct(*[_c(o).alias(f"o{i}") for i, o in enumerate(order)], v.alias("v"))
    return F.min(F.when(v.isNotNull(), packed))["v"]


def sensor_measures(readings: DataFrame, where: Column | None = None, threshold: float = PM25_THRESHOLD) -> DataFrame:
    """Every per-sensor figure of the batch reports, in one aggregation.

    Mean PM2.5 and NO2, the exceedance count, and name, latitude and longitude
    each taken on its own from the sensor's earliest selected reading where it
    is present (by event time, ties by the smaller value). ``where`` selects
    the readings that count, inside the aggregate (see ``daily_mean``).
    Sensors without a selected reading are dropped.
    """
    ok = where if where is not None else F.lit(True)
    order = ["event_ts"]
    return (
        readings.groupBy("sensor_id")
        .agg(
            F.count_if(ok).alias("_n"),
            first_non_null(F.when(ok, F.col("sensor_name")), order).alias("sensor_name"),
            mean(F.when(ok, F.col("pm25"))).alias("avg_pm25"),
            mean(F.when(ok, F.col("no2"))).alias("avg_no2"),
            F.count_if(ok & (F.col("pm25") > F.lit(threshold))).alias("exceedance_count"),
            first_non_null(F.when(ok, F.col("latitude")), order).alias("latitude"),
            first_non_null(F.when(ok, F.col("longitude")), order).alias("longitude"),
        )
        .where((F.col("_n") > 0) & F.col("sensor_id").isNotNull())
        .drop("_n")
    )


def exceedance_episodes(readings: DataFrame, threshold: float = PM25_THRESHOLD) -> DataFrame:
    """Unbroken runs of PM2.5 above the threshold per sensor, with their first and last moment and peak.

    Readings of a sensor at the same time are one moment, at their highest
    value. Moments of one run have the same number of low moments before
    them. That number is counted within each day and added to the days
    before, so no task sorts more than one sensor's day.
    """
    low = F.col("level") <= F.lit(threshold)
    moments = (
        readings.where(F.col("pm25").isNotNull())
        .groupBy("sensor_id", "event_ts").agg(F.max("pm25").alias("level"))
        .withColumn("day", F.to_date("event_ts"))
    )
    earlier = Window.partitionBy("sensor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("sensor_id", "day").agg(F.count_if(low).alias("lows"))
    days = days.select("sensor_id", "day", F.coalesce(F.sum("lows").over(earlier), F.lit(0)).alias("lows_before"))
    so_far = F.count_if(low).over(Window.partitionBy("sensor_id", "day").orderBy("event_ts"))
    return (
        moments.withColumn("lows_today", so_far).where(~low)
        .join(days, ["sensor_id", "day"])
        .groupBy("sensor_id", (F.col("lows_before") + F.col("lows_today")).alias("run"))
        .agg(F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"), F.count("*").alias("moments"), F.max("level").alias("peak_pm25"))
        .drop("run")
    )


def sensor_summary(readings: DataFrame, where: Column | None = None) -> DataFrame:
    """The sensor map report: per-sensor means, name and coordinates, aggregated then filtered.

    Sensors left without a latitude or a longitude are dropped after
    aggregating, so their means still cover every selected reading.
    """
    measures = sensor_measures(readings, where)
    return measures.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "sensor_id", "sensor_name", "avg_pm25", "avg_no2", "latitude", "longitude"
    )


def sensor_map(events: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sensor map from located events: one point and mean pollutants per sensor.

    Only events with both coordinates count, and both coordinates come from
    the same event, the first by ``order`` (then latitude, then longitude).
    """
    located = events.where(
        F.col("sensor_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    keys = [k for o in order for k in (_c(o).isNull(), _c(o))]
    first = F.min(F.struct(*[k.alias(f"o{i}") for i, k in enumerate(keys)], F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    return located.groupBy("sensor_id").agg(
        first["lat"].alias("latitude"),
        first["lon"].alias("longitude"),
        mean("pm25").alias("avg_pm25"),
        mean("no2").alias("avg_no2"),
    )


def headline_kpis(events: DataFrame, threshold: float = PM25_THRESHOLD) -> DataFrame:
    """One row: events, exact distinct non-null sensors, mean PM2.5, exceedances."""
    return events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("sensor_id").alias("sensors"),
        mean("pm25").alias("avg_pm25"),
        F.count_if(F.col("pm25") > F.lit(threshold)).alias("exceedances"),
    )


def kpi_text(kpis: DataFrame) -> DataFrame:
    """Display text for the headline figures: grouped counts and a two-decimal mean or n/a."""
    from airq.functions.text import grouped_count_text, two_decimals_or_na

    return kpis.select(
        grouped_count_text("events").alias("events_text"),
        grouped_count_text("sensors").alias("sensors_text"),
        two_decimals_or_na("avg_pm25").alias("avg_pm25_text"),
        grouped_count_text("exceedances").alias("exceedances_text"),
    )
