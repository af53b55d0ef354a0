"""The live dashboard's queries over the topic: de-duplicated events, KPIs,
rankings, map points, the latest events, payload decoding and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.operators.indicators import exceedance_counts, headline_kpis, kpi_text, mean_by_sensor, top_k
from airq.operators.messages import POSITION, dead_letters, decode_payloads, latest_events, live_events, topic_snapshot
from airq.plans.tables import table

MESSAGES = "sensor_messages"


def _live(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_events(table(spark, data_dir, MESSAGES))


def dedup_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live event set: one leniently decoded event per topic position."""
    return _live(spark, data_dir)


def live_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct sensors, mean PM2.5 and exceedances over the live event set."""
    return headline_kpis(_live(spark, data_dir))


def live_kpi_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live headline figures as display text."""
    return kpi_text(headline_kpis(_live(spark, data_dir)))


def live_top_pm25_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sensors by mean PM2.5 over the live event set."""
    return top_k(mean_by_sensor(_live(spark, data_dir), "pm25"), "avg_pm25")


def live_sensor_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exceedances per sensor over the live event set, zeros kept."""
    return exceedance_counts(_live(spark, data_dir), keep_zeros=True, name="exceedance")


def live_top_exceedance_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sensors by exceedance count over the live event set (zeros can appear)."""
    return top_k(exceedance_counts(_live(spark, data_dir), keep_zeros=True, name="exceedance"), "exceedance")


def live_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live events that carry both coordinates."""
    live = _live(spark, data_dir)
    return live.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        *POSITION, "sensor_id", "latitude", "longitude", "pm25"
    )


def latest_live_events(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most recently arrived live events in arrival order."""
    return latest_events(_live(spark, data_dir), n)


def decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message value decoded into the nine-field event record."""
    return decode_payloads(table(spark, data_dir, MESSAGES))


def dead_letter_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages whose payload does not decode, kept as raw text."""
    return dead_letters(table(spark, data_dir, MESSAGES))


def kafka_snapshot(spark: SparkSession, bootstrap_servers: str, topic: str, n: int = 500) -> DataFrame:
    """At most ``n`` messages of a Kafka topic from the earliest offsets; a batch read commits nothing.

    Needs the Spark Kafka connector on the classpath.
    """
    msgs = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return topic_snapshot(msgs, n)


def topic_snapshot_from_earliest(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """At most ``n`` messages from the earliest offsets, committing nothing."""
    return topic_snapshot(table(spark, data_dir, MESSAGES), n)
