"""Streaming jobs run over a message table folder (the offline topic).

Each function streams the topic with an ``availableNow`` trigger, so every
message present is processed in one or more micro-batches and the query then
stops; the returned DataFrame reads what the query wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.operators.indicators import top_k
from airq.session import scratch_dir
from airq.streaming.dashboard import ingest_audit, read_dashboard, start_live_dashboard
from airq.streaming.epochs import latest_snapshot
from airq.streaming.ingest import (
    kpis_from_state,
    live_sensor_table,
    message_stream,
    read_lake_output,
    run_fanout,
    start_complete,
    start_dedup_within_watermark,
    start_hourly_pm25,
    start_ingest,
    start_live_state,
    start_sensor_averages,
    start_sensor_exceedances,
)
from airq.streaming.serving import serving_table, start_serving_load


MESSAGES_FILE = "sensor_messages.parquet"


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern the path can name a single file or a folder of part files; a plain path must be a folder.
    return message_stream(spark, f"{data_dir.rstrip('/')}/{{{MESSAGES_FILE}}}")


def stream_ingest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the JSON event lake; returns the lake's rows."""
    root = scratch_dir(spark, "stream_ingest")
    start_ingest(_topic(spark, data_dir), f"{root}/lake", f"{root}/_checkpoints/raw_events", available_now=True).awaitTermination()
    return read_lake_output(spark, f"{root}/lake")


def stream_sensor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-sensor means over the whole topic; returns the final complete result."""
    root = scratch_dir(spark, "stream_averages")
    start_sensor_averages(_topic(spark, data_dir), f"{root}/out", f"{root}/_checkpoints/aggregations", available_now=True).awaitTermination()
    return latest_snapshot(spark, f"{root}/out")


def stream_sensor_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-sensor exceedance counts over the whole topic; returns the final result."""
    root = scratch_dir(spark, "stream_exceedances")
    start_sensor_exceedances(_topic(spark, data_dir), f"{root}/out", f"{root}/_checkpoints/exceedances", available_now=True).awaitTermination()
    return latest_snapshot(spark, f"{root}/out")


def stream_hourly_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PM2.5 means per sensor over the whole topic, late messages counted in their own hour."""
    root = scratch_dir(spark, "stream_hourly")
    start_hourly_pm25(_topic(spark, data_dir), f"{root}/out", f"{root}/_checkpoints/hourly_pm25", available_now=True).awaitTermination()
    return latest_snapshot(spark, f"{root}/out")


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live KPIs over de-duplicated messages, kept as per-sensor streaming state."""
    root = scratch_dir(spark, "stream_live")
    start_live_state(_topic(spark, data_dir), f"{root}/out", f"{root}/_checkpoints/live_state", available_now=True).awaitTermination()
    return kpis_from_state(latest_snapshot(spark, f"{root}/out"))


def _live_state(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = scratch_dir(spark, name)
    start_live_state(_topic(spark, data_dir), f"{root}/out", f"{root}/_checkpoints/live_state", available_now=True).awaitTermination()
    return latest_snapshot(spark, f"{root}/out")


def stream_live_top_pm25_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live top ten sensors by mean PM2.5, from the streaming de-duplicated per-sensor state."""
    table = live_sensor_table(_live_state(spark, data_dir, "stream_live_top_pm25"))
    return top_k(table.where(F.col("avg_pm25").isNotNull()), "avg_pm25")


def stream_live_top_exceedance_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live top ten sensors by exceedance count (zeros can appear), from the streaming state."""
    return top_k(live_sensor_table(_live_state(spark, data_dir, "stream_live_top_exceedance")), "exceedance")


def stream_dedup_within_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries removed within a 10-minute broker-time delay; returns the de-duplicated messages."""
    root = scratch_dir(spark, "stream_dedup")
    start_dedup_within_watermark(_topic(spark, data_dir), f"{root}/out", f"{root}/_checkpoints/dedup", available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/out")


def fanout_result(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor means joined with exceedance counts from a fan-out run's outputs."""
    avg = latest_snapshot(spark, f"{root}/aggregations")
    exc = latest_snapshot(spark, f"{root}/exceedances")
    return avg.join(exc, "sensor_id", "full_outer").select(
        "sensor_id", "avg_pm25", "avg_no2", F.coalesce("pm25_exceedance_count", F.lit(0)).alias("pm25_exceedance_count")
    )


def stream_fanout(spark: SparkSession, topic_dir: str, root: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One bounded run of the three-query fan-out over ``topic_dir``; resumes from ``root``'s checkpoints."""
    run_fanout(spark, lambda: message_stream(spark, topic_dir, glob, max_files_per_trigger), root, available_now=True)
    return fanout_result(spark, root)


def stream_serving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table after all messages of the topic have been upserted into it."""
    root = scratch_dir(spark, "stream_serving")
    table = f"{data_dir.rstrip('/')}/air_serving.parquet"
    start_serving_load(_topic(spark, data_dir), table, f"{root}/out", f"{root}/_checkpoints/serving", available_now=True).awaitTermination()
    return serving_table(spark, f"{root}/out")


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All panels of the live dashboard after the whole topic has been read as one stream."""
    root = scratch_dir(spark, "dashboard")
    start_live_dashboard(_topic(spark, data_dir), f"{root}/out", f"{root}/_checkpoints/dashboard", available_now=True).awaitTermination()
    return read_dashboard(spark, f"{root}/out")[0]


def stream_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered, repeated, missing and faulty messages per topic partition, counted as they arrive."""
    root = scratch_dir(spark, "ingest_audit")
    audit = ingest_audit(_topic(spark, data_dir))
    start_complete(audit, f"{root}/out", f"{root}/_checkpoints/audit", True, None, "ingest_audit").awaitTermination()
    return latest_snapshot(spark, f"{root}/out")
