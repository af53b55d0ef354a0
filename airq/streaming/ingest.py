"""Structured Streaming jobs over the sensor topic.

The streaming jobs apply the same operators as the batch jobs to a
streaming DataFrame of topic messages:

* ``start_ingest``: decode, default the sensor, flag exceedances and append
  every message to the JSON event lake (exactly once per message, thanks to
  the checkpoint and the file sink's commit log).
* ``start_sensor_averages`` / ``start_sensor_exceedances``: running
  per-sensor aggregates over all history, emitted whole after each
  micro-batch. State is one entry per sensor.
* ``start_live_state``: de-duplicated live totals per sensor, from which the
  headline KPIs (including the exact distinct sensor count) are derived.
* ``start_dedup_within_watermark``: redelivery removal with state bounded by
  a broker-time delay.
* ``run_fanout``: the three ingest queries together, each with its own
  checkpoint, stopped together.

Whole aggregate results are written per micro-batch by ``foreachBatch`` into
a new folder per epoch under the job's output folder, so results never pass
through the driver and a reader always sees a complete epoch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airq.functions.aggregates import mean
from airq.functions.text import clean_text, parse_event_ts, start_of_hour
from airq.operators.messages import POSITION, decode_live, decode_payloads, to_lake_events
from airq.schema import LAKE_SCHEMA, MESSAGE_SCHEMA, PM25_THRESHOLD
from airq.streaming.epochs import epoch_writer
from airq.streaming.positions import first_deliveries


def message_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Topic messages as a stream of Parquet files landing in ``folder`` (the offline topic)."""
    r = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Topic messages from a Kafka broker (needs the Spark Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def lake_event_stream(messages: DataFrame, threshold: float = PM25_THRESHOLD) -> DataFrame:
    """Stateless ingest transform: every message becomes one lake event, nothing dropped."""
    return to_lake_events(decode_payloads(messages, keep=()), threshold)


def sensor_averages(events: DataFrame) -> DataFrame:
    """Running mean PM2.5 and NO2 per sensor (null when a sensor has no value)."""
    return events.groupBy("sensor_id").agg(mean("pm25").alias("avg_pm25"), mean("no2").alias("avg_no2"))


def sensor_exceedances(events: DataFrame) -> DataFrame:
    """Running count of flagged readings per sensor, zeros kept."""
    return events.groupBy("sensor_id").agg(F.sum("pm25_exceedance").cast("long").alias("pm25_exceedance_count"))


def triggered(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    """The writer with its trigger: all that is there now, an interval, or as fast as it can."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def hourly_pm25(messages: DataFrame) -> DataFrame:
    """Readings and mean PM2.5 per sensor and hour of event time, redeliveries left out.

    There is no watermark, so a message counts in its own hour however late
    it comes; the state holds ranges of positions and every hour of each sensor.
    """
    live = decode_live(first_deliveries(messages))
    events = live.select(clean_text("sensor_id").alias("sensor_id"), start_of_hour(parse_event_ts("event_time")).alias("hour_start"), "pm25")
    return (
        events.where("sensor_id is not null and hour_start is not null and pm25 is not null")
        .groupBy("sensor_id", "hour_start")
        .agg(F.count("*").alias("readings"), mean("pm25").alias("avg_pm25"))
    )


def start_hourly_pm25(messages: DataFrame, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Hourly means per sensor, the whole table written after each micro-batch."""
    return start_complete(hourly_pm25(messages), out, checkpoint, available_now, interval, "hourly_pm25")


def start_ingest(
    messages: DataFrame, lake: str, checkpoint: str, available_now: bool = False, interval: str | None = None,
    threshold: float = PM25_THRESHOLD, name: str = "raw_events", file_format: str = "json",
) -> StreamingQuery:
    """Append every decoded message to the event lake (JSON lines, or Parquet with ``file_format``)."""
    w = (
        lake_event_stream(messages, threshold)
        .writeStream.queryName(name)
        .format(file_format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", lake)
    )
    return triggered(w, available_now, interval).start()


def start_complete(
    agg: DataFrame, out: str, checkpoint: str, available_now: bool, interval: str | None, name: str
) -> StreamingQuery:
    """Write a running aggregate whole after each micro-batch."""
    w = agg.writeStream.queryName(name).outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(epoch_writer(out, lambda batch, folder, _: batch.write.parquet(folder)))
    return triggered(w, available_now, interval).start()


def start_sensor_averages(messages: DataFrame, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Running per-sensor means, the whole table written after each micro-batch."""
    return start_complete(sensor_averages(lake_event_stream(messages)), out, checkpoint, available_now, interval, "aggregations")


def start_sensor_exceedances(
    messages: DataFrame, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None,
    threshold: float = PM25_THRESHOLD,
) -> StreamingQuery:
    """Running per-sensor exceedance counts, the whole table written after each micro-batch."""
    return start_complete(sensor_exceedances(lake_event_stream(messages, threshold)), out, checkpoint, available_now, interval, "exceedances")


def live_state(messages: DataFrame, threshold: float = PM25_THRESHOLD, dedup_delay: str | None = None) -> DataFrame:
    """Per-sensor totals over de-duplicated messages: the state behind the live KPIs.

    Streams cannot count distinct values, so the state keeps one row per
    sensor (the null sensor included) and the KPIs are derived from it.
    Positions seen are kept as ranges; with ``dedup_delay`` only those seen
    within that broker-time delay are kept, which is enough when
    redeliveries arrive close together.
    """
    if dedup_delay:
        unique = messages.withWatermark("timestamp", dedup_delay).dropDuplicatesWithinWatermark(list(POSITION))
    else:
        unique = first_deliveries(messages)
    return sensor_totals(decode_live(unique), threshold)


def sensor_totals(live: DataFrame, threshold: float = PM25_THRESHOLD) -> DataFrame:
    """Events, the sum and number of PM2.5 values, and exceedances per sensor, those without one included."""
    pm25 = F.col("pm25")
    return live.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(pm25).alias("pm25_sum"),
        F.count(pm25).alias("pm25_n"),
        F.count_if(pm25 > F.lit(threshold)).alias("exceedances"),
    )


def kpis_from_state(state: DataFrame) -> DataFrame:
    """Headline KPIs from per-sensor live totals: events, distinct sensors, mean PM2.5, exceedances."""
    return state.agg(
        F.sum("events").cast("long").alias("events"),
        F.count("sensor_id").cast("long").alias("sensors"),
        F.try_divide(F.sum("pm25_sum"), F.sum("pm25_n")).alias("avg_pm25"),
        F.sum("exceedances").cast("long").alias("exceedances"),
    ).select(
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("sensors", F.lit(0)).alias("sensors"),
        "avg_pm25",
        F.coalesce("exceedances", F.lit(0)).alias("exceedances"),
    )


def start_live_state(
    messages: DataFrame, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None,
    dedup_delay: str | None = None,
) -> StreamingQuery:
    """De-duplicated live totals per sensor, written whole after each micro-batch."""
    state = live_state(messages, dedup_delay=dedup_delay)
    return start_complete(state, out, checkpoint, available_now, interval, "live_state")


def start_live_events(messages: DataFrame, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Append each position's live event once, undecodable payloads as ``raw_value``."""
    w = decode_live(first_deliveries(messages)).writeStream.queryName("live_events").format("parquet").option("checkpointLocation", checkpoint)
    return triggered(w.option("path", out), available_now, interval).start()


def start_dedup_within_watermark(
    messages: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes",
    available_now: bool = False, interval: str | None = None,
) -> StreamingQuery:
    """Drop redelivered messages whose broker timestamps lie within ``delay``; state older than that is purged."""
    deduped = (
        messages.select("key", "value", *POSITION, "timestamp")
        .withWatermark("timestamp", delay)
        .dropDuplicatesWithinWatermark(list(POSITION))
    )
    w = (
        deduped.writeStream.queryName("dedup_within_watermark")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    return triggered(w, available_now, interval).start()


def run_fanout(
    spark: SparkSession,
    source: Callable[[], DataFrame],
    root: str,
    available_now: bool = True,
    interval: str | None = None,
    write_lake: bool = True,
) -> dict[str, StreamingQuery]:
    """Run the ingest fan-out: ``aggregations``, ``exceedances`` and ``raw_events``.

    Each query reads the topic itself and keeps its own checkpoint under
    ``root``, so a restart with the same ``root`` resumes every query where it
    committed. When one query fails, all are stopped and the error raised. In
    a bounded run (``available_now``) the call returns once all have caught
    up; in a continuous run the first query to end stops the others.
    """
    queries = {
        "aggregations": start_sensor_averages(source(), f"{root}/aggregations", f"{root}/_checkpoints/aggregations", available_now, interval),
        "exceedances": start_sensor_exceedances(source(), f"{root}/exceedances", f"{root}/_checkpoints/exceedances", available_now, interval),
    }
    if write_lake:
        queries["raw_events"] = start_ingest(source(), f"{root}/lake", f"{root}/_checkpoints/raw_events", available_now, interval)
    try:
        pending = dict(queries)
        while pending:
            # Only these queries are waited for: others in the session may end at any time.
            ended = [name for name, q in pending.items() if q.awaitTermination(1)]
            for name in ended:
                pending.pop(name)
            if ended and not available_now:
                break
    finally:
        for q in queries.values():
            if q.isActive:
                q.stop()
    return queries


def read_lake_output(spark: SparkSession, lake: str) -> DataFrame:
    """The lake a streaming ingest wrote, read through its commit log."""
    return spark.read.schema(LAKE_SCHEMA).json(lake)


def live_sensor_table(state: DataFrame) -> DataFrame:
    """Per-sensor live figures from the live state: mean PM2.5 and exceedance count (null sensor left out)."""
    avg = F.try_divide("pm25_sum", "pm25_n")
    return state.where(F.col("sensor_id").isNotNull()).select(
        "sensor_id", avg.alias("avg_pm25"), F.col("exceedances").cast("long").alias("exceedance")
    )
