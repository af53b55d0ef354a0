"""The live dashboard as one stream: all panels from the same messages, renewed with every micro-batch.

After each micro-batch there are small tables of totals per sensor and of the
latest events, and the map points so far in a few parts. Each is made from the
one before and the micro-batch alone, so no message is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airq.functions.text import clean_text, parse_event_ts
from airq.operators.indicators import top_k
from airq.operators.messages import POSITION, decode_live, decode_payloads, latest_events, payload_is_object
from airq.operators.readings import located_readings
from airq.streaming.epochs import PartWriter, epoch_writer, latest_folder, read_parts
from airq.streaming.ingest import kpis_from_state, live_sensor_table, sensor_totals, triggered
from airq.streaming.positions import first_deliveries, mark_deliveries

PANEL = ("panel", "rank", "topic", "partition", "offset", "sensor_id", "value")
POINTS = "topic string, partition int, offset long, sensor_id string, latitude double, longitude double, pm25 double"
PARTS = "path string, rows long"


def added_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Totals per sensor of two sets of events together."""
    sums = [F.sum(c).alias(c) for c in totals.columns if c != "sensor_id"]
    return totals.unionByName(more).groupBy("sensor_id").agg(*sums)


def panels(totals: DataFrame, latest: DataFrame) -> DataFrame:
    """Headline figures, both top tens and the latest events as one table of ranked values."""
    kpis = kpis_from_state(totals)
    figures = F.posexplode(F.array(*[F.col(c).cast("double") for c in ("events", "sensors", "avg_pm25", "exceedances")])).alias("at", "value")
    sensors = live_sensor_table(totals)
    parts = [
        kpis.select(figures).select(F.lit("kpis").alias("panel"), (F.col("at") + 1).alias("rank"), "value"),
        top_k(sensors.where("avg_pm25 is not null"), "avg_pm25").select(F.lit("top_pm25").alias("panel"), "rank", "sensor_id", F.col("avg_pm25").alias("value")),
        top_k(sensors, "exceedance").select(F.lit("top_exceedances").alias("panel"), "rank", "sensor_id", F.col("exceedance").cast("double").alias("value")),
        latest.select(F.lit("latest").alias("panel"), "rank", *POSITION, "sensor_id", F.col("pm25").alias("value")),
    ]
    whole = parts[3]
    for part in parts[:3]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole.select(*PANEL)


def dashboard_writer(out: str, latest: int = 50):
    """For ``foreachBatch``: adds a micro-batch of messages, each position once, to the dashboard under ``out``."""
    points = PartWriter(f"{out}/points", lambda rows, path: rows.write.parquet(path))

    def refresh(batch: DataFrame, folder: str, earlier: str | None) -> None:
        spark = batch.sparkSession
        decode_live(batch).write.parquet(f"{folder}/events")
        events = spark.read.parquet(f"{folder}/events")
        totals, newest, parts = sensor_totals(events), events, []
        if earlier:
            totals = added_totals(spark.read.parquet(f"{earlier}/totals"), totals)
            newest = events.unionByName(spark.read.parquet(f"{earlier}/latest").drop("rank"))
            parts = spark.read.schema(PARTS).parquet(f"{earlier}/points").collect()
        totals.write.parquet(f"{folder}/totals")
        latest_events(newest, latest).write.parquet(f"{folder}/latest")
        parts = points.add(parts, located_readings(events).select(*POSITION, "sensor_id", "latitude", "longitude", "pm25"))
        spark.createDataFrame([(i, *p) for i, p in enumerate(parts)], f"age int, {PARTS}").coalesce(1).write.parquet(f"{folder}/points")
        panels(spark.read.parquet(f"{folder}/totals"), spark.read.parquet(f"{folder}/latest")).coalesce(1).write.parquet(f"{folder}/panels")

    return epoch_writer(out, refresh)


def start_live_dashboard(messages: DataFrame, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Renew the dashboard with each micro-batch. Redeliveries and restarts change nothing."""
    w = first_deliveries(messages).writeStream.queryName("live_dashboard").option("checkpointLocation", checkpoint)
    return triggered(w.foreachBatch(dashboard_writer(out)), available_now, interval).start()


def read_dashboard(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The panels and the map points after the last finished micro-batch, both of the same messages."""
    folder = latest_folder(spark, out)
    if folder is None:
        raise FileNotFoundError(f"no finished micro-batch under {out}")
    parts = spark.read.schema(PARTS).parquet(f"{folder}/points").collect()
    return spark.read.parquet(f"{folder}/panels"), read_parts(spark, parts, POINTS)


def ingest_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: deliveries, messages, offsets that never came, and messages that can't be decoded or lack a field.

    All but ``deliveries`` count each position once. A message can lack
    several fields. An offset that comes late is no longer missing.
    """
    decoded = decode_payloads(mark_deliveries(messages), keep=(*POSITION, "value", "repeated"))
    once, good = ~F.col("repeated"), F.col("good")
    count = lambda condition, name: F.count_if(condition).alias(name)
    return (
        decoded.withColumn("good", once & payload_is_object("value"))
        .groupBy("topic", "partition")
        .agg(
            F.count("*").alias("deliveries"), count(once, "messages"),
            (F.max("offset") - F.min("offset") + 1 - F.count_if(once)).alias("missing_offsets"),
            count(once & ~good, "undecodable"),
            count(good & clean_text("sensor_id").isNull(), "no_sensor"),
            count(good & parse_event_ts("event_time").isNull(), "no_time"),
            count(good & F.col("pm25").isNull() & F.col("no2").isNull(), "no_measure"),
        )
    )
