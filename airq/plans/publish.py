"""Publishing the wide export to the topic, and the whole end-to-end run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.text import clean_text, lenient_double
from airq.operators.columns import bind_columns, bound_column, normalize_columns
from airq.operators.detect import csv_rows, file_columns
from airq.operators.messages import decode_payloads, encode_events
from airq.plans.tables import table
from airq.schema import MESSAGE_SCHEMA, PRODUCER_ALIASES, UNKNOWN_SENSOR
from airq.session import scratch_dir
from airq.sinks.files import write_csv_report


def utc_instant_text() -> Column:
    """The current instant as ISO-8601 UTC text (``...T...+00:00``), whatever the session zone."""
    utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).cast("string")
    return F.concat(F.regexp_replace(utc, " ", "T"), F.lit("+00:00"))


def canonical_events(raw: DataFrame, limit: int = 0) -> DataFrame:
    """Export rows as canonical events: cleaned id (``unknown_sensor`` when missing),
    cleaned time text, lenient measures and the ingestion instant. No row is dropped;
    ``limit`` caps the rows sent (0 means all)."""
    df = normalize_columns(raw)
    b = bind_columns(df.columns, PRODUCER_ALIASES, required=())
    events = events_from(df, {f: bound_column(df, b.get(f)) for f in b})
    return events.limit(limit) if limit > 0 else events


def events_from(df: DataFrame, raw_col: Mapping[str, Column]) -> DataFrame:
    """Canonical events from the raw text of each field."""
    return df.select(
        clean_text(raw_col["time"]).alias("event_time"),
        utc_instant_text().alias("ingestion_time"),
        F.coalesce(clean_text(raw_col["sensor_id"]), F.lit(UNKNOWN_SENSOR)).alias("sensor_id"),
        *[lenient_double(raw_col[f]).alias(f) for f in ("pm25", "no2", "temperature", "humidity", "latitude", "longitude")],
    )


def publish(
    events: DataFrame, topic: str, folder: str | None = None, bootstrap_servers: str | None = None, partitions: int = 3
) -> None:
    """Write events as keyed JSON messages: to Kafka when servers are given, else to a topic folder.

    Offline, messages are hash-partitioned by key into ``partitions`` topic
    partitions (as a keyed producer does). Offsets rise from the highest one
    published before and can have gaps.
    """
    msgs = encode_events(events)
    if bootstrap_servers:
        msgs.withColumn("topic", F.lit(topic)).write.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        ).option("kafka.acks", "all").option("kafka.retries", "3").save()
        return
    if folder is None:
        raise ValueError("either a topic folder or bootstrap servers are needed")
    try:
        last = msgs.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(folder).agg(F.max("offset")).first()[0]
    except AnalysisException:  # nothing has been published there
        last = None
    staged = msgs.select(
        "key", "value", F.lit(topic).alias("topic"),
        F.pmod(F.hash("key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    staged.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields]).write.mode("append").parquet(folder)


def sent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Key and decoded value of every message in a topic folder."""
    msgs = spark.read.schema(MESSAGE_SCHEMA).parquet(folder)
    decoded = decode_payloads(msgs.withColumn("k", F.col("key").cast("string")), keep=("k",))
    return decoded.select(F.col("k").alias("key"), *[c for c in decoded.columns if c not in ("k",)])


def publish_measurements(spark: SparkSession, data_dir: str, topic: str = "airq.readings.v1") -> DataFrame:
    """Publish every wide-export row to an offline topic; returns key and decoded value per message."""
    folder = f"{scratch_dir(spark, 'publish')}/topic"
    publish(canonical_events(table(spark, data_dir, "air_measurements")), topic, folder=folder)
    return sent_events(spark, folder)


def publish_files(lines: DataFrame, order: str, topic: str, out: str, bootstrap_servers: str | None = None) -> None:
    """Publish the data rows of all CSV files among ``lines``, whatever their headers.

    The column found for each field of each file is reported as CSV in
    ``<out>/columns``. Without servers the messages go to ``<out>/topic``.
    """
    spark = lines.sparkSession
    file_columns(lines, order, PRODUCER_ALIASES).write.parquet(f"{out}/files")
    files = spark.read.parquet(f"{out}/files")
    field = F.posexplode(F.lit(list(PRODUCER_ALIASES))).alias("i", "field")
    report = files.where("format = 'csv'").select("file_name", "columns", field).select("file_name", "field", F.get("columns", F.col("i")).alias("column"))
    write_csv_report(report, f"{out}/columns", order_by=["file_name", "field"])
    rows = csv_rows(lines, files, order, PRODUCER_ALIASES)
    publish(events_from(rows, {f: F.col(f) for f in PRODUCER_ALIASES}), topic, None if bootstrap_servers else f"{out}/topic", bootstrap_servers)


def publish_export_files(spark: SparkSession, data_dir: str, topic: str = "airq.readings.v1") -> DataFrame:
    """Publish every row of the CSV exports with differing headers; returns key and decoded value per message."""
    out = scratch_dir(spark, "publish_files")
    publish_files(table(spark, data_dir, "export_files"), "line_no", topic, out)
    return sent_events(spark, f"{out}/topic")


def run_end_to_end(raw: DataFrame, serving: DataFrame, root: str, topic: str = "airq.readings.v1") -> dict:
    """The whole run: publish the export, stream it into the lake, compute the
    lake indicators and load the serving table. Returns what each step wrote."""
    from airq.plans.lake import run_lake_indicators, run_serving_load
    from airq.sources.files import read_lake
    from airq.streaming.ingest import message_stream, start_ingest

    spark = raw.sparkSession
    publish(canonical_events(raw), topic, folder=f"{root}/topic")
    start_ingest(
        message_stream(spark, f"{root}/topic"), f"{root}/lake", f"{root}/_checkpoints/raw_events", available_now=True
    ).awaitTermination()
    read_lake(spark, f"{root}/lake").write.parquet(f"{root}/events")  # parsed once for both steps below
    events = spark.read.parquet(f"{root}/events")
    indicator_rows = run_lake_indicators(events, f"{root}/indicators")
    load = run_serving_load(events, serving, f"{root}/serving")
    return {"indicators": indicator_rows, "serving": load}


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over the wide export and the serving table; returns the lake indicators."""
    run = run_end_to_end(table(spark, data_dir, "air_measurements"), table(spark, data_dir, "air_serving"), scratch_dir(spark, "end_to_end"))
    return run["indicators"]
