"""Jobs over the event lake: scan, indicators, sensor map, readings table and
the serving load (export, counts, keys and the upsert into the serving table)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.text import clean_text, day_text, hour_text, parse_event_ts, row_key
from airq.operators.detect import detect_and_load, file_columns
from airq.operators.indicators import sensor_map
from airq.operators.lake import lake_events, lake_indicators, lake_readings, well_formed
from airq.operators.serving import (
    as_table_rows,
    first_rows,
    key_lookup,
    next_load_time,
    replace_rows,
    serving_differences,
    serving_export,
    serving_load_counts,
    serving_rows,
    winning_rows,
)
from airq.plans.tables import table
from airq.schema import LAKE_SCHEMA, PM25_THRESHOLD
from airq.session import scratch_dir
from airq.sinks.files import write_headerless_csv, write_partitioned_table, write_sorted_table, write_tsv

LAKE = "lake_lines"
SERVING = "air_serving"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_events(table(spark, data_dir, LAKE))


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake data-file lines parsed with the lake schema; malformed lines kept as raw_value."""
    return _events(spark, data_dir)


def run_lake_indicators(events: DataFrame, out_dir: str, threshold: float = PM25_THRESHOLD) -> DataFrame:
    """All three indicators from one lake read, each written as headerless TSV in key order."""
    spark = events.sparkSession
    rows_path = scratch_dir(spark, "lake_indicator_rows")
    lake_indicators(events, threshold).write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    for name in ("avg_pm25_by_day", "avg_no2_by_sensor", "pm25_exceedances"):
        one = rows.where(F.col("indicator") == name)
        value = F.col("value").cast("long") if name == "pm25_exceedances" else F.col("value")
        write_tsv(one.select("key", value.alias("value")), f"{out_dir}/{name}", order_by=["key"])
    return rows


def lake_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three indicators from the event lake as (indicator, key, value)."""
    return run_lake_indicators(_events(spark, data_dir), scratch_dir(spark, "lake_indicators"))


def lake_sensor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One located point and mean pollutants per sensor from the lake's located events."""
    ok = well_formed(_events(spark, data_dir))
    return sensor_map(ok, order=[parse_event_ts("event_time"), F.col("ingestion_time")])


def lake_to_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the lake, written as Parquet partitioned by event day, read back."""
    path = f"{scratch_dir(spark, 'lake_readings')}/readings"
    write_partitioned_table(lake_readings(_events(spark, data_dir)), path, "event_date", cluster=("sensor_id", "event_ts"))
    return spark.read.parquet(path).select(
        "sensor_id", "event_time", "event_ts", "event_date", "ingestion_time",
        "pm25", "no2", "temperature", "humidity", "latitude", "longitude", "pm25_exceedance",
    )


def format_detecting_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving input read from every lake and raw-export file, each in its detected format."""
    lake_files = table(spark, data_dir, LAKE).select("file_name", "line", F.col("_metadata.row_index").alias("pos"))
    raw_files = table(spark, data_dir, "measurement_lines").select("file_name", "line", F.col("byte_offset").alias("pos"))
    lines = lake_files.unionByName(raw_files).where(~F.col("file_name").rlike(r"(^|/)[_.]"))
    path = scratch_dir(spark, "file_columns")
    file_columns(lines, "pos").write.parquet(path)  # its size is known then, and small tables are broadcast
    return detect_and_load(lines, "pos", spark.read.parquet(path))


def serving_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven serving cells of every servable lake event, also written as headerless CSV."""
    export = serving_export(serving_rows(_events(spark, data_dir)))
    write_headerless_csv(export, f"{scratch_dir(spark, 'serving_export')}/export")
    return export


def serving_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written and lines skipped by the serving load."""
    return serving_load_counts(_events(spark, data_dir))


def serving_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys of the distinct (sensor id, event time) pairs of servable lake events."""
    ok = _events(spark, data_dir).where(F.col("raw_value").isNull()).select("sensor_id", "event_time").distinct()
    sensor, ts = clean_text("sensor_id"), parse_event_ts("event_time")
    return ok.where(sensor.isNotNull() & ts.isNotNull()).select("sensor_id", "event_time", row_key(sensor, ts).alias("row_key"))


def day_hour_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and two-digit hour of each distinct parseable lake event time."""
    times = _events(spark, data_dir).where(F.col("raw_value").isNull()).select("event_time").distinct()
    ts = parse_event_ts("event_time")
    return times.where(ts.isNotNull()).select("event_time", day_text(ts).alias("date"), hour_text(ts).alias("hour"))


def run_serving_load(events: DataFrame, existing: DataFrame, out_dir: str) -> dict:
    """Export, count and upsert lake events into the serving table; writes a new snapshot.

    The lake is parsed once: the new keyed rows are written as Parquet, and
    the headerless export, the counts and the upsert read that compact
    table. The merged table is a new snapshot folder sorted by row key; the
    existing table is never touched.
    Returns the paths written, the load counts and the load time.
    """
    spark = events.sparkSession
    new_path = f"{out_dir}/new_rows"
    serving_rows(events).write.parquet(new_path)
    rows = spark.read.parquet(new_path)
    # Counts as plain aggregates (exact under task re-runs): rows written are
    # the stored new rows; lines read need only the file names, not a parse.
    written = rows.count()
    counts = {"written": written, "skipped": events.select("file_name").count() - written}
    write_headerless_csv(serving_export(rows), f"{out_dir}/export")
    loaded_at = next_load_time(existing)
    winners_path = f"{out_dir}/winners"
    winning_rows(as_table_rows(rows, loaded_at)).write.parquet(winners_path)
    merged = replace_rows(existing, spark.read.parquet(winners_path))
    snapshot = f"{out_dir}/snapshot-{loaded_at:%Y%m%dT%H%M%S%f}"
    write_sorted_table(merged, snapshot, "row_key")
    return {"export": f"{out_dir}/export", "snapshot": snapshot, "counts": counts, "loaded_at": loaded_at}


def serving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole serving load; returns the new serving-table snapshot."""
    run = run_serving_load(_events(spark, data_dir), table(spark, data_dir, SERVING), scratch_dir(spark, "serving_load"))
    return spark.read.parquet(run["snapshot"])


def serving_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the event lake that the serving table lacks, or serves with other values."""
    return serving_differences(serving_rows(_events(spark, data_dir)), table(spark, data_dir, SERVING))


def compact_lake(events: DataFrame, out_dir: str) -> None:
    """Rewrite lake events as fewer, larger files in ``out_dir/events``, without repeats.

    Events that agree in every field are one, unless they have no ingestion
    time: those can't be told from genuine repeats, so all of them stay.
    Malformed lines go to ``out_dir/malformed`` with their file names. The
    events are parsed once; the old lake isn't touched.
    """
    fields = LAKE_SCHEMA.fieldNames()
    events.select("file_name", "raw_value", *fields).write.parquet(f"{out_dir}/parsed")
    parsed = events.sparkSession.read.parquet(f"{out_dir}/parsed")
    good = parsed.where("raw_value is null").select(*fields)
    once = good.where("ingestion_time is not null").distinct().union(good.where("ingestion_time is null"))
    once.hint("rebalance").write.json(f"{out_dir}/events")
    parsed.where("raw_value is not null").select("file_name", "raw_value").write.json(f"{out_dir}/malformed")


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event lake compacted into a new folder, and read back."""
    out = scratch_dir(spark, "compaction")
    compact_lake(_events(spark, data_dir), out)
    return spark.read.schema(LAKE_SCHEMA).json(f"{out}/events")


def serving_key_lookup(
    spark: SparkSession, data_dir: str, sensor_key: str = "REF-STATION-01",
    start: dt.datetime = dt.datetime(2025, 7, 1), end: dt.datetime = dt.datetime(2025, 7, 2),
) -> DataFrame:
    """Serving rows of one sensor in a time range, through the row key."""
    return key_lookup(table(spark, data_dir, SERVING), sensor_key, start, end)


def serving_first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` serving rows in key order."""
    return first_rows(table(spark, data_dir, SERVING), n)
