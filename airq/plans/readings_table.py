"""The day-partitioned readings table, kept up to date with the event lake.

The table is partitioned by load and by day. Beside the readings that a load
brought lie the names of the lake files they came from. A load counts from the
moment it is marked as done, which comes last: if a run stops part-way, readers
still see the table as it was, and the next run loads the same files again. What
earlier loads wrote is never touched. One refresh runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.operators.lake import data_file, lake_events, lake_readings
from airq.sinks.files import write_partitioned_table
from airq.streaming.epochs import finished, mark_finished, remove

ROWS = (
    "sensor_id string, event_time string, event_ts timestamp_ntz, ingestion_time timestamp, pm25 double, no2 double, temperature double, "
    "humidity double, latitude double, longitude double, pm25_exceedance int, load string, event_date date"
)


def readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """All readings of the table, and the ``load`` that brought each."""
    loads = finished(spark, f"{folder}/rows")
    return spark.read.schema(ROWS).option("basePath", f"{folder}/rows").parquet(*loads) if loads else spark.createDataFrame([], ROWS)


def refresh_readings(lines: DataFrame, folder: str) -> str | None:
    """Add the readings of lake files that no earlier run has loaded; returns the new load, or nothing if there were no such files.

    ``lines`` are the lake's lines with their ``file_name``. Only the names are
    read of files loaded before. Events that come twice are kept twice.
    """
    spark = lines.sparkSession
    loads = [path.rsplit("=", 1)[1] for path in finished(spark, f"{folder}/rows")]
    names = lines.where(data_file()).select("file_name").distinct()
    if loads:
        names = names.join(spark.read.parquet(*[f"{folder}/files/{load}" for load in loads]), "file_name", "left_anti")
    new = f"{len(loads):08d}-{uuid.uuid4().hex[:8]}"
    names.write.parquet(f"{folder}/files/{new}")  # its size is known then, and a short list is broadcast
    files = spark.read.schema("file_name string").parquet(f"{folder}/files/{new}")
    if files.isEmpty():
        remove(spark, f"{folder}/files/{new}")
        return None
    rows = lake_readings(lake_events(lines.join(files, "file_name", "left_semi")))
    write_partitioned_table(rows, f"{folder}/rows/load={new}", "event_date", cluster=("sensor_id", "event_ts"))
    mark_finished(spark, f"{folder}/rows/load={new}")
    return new


def readings_by_day(spark: SparkSession, folder: str, load: str | None) -> DataFrame:
    """The table's readings per day, and how many of them ``load`` added."""
    added = F.count_if(F.col("load") == F.lit(load)) if load else F.lit(0).cast("long")
    return readings_table(spark, folder).groupBy("event_date").agg(F.count("*").alias("readings"), added.alias("added"))
