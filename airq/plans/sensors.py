"""Jobs about the sensors themselves: the register of all sources, and the daily check against their surroundings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.functions.text import parse_event_ts
from airq.operators.detect import SERVING_ALIASES, detect_and_load, file_columns
from airq.operators.lake import lake_events
from airq.operators.sensors import neighbour_levels
from airq.operators.sensors import sensor_register as register
from airq.plans.batch import clean_export_readings, node_export_readings, typed_export_readings
from airq.plans.tables import table
from airq.schema import PRODUCER_ALIASES
from airq.session import scratch_dir

#: The serving fields with every known header, those of single devices included.
EXPORT_ALIASES = {field: PRODUCER_ALIASES[field] for field in SERVING_ALIASES}


def sensor_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sensors of both wide exports, the dropped export files and the event lake."""
    lines = table(spark, data_dir, "export_files")
    path = scratch_dir(spark, "register_columns")
    file_columns(lines, "line_no", EXPORT_ALIASES).write.parquet(path)  # its size is known then, and small tables are broadcast
    dropped = detect_and_load(lines, "line_no", spark.read.parquet(path), EXPORT_ALIASES, required=())
    timed = [df.select("sensor_id", parse_event_ts("event_time").alias("event_ts")) for df in (dropped, lake_events(table(spark, data_dir, "lake_lines")))]
    wide = [df.select("sensor_id", "event_ts") for df in (typed_export_readings(spark, data_dir), node_export_readings(spark, data_dir))]
    return register([*wide, *timed])


def sensor_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's daily mean PM2.5 in the wide export beside that of its five nearest sensors.

    The clean readings are written first: they are read several times, and parsing them costs most.
    """
    path = scratch_dir(spark, "neighbours")
    clean_export_readings(spark, data_dir).select("sensor_id", "event_ts", "event_date", "pm25", "latitude", "longitude").write.parquet(path)
    return neighbour_levels(spark.read.parquet(path))
