"""The event lake: JSON-lines data files appended by the streaming ingest.

``lake_events`` parses lake lines (``file_name``, ``line``) as a recursive
listing gives them; ``airq.sources.lake.read_lake`` reads the same files
straight from storage. Both skip commit logs and hidden files, and both keep
a malformed line as ``raw_value`` instead of losing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.functions.aggregates import mean
from airq.functions.json import is_json_object
from airq.functions.text import calendar_day, clean_text, parse_event_ts
from airq.schema import LAKE_SCHEMA

_CORRUPT = "_corrupt_record"
LAKE_COLUMNS = tuple(f.name for f in LAKE_SCHEMA.fields)


def data_file(file_name: Column | str = "file_name") -> Column:
    """True for lake data files: no path segment starts with ``_`` or ``.``, the name starts with ``part``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return ~c.rlike(r"(^|/)[_.]") & F.regexp_extract(c, r"([^/]*)$", 1).startswith("part")


def lake_events(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lake data-file lines with the fixed lake schema.

    Missing keys give null and values are kept as written (a value of the
    wrong type reads as null). A line that is not one JSON object gives null
    fields and ``raw_value`` set to the line; with ``strict`` the read fails
    on the first malformed line instead.
    """
    schema = T.StructType(LAKE_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
    opts = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"}
    # A projection of its own, so that each line is parsed once and not once per field.
    # A value of the wrong type (a quoted number, say) leaves the line well-formed.
    read = lines.where(data_file("file_name")).select(
        "file_name", "line", F.from_json("line", schema, opts).alias("_parsed"), is_json_object(F.col("line")).alias("_ok")
    )
    parsed, ok, bad = F.col("_parsed"), F.col("_ok"), F.col("line")
    if strict:
        bad = F.raise_error(F.concat(F.lit("malformed lake line in "), F.col("file_name"), F.lit(": "), F.col("line")))
    return read.select(
        "file_name",
        *[F.when(ok, parsed[c]).alias(c) for c in LAKE_COLUMNS],
        F.when(~ok, bad).cast("string").alias("raw_value"),
    )


def well_formed(events: DataFrame) -> DataFrame:
    """Lake events that parsed (``raw_value`` null), with sensor id and event time cleaned."""
    return events.where(F.col("raw_value").isNull()).withColumns(
        {"sensor_id": clean_text("sensor_id"), "event_time": clean_text("event_time")}
    )


def lake_readings(events: DataFrame) -> DataFrame:
    """Typed readings from well-formed lake events, for a day-partitioned table."""
    ok = events.where(F.col("raw_value").isNull())
    ts = parse_event_ts("event_time")
    return ok.select(
        clean_text("sensor_id").alias("sensor_id"),
        "event_time",
        ts.alias("event_ts"),
        ts.cast("date").alias("event_date"),
        F.col("ingestion_time").try_cast("timestamp").alias("ingestion_time"),
        "pm25", "no2", "temperature", "humidity", "latitude", "longitude",
        "pm25_exceedance",
    )


def lake_indicators(events: DataFrame, threshold: float) -> DataFrame:
    """The three indicators from one read of the lake, as (indicator, key, value) rows.

    One grouping-sets aggregation computes the daily and the per-sensor
    groups in a single scan and a single shuffle; partial aggregation on the
    map side keeps a dominant sensor from landing whole in one task.
    """
    ok = well_formed(events).select(calendar_day("event_time").alias("d"), "sensor_id", "pm25", "no2")
    groups = ok.groupingSets([["d"], ["sensor_id"]], "d", "sensor_id").agg(
        F.grouping_id().alias("g"),
        mean("pm25").alias("avg_pm25"),
        mean("no2").alias("avg_no2"),
        F.count_if(F.col("pm25") > F.lit(threshold)).alias("exc"),
    )
    by_day = F.col("g") == 1
    by_sensor = F.col("g") == 2
    rows = F.array(
        F.struct(F.lit("avg_pm25_by_day").alias("indicator"), F.col("d").cast("string").alias("key"),
                 F.when(by_day & F.col("d").isNotNull(), F.col("avg_pm25")).alias("value")),
        F.struct(F.lit("avg_no2_by_sensor").alias("indicator"), F.col("sensor_id").alias("key"),
                 F.when(by_sensor & F.col("sensor_id").isNotNull(), F.col("avg_no2")).alias("value")),
        F.struct(F.lit("pm25_exceedances").alias("indicator"), F.col("sensor_id").alias("key"),
                 F.when(by_sensor & F.col("sensor_id").isNotNull() & (F.col("exc") > 0), F.col("exc").cast("double")).alias("value")),
    )
    return groups.select(F.explode(rows).alias("r")).select("r.*").where(F.col("value").isNotNull())
