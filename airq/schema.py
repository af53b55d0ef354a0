"""Schemas, thresholds and vocabularies shared by every air-quality job.

Values here define results: the exceedance threshold, the words read as
missing, the column aliases and the field positions of the raw export.
Every operator takes them as parameters that default to these values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# PM2.5 concentration above which a single reading counts as an exceedance
# (strictly greater; a reading of exactly 35.0 does not count).
PM25_THRESHOLD = 35.0

# Cell texts (compared case-insensitively, after trimming) that mean "no value".
NULL_WORDS = ("null", "none", "nan")

# Characters trimmed from both ends of every raw cell.
TRIM_CHARS = " \t\r\n"

# Sensor id given to events whose id is null or empty.
UNKNOWN_SENSOR = "unknown_sensor"

# Logical reading fields and their header aliases, in priority order. Headers
# are compared after header normalization (lower case, runs of other
# characters made one underscore).
COLUMN_ALIASES: dict[str, tuple[str, ...]] = {
    "time": ("time", "timestamp", "measurement_time", "measurementdate", "measurement_date", "date"),
    "sensor_id": ("datasourceid", "sensor_id", "sensorid", "sensor_name", "node_id", "site_id"),
    "sensor_name": ("sensor_name", "sensorname", "site_name"),
    "pm25": ("pm2_5concmassindividual_value", "pm25", "pm2_5", "pm2_5_value", "pm2_5conc_value"),
    "no2": ("no2concindividual_value", "no2", "no2_value"),
    "temperature": ("temperatureambientindividual_value", "temperature", "temp"),
    "humidity": ("relhumidambientindividual_value", "humidity", "rel_humid"),
    "latitude": ("latitude", "lat"),
    "longitude": ("longitude", "lon"),
}

# Publishing also knows the headers of exports made by single devices.
PRODUCER_ALIASES = COLUMN_ALIASES | {
    "sensor_id": (*COLUMN_ALIASES["sensor_id"], "device_id"),
    "longitude": (*COLUMN_ALIASES["longitude"], "lng"),
}

# Fields a batch report cannot run without.
REQUIRED_FIELDS = ("time", "sensor_id", "pm25", "no2")

# JSON keys tried, in order, for each event field of a raw JSON line. The
# first key present with a non-null value wins.
JSON_KEY_ALIASES: dict[str, tuple[str, ...]] = {
    "event_time": ("event_time", "timestamp", "time", "measurement_time"),
    "sensor_id": ("sensor_id", "datasourceid", "node_id", "site_id", "device_id"),
    "pm25": ("pm25", "pm2_5", "pm2.5", "pm2_5_value"),
    "no2": ("no2", "no2_value"),
}

# Field positions (from 0) in a raw CSV line of the wide export.
SENSOR_POS = 0
TIME_POS = 1
NO2_POS = 22
PM25_POS = 24
MIN_CSV_FIELDS = 25

# A CSV line is a header row when its sensor field, lower-cased and reduced to
# [a-z0-9_], is one of the first set, or its time field one of the second.
HEADER_SENSOR_WORDS = ("datasourceid", "sensorid", "sensor_id")
HEADER_TIME_WORDS = ("time", "timestamp", "measurementtime")

# The canonical event: the nine fields of a topic message payload.
EVENT_FIELDS = (
    "event_time", "ingestion_time", "sensor_id",
    "pm25", "no2", "temperature", "humidity", "latitude", "longitude",
)
EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_FIELDS[:3]]
    + [T.StructField(name, T.DoubleType()) for name in EVENT_FIELDS[3:]]
)

# An event-lake line: the event plus its exceedance flag.
LAKE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("pm25_exceedance", T.IntegerType())])

# Columns of a topic message as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The typed reading every report works on.
READING_COLUMNS = (
    "sensor_id", "sensor_name", "event_time", "event_ts", "event_date",
    "pm25", "no2", "temperature", "humidity", "latitude", "longitude",
)

# The keyed serving table: one row per row key, values in three families.
SERVING_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("m", T.StructType([T.StructField("pm25", T.DoubleType()), T.StructField("no2", T.DoubleType())])),
    T.StructField("l", T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])),
    T.StructField("t", T.StructType([T.StructField("date", T.StringType()), T.StructField("hour", T.StringType())])),
    T.StructField("loaded_at", T.TimestampType()),
])

# Indicator names as the batch jobs and their result folders use them.
DAILY_PM25 = "avg_pm25_by_day"
NO2_BY_SENSOR = "avg_no2_by_sensor"
PM25_EXCEEDANCES = "pm25_exceedances"
PM25_THRESHOLD_BY_SENSOR = "pm25_threshold_by_sensor"
