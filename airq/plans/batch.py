"""The batch report job over the wide export, and its single reports.

``run_batch_reports`` is the whole job: bind the export's columns, build
typed clean readings once (written as a compact Parquet table, so the raw
text is parsed a single time), then compute the five reports from it and
write each as headered CSV. The per-sensor reports share one aggregation;
the daily series is a second, tiny one. The single-report functions below
compute one report straight from the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.text import calendar_day, clean_text, lenient_double, parse_event_ts
from airq.operators.columns import bind_columns, binding_table, header_table, normalize_columns
from airq.operators.indicators import daily_mean, exceedance_episodes, sensor_measures, top_k
from airq.operators.readings import clean_readings, is_clean, located_readings, threshold_readings, typed_readings
from airq.operators.quality import export_quality_counts
from airq.operators.sampling import first_rows, fixed_size_sample
from airq.plans.tables import row_identity, table
from airq.schema import PM25_THRESHOLD
from airq.session import scratch_dir
from airq.sinks.files import write_csv_report

WIDE = "air_measurements"
NODES = "node_export"

REPORT_SCHEMAS = {
    "avg_pm25_by_day": "event_date date, avg_pm25 double",
    "avg_no2_by_sensor": "sensor_id string, avg_no2 double",
    "top_pm25_sensors": "rank int, sensor_id string, avg_pm25 double",
    "pm25_exceedances": "sensor_id string, exceedance_count bigint",
    "sensor_map_data": "sensor_id string, sensor_name string, avg_pm25 double, avg_no2 double, latitude double, longitude double",
}


def export_readings(spark: SparkSession, data_dir: str, name: str = WIDE) -> DataFrame:
    """Typed readings of an export table, columns bound by alias."""
    return typed_readings(table(spark, data_dir, name))


def reports_from_readings(readings: DataFrame, where: Column | None, threshold: float = PM25_THRESHOLD, k: int = 10) -> dict[str, tuple[DataFrame, list, bool]]:
    """The five reports as (frame, sort order, single file) over the selected readings.

    Each frame computes what it needs; ``run_batch_reports`` writes the
    per-sensor figures once and takes four reports from them.
    """
    return {
        "avg_pm25_by_day": (daily_mean(readings, "pm25", where=where), ["event_date"], True),
        **reports_from_sensors(sensor_measures(readings, where, threshold), k),
    }


def reports_from_sensors(sensors: DataFrame, k: int = 10) -> dict[str, tuple[DataFrame, list, bool]]:
    """The four per-sensor reports over the figures of ``sensor_measures``."""
    return {
        "avg_no2_by_sensor": (sensors.where(F.col("avg_no2").isNotNull()).select("sensor_id", "avg_no2"), ["sensor_id"], False),
        "top_pm25_sensors": (top_k(sensors.where(F.col("avg_pm25").isNotNull()), "avg_pm25", k), ["rank"], True),
        "pm25_exceedances": (
            sensors.where(F.col("exceedance_count") > 0).select("sensor_id", F.col("exceedance_count").cast("long")),
            [F.desc("exceedance_count"), "sensor_id"],
            False,
        ),
        "sensor_map_data": (
            sensors.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
                "sensor_id", "sensor_name", "avg_pm25", "avg_no2", "latitude", "longitude"
            ),
            ["sensor_id"],
            False,
        ),
    }


def read_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A written report read back with its schema."""
    return spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').schema(REPORT_SCHEMAS[name]).csv(path)


def run_batch_reports(raw: DataFrame, out_dir: str, work_dir: str, threshold: float = PM25_THRESHOLD, k: int = 10) -> dict[str, str]:
    """Wide export to five headered CSV reports under ``out_dir``; returns report paths.

    Headers are normalized and bound by alias (a missing required column
    fails, listing the available ones). Typed readings with a ``clean`` flag
    are written once to ``work_dir`` as Parquet, so the raw text is parsed a
    single time. The per-sensor figures are written once as well, one row
    per sensor, and four of the reports are read off them.
    """
    spark = raw.sparkSession
    typed_path = f"{work_dir}/readings"
    typed_readings(raw).withColumn("clean", is_clean()).write.parquet(typed_path)
    clean = spark.read.parquet(typed_path).where(F.col("clean"))
    sensor_measures(clean, None, threshold).write.parquet(f"{work_dir}/sensors")
    reports = {
        "avg_pm25_by_day": (daily_mean(clean, "pm25"), ["event_date"], True),
        **reports_from_sensors(spark.read.parquet(f"{work_dir}/sensors"), k),
    }
    paths = {}
    for name, (df, order, single) in reports.items():
        paths[name] = f"{out_dir}/{name}"
        write_csv_report(df, paths[name], order_by=order, single_file=single)
    return paths


def batch_sensor_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch report job; returns the sensor map report as written."""
    work = scratch_dir(spark, "batch_reports")
    paths = run_batch_reports(table(spark, data_dir, WIDE), f"{work}/reports", work)
    return read_report(spark, paths["sensor_map_data"], "sensor_map_data")


def _single_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df, order, single = reports_from_readings(export_readings(spark, data_dir), is_clean())[name]
    path = f"{scratch_dir(spark, name)}/{name}"
    write_csv_report(df, path, order_by=order, single_file=single)
    return read_report(spark, path, name)


def daily_pm25_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report avg_pm25_by_day: mean PM2.5 per calendar day over clean readings, written as CSV."""
    return _single_report(spark, data_dir, "avg_pm25_by_day")


def avg_no2_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report avg_no2_by_sensor: mean NO2 per sensor over clean readings, written as CSV."""
    return _single_report(spark, data_dir, "avg_no2_by_sensor")


def top_pm25_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top_pm25_sensors: the ten sensors with the highest mean PM2.5, written as CSV."""
    return _single_report(spark, data_dir, "top_pm25_sensors")


def exceedance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pm25_exceedances: readings above the threshold per sensor, ranked, written as CSV."""
    return _single_report(spark, data_dir, "pm25_exceedances")


def typed_export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the wide export."""
    return export_readings(spark, data_dir)


def clean_export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of the wide export: sensor, timestamp and a pollutant present."""
    return clean_readings(export_readings(spark, data_dir))


def located_export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the wide export with both coordinates."""
    return located_readings(export_readings(spark, data_dir))


def threshold_export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of the wide export with PM2.5 above the threshold."""
    return threshold_readings(clean_readings(export_readings(spark, data_dir)))


def export_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of lasting high PM2.5 per sensor of the wide export.

    The clean readings are written first: they are read twice, and parsing them costs most.
    """
    path = scratch_dir(spark, "episodes")
    clean_export_readings(spark, data_dir).select("sensor_id", "event_ts", "pm25").write.parquet(path)
    return exceedance_episodes(spark.read.parquet(path))


def node_export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the second export, whose changed header is bound by alias."""
    return export_readings(spark, data_dir, NODES)


def _distinct_raw(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return table(spark, data_dir, WIDE).select(F.col(column).alias("raw")).distinct()


def clean_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw sensor id of the wide export and its cleaned text."""
    return _distinct_raw(spark, data_dir, "datasourceid").select("raw", clean_text("raw").alias("cleaned"))


def lenient_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw PM2.5 cell of the wide export and its lenient number."""
    return _distinct_raw(spark, data_dir, "pm2_5concmassindividual_value").select("raw", lenient_double("raw").alias("value"))


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw time text of the wide export and its wall-clock timestamp."""
    return _distinct_raw(spark, data_dir, "time").select("raw", parse_event_ts("raw").alias("event_ts"))


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw time text of the wide export and its calendar day."""
    return _distinct_raw(spark, data_dir, "time").select("raw", calendar_day("raw").alias("event_date"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalized header names of both exports, by column position."""
    return header_table(spark, {name: table(spark, data_dir, name).columns for name in (WIDE, NODES)})


def bind_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column bound to each logical field in both exports."""
    return binding_table(
        spark,
        {name: bind_columns(normalize_columns(table(spark, data_dir, name)).columns) for name in (WIDE, NODES)},
    )


def sample_measurements(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """A seeded fixed-size sample of the wide export, written as one headered CSV."""
    raw = table(spark, data_dir, WIDE)
    file_path, row_index = row_identity()
    keyed = raw.withColumns({"_file": file_path, "_row": row_index})
    sample = fixed_size_sample(keyed, n, seed, identity=[F.col("_file"), F.col("_row")], ignore=("_file", "_row"))
    work = scratch_dir(spark, "sample")
    sample.drop("_file", "_row").write.parquet(f"{work}/rows")  # by all tasks, before one writes the CSV file
    sample = spark.read.parquet(f"{work}/rows")
    write_csv_report(sample, f"{work}/sample", single_file=True)
    return sample


def first_rows_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the wide export in file order (a preview; 0 means all)."""
    return first_rows(table(spark, data_dir, WIDE), n, order=row_identity())



def export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the wide export: rows, clean rows, missing fields, repeated rows."""
    raw = table(spark, data_dir, WIDE)
    return export_quality_counts(raw, typed_readings(raw))
