"""File readers: headered CSV exports, raw text lines, the event lake and indicator results."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.operators.lake import lake_events


def read_wide_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """A headered CSV export with every column as text.

    Double quotes wrap fields and a doubled quote is one quote; a leading
    byte-order mark is dropped; surrounding spaces are kept; empty fields
    are null. ``multiline`` allows line breaks inside quoted fields.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as (file_name, line)."""
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_lake(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Lake events straight from the lake folder: ``part*`` files, recursively.

    Spark's listing skips names starting with ``_`` or ``.`` (commit log,
    checksums), and reading the lines as text keeps a cut-off line as
    ``raw_value`` instead of dropping it. ``strict`` fails on a malformed line.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part*")
        .text(path)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    )
    root = path.rstrip("/")
    rel = F.regexp_replace(F.col("file_name"), r"^.*?" + _re_escape(quote(root.split("://")[-1], safe="/:%+,;=@&$!'()*~")) + "/?", "")
    return lake_events(lines.withColumn("file_name", rel), strict=strict)


def _re_escape(s: str) -> str:
    import re

    return re.escape(s)


INDICATOR_SCHEMAS = {
    "avg_pm25_by_day": ("event_date", "avg_pm25"),
    "avg_no2_by_sensor": ("sensor_id", "avg_no2"),
    "pm25_exceedances": ("sensor_id", "exceedance_count"),
}


def read_indicator_results(
    spark: SparkSession, folder: str, key: str, value: str, missing_ok: bool = True, commas: bool = False
) -> DataFrame:
    """Headerless ``key<TAB>value`` indicator results read back from a result folder.

    When any ``part-r-*`` file exists only those are read, otherwise every
    ``part-*`` file. Keys containing a comma are dropped unless ``commas`` is set. A missing folder
    gives no rows when ``missing_ok``, else raises.
    """
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.StringType())])
    reader = spark.read.option("sep", "\t").schema(schema)
    try:
        files = reader.option("pathGlobFilter", "part-*").csv(folder).inputFiles()
    except AnalysisException:
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise
    reducer_parts = any(f.rsplit("/", 1)[-1].startswith("part-r-") for f in files)
    df = reader.option("pathGlobFilter", "part-r-*" if reducer_parts else "part-*").csv(folder)
    return df if commas else df.where(~F.col(key).contains(","))
