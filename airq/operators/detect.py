"""Format-detecting load of serving input: each file is JSON lines or headered CSV.

A file is JSON when its first non-blank line starts with ``{``, otherwise it
is a headered CSV whose first non-blank line is the header. Both kinds give
the same six fields (event time text, sensor id, PM2.5, NO2, latitude,
longitude).

The columns found in each file's header are data: a small table holds the
position of every field per file, and data lines look their fields up by it.
The plan is the same for one header and for thousands.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.functions.text import clean_text, lenient_double, trim_space
from airq.operators.columns import MissingColumnError, bind_columns, normalize_headers
from airq.operators.lines import csv_field, csv_fields

# Header aliases of the serving load: the batch list, without sensor_name for
# the sensor id and without pm2_5conc_value for PM2.5.
SERVING_ALIASES: dict[str, tuple[str, ...]] = {
    "time": ("time", "timestamp", "measurement_time", "measurementdate", "measurement_date", "date"),
    "sensor_id": ("datasourceid", "sensor_id", "sensorid", "node_id", "site_id"),
    "pm25": ("pm2_5concmassindividual_value", "pm25", "pm2_5", "pm2_5_value"),
    "no2": ("no2concindividual_value", "no2", "no2_value"),
    "latitude": ("latitude", "lat"),
    "longitude": ("longitude", "lon"),
}
SERVING_REQUIRED = ("time", "sensor_id", "pm25", "no2", "latitude", "longitude")
FIELDS = ("event_time", "sensor_id", "pm25", "no2", "latitude", "longitude")

_JSON_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in ("event_time", "timestamp", "sensor_id", "pm25", "no2", "latitude", "longitude")]
    + [T.StructField("_corrupt_record", T.StringType())]
)


BOM = "\ufeff"


def line_text(line: str = "line") -> Column:
    """A line without surrounding white space and byte-order mark."""
    c = F.col(line)
    return trim_space(F.when(c.startswith(BOM), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def file_columns(
    lines: DataFrame, order: Column | str, aliases: Mapping[str, Sequence[str]] = SERVING_ALIASES
) -> DataFrame:
    """One row per file: its format (``json`` or ``csv``), its header and where its place is, and the column of each field.

    ``columns`` names the header's column found for each field of
    ``aliases``, in their order, and ``positions`` tells where it stands; both are null for a
    field without a column. Files without text are left out.
    """
    o = F.col(order) if isinstance(order, str) else order
    text = line_text()
    first = lines.where(text != "").groupBy("file_name").agg(F.min(F.struct(o.alias("at"), text.alias("text"))).alias("first"))

    def found(header: str) -> tuple[list[str | None], list[int | None]]:
        names = normalize_headers(next(csv.reader([header])))
        bound = bind_columns(names, aliases, required=()).values()
        return list(bound), [None if c is None else names.index(c) for c in bound]

    @F.pandas_udf("columns array<string>, positions array<int>")
    def bind(headers: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in headers:
            yield pd.DataFrame([([], []) if h is None else found(h) for h in batch], columns=["columns", "positions"])

    header = F.when(~F.col("first.text").startswith("{"), F.col("first.text"))
    bound = first.select("file_name", F.col("first.at").alias("header_at"), header.alias("header")).withColumn("bound", bind("header"))
    return bound.select("file_name", F.when(F.col("header").isNull(), "json").otherwise("csv").alias("format"), "header", "header_at", "bound.*")


def require_columns(files: DataFrame, aliases: Mapping[str, Sequence[str]], required: Sequence[str]) -> None:
    """Fail if a CSV file lacks a required field, naming the file, the fields and its header."""
    lacks = lambda field: F.get("columns", F.lit(list(aliases).index(field))).isNull()
    missing = F.array_compact(F.array(*[F.when(lacks(f), f) for f in required]))
    bad = files.where("format = 'csv'").select("file_name", "header", missing.alias("missing")).where(F.size("missing") > 0).first()
    if bad:
        raise MissingColumnError(f"{bad.file_name} lacks {', '.join(bad.missing)}; its columns are {bad.header}")


def csv_rows(lines: DataFrame, files: DataFrame, order: Column | str, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """The data rows of all CSV files: ``file_name`` and the raw text of each field of ``aliases``.

    Blank lines, the header and repeats of it are skipped; a field that the
    file or a short line lacks is null. ``files`` comes from ``file_columns``;
    written to a table first, it is broadcast when it is small.
    """
    o = F.col(order) if isinstance(order, str) else order
    texts = lines.select("file_name", o.alias("at"), line_text().alias("text")).join(files.where("format = 'csv'"), "file_name")
    data = texts.where("text != '' and at != header_at and text != header")
    split = data.select("file_name", "positions", csv_fields(F.col("text")).alias("fields"))
    return split.select("file_name", *[csv_field(F.col("fields"), F.get("positions", F.lit(i))).alias(f) for i, f in enumerate(aliases)])


def detect_and_load(
    lines: DataFrame, order: Column | str, files: DataFrame | None = None,
    aliases: Mapping[str, Sequence[str]] = SERVING_ALIASES, required: Sequence[str] = SERVING_REQUIRED,
) -> DataFrame:
    """Six serving fields from every data line, each file read in its detected format.

    ``order`` gives the line order within a file (a byte offset or row
    index). JSON files take ``event_time``, then ``timestamp``, for the time.
    CSV header rows (and repeats of them) are skipped; a CSV header lacking a
    required column fails, listing the columns it has. ``aliases`` must be those that ``files`` was made with.
    """
    o = F.col(order) if isinstance(order, str) else order
    lines = lines.where(~F.col("file_name").rlike(r"(^|/)[_.]"))
    files = file_columns(lines, o, aliases) if files is None else files
    require_columns(files, aliases, required)
    rows = csv_rows(lines, files, o, aliases).withColumnRenamed("time", "event_time")
    text = line_text()
    objects = lines.where(text != "").join(files.where("format = 'json'").select("file_name"), "file_name")
    parsed = objects.select("file_name", F.from_json(text, _JSON_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"}).alias("j"))
    times = F.coalesce("j.event_time", "j.timestamp").alias("event_time")
    both = rows.select("file_name", F.lit("csv").alias("format"), *FIELDS).union(
        parsed.select("file_name", F.lit("json").alias("format"), times, *[f"j.{f}" for f in FIELDS[1:]])
    )
    return both.select(
        "file_name", "format", *[clean_text(f).alias(f) for f in FIELDS[:2]], *[lenient_double(f).alias(f) for f in FIELDS[2:]]
    )
