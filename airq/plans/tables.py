"""Loading the input tables a job works on, by name, from a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_identity() -> list[Column]:
    """Columns naming a row of a table uniquely: its file's place inside the table, and its index there.

    They stay the same when the table is moved.
    """
    return [F.regexp_replace(F.col("_metadata.file_path"), r"^.*?\.parquet(/|$)", ""), F.col("_metadata.row_index")]
