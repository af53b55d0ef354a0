"""What the corpus operators share: tables, folds and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.session import checkpoint_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1``, from the CRC-32 of the key's text."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` documents of label 0 and of label 1, picked by a hash of the key.

    The picked keys are that few, so they are broadcast and the documents are
    read once, in place. Rows without a label are left out.
    """
    known = labels.select(F.col(key), F.col(label).cast("int").alias("label"))
    picked = [known.where(F.col("label") == y).orderBy(F.xxhash64(key), key).limit(most) for y in (0, 1)]
    return docs.select(key, "text").join(F.broadcast(picked[0].union(picked[1])), key).select("text", "label")


def lookup(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df`` checkpointed, and broadcast in joins if it has at most ``most`` narrow rows.

    A larger one is left to Spark, which joins by a shuffle and splits hot keys.
    """
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= most else kept


def without(docs: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key isn't among ``ids``; those with a null key stay."""
    return docs.join(lookup(ids.select(F.col(key)).where(F.col(key).isNotNull()).distinct()), key, "left_anti").select(docs.columns)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few decoded texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """A text column as Python strings, null as the empty text."""
    return [t or "" for t in batch.column(name).to_pylist()]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """All rows of some batches, as tuples of Python values."""
    for batch in batches:
        for part in slices([batch]):
            yield from zip(*(column.to_pylist() for column in part.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    """Tuples as batches of at most ``most`` rows."""
    while chunk := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)
