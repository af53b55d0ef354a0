"""One large CSV file read by many tasks, line breaks inside quoted fields included.

A line break ends a row only if an even number of quotes stands before it in
the file. The quotes are counted once per block of a file and added up over
its blocks; each task then knows whether its block begins inside quotes and
can put rows together on its own. Only the pieces of rows that cross a block's
border are sent to another task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airq.session import scratch_dir
from airq.sources.files import read_wide_csv

BLOCK = ("file", "block")
#: A whole row, or a piece of one: the "head" that ends it, its "tail" that another block goes on with, or a "middle".
PIECES = "file string, block long, number long, kind string, text string"
CSV = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    meta = F.col("_metadata")
    return spark.read.option("lineSep", "\n").text(path).select(meta["file_path"].alias("file"), meta["file_block_start"].alias("block"), F.col("value").alias("line"))


def rows_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbered rows and pieces of rows from the lines of some blocks, in file order; ``inside`` tells whether a block begins in quotes."""
    key, held, head, odd, number = None, [], False, 0, 0
    found: list[tuple] = []

    def put(kind: str, lines: list[str]) -> None:
        found.append((*key, len(found) + number, kind, "\n".join(lines)))

    for batch in batches:
        edges = [0, *(np.flatnonzero(_changes(batch)) + 1), batch.num_rows] if batch.num_rows else []
        for start, stop in zip(edges, edges[1:]):
            file, block, inside, lines = batch.slice(start, stop - start).columns
            if (file[0].as_py(), block[0].as_py()) != key:
                if held:
                    put("middle" if head else "tail", held)
                key, held, odd = (file[0].as_py(), block[0].as_py()), [], int(inside[0].as_py())
                head = bool(odd)
            closed = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + odd) % 2 == 0
            odd, texts, at = int(not closed[-1]), lines.to_pylist(), 0
            for end in np.flatnonzero(closed) + 1:
                put("head" if head else "row", held + texts[at:end])
                held, head, at = [], False, end
            held += texts[at:]
        yield _batch(found)
        number += len(found)
        found.clear()
    if held:
        put("middle" if head else "tail", held)
        yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=["file", "block", "number", "kind", "text"])


def _changes(batch: pa.RecordBatch) -> np.ndarray:
    """Whether each line but the first is of another block than the one before."""
    file, block = batch.column(0), batch.column(1).to_numpy()
    codes = file.dictionary_encode().indices.to_numpy()
    return (np.diff(codes) != 0) | (np.diff(block) != 0)


def read_split_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``read_wide_csv`` gives, from files that are split over tasks.

    For files whose lines end with a line feed, alone or after a carriage
    return. The row order isn't kept. Blank lines are skipped.
    """
    schema = read_wide_csv(spark, path).schema
    lines = _lines(spark, path)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    blocks = lines.groupBy(*BLOCK).agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    work = scratch_dir(spark, "split_csv")
    blocks.select(*BLOCK, (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).alias("inside")).write.parquet(f"{work}/blocks")
    starts = spark.read.parquet(f"{work}/blocks")  # a row for each block: some 8,000 for a terabyte
    known = F.coalesce("inside", F.raise_error(F.lit("the files have changed while they were read")).cast("boolean"))
    marked = lines.join(F.broadcast(starts), list(BLOCK), "left").select(*BLOCK, known.alias("inside"), "line")
    marked.mapInArrow(rows_of_blocks, PIECES).write.parquet(f"{work}/rows")
    pieces = spark.read.parquet(f"{work}/rows")

    # A row that crosses borders begins with a tail and goes on to the next head.
    row = F.count_if(F.col("kind") == "tail").over(Window.partitionBy("file").orderBy("block", "number"))
    parts = F.array_sort(F.collect_list(F.struct("block", "number", "text")))
    crossing = pieces.where("kind != 'row'").withColumn("row", row).groupBy("file", "row").agg(parts.alias("parts"))
    first = F.element_at("parts", 1)
    joined = crossing.select("file", first["block"].alias("block"), first["number"].alias("number"), F.array_join("parts.text", "\n").alias("text"))
    text = F.replace(F.regexp_replace("text", r"\r\z", ""), F.lit("\r\n"), F.lit("\n"))
    rows = pieces.where("kind = 'row'").select(joined.columns).union(joined).withColumn("text", text).where("text != ''")
    place = F.struct("block", "number")
    headers = rows.groupBy("file").agg(F.min(place).alias("header"))
    data = rows.join(headers, "file").where(place != F.col("header"))
    return data.select(F.from_csv("text", schema.toDDL(), CSV).alias("r")).select("r.*")
