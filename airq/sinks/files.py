"""File sinks.

Reports and results take the place of those that an earlier run wrote to the
same path: the new ones are written beside them first and moved in when they are
complete. Earlier output isn't deleted but kept beside the new, in a folder whose name
begins with ``_``, which Spark's readers skip. Tables go to new folders and
fail if one is there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter


def _replace(writer: DataFrameWriter, df: DataFrame, path: str) -> None:
    """Write CSV to ``path``, setting aside what is there.

    A reader finds the earlier result, the new one or, between two renames,
    none; never a part. If the job fails, the earlier result stays.
    """
    spark = df.sparkSession
    folder, _, name = path.rstrip("/").rpartition("/")
    beside = lambda what: f"{folder}/_{name}-{what}-{uuid.uuid4().hex[:8]}" if folder else f"_{name}-{what}-{uuid.uuid4().hex[:8]}"
    new = beside("new")
    writer.csv(new)
    at = spark._jvm.org.apache.hadoop.fs.Path
    store = at(path).getFileSystem(spark._jsc.hadoopConfiguration())
    moves = [(new, path)]
    if store.exists(at(path)):
        moves.insert(0, (path, beside(f"until-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}")))
    for source, target in moves:
        if not store.rename(at(source), at(target)):
            raise OSError(f"can't move {source} to {target}")


def write_csv_report(df: DataFrame, path: str, order_by: Sequence | None = None, single_file: bool = False) -> None:
    """A headered CSV report, in place of an earlier one.

    With ``order_by`` the rows are range-partitioned and sorted, so part files
    in name order hold the rows in order. ``single_file`` is for results known
    to be small (a daily series, a top ten, a sample).
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    _replace(out.write.option("header", "true").option("escape", '"'), out, path)


def write_tsv(df: DataFrame, path: str, order_by: Sequence) -> None:
    """Headerless ``key<TAB>value`` lines in key order, in place of earlier ones."""
    _replace(df.orderBy(*order_by).write.option("sep", "\t").option("header", "false"), df, path)


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV with nulls as empty fields, in place of an earlier one."""
    _replace(df.write.option("header", "false").option("nullValue", "").option("emptyValue", ""), df, path)


def write_sorted_table(df: DataFrame, path: str, key: str) -> None:
    """A Parquet table range-partitioned and sorted by ``key`` (min/max statistics prune key lookups)."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.parquet(path)


def write_partitioned_table(df: DataFrame, path: str, by: str, cluster: Sequence[str] = ()) -> None:
    """A Parquet table partitioned by ``by``; null values land in their own partition.

    Rows are brought together by ``by``, a large day still being split across
    tasks while each task writes few folders, and sorted by the ``cluster`` columns in
    each file. Unlike range partitioning this needs no first pass over the rows.
    """
    df.hint("rebalance", by).sortWithinPartitions(by, *cluster).write.partitionBy(by).parquet(path)
