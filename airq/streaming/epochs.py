"""Complete results per micro-batch, in a folder of their own.

A folder counts from the moment it is marked as done, so readers never see a
part of a result. What a micro-batch adds to is the result of the one before
it, found by number: when a micro-batch runs again after a failure, it starts
from the same result and counts nothing twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: A part of a table is merged with an older one of up to so many times its rows.
GROWTH = 4
#: Results of earlier micro-batches that a run leaves for readers still at them.
KEPT = 5
DONE = "_done"


def _store(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path
    return at, at(path).getFileSystem(spark._jsc.hadoopConfiguration())


def remove(spark: SparkSession, made: str) -> None:
    """Remove a folder that this run has made."""
    at, store = _store(spark, made)
    store.delete(at(made), True)


def written_once(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> str:
    """``path``, after writing ``rows`` there unless an earlier run did. It appears when it is complete."""
    at, store = _store(spark, path)
    if not store.exists(at(path)):
        new = f"{path}-{uuid.uuid4().hex[:8]}"
        rows().write.parquet(new)
        if not store.rename(at(new), at(path)):
            raise OSError(f"can't move {new} to {path}")
    return path


def finished(spark: SparkSession, out: str, names: str = "*") -> list[str]:
    """The folders under ``out`` that are marked as done, in name order."""
    at, store = _store(spark, out)
    marks = store.globStatus(at(f"{out}/{names}/{DONE}")) or []
    return sorted(f"{out}/{m.getPath().getParent().getName()}" for m in marks)


def mark_finished(spark: SparkSession, folder: str) -> None:
    at, store = _store(spark, folder)
    store.create(at(f"{folder}/{DONE}")).close()


def latest_folder(spark: SparkSession, out: str, before: int | None = None) -> str | None:
    """The folder of the last finished micro-batch under ``out``, or of the last one before number ``before``."""
    folders = finished(spark, out, "epoch-*")
    return max((f for f in folders if before is None or int(f.rsplit("/", 1)[1].split("-")[1]) < before), default=None)


def epoch_writer(out: str, write: Callable[[DataFrame, str, str | None], None]) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch``: calls ``write`` with the micro-batch, a new folder and the folder of the micro-batch before.

    Of the folders made by this run all but the last few are removed.
    """
    written: list[str] = []

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        folder = f"{out}/epoch-{epoch:012d}-{uuid.uuid4().hex[:8]}"  # a new one for each attempt
        write(batch, folder, latest_folder(spark, out, epoch))
        mark_finished(spark, folder)
        written.append(folder)
        while len(written) > KEPT:
            remove(spark, written.pop(0))

    return run


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The complete result of the last finished micro-batch written under ``out``."""
    folder = latest_folder(spark, out)
    if folder is None:
        raise FileNotFoundError(f"no finished micro-batch under {out}")
    return spark.read.parquet(folder)


class PartWriter:
    """Adds rows to a table held as parts, each a folder with its number of rows, oldest first.

    New rows make a part of their own. It is merged with the next older part
    only when that isn't much larger: so adding rows doesn't rewrite the
    table, what a merge doesn't touch is used as it is, and the parts stay few.
    Parts made by this run are removed some time after their last use.
    """

    def __init__(self, folder: str, write: Callable[[DataFrame, str], None], merge: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.folder, self.write, self.merge = folder, write, merge
        self.made: set[str] = set()
        self.used: list[set[str]] = []

    def part(self, rows: DataFrame) -> tuple[str, int]:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        self.write(self.merge(rows), path)
        self.made.add(path)
        return path, rows.sparkSession.read.parquet(path).count()

    def add(self, parts: Iterable[tuple[str, int]], rows: DataFrame) -> list[tuple[str, int]]:
        """The parts with ``rows`` added; the given ones stay as they are."""
        spark, parts = rows.sparkSession, [tuple(p) for p in parts]
        new = self.part(rows)
        if new[1]:
            merged = [new]
            while parts and parts[-1][1] <= GROWTH * sum(n for _, n in merged):
                merged.append(parts.pop())
            parts.append(new if len(merged) == 1 else self.part(read_parts(spark, merged, rows.schema)))
        self.used.append({path for path, _ in parts})
        for path in self.made - set().union(*self.used[-KEPT:]):
            remove(spark, path)
            self.made.discard(path)
        return parts


def read_parts(spark: SparkSession, parts: Iterable[tuple[str, int]], schema: StructType | str) -> DataFrame:
    """All rows of some parts; columns that an older part lacks are null there."""
    paths = [path for path, _ in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
