"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

Two fingerprints that differ in at most ``radius`` bits must be found for
certain. Each bit is given a non-zero vector of ``radius + 1`` bits, and each
non-zero vector ``v`` of that length makes a mask that keeps the bits whose own
vector has an odd overlap with ``v``. Whatever ``radius`` bits differ, some
``v`` overlaps evenly with all of their vectors, so under its mask the two
fingerprints are equal: every pair within the radius meets in some table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.llm.common import slices, table, texts_of
from airq.llm.graph import connected_components
from airq.session import checkpoint_root

BITS = 64
LARGEST_BUCKET = 1024
PIECE = 1 << 20


def word_runs(text: bytes, overlap: int, piece: int = PIECE) -> Iterator[list[bytes]]:
    """The words of a text in runs of about ``piece`` bytes, each led by the last ``overlap`` words before it."""
    start, carried = 0, []
    while start < len(text):
        end = start + piece
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        words = carried + text[start:end].split()
        yield words
        start, carried = end, words[-overlap:] if overlap else []


def bit_counts(shingles: list[bytes], seed: int) -> np.ndarray:
    """How many of the shingles' hashes have each bit."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64)
    return np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text: each bit as more than half of its shingles' hashes have it."""
    ones, total = np.zeros(BITS, np.int64), 0
    few: list[bytes] = []  # the last words of a text that had no whole shingle so far
    for words in word_runs(text.encode().lower(), shingle - 1):
        run = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle)))]
        few = [] if total or run else words
        ones, total = ones + bit_counts(run, seed), total + len(run)
    if few:
        ones, total = bit_counts([b" ".join(few)], seed), 1
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Each document's fingerprint as a signed 64-bit number; a text without words has 0."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = pa.array([fingerprint(t, shingle) for t in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], names=[key, "mark"])

    schema = T.StructType([docs.schema[key], T.StructField("mark", T.LongType())])
    return docs.select(key, F.col(text).alias("text")).mapInArrow(scan, schema)


def covering_masks(kept: int, radius: int) -> list[int]:
    """Masks that add to the bits ``kept`` about half of the others, one for each non-zero vector.

    Any ``radius`` of the other bits are all left out by at least one of them.
    """
    free = [1 << i for i in range(BITS) if not kept >> i & 1]
    vectors = (1 << radius + 1) - 1
    return [
        kept | sum(bit for i, bit in enumerate(free) if (i % vectors + 1 & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """For each bucket, edges that join what is linked in it: one fewer than the members of each linked set."""
    for batch in batches:
        a, b = [], []
        for bucket in batch.column(0):
            left = np.array(bucket.values).view(np.uint64)
            while len(left) > 1:
                reached, left = [left[0]], left[1:]
                for mark in reached:
                    near = np.bitwise_count(left ^ mark) <= radius
                    if near.any():
                        found = left[near]
                        a += [mark] * len(found)
                        b += found.tolist()
                        reached += list(found)
                        left = left[~near]
        yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)], names=["a", "b"])


def near_links(marks: DataFrame, radius: int = 3, largest: int = LARGEST_BUCKET) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``mark`` values linked within ``radius`` bits.

    A bucket of more than ``largest`` marks is dealt again under masks that
    keep about half of its free bits besides, until all buckets are small. No
    pair is lost on the way, and a bucket with ``n`` free bits has at most
    ``2 ** n`` distinct marks, so this ends.
    """
    spark = marks.sparkSession
    dealt, masks, links = marks.select("mark", F.lit(0).cast("long").alias("kept")), [0], None
    while True:
        finer = {m: covering_masks(m, radius) for m in masks}
        masks = sorted({m for ms in finer.values() for m in ms})
        steps = spark.createDataFrame(
            [(_signed(m), [_signed(x) for x in ms]) for m, ms in finer.items()], "kept long, finer array<long>"
        )
        rows = dealt.join(F.broadcast(steps), "kept").select("mark", F.explode("finer").alias("kept"))
        rows = rows.withColumn("bucket", F.col("mark").bitwiseAND(F.col("kept")))
        sizes = rows.groupBy("kept", "bucket").count().where("count > 1")
        shared = rows.join(sizes, ["kept", "bucket"]).checkpoint()
        small = shared.where(F.col("count") <= largest).groupBy("kept", "bucket").agg(F.collect_list("mark").alias("marks"))
        found = small.select("marks").mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
        links = found if links is None else links.union(found)
        dealt = shared.where(F.col("count") > largest).select("mark", "kept")
        if dealt.isEmpty():
            return links.distinct()
        masks = [r.kept % (1 << BITS) for r in dealt.select("kept").distinct().collect()]  # bounded by the masks in use


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Each document's fingerprint and the smallest key it is linked with, directly or through others.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits. Equal fingerprints are joined first, so copies cost one entry.
    Texts without words share the fingerprint 0 and are linked like any
    others. Rows with a null key get their group's component; a group with
    no other key has a null one. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, key, text, shingle).checkpoint()
    marks = marked.groupBy("mark").agg(F.min(key).alias("first"))
    linked = connected_components(near_links(marks, radius)).withColumnRenamed("node", "mark")
    grouped = marks.join(linked, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    known = grouped.join(smallest, "component").select("mark", "component_id")
    return marked.join(known, "mark").select(
        key, F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the group of near copies that each belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))
