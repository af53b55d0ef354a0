"""Documents that hold passages of a benchmark.

A passage counts when a stretch of the document, as long as the benchmark item,
shares at least four fifths of their word shingles, repeats included. Such a
stretch has shingles of the item in it, so stretches are only cut out where one
lines up. Each is compared with the items that it lines up with, shingle by
shingle, so no passage that is similar enough is missed there.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm.common import lookup, table

SHINGLE = 5
SIMILAR = 0.8


def shingle_hashes(text: Column, width: int) -> Column:
    """A hash of every run of ``width`` words, letter case and signs between words aside."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    runs = F.transform(
        F.sequence(F.lit(1), F.size("words") - (width - 1)), lambda i: F.xxhash64(*(F.element_at("words", i + j) for j in range(width)))
    )
    return words, F.when(F.size("words") >= width, runs).otherwise(F.array().cast("array<bigint>"))


def with_shingles(df: DataFrame, text: str, width: int) -> DataFrame:
    """``df`` with its text replaced by ``words`` and their ``hashes``."""
    words, hashes = shingle_hashes(F.col(text), width)
    return df.withColumn("words", words).withColumn("hashes", hashes).drop(text)


def leaks_of_width(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Leaks of the given ``items`` (``item_id``, ``hashes``), whose shingles have ``width`` words."""
    items = items.withColumn("length", F.size("hashes"))
    anchors = lookup(items.select("item_id", F.posexplode("hashes").alias("item_at", "hash"), "length").distinct())
    # The outer form, as Spark would repeat the hashing in a filter before the plain one.
    stretches = (
        with_shingles(docs, "text", width)
        .select("doc_id", "hashes", F.posexplode_outer("hashes").alias("at", "hash"))
        .join(anchors, "hash")
        .withColumn("start", F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.size("hashes") - F.col("length"))))
        .select("doc_id", "start", "item_id", "length", F.slice("hashes", F.col("start") + 1, F.col("length")).alias("stretch"))
        .dropDuplicates(["doc_id", "start", "item_id", "length"])
    )
    near = stretches.join(lookup(items.select("item_id", "length", F.col("hashes").alias("item")), 200_000), ["item_id", "length"])
    times = lambda array, h: F.size(F.filter(array, lambda x: x == h))
    shared = F.aggregate(
        F.array_distinct("item"), F.lit(0), lambda n, h: n + F.least(times("item", h), times("stretch", h))
    )
    alike = shared / (F.size("item") + F.size("stretch") - shared)
    return near.select("doc_id", "item_id", F.col("start").alias("first_word"), alike.alias("similarity")).where(F.col("similarity") >= SIMILAR)


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` (from 0) and ``similarity`` of each leaked item's best place.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Items of fewer than five words are one shingle as a whole.
    Null keys, null texts and texts without words give no rows, equal items
    each give their own, and the first of equally good places is named.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    items = with_shingles(items.where(F.col("item_id").isNotNull()).select("item_id", "text"), "text", SHINGLE)
    widths = [r.width for r in items.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("width")).where("width > 0").distinct().collect()]
    found = None
    for width in sorted(widths) or [SHINGLE]:
        whole = F.array(F.xxhash64(*(F.element_at("words", 1 + j) for j in range(width))))
        some = items.where(F.size("words") >= width if width == SHINGLE else F.size("words") == width)
        some = some.select("item_id", ("hashes" if width == SHINGLE else whole.alias("hashes")))
        leaks = leaks_of_width(docs, some, width)
        found = leaks if found is None else found.union(leaks)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.similarity"
    )


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
