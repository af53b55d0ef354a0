"""Shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, with no
table of ring positions. Appending a shard moves about one row in
``shards + 1``, and only into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airq.llm.common import table
from airq.session import checkpoint_root

MULTIPLIER = np.uint64(2862933555777941757)
BUCKETS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        landing = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        stays = landing < shards
        moving, landing = moving[stays], landing[stays]
        shard[moving] = landing
    return shard


def shard_of(key: str, shards: int):
    """A column expression for the shard of each row; null keys share one shard."""

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 8) -> DataFrame:
    """One row per document: its shard, its slot there, and its shard with one more shard.

    ``size`` is the text's length in UTF-8 bytes plus one and ``text_crc32``
    its checksum; a null text counts as empty. Slots run from 0 without gaps
    in each shard. They come from row counts per hash bucket and a row number
    inside each bucket, so no task sorts a whole shard. Repeated rows take
    slots of their own. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = (
        docs.select(
            F.col(key).alias("key"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.xxhash64(key, content).alias("place"),
        )
        .withColumns({
            "shard": shard_of("key", shards),
            "grown_shard": shard_of("key", shards + 1),
            "bucket": F.pmod("place", F.lit(BUCKETS)),
        })
        .checkpoint()
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )  # at most shards * BUCKETS rows
    within = Window.partitionBy("shard", "bucket").orderBy("place", "key", "text_crc32")
    return rows.join(F.broadcast(starts), ["shard", "bucket"]).select(
        F.col("key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.row_number().over(within) - 1).cast("long").alias("slot"), "grown_shard",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards by their id."""
    return assign_shards(table(spark, data_dir, "documents"))
