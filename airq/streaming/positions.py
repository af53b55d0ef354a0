"""Each topic position once, however often it is delivered, and positions to start from.

What has been seen is kept as merged ranges of offsets, so the state grows
with the gaps between them and not with the messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airq.operators.messages import POSITION
from airq.streaming.epochs import written_once

#: Offsets per state entry, as a power of two: a busy partition is dealt over tasks by them.
SPAN_BITS = 20
STARTS = "topic string, partition int, start long"


def add_offsets(starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted, separate ranges with some offsets added, and which of those came before.

    Of an offset that comes several times, only the first one is new. A range
    reaches from its start to just before its stop.
    """
    found, places = np.unique(offsets, return_index=True)
    at = np.searchsorted(starts, found, side="right") - 1
    new = (at < 0) | (found >= np.append(stops, 0)[at])
    repeated = np.ones(len(offsets), bool)
    repeated[places[new]] = False
    firsts = np.sort(np.concatenate([starts, found[new]]))
    lasts = np.sort(np.concatenate([stops, found[new] + 1]))
    apart = np.flatnonzero(firsts[1:] > lasts[:-1]) + 1
    return firsts[np.append(0, apart)], lasts[np.append(apart, len(lasts)) - 1], repeated


def mark_deliveries(messages: DataFrame) -> DataFrame:
    """A stream of messages with ``repeated``: whether their position came before, in any micro-batch.

    A finished span of offsets is one range; each gap in it adds another.
    Positions are never forgotten, so a redelivery is told however late it comes.
    """
    # Times travel as numbers: pandas would read them in the session's time zone, where an hour can come twice.
    rows = messages.select("key", "value", *POSITION, F.unix_micros("timestamp").alias("micros"), F.shiftright("offset", SPAN_BITS).alias("span"))

    def mark(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, stops = (np.frombuffer(b, np.int64) for b in state.get) if state.exists else (np.empty(0, np.int64),) * 2
        for batch in batches:
            starts, stops, repeated = add_offsets(starts, stops, batch["offset"].to_numpy(np.int64))
            yield batch.drop(columns="span").assign(repeated=repeated)
        state.update((starts.tobytes(), stops.tobytes()))

    marked = rows.groupBy("topic", "partition", "span").applyInPandasWithState(
        mark, "key binary, value binary, topic string, partition int, offset long, micros long, repeated boolean",
        "starts binary, stops binary", "append", GroupStateTimeout.NoTimeout,
    )
    return marked.select("key", "value", *POSITION, F.timestamp_micros("micros").alias("timestamp"), "repeated")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """A stream of messages without those whose position came before."""
    return mark_deliveries(messages).where(~F.col("repeated")).drop("repeated")


def from_latest(messages: DataFrame, present: DataFrame, path: str) -> DataFrame:
    """A stream of messages without those that the topic held when it was first started.

    ``present`` is a batch read of the topic. The first call writes the
    position after the last message of each partition to ``path``, to be kept
    with the stream's checkpoint; later ones read it, so a restart leaves
    nothing out. An old message stays out when it is delivered again. A
    partition that was empty at the start is read whole.
    """
    spark = messages.sparkSession
    written_once(spark, path, lambda: present.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start")))
    starts = spark.read.schema(STARTS).parquet(path)
    # One row for each partition of the topic.
    joined = messages.join(F.broadcast(starts), ["topic", "partition"], "left")
    return joined.where("start is null or offset >= start").select(messages.columns)
