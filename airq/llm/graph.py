"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.session import checkpoint_root


def _toward_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """One half-round: every node ties its neighbours to the smallest node it knows.

    ``upward`` rewires the larger neighbours, taking edges both ways;
    otherwise the smaller ones and the node itself. The smallest neighbour is
    an aggregate, so a node with very many edges is reduced where they lie.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if upward:
        down = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = down.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    if upward:
        tied = down.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = down.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
    return tied.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node with an edge.

    ``edges`` has two columns of one orderable type, ``a`` and ``b``, in any
    order; loops and repeats don't matter. The rounds end when the edges stay
    as they are, which takes about the logarithm of the longest chain. Each
    round is checkpointed to the shared folder. No edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    state = None
    while True:
        edges = _toward_smallest(_toward_smallest(edges, upward=True), upward=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        state = now
