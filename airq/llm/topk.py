"""Exact top-k inner products by reading sorted lists without random access.

For each dimension the rows are listed by their value. A query reads every
list from the end that raises its score, all to the same depth. What it has
read gives each row a lower and an upper bound on its score: a part not yet
read is at least what the list's far end would give and at most what the
reading point gives. When no outsider's upper bound reaches the k-th best
lower bound, the reading stops and only the final scores of those left are
worked out. Queries are held against the rows in blocks; each block gives its
own best k, and the best of these are the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airq.llm.common import table

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
#: Shares of each list after which the bounds are looked at.
DEPTHS = (0.7, 0.85, 0.95)
EXACT = 2.0**53


def _bounds(rows: np.ndarray, ordered: np.ndarray, up: np.ndarray, down: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all rows' scores (row, query) after ``depth`` entries of every list.

    ``up`` has the queries' positive weights, which read a list from its
    largest value down, and ``down`` the negative ones, read from the smallest up.
    """
    high, low = ordered[-depth], ordered[depth - 1]
    from_top, from_bottom = rows >= high, rows <= low
    upper = np.where(from_top, rows, high) @ up + np.where(from_bottom, rows, low) @ down
    lower = np.where(from_top, rows, ordered[0]) @ up + np.where(from_bottom, rows, ordered[-1]) @ down
    return lower, upper


def best_rows(rows: np.ndarray, queries: np.ndarray, k: int, own: np.ndarray | None = None, depths: tuple[float, ...] = DEPTHS) -> tuple[list[np.ndarray], list[np.ndarray], float]:
    """For each query the indexes and scores of its ``k`` best rows, smaller index first on ties.

    ``own[q]`` is the index of a row that query ``q`` must leave out, or -1.
    The third value is the share of queries that stopped before the lists' ends.
    """
    n, q = len(rows), len(queries)
    exact = rows.shape[1] * float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) < EXACT
    kind = np.float64 if exact else np.int64
    rows, queries = rows.astype(kind), queries.astype(kind)
    own = np.full(q, -1) if own is None else own
    picked: list[np.ndarray] = [np.empty(0, np.int64)] * q
    scores: list[np.ndarray] = [np.empty(0, kind)] * q
    open_, stopped = np.arange(q), 0

    def settle(i: int, among: np.ndarray, values: np.ndarray) -> None:
        """``among`` is in order of index, so a stable sort breaks ties as asked."""
        if own[i] >= 0:
            others = among != own[i]
            among, values = among[others], values[others]
        if len(values) > k:
            least = np.partition(values, len(values) - k)[len(values) - k]
            above = np.flatnonzero(values > least)
            kept = np.sort(np.concatenate([above, np.flatnonzero(values == least)[: k - len(above)]]))
            among, values = among[kept], values[kept]
        order = np.argsort(-values, kind="stable")
        picked[i], scores[i] = among[order], values[order]

    ordered = np.sort(rows, axis=0)
    for depth in (int(n * d) for d in depths):
        if depth <= 0 or n <= k + 1 or not len(open_):
            continue
        weights = queries[open_].T
        lower, upper = _bounds(rows, ordered, np.maximum(weights, 0), np.minimum(weights, 0), depth)
        known = own[open_] >= 0
        lower[own[open_][known], np.flatnonzero(known)] = np.iinfo(np.int64).min if not exact else -np.inf
        bar = np.partition(lower, n - k, axis=0)[n - k]
        rivals = upper >= bar
        done = rivals.sum(axis=0) <= 4 * k
        for j in np.flatnonzero(done):
            among = np.flatnonzero(rivals[:, j])
            settle(open_[j], among, rows[among] @ queries[open_[j]])
        stopped += int(done.sum())
        open_ = open_[~done]
    if len(open_):
        full = queries[open_] @ rows.T  # the lists have been read to their ends
        for j, i in enumerate(open_):
            settle(i, np.arange(n), full[j])
    return picked, scores, stopped / max(1, q)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def top_inner_products(queries: DataFrame, rows: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best rows.

    Vectors are arrays of longs without nulls, and only vectors of one length
    are compared. A row with the query's own key is no candidate. Equal scores
    go to the smaller key. A key that repeats counts once, with its smallest
    vector. Fewer than ``k`` candidates give fewer rows, and no
    queries or no rows give none. Rows are dealt to blocks by a hash of their
    key and queries likewise, and each pair of blocks is one group of bounded
    size; the rows are copied once for each block of queries.
    """
    queries, rows = (
        d.select(F.col(key).alias("id"), F.col(vector).alias("vector")).groupBy("id").agg(F.min("vector").alias("vector"))
        for d in (queries, rows)
    )
    row_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    width = F.size("vector").alias("width")
    left = queries.select(
        "id", "vector", width, F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("qb"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))).alias("rb"),
    )
    right = rows.select(
        "id", "vector", width, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("qb"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(row_blocks)).alias("rb"),
    )

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(held) or not asked.column("width")[0].as_py():
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        held = held.sort_by("id")
        ids, asked_ids = held.column("id").to_numpy(), asked.column("id").to_numpy()
        at = np.searchsorted(ids, asked_ids).clip(max=len(ids) - 1)
        own = np.where(ids[at] == asked_ids, at, -1)
        found, scores, _ = best_rows(_matrix(held.column("vector")), _matrix(asked.column("vector")), k, own)
        return pa.table([
            pa.array(np.repeat(asked_ids, [len(x) for x in found])), pa.array(ids[np.concatenate(found)]),
            pa.array(np.concatenate(scores).astype(np.int64)),
        ], names=names)

    keys = ["width", "qb", "rb"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` and rounded down.

    Null vectors and those with a null or non-finite component are left out.
    """
    parts = F.col("embedding").cast("array<double>")
    sound = F.forall(parts, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        "vec_id", F.transform(parts, lambda x: F.floor(x * scale)).alias("vector")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners, among all vectors, of every vector whose id is divisible by 20."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)
