"""Seeded fixed-size sampling and first-rows previews of a wide export.

``fixed_size_sample`` draws exactly ``min(n, rows)`` rows uniformly without
replacement. Each row gets a seeded 64-bit hash of its identity; the sample
is the ``n`` rows with the smallest hashes. Finding the cut never brings the
candidates together: a hash pre-filter keeps about ``n`` rows, a bucket
histogram (at most ``buckets`` rows to the driver) finds the bucket holding
the ``n``-th hash, and a bounded top-k inside that one bucket gives the exact
cut. The result is a filter on the input, so it stays as parallel as the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.functions.text import trim_space

_LOW = -(2**63)


def non_blank(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows with at least one cell holding non-white-space text (``ignore`` names columns not to look at)."""
    cells = [trim_space(F.col(f"`{c}`").cast("string")) for c in df.columns if c not in ignore]
    return df.where(F.length(F.concat_ws("", *cells)) > 0)


def fixed_size_sample(
    df: DataFrame,
    n: int = 100_000,
    seed: int = 42,
    identity: Sequence[Column] | None = None,
    buckets: int = 1024,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """``min(n, non-blank rows)`` non-blank rows drawn uniformly without replacement.

    ``identity`` names each row uniquely (for files: path and row index), so
    repeated rows are drawn independently; by default every column is used.
    The same input, size and seed give the same rows. Rows come back unchanged.
    """
    if n <= 0:
        raise ValueError(f"sample size must be positive, got {n}")
    rows = non_blank(df, ignore)
    ident = list(identity) if identity is not None else [F.col(f"`{c}`") for c in df.columns]
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *ident))
    total = rows.count()
    if n >= total:
        return rows
    # Keep hashes below a bound that lets a little more than n rows through;
    # widen it in the rare case too few pass.
    frac = min(1.0, (n * 1.05 + 1000) / total)
    while True:
        width = int(frac * 2**64)
        bound = _LOW + width
        cand = keyed.where(F.col("_h") < F.lit(bound)) if frac < 1.0 else keyed
        bucket = F.floor((F.col("_h").cast("decimal(20,0)") - F.lit(_LOW)) / F.lit(width / buckets)).cast("long")
        hist = cand.groupBy(bucket.alias("b")).count().orderBy("b").collect()
        if sum(r["count"] for r in hist) >= n or frac >= 1.0:
            break
        frac = min(1.0, frac * 2)
    seen = 0
    for r in hist:
        if seen + r["count"] >= n:
            cut_bucket, need = r["b"], n - seen
            break
        seen += r["count"]
    in_bucket = cand.where(bucket == F.lit(cut_bucket)).select("_h")
    cut = in_bucket.orderBy("_h").limit(need).agg(F.max("_h")).first()[0]
    return keyed.where(F.col("_h") <= F.lit(cut)).drop("_h")


def first_rows(df: DataFrame, n: int, order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order`` when given (repeatable), else as the scan yields them.

    ``n`` of 0 or less means every row.
    """
    out = df.orderBy(*order) if order else df
    return out.limit(n) if n > 0 else df
