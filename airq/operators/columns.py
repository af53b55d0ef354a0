"""Header normalization and alias binding for exports whose headers vary.

Both work on the column names only (driver-side metadata, never data), and
end in a single ``select``/``toDF`` so Catalyst still prunes unused columns
down to the scan.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.schema import COLUMN_ALIASES, REQUIRED_FIELDS


class MissingColumnError(ValueError):
    """A required logical field has no matching column."""


def normalize_header(name: str) -> str:
    """Lower-case a header and make each run of non-alphanumerics one ``_``."""
    out = re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")
    return out or "column"


def normalize_headers(names: Sequence[str]) -> list[str]:
    """Normalize every header; a name already taken gets ``_2``, ``_3``, ... (first free)."""
    taken: set[str] = set()
    out = []
    for name in names:
        base = normalize_header(name)
        candidate, n = base, 2
        while candidate in taken:
            candidate, n = f"{base}_{n}", n + 1
        taken.add(candidate)
        out.append(candidate)
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its normalized header."""
    return df.toDF(*normalize_headers(df.columns))


def header_table(spark: SparkSession, tables: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per column of each named table: position, raw header, normalized name."""
    rows = []
    for table, names in tables.items():
        for pos, (raw, norm) in enumerate(zip(names, normalize_headers(names))):
            rows.append((table, pos, raw, norm))
    return spark.createDataFrame(rows, "table_name string, position int, header string, normalized string")


def bind_columns(
    columns: Sequence[str],
    aliases: Mapping[str, Sequence[str]] = COLUMN_ALIASES,
    required: Sequence[str] = REQUIRED_FIELDS,
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str | None]:
    """Bind each logical field to a column by alias.

    An exact match wins first, aliases tried in order. Otherwise the first
    alias contained in a column name, scanning columns in order and skipping
    columns already bound to another field, exactly or by an earlier field's
    substring match (so ``lat`` does not bind to ``relative_humidity`` when
    that column is humidity's). A missing
    required field raises and lists the available columns.
    """
    overrides = dict(overrides or {})
    bound: dict[str, str | None] = {}
    for field, names in aliases.items():
        if field in overrides:
            bound[field] = overrides[field]
            continue
        bound[field] = next((a for a in names if a in columns), None)
    taken = {col: field for field, col in bound.items() if col is not None}
    for field, names in aliases.items():
        if bound[field] is not None:
            continue
        for alias in names:
            hit = next((c for c in columns if alias in c and taken.get(c, field) == field), None)
            if hit is not None:
                bound[field] = hit
                taken[hit] = field
                break
    missing = [f for f in required if bound.get(f) is None]
    if missing:
        raise MissingColumnError(
            f"missing required column(s) {missing}; available columns: {list(columns)}"
        )
    return bound


def binding_table(spark: SparkSession, bindings: Mapping[str, Mapping[str, str | None]]) -> DataFrame:
    """One row per (table, field) with the bound column or null."""
    rows = [(t, f, c) for t, b in bindings.items() for f, c in b.items()]
    return spark.createDataFrame(rows, "table_name string, field string, column string")


def bound_column(df: DataFrame, name: str | None):
    """The column for a binding, or a typed null when the field is unbound."""
    return F.col(f"`{name}`") if name is not None else F.lit(None).cast("string")
