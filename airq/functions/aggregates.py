"""Aggregate expressions shared by the indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(c: Column | str) -> Column:
    """Mean of the non-null values."""
    return F.avg(c)
