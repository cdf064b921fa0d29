"""Columns shared by the vector operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_direction(vector: Column) -> Column:
    """Whether an array column holds finite numbers only and is not zero; false for NULL and empty ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
