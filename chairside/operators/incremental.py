"""Insert-only loading: add rows not stored yet, and keep children whose parent is loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.columns import same_values


def append_unseen(batch: DataFrame, stored: DataFrame, compare: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose ``compare`` columns equal no stored row (NULL equals NULL).

    Repeats inside the batch are kept; callers that need one row per value pass distinct
    rows. The anti join is on null-safe equality of the compared columns, which Spark plans
    as a hash join on those columns.
    """
    compare = list(compare)
    right = stored.select(*[F.col(c).alias(f"_t_{c}") for c in compare])
    cond = same_values([batch[c] for c in compare], [right[f"_t_{c}"] for c in compare])
    return batch.join(right, cond, "left_anti")


def append_unseen_per_key(batch: DataFrame, stored: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """As ``append_unseen``, for tables with few rows per ``key``: what is stored is gathered by key and joined on it alone.

    If ``stored`` lies in buckets of ``key``, none of its rows move. Rows of ``batch`` without a key are all kept.
    """
    values = F.struct(*[c for c in compare if c != key])
    seen = stored.groupBy(key).agg(F.collect_set(values).alias("_seen"))
    known = batch.join(seen, key, "left")
    return known.where(F.col("_seen").isNull() | ~F.array_contains("_seen", values)).select(*batch.columns)


def with_parent(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Children whose ``key`` exists in ``parent``, never multiplied by repeated parents."""
    return child.join(parent.select(key), key, "left_semi")


def first_sightings(candidates: DataFrame, compare: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Per distinct value of ``compare``, the candidate with the smallest ``load_date``.

    This is what loading the candidates day by day with ``append_unseen`` leaves behind:
    a value is stored on the first day it is a candidate, and never again. ``carry``
    columns are taken from that first day's row.
    """
    compare = list(compare)
    first = F.min(F.struct("load_date", *carry)).alias("_first")
    out = candidates.groupBy(*compare).agg(first)
    return out.select(*compare, *[F.col(f"_first.{c}").alias(c) for c in carry], F.col("_first.load_date").alias("load_date"))
