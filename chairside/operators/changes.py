"""Change batches against a keyed source table: routing, last-wins, new ids, constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Declared lengths of the source's text columns (characters); longer values are rejected.
PATIENT_TEXT_LIMITS = {"first_name": 12, "last_name": 12, "phone": 20}
VISIT_TEXT_LIMITS = {"payment_method": 12, "visit_day": 12}
_POSITION_BITS = 33


def known_flag(rows: DataFrame, key: str, source_keys: DataFrame, name: str = "_known") -> DataFrame:
    """Add a boolean column telling whether ``key`` exists in ``source_keys``."""
    ids = source_keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn(name, F.lit(True))
    return rows.join(ids, rows[key] == ids["_k"], "left").drop("_k").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def route_changes(changes: DataFrame, source: DataFrame, key: str = "patient_id") -> DataFrame:
    """Each change with ``action``: 'reject' (no key), 'update' (known key) or 'insert'."""
    flagged = known_flag(changes, key, source)
    action = F.when(F.col(key).isNull(), "reject").when(F.col("_known"), "update").otherwise("insert")
    return flagged.withColumn("action", action).drop("_known")


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Per key, the row that applies last by ``order`` (later wins), and how many rows there were."""
    last = F.max(F.struct(*order, *carry)).alias("_last")
    out = rows.groupBy(key).agg(last, F.count(F.lit(1)).alias("n_updates"))
    return out.select(key, *[F.col(f"_last.{c}").alias(c) for c in [*carry, *order]], "n_updates")


def consecutive_ids(rows: DataFrame, order: Sequence[str], first_id: Column, name: str) -> DataFrame:
    """Number rows ``first_id``, ``first_id + 1``, ... in ``order`` without a single-task sort.

    Rows are range-partitioned and sorted on ``order``; each row's position inside its
    partition comes from ``monotonically_increasing_id`` (partition index in the high bits,
    position in the low bits). Per-partition counts give each partition's offset. The
    numbering is checkpointed so a recomputed task cannot renumber rows. The offsets table has
    one row per partition, so broadcasting it is bounded by the partition count.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.select(
        "*",
        F.shiftright("_mid", _POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, first_id + F.col("_offset") + F.col("_pos")).drop("_mid", "_part", "_pos", "_offset")


def too_long(limits: dict[str, int]) -> Column:
    """Array of 'too_long:<column>' for each text column longer than its limit (characters)."""
    return F.array(*[F.when(F.length(c) > n, F.lit(f"too_long:{c}")) for c, n in limits.items()])


def non_null(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())
