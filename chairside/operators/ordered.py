"""Neighbouring rows within a group, without putting a whole group in one task.

``Window.partitionBy(group)`` sends every row of a group to one task; a group holding a
third of the data would make one task do a third of the work. Here rows are range
partitioned on (group, order), which splits a large group into consecutive pieces, the
neighbour is found inside each piece, and the first row of each piece takes the last row of
the previous piece when it belongs to the same group. The carried rows form a table with
one row per piece, so broadcasting it is bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(df: DataFrame, group: str, order: Sequence[str], cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value in the previous row of the same group
    by ``order`` (ascending; ties must be broken by ``order``), NULL for a group's first row."""
    order, cols = list(order), list(cols)
    ranged = df.repartitionByRange(group, *order).withColumn("_piece", F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy("_piece", group).orderBy(*order)
    local = ranged.select("*", *[F.lag(c).over(w).alias(f"_l_{c}") for c in cols], (F.row_number().over(w) == 1).alias("_first"))
    tail = Window.partitionBy("_piece").orderBy(*[F.desc(c) for c in [group, *order]])
    last = (
        ranged.withColumn("_r", F.row_number().over(tail))
        .where(F.col("_r") == 1)
        .select("_piece", F.struct(F.col(group).alias("g"), *[F.col(c).alias(c) for c in cols]).alias("_last"))
    )
    carry = last.select("_piece", F.lag("_last").over(Window.orderBy("_piece")).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_piece", "left")
    from_carry = F.col("_first") & (F.col("_carry.g") == F.col(group))
    out = joined.select(
        *df.columns,
        *[F.when(from_carry, F.col(f"_carry.{c}")).otherwise(F.col(f"_l_{c}")).alias(f"{prefix}{c}") for c in cols],
    )
    return out
