"""Reading a source table in parallel id ranges, from a database or from stored copies.

A single-connection extract reads the whole table in one task. Splitting the key range
into N slices lets N tasks read at once; Spark's JDBC reader does this with
``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``. Ids can be sparse, so
slices may be uneven or empty; the union of the slices is always the whole table because the
first and last slices are open-ended in the JDBC reader and cover [lo, hi] here.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_slices(lo: int, hi: int, n: int) -> list[tuple[int, int, int]]:
    """(slice number, lower, upper exclusive) of ``n`` equal-width slices covering [lo, hi]."""
    if n < 1:
        raise ValueError("need at least one slice")
    width = max(1, math.ceil((hi - lo + 1) / n))
    return [(k, lo + k * width, lo + (k + 1) * width) for k in range(n)]


def read_in_slices(table: DataFrame, key: str, n: int) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Union of ``n`` filtered reads of ``table``, one per id slice, tagged with ``range_no``.

    Each read carries its own key-range filter, which reaches the Parquet scan as a pushed
    filter; the bounds come from one aggregate (min and max of the key).
    """
    bounds = table.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds.lo is None:
        return table.limit(0).withColumn("range_no", F.lit(0)), []
    slices = id_slices(int(bounds.lo), int(bounds.hi), n)
    parts = [
        table.where((F.col(key) >= lower) & (F.col(key) < upper)).withColumn("range_no", F.lit(k))
        for k, lower, upper in slices
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, slices


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table, in ``partitions`` parallel key ranges when a key is given."""
    props = dict(properties or {})
    if key is None or partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props)


def sink_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Append rows to a database table, one batched insert stream per partition."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)
