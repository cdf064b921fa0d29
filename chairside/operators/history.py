"""Type-2 history ("slowly changing dimension") as DataFrame-to-DataFrame transforms.

A dimension holds one row per version: the key, the tracked columns, ``load_date`` (the
load that opened it), ``end_date`` (the load that closed it, NULL while open) and
``is_active`` (1 while open). A version is valid on day T when
``load_date <= T < end_date`` (``end_date`` NULL meaning open).

Two comparison modes:

* ``null_safe=True`` (the default): NULL equals NULL and differs from any value. A key has
  at most one open version and its versions abut.
* ``null_safe=False``: SQL comparisons, where anything compared with NULL is unknown. A
  change only to or from NULL closes nothing, and a row holding a NULL never matches, so it
  is added again on every load that sees it. This reproduces loaders written with plain
  ``=`` / ``!=``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.columns import conflicting, prefixed, same_values, strictly_equal

VALIDITY = ("load_date", "end_date", "is_active")


def _version(key: str, tracked: Sequence[str], prefix: str, load_date, end_date, active) -> F.Column:
    fields = [F.col(f"{prefix}{key}").alias(key)]
    fields += [F.col(f"{prefix}{c}").alias(c) for c in tracked]
    fields += [load_date.alias("load_date"), end_date.alias("end_date"), active.alias("is_active")]
    return F.struct(*fields)


def scd2_apply(
    dim: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    load_date: dt.date,
    null_safe: bool = True,
) -> DataFrame:
    """Apply one day's snapshot to a dimension and return the dimension's next state.

    A snapshot key without an open version, or whose open version differs in a tracked
    column, gets a new open version dated ``load_date``; the differing open version is
    closed with ``end_date = load_date``. Keys absent from the snapshot keep their open
    version. Applying the same day again changes nothing (in the NULL-safe mode).

    The plan fails (before anything is written) when the snapshot holds a key twice or the
    dimension already holds a version dated after ``load_date``.
    """
    tracked = list(tracked)
    day = F.lit(load_date).cast("date")
    guarded = dim.withColumn(
        "load_date",
        F.when(F.col("load_date") > day, F.raise_error(F.lit(f"load date {load_date} is older than the newest version")))
        .otherwise(F.col("load_date")),
    )
    snap = snapshot.select(key, *tracked)
    snap = snap.withColumn(
        "_dup", F.count(F.lit(1)).over(Window.partitionBy(key))
    ).where(F.when(F.col("_dup") > 1, F.raise_error(F.lit(f"duplicate {key} in snapshot {load_date}"))).otherwise(True))
    snap = snap.select(*[F.col(c).alias(f"s_{c}") for c in [key, *tracked]])
    closed = guarded.where(F.col("end_date").isNotNull())
    open_ = guarded.where(F.col("end_date").isNull()).select(
        *[F.col(c).alias(f"o_{c}") for c in [key, *tracked, "load_date"]]
    )
    o_cols, s_cols = prefixed("o_", tracked), prefixed("s_", tracked)
    has_open = F.col("o_load_date").isNotNull()
    has_snap = F.col(f"s_{key}").isNotNull()

    if null_safe:
        joined = open_.join(snap, F.col(f"o_{key}") == F.col(f"s_{key}"), "full_outer")
        same = same_values(o_cols, s_cols)
        changed = has_open & has_snap & ~same
        kept = _version(
            key, tracked, "o_", F.col("o_load_date"),
            F.when(changed, day).otherwise(F.lit(None).cast("date")),
            F.when(changed, F.lit(0)).otherwise(F.lit(1)),
        )
        opened = _version(key, tracked, "s_", day, F.lit(None).cast("date"), F.lit(1))
        versions = F.filter(
            F.array(F.when(has_open, kept), F.when(has_snap & (~has_open | ~same), opened)),
            lambda v: v.isNotNull(),
        )
        current = joined.select(F.explode(versions).alias("v")).select("v.*")
        return closed.unionByName(current)

    # SQL comparisons: a key may hold several open versions.
    pairs = open_.join(snap, F.col(f"o_{key}") == F.col(f"s_{key}"), "left")
    pairs = pairs.withColumn("_close", has_snap & conflicting(o_cols, s_cols))
    after = pairs.select(
        _version(
            key, tracked, "o_", F.col("o_load_date"),
            F.when(F.col("_close"), day).otherwise(F.lit(None).cast("date")),
            F.when(F.col("_close"), F.lit(0)).otherwise(F.lit(1)),
        ).alias("v")
    ).select("v.*")
    still_open = after.where(F.col("end_date").isNull()).select(
        *[F.col(c).alias(f"o_{c}") for c in [key, *tracked]]
    )
    match = (F.col(f"o_{key}") == F.col(f"s_{key}")) & strictly_equal(o_cols, s_cols)
    added = snap.join(still_open, match, "left_anti").select(
        _version(key, tracked, "s_", day, F.lit(None).cast("date"), F.lit(1)).alias("v")
    ).select("v.*")
    return closed.unionByName(after).unionByName(added)


def history_from_snapshots(
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    current: DataFrame | None = None,
) -> DataFrame:
    """All versions that loading ``snapshots`` day by day, in date order, would leave.

    ``snapshots`` holds one row per key and ``load_date``. ``current`` is the dimension
    already stored (or None for an empty one); its open versions are continued and its
    closed versions returned unchanged. The result equals repeated ``scd2_apply`` in the
    NULL-safe mode, in one pass: per key, keep the first row and every row that differs from
    the one before it, then close each kept row on the next kept row's date. Windows are
    per key, and a key has at most one row per load day, so no window grows with the data.
    """
    tracked = list(tracked)
    rows = snapshots.select(key, *tracked, "load_date", F.lit(1).alias("_snap"))
    closed = None
    if current is not None:
        closed = current.where(F.col("end_date").isNotNull()).select(key, *tracked, *VALIDITY)
        seed = current.where(F.col("end_date").isNull()).select(key, *tracked, "load_date", F.lit(0).alias("_snap"))
        rows = seed.unionByName(rows)
    w = Window.partitionBy(key).orderBy("load_date", "_snap")
    prev = [F.lag(c).over(w) for c in tracked]
    marked = rows.select(
        "*",
        F.row_number().over(w).alias("_n"),
        same_values([F.col(c) for c in tracked], prev).alias("_same"),
        ((F.lag("load_date").over(w) == F.col("load_date")) & (F.lag("_snap").over(w) == 1)).alias("_dup"),
    )
    starts = marked.where(
        F.when(F.col("_dup") & (F.col("_snap") == 1), F.raise_error(F.lit(f"duplicate {key} within one snapshot")))
        .otherwise((F.col("_n") == 1) | ~F.col("_same"))
    )
    w2 = Window.partitionBy(key).orderBy("load_date")
    end = F.lead("load_date").over(w2)
    versions = starts.select(key, *tracked, "load_date", end.alias("end_date")).withColumn(
        "is_active", F.when(F.col("end_date").isNull(), 1).otherwise(0)
    )
    return versions if closed is None else closed.unionByName(versions)


def history_from_snapshots_sql_nulls(
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    current: DataFrame | None = None,
) -> DataFrame:
    """Replay of ``scd2_apply(..., null_safe=False)`` over all days in one shuffle.

    With SQL comparisons a key can hold several open versions, and whether a day closes or
    adds one depends on all of them, which plain windows cannot follow. So each key's rows
    (at most one per load day, plus its stored versions) are gathered in date order and folded into its versions.
    """
    tracked = list(tracked)
    unended = F.lit(None).cast("date")
    rows = snapshots.select(key, F.struct("load_date", F.lit(1).alias("seen"), *tracked, unended.alias("end_date")).alias("row"))
    if current is not None:  # stored versions come before the copy of the same day
        stored = current.select(key, F.struct("load_date", F.lit(0).alias("seen"), *tracked, "end_date").alias("row"))
        rows = stored.unionByName(rows)

    def version(row: F.Column, end_date: F.Column) -> F.Column:
        return F.struct(*[row[c].alias(c) for c in (*tracked, "load_date")], end_date.alias("end_date"))

    def apply_row(versions: F.Column, row: F.Column) -> F.Column:
        new, copy = [row[c] for c in tracked], row["seen"] == 1

        def closes(v: F.Column) -> F.Column:
            return copy & v["end_date"].isNull() & conflicting([v[c] for c in tracked], new)

        def holds(v: F.Column) -> F.Column:
            return copy & v["end_date"].isNull() & strictly_equal([v[c] for c in tracked], new)

        kept = F.transform(versions, lambda v: version(v, F.when(closes(v), row["load_date"]).otherwise(v["end_date"])))
        added = F.when(F.exists(versions, holds), F.slice(versions, 1, 0)).otherwise(F.array(version(row, row["end_date"])))
        return F.concat(kept, added)

    by_key = rows.groupBy(key).agg(F.sort_array(F.collect_list("row")).alias("rows"))
    none_yet = F.transform(F.slice("rows", 1, 0), lambda row: version(row, row["end_date"]))
    versions = by_key.select(key, F.explode(F.aggregate("rows", none_yet, apply_row)).alias("v")).select(key, "v.*")
    return versions.withColumn("is_active", F.when(F.col("end_date").isNull(), 1).otherwise(0))
