"""Split a collection into shards that are balanced in bytes, tokens and rows at once.

Documents with equal text form a group that stays together. Each group is a vector of its bytes,
tokens and rows; it goes to the shard whose remaining capacity points the same way, that
is, where the dot product of the two vectors is highest. Large groups are placed first.

The few large groups are placed first, over the whole table. All others are dealt by hash into
parts of bounded size, and every part fills the capacity that is left in the same proportions. A
group is split only if no shard has room for all of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.session import shared_folder

SIZES = ["bytes", "tokens", "rows"]
#: Groups above this part of a shard's share can be split, into pieces of that size.
PIECES = 32
#: Parts that decide at most which groups count as large, so that one task can place those.
MOST_PARTS = 1024


def place_by_residual(share: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Shard of each row of ``share``, largest rows first; ``room`` is what each shard (row) can take of each resource."""
    residual = room.copy()
    placed = np.zeros(len(share), np.int32)
    for i in np.argsort(-share.max(1), kind="stable"):
        placed[i] = best = int((residual @ share[i]).argmax())
        residual[best] -= share[i]
    return placed


def place_large(share: np.ndarray, group: np.ndarray, room: np.ndarray) -> np.ndarray:
    """As ``place_by_residual``, but all rows of a ``group`` go to one shard if any has room for them, largest groups first."""
    _, own = np.unique(group, return_inverse=True)
    whole = np.stack([np.bincount(own, c) for c in share.T], axis=1)
    rows = np.split(np.argsort(own, kind="stable"), np.cumsum(np.bincount(own))[:-1])
    residual, placed = room.copy(), np.zeros(len(share), np.int32)
    for i in np.argsort(-whole.max(1), kind="stable"):
        fits = (residual >= whole[i]).all(1)
        if fits.any():
            best = int(np.where(fits, residual @ whole[i], -np.inf).argmax())
            placed[rows[i]] = best
            residual[best] -= whole[i]
        else:
            placed[rows[i]] = pieces = place_by_residual(share[rows[i]], residual)
            np.subtract.at(residual, pieces, share[rows[i]])
    return placed


def balanced_shards(
    docs: DataFrame, shards: int = 8, part_groups: int = 16_384, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row; slots count from 0 within each shard.

    ``size`` is the text's UTF-8 bytes plus one; NULL counts as no bytes, like the empty text.
    Tokens are white-space-separated words. Rows that repeat an id are separate rows. Rows of equal text share a shard,
    unless they are more than any shard can take.
    """
    shared_folder(docs.sparkSession)
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(value).cast("long") + 1).alias("bytes"), F.crc32(value).alias("crc"),
        F.regexp_count(value, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"), F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"),
    ).checkpoint(eager=True)
    totals = rows.agg(*[F.sum(c).alias(c) for c in SIZES], F.approx_count_distinct("a").alias("groups")).first()
    parts = (totals["groups"] or 0) // part_groups + 1

    total = np.array([max(1, totals[c] or 0) for c in SIZES], float)
    limit = [max(1, int(t) // (PIECES * shards)) for t in total]
    whole = rows.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in SIZES])
    pieces = F.greatest(*[F.ceil(F.col(c) / m) for c, m in zip(SIZES, limit, strict=True)])
    split = whole.select("a", "b", F.least(pieces, F.col("rows")).cast("long").alias("pieces")).where("pieces > 1")
    piece = F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1))).alias("piece")
    # No more groups can pass one of the limits than there are pieces in all shards.
    dealt = rows.join(F.broadcast(split), ["a", "b"], "left").select(*rows.columns, piece, F.col("pieces").isNotNull().alias("cut"))
    groups = dealt.groupBy("a", "b", "piece").agg(*[F.sum(c).alias(c) for c in SIZES], F.max("cut").alias("cut"))
    # Large is what takes over a quarter of a shard's share of one part; so there are at most a few per part and shard.
    large = F.greatest(*[F.col(c) / t for c, t in zip(SIZES, total.tolist(), strict=True)]) > 1 / (4 * shards * min(parts, MOST_PARTS))
    part = F.when(large | F.col("cut"), -1).otherwise(F.pmod(F.xxhash64("a", "b", "piece"), F.lit(parts)))
    groups = groups.withColumn("part", part).drop("cut").checkpoint(eager=True)

    def placing(room: np.ndarray, whole: np.ndarray | None = None):
        def place(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["a", "b", "piece"])
            sizes, first = group[SIZES].to_numpy(), int(group["part"].iloc[0])
            if whole is not None:
                shard = place_large(sizes / whole, group.groupby(["a", "b"]).ngroup().to_numpy(), room)
            else:  # each part starts at another shard, or the first would always get the largest group
                order = np.roll(np.arange(shards, dtype=np.int32), first)
                shard = order[place_by_residual(sizes / np.maximum(sizes.sum(0), 1), room[order])]
            return group.drop(columns="part").assign(shard=shard)

        return place

    schema = "a long, b long, piece long, bytes long, tokens long, rows long, shard int"
    room = np.full((shards, len(SIZES)), 1 / shards)
    first = groups.where("part < 0").groupBy("part").applyInPandas(placing(room, total), schema).checkpoint(eager=True)
    for taken in first.groupBy("shard").agg(*[F.sum(c).alias(c) for c in SIZES]).collect():
        room[taken["shard"]] -= np.array([taken[c] for c in SIZES]) / total
    room = np.maximum(room, 1e-9)
    rest = groups.where("part >= 0").groupBy("part").applyInPandas(placing(room / room.sum(0)), schema)
    placed = first.union(rest).select("a", "b", "piece", "shard")
    located = dealt.join(placed, ["a", "b", "piece"]).select(
        "doc_id", F.col("bytes").alias("size"), F.col("crc").alias("text_crc32"), "shard",
    )
    return with_slots(located, totals["rows"] or 0)


def with_slots(rows: DataFrame, count: int, run_rows: int = 16_384) -> DataFrame:
    """``rows`` with ``slot``, a number from 0 without gaps within each ``shard``.

    Rows are numbered in runs of about ``run_rows``; each run starts where the ones before it
    in its shard end, so no task has to sort a whole shard.
    """
    from pyspark.sql import Window

    runs = count // run_rows + 1
    rows = rows.withColumn("_run", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(runs))).checkpoint(eager=True)
    sizes = rows.groupBy("shard", "_run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("doc_id"))
    numbered = rows.withColumn("_n", inside - 1).join(starts, ["shard", "_run"])
    return numbered.withColumn("slot", F.col("_start") + F.col("_n")).drop("_run", "_n", "_start")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of ``source_dir`` in eight shards of nearly equal bytes."""
    placed = balanced_shards(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
