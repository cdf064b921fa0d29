"""Near-duplicate documents by SimHash, found through a byte-position index.

A document's 64-bit fingerprint holds, per bit, the majority of its word-shingle hashes.
Fingerprints a few bits apart must agree on most of their eight bytes: with up to three
differing bits at least five bytes match. The index therefore lists each distinct
fingerprint under groups of four byte positions. The 14 groups whose positions XOR to zero
are chosen so that any three positions lie together outside one of them, hence every pair to
be found shares a list. Inside a list, shared bytes are tallied first, pairs that
reach the guaranteed number are verified by their differing bits, and only links that join
something new are kept, so a list of near copies yields a tree instead of all its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.batches import add_columns, per_text
from chairside.operators.identity import components_of_pairs
from chairside.session import new_workspace, shared_folder

POSITIONS = 8
#: Distinct fingerprints in one block of a list; longer lists are compared block by block.
BLOCK = 4096


def fingerprint(raw: bytes, width: int = 3, seed: int = 42) -> int:
    """SimHash of the ``width``-word shingles of UTF-8 text, A-Z lower-cased; 0 without words."""
    words = raw.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False)) if len(words) >= width else [b" ".join(words)]
    n = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, n // 65_536 + 1):
        counts += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", width: int = 3, keep=None) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long."""

    def start():
        def one(raw: bytes) -> tuple:
            value = fingerprint(raw, width)
            return (value - (1 << 64) if value >> 63 else value,)

        return per_text(one)

    return add_columns(docs, text, {"fingerprint": "long"}, start, keep)


def position_groups(max_bits: int) -> list[tuple[int, ...]]:
    """Groups of byte positions such that ``max_bits`` changed bytes always leave one whole."""
    if max_bits <= 3:
        return [g for g in combinations(range(POSITIONS), 4) if not g[0] ^ g[1] ^ g[2] ^ g[3]]
    if max_bits < POSITIONS:
        return list(combinations(range(POSITIONS), POSITIONS - max_bits))
    raise ValueError("fingerprints must share a byte: max_bits is at most 7")


def joining_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (a, b) within ``max_bits`` that connect all of ``values`` that can be connected."""
    left, links = values, []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            differ = left ^ here
            shared = (differ.view(np.uint8).reshape(-1, POSITIONS) == 0).sum(1)
            near = shared >= POSITIONS - max_bits
            near[near] = np.bitwise_count(differ[near]) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(here), int(x)) for x in found]
                reached += list(found)
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect the distinct longs in ``prints.fingerprint`` as all near pairs would.

    A list longer than ``block`` is dealt into blocks by hash; each pair of blocks is one
    bounded unit of work, so one huge family of near copies spreads over many tasks.
    """
    masks = [int.from_bytes(bytes(255 * (p in g) for p in range(POSITIONS)), "big", signed=True) for g in position_groups(max_bits)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    listed = prints.select("fingerprint", F.explode(keys).alias("key"))
    sizes = listed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint", F.lit("block")), blocks).cast("int")
    units = (
        listed.join(sizes, "key")
        .select("key", "fingerprint", mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .groupBy("key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members")
    )

    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))[:-1]
            links = [link for members in np.split(values, ends) for link in joining_links(members, max_bits)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return units.mapInArrow(run, "a long, b long").distinct()


def group_leaders(prints: DataFrame, leader: str, max_bits: int = 3) -> DataFrame:
    """(fingerprint, leader): the smallest ``leader`` value in each fingerprint's group."""
    firsts = prints.groupBy("fingerprint").agg(F.min(leader).alias("first")).checkpoint(eager=True)
    groups = components_of_pairs(fingerprint_links(firsts, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = firsts.join(groups, "fingerprint")
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    return (
        firsts.join(groups.join(leaders, "component"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("leader", "first").alias("leader"))
    )


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint in hex, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` differing
    bits. NULL, empty and blank texts have fingerprint zero and are linked like any other;
    repeated rows share a component; an empty table gives an empty result.
    """
    shared_folder(docs.sparkSession)
    prints = with_fingerprints(docs, text, width, keep=[doc_id]).checkpoint(eager=True)
    return prints.join(group_leaders(prints, doc_id, max_bits), "fingerprint").select(
        doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("leader").alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group left, the one with the smallest id.

    Rows that repeat an id count as copies too: exactly one row per group stays.
    """
    path = new_workspace(docs.sparkSession, "fingerprints")
    marked = with_fingerprints(docs, text, width).withColumn("_row", F.struct(F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("n")))
    marked.write.parquet(path)
    marked = docs.sparkSession.read.schema(marked.schema).parquet(path)
    leaders = group_leaders(marked.select("fingerprint", "_row"), "_row", max_bits).select(F.col("leader").alias("_row")).distinct()
    return marked.join(leaders, "_row", "left_semi").select(*docs.columns)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``source_dir``."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
