"""Remove lines that repeat, exactly or nearly, anywhere in a collection of documents.

Every line gets a MinHash signature of its character shingles. Signatures are cut into
bands, and lines that agree on a whole band are candidates. All lines of a band are held
against each other by exact Jaccard similarity, so no link between candidates is lost, but only
links that join something new are kept: a family of near copies yields a tree instead of all its
pairs. Bands of many lines are cut into blocks, and each pair of blocks is one bounded unit
of work. Links form components, of which one line stays.

The places and hashes of all lines are stored once, and everything about repeats is worked out from them. Texts
are read again only to sign the lines, to fetch one copy of each line that has a candidate, and to cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.identity import components_of_pairs
from chairside.session import new_workspace

#: Characters in a shingle, bands, and hashes per band: 96 % of pairs 0.8 alike meet, 99.9 % of those 0.9 alike.
SHINGLE, BANDS, ROWS = 8, 8, 5
FACTORS = np.random.default_rng(11).integers(1, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32) | np.uint32(1)
#: Bytes of a side that is broadcast at most; beyond, the join shuffles.
BROADCAST_BYTES = 48 << 20
#: A line is known by two hashes, and so is a row by its id and text.
LINE, ROW = ["a", "b"], ["r", "s"]


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(32))


def shingles(lines: list[str], together: int = 256) -> Iterator[np.ndarray]:
    """Per line its hashed shingles of ``SHINGLE`` characters, case ignored; a shorter line is padded to one."""
    for i in range(0, len(lines), together):
        padded = [x.lower().ljust(SHINGLE) for x in lines[i : i + together]]
        points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(np.uint64)
        step = 1
        while step < SHINGLE:  # hashes of 2, 4 and 8 characters
            points = mix(points[:-step], points[step:])
            step *= 2
        end = 0
        for line in padded:
            end += len(line)
            yield points[end - len(line) : end - SHINGLE + 1]


def signatures(lines: list[str], together: int = 256) -> np.ndarray:
    """Per line the least value of each of the hash functions over its shingles; many short lines are worked out at once."""
    least = np.empty((len(lines), len(FACTORS)), np.uint32)
    for i in range(0, len(lines), together):
        found = list(shingles(lines[i : i + together], together))
        ends = np.cumsum([len(x) for x in found])
        starts = np.concatenate([[0], ends[:-1]])
        points = np.concatenate(found).astype(np.uint32)
        for k, factor in enumerate(FACTORS):
            least[i : i + together, k] = np.minimum.reduceat(points * factor, starts)
    return least


def joining_links(lines: list[str], least_similarity: float) -> list[tuple[int, int]]:
    """Positions (a, b) of links that connect all of ``lines`` that pairs at least so similar connect."""
    sets = [np.unique(x) for x in shingles(lines)]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    ends = np.cumsum(sizes)
    found, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    mine = np.zeros(len(found), np.int8)
    left, links = np.ones(len(lines), bool), []
    for first in range(len(lines)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached and left.any():
            here = reached.pop()
            own = numbers[ends[here] - sizes[here] : ends[here]]
            mine[own] = 1
            shared = np.add.reduceat(mine[numbers], ends - sizes, dtype=np.int64)
            mine[own] = 0
            near = np.flatnonzero(left & (shared / (sizes + sizes[here] - shared) >= least_similarity)).tolist()
            left[near] = False
            links += [(here, x) for x in near]
            reached += near
    return links


def signed_lines(lines: DataFrame) -> DataFrame:
    """(a, b, key, chars, bands) for each different line; ``key`` is a number of its own."""

    def sign(batches):
        seen: set[tuple[int, int]] = set()  # spares most repeated lines; the rest go below
        for batch in batches:
            hashes = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            first = {k: i for i, k in enumerate(hashes) if k not in seen}
            if len(seen) > 500_000:
                seen.clear()
            seen.update(first)
            if not first:
                continue
            own = batch.take(pa.array(first.values(), pa.int64()))
            texts = own.column(2).to_pylist()
            least = signatures(texts).astype(np.uint64).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), least.shape[:2])
            for i in range(ROWS):
                bands = mix(bands, least[:, :, i])
            ends = pa.array(np.arange(0, bands.size + 1, BANDS, np.int32))
            listed = pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))
            columns = [own.column(0), own.column(1), pa.array(map(len, texts), pa.int64()), listed]
            yield pa.RecordBatch.from_arrays(columns, [*LINE, "chars", "bands"])

    signed = lines.select(*LINE, "line").mapInArrow(sign, "a long, b long, chars long, bands array<long>").dropDuplicates(LINE)
    return signed.withColumn("key", F.monotonically_increasing_id())


def candidate_units(signed: DataFrame, block_lines: int, block_chars: int) -> DataFrame:
    """(unit, key): lines to hold against each other; every two lines that share a band share a unit.

    A band of more than ``block_lines`` lines or ``block_chars`` characters is dealt into blocks by
    hash. Bands of the same lines give one unit.
    """
    listed = signed.select("key", "chars", F.explode("bands").alias("band"))
    sizes = listed.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("total")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / block_lines), F.ceil(F.col("total") / block_chars)).cast("int")
    sizes = small_or_whole(sizes.select("band", blocks.alias("blocks")))
    mine = F.pmod(F.xxhash64("key", F.lit("block")), F.col("blocks")).cast("int")
    units = (
        listed.join(sizes, "band")
        .select("band", "key", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("band", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
        .agg(F.sort_array(F.collect_set("key")).alias("keys")).where(F.size("keys") > 1)
    )
    different = units.groupBy(F.xxhash64("keys").alias("unit"), F.size("keys").alias("n")).agg(F.first("keys").alias("keys"))
    return different.select("unit", F.explode("keys").alias("key"))


def small_or_whole(rows: DataFrame, numbers: str = "0") -> DataFrame:
    """``rows``, computed once; marked for a broadcast only if they take few bytes. ``numbers`` counts those in a row's arrays."""
    rows = rows.checkpoint(eager=True)
    size = rows.agg(F.sum(F.expr(f"8 * ({len(rows.columns) + 4} + {numbers})"))).first()[0] or 0
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def split_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, r, s, at, line, a, b): every line of every text without the blanks around it."""
    hashed = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), *row_hashes(doc_id, text))  # once a text, not once a line
    rows = hashed.select("id", *ROW, F.posexplode(F.split("text", "\n")).alias("at", "line")).withColumn("line", F.trim("line"))
    return rows.select("*", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))


def row_hashes(doc_id: str, text: str) -> list[Column]:
    return [F.xxhash64(doc_id, text).alias("r"), F.xxhash64(F.lit(1), doc_id, text).alias("s")]


def line_groups(
    lines: DataFrame, places: DataFrame, least_similarity: float = 0.8, block_lines: int = 4_096, block_chars: int = 2_000_000,
) -> DataFrame:
    """(a, b, group_a, group_b): for each line that resembles another one, the line that stands for its group.

    ``lines`` has ``r``, ``s``, ``at``, ``a``, ``b`` and ``line``; ``places`` has the same rows without the text.
    """
    signed = signed_lines(lines).checkpoint(eager=True)
    units = candidate_units(signed, block_lines, block_chars).checkpoint(eager=True)
    known = signed.select("key", *LINE).join(small_or_whole(units.select("key").distinct()), "key").checkpoint(eager=True)
    # One place per line first, so that the copies of a common line never meet.
    first = places.groupBy(*LINE).agg(F.min(F.struct(*ROW, "at")).alias("p")).join(small_or_whole(known), LINE)
    wanted = small_or_whole(first.select("key", "p.*"))
    texts = lines.select(*ROW, "at", "line").join(wanted, [*ROW, "at"]).groupBy("key").agg(F.first("line").alias("line"))
    filled = units.join(texts, "key").groupBy("unit").agg(F.collect_list(F.struct("key", "line")).alias("members"))

    def verify(batches):
        for batch in batches:
            members = batch.column(0)
            keys, texts = (members.flatten().field(i) for i in (0, 1))
            keys, a, b, start = keys.to_pylist(), [], [], 0
            for n in members.value_lengths().to_pylist():
                for x, y in joining_links(texts.slice(start, n).to_pylist(), least_similarity):
                    a.append(keys[start + x])
                    b.append(keys[start + y])
                start += n
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    groups = components_of_pairs(filled.select("members").mapInArrow(verify, "a long, b long"))
    heads = known.toDF("component", "group_a", "group_b")
    return groups.join(known.withColumnRenamed("key", "node"), "node").join(heads, "component").select(*LINE, "group_a", "group_b")


def lines_to_cut(lines: DataFrame, places: DataFrame, least_chars: int, least_similarity: float) -> DataFrame:
    """(r, s, at) of every line that goes."""
    is_first = F.struct(*ROW, "at") == F.struct("keep.r", "keep.s", "keep.at")
    longer, short = places.where(F.col("chars") >= least_chars), places.where(F.col("chars") < least_chars)
    groups = small_or_whole(line_groups(lines.where(F.length("line") >= least_chars), longer, least_similarity))
    group = ["group_a", "group_b"]
    placed = longer.join(groups, LINE, "left").select("id", *ROW, "at", *[F.coalesce(g, x).alias(g) for g, x in zip(group, LINE, strict=True)])
    kept = placed.groupBy(*group).agg(F.min(F.struct("id", *ROW, "at")).alias("keep"), F.count(F.lit(1)).alias("n"))
    judged = placed.join(small_or_whole(kept.where("n > 1").drop("n"), "4"), group, "left")
    judged = judged.select(*ROW, "at", (F.col("keep").isNotNull() & ~is_first).alias("gone")).checkpoint(eager=True)

    # Texts that lose all longer lines: their short ones go too if they are blank or stood before.
    bare = small_or_whole(judged.groupBy(*ROW).agg(F.bool_and("gone").alias("bare")).where("bare").drop("bare"))
    own = short.join(bare, ROW).select(*ROW, "at", *LINE, "chars").checkpoint(eager=True)
    asked = small_or_whole(own.where("chars > 0").select(*LINE).distinct())
    first = short.groupBy(*LINE).agg(F.min(F.struct("id", *ROW, "at")).alias("keep")).join(asked, LINE)
    again = own.where("chars > 0").join(first, LINE).where(~is_first)
    return judged.where("gone").drop("gone").union(own.where("chars = 0").select(*ROW, "at")).union(again.select(*ROW, "at"))


def position_bits(cut: DataFrame) -> DataFrame:
    """(r, s, _cut): the positions in each row as bits, 64 to a number."""
    words = cut.groupBy(*ROW, F.floor(F.col("at") / 64).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
    packed = words.groupBy(*ROW).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("m"), F.max("word").alias("last"))
    return packed.select(*ROW, F.transform(F.sequence(F.lit(0), "last"), lambda w: F.coalesce(F.col("m")[w], F.lit(0).cast("long"))).alias("_cut"))


def one_of_repeated_rows(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` with ``_again``, true for all but one of the rows that repeat both id and text."""
    copies = places.where("at = 0").groupBy(*ROW).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint(eager=True)
    if copies.isEmpty():
        return docs.withColumn("_again", F.lit(False))
    repeated = docs.join(copies, ROW, "left_semi").withColumn("_n", F.monotonically_increasing_id()).checkpoint(eager=True)
    first = repeated.groupBy(*ROW).agg(F.min("_n").alias("_first"))
    repeated = repeated.join(first, ROW).withColumn("_again", F.col("_n") != F.col("_first")).drop("_n", "_first")
    return docs.join(copies, ROW, "left_anti").withColumn("_again", F.lit(False)).unionByName(repeated)


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_chars: int = 20, least_similarity: float = 0.8,
) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier one, and ``lines_removed``.

    Of all lines at least ``least_similarity`` alike, the one with the smallest document id and
    position stays. Lines of fewer than ``least_chars`` characters (blank lines, brackets,
    headings) stay where they give shape to longer ones. A document that loses all its longer lines also
    loses the blank ones and every short line that stands earlier, so that nothing is left of a copy; short
    lines found nowhere before are its own and stay. NULL and empty texts are unchanged; of rows that repeat both
    id and text one is treated as a document and the others lose every line; a document without lines left has an
    empty text. A column named ``lines_removed`` is replaced.
    """
    path = new_workspace(docs.sparkSession, "lines")
    lines = split_lines(docs, doc_id, text)
    lines.select("id", *ROW, "at", *LINE, F.length("line").alias("chars")).write.parquet(path)
    places = docs.sparkSession.read.parquet(path)
    cut = small_or_whole(position_bits(lines_to_cut(lines, places, least_chars, least_similarity)), "size(_cut)")

    columns = [c for c in docs.columns if c != "lines_removed"]
    given = docs.select(F.struct(*columns).alias("doc"), *row_hashes(doc_id, text))
    marked = one_of_repeated_rows(given, places).join(cut, ROW, "left")
    value, again, bits = F.col("doc")[text], F.col("_again"), F.col("_cut")
    left = F.filter(F.split(value, "\n"), lambda _, i: F.getbit(F.coalesce(F.get(bits, F.floor(i / 64).cast("int")), F.lit(0).cast("long")), i % 64) == 0)
    cleaned = F.when(again, "").when(bits.isNull(), value).otherwise(F.array_join(left, "\n")).alias(text)
    removed = F.when(again, F.size(F.split(value, "\n"))).when(bits.isNull(), 0).otherwise(
        F.aggregate(bits, F.lit(0), lambda n, word: n + F.bit_count(word)))
    return marked.select(*[cleaned if c == text else F.col("doc")[c].alias(c) for c in columns], removed.cast("long").alias("lines_removed"))


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of ``source_dir`` without the lines that repeat across the collection."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
