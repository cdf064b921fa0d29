"""Draw the documents that look most like a target collection (importance resampling).

Every run of one to three words is hashed to a bucket. A bucket's gain is the logarithm of how much
more often the target uses it than the corpus, and a document's weight is the sum of gains over all
its runs. Gumbel noise from the document's id turns the highest scores into a random draw without
replacement in which likely documents come up more often.

Weights are exact integers, added up bit by bit: a document's bucket counts are written as planes
with one bit per bucket, and so are the gains. Two planes joined by AND leave the buckets that have
both bits, and their number times a power of two is what the pair of planes adds to the weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.batches import add_columns
from chairside.operators.changes import consecutive_ids
from chairside.session import shared_folder

#: Hash buckets, words in the longest run, and parts per unit in which gains and noise are counted.
BUCKETS, LONGEST_RUN, SCALE = 10_000, 3, 1000
#: Letters a-z (A-Z lower-cased), digits and all bytes of other alphabets stay; the rest separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def run_buckets(text: bytes, stretch: int = 1 << 20) -> Iterator[tuple[int, np.ndarray]]:
    """(words, buckets of all runs that end in them) for each stretch of about ``stretch`` bytes of a text."""
    clean, at, before = text.translate(WORD_BYTES), 0, []
    while at < len(clean):
        end = clean.find(b" ", at + stretch)
        end = len(clean) if end < 0 else end
        new = clean[at:end].split()
        words = before + new
        spaced = [b" " + w for w in words]
        codes, found = list(map(crc32, words)), []
        for length in range(1, LONGEST_RUN + 1):
            if length > 1:  # a checksum goes on where that of the shorter run ended
                codes = list(map(crc32, spaced[length - 1 :], codes))
            found.append(codes[max(0, len(before) - length + 1) :])
        yield len(new), np.fromiter(chain(*found), np.int64, sum(map(len, found))) % BUCKETS
        at, before = end, words[-(LONGEST_RUN - 1) :]


def bucket_counts(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and of runs in each bucket."""
    words, counts = 0, np.zeros(BUCKETS, np.int64)
    for n, found in run_buckets(text or b""):
        words += n
        counts += np.bincount(found, minlength=BUCKETS)
    return words, counts


def bit_planes(numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the non-negative ``numbers``: the rows that have it anywhere, and their planes, 64 columns to a word."""
    row, column = np.nonzero(numbers)
    left = numbers[row, column]
    width = numbers.shape[1] + -numbers.shape[1] % 64
    while len(left):
        has = (left & 1).astype(bool)
        rows, at = np.unique(row[has], return_inverse=True)
        bits = np.zeros((len(rows), width), bool)
        bits[at, column[has]] = True
        yield rows, np.packbits(bits, axis=1).view(np.uint64)
        left = left >> 1
        row, column, left = (x[left > 0] for x in (row, column, left))


def sliced_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """``counts @ gains`` for rows of non-negative counts, from the planes of both."""
    total = np.zeros(len(counts), np.int64)
    signed = [(sign, list(bit_planes(np.maximum(sign * gains, 0)[None]))) for sign in (1, -1)]
    for i, (rows, plane) in enumerate(bit_planes(counts)):
        for sign, gain_planes in signed:
            for j, (_, gain) in enumerate(gain_planes):
                if len(gain):
                    total[rows] += sign * (np.bitwise_count(plane & gain[0]).sum(1, dtype=np.int64) << (i + j))
    return total


def collection_counts(texts: DataFrame, text: str) -> np.ndarray:
    """Runs per bucket over a whole collection; each task sends at most one row per bucket."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for raw in batch.column(0).cast(pa.binary()).to_pylist():
                total += bucket_counts(raw)[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled logarithm of each bucket's share in the target over that in the corpus, one added to all counts."""
    own, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * own / ((corpus + 1.0) * wanted)
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios.tolist()], np.int64)


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs``.

    ``percent`` of the documents with ``least_words`` words are drawn and ranked from 1 by
    score, ties to the smaller id; ``rank`` is NULL for all others. NULL and empty texts have no runs
    and weigh 0. Repeated rows are drawn each on their own with equal scores; a NULL id
    is hashed as an empty one. An empty target only smooths, an empty ``docs`` gives no rows.
    """
    shared_folder(docs.sparkSession)
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(collection_counts(docs, text), collection_counts(target, target_text)),
    )

    def weigh(texts: pa.Array, together: int = 64) -> tuple:
        words, runs, weights = [], [], []
        for i in range(0, len(texts), together):
            found = [bucket_counts(t) for t in texts[i : i + together].cast(pa.binary()).to_pylist()]
            counts = np.stack([c for _, c in found])
            words += [n for n, _ in found]
            runs += counts.sum(1).tolist()
            weights += sliced_sums(counts, gains.value).tolist()
        return words, runs, weights

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = add_columns(rows, "text", {"n_words": "long", "n_features": "long", "weight": "long"}, lambda: weigh, ["doc_id"])
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-SCALE * F.log(-F.log(draw)))
    rows = rows.withColumn("score", score.cast("long")).checkpoint(eager=True)
    long_enough = F.col("n_words") >= least_words
    drawn = percent * rows.where(long_enough).count() // 100
    ranked = consecutive_ids(rows.where(long_enough).withColumn("_low", -F.col("score")), ["_low", "doc_id"], F.lit(1), "rank")
    ranked = ranked.drop("_low").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long"))
    return ranked.unionByName(rows.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twentieth of the documents in ``source_dir`` that is drawn for its likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return draw_like_target(docs, target).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
