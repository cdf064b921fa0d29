"""Quality rules from compression: text that shrinks too much or too little is not prose.

Repetitive text (boilerplate, spam, loops) compresses far better than prose, random text
(encoded data, keys) far worse. How well prose compresses depends on its length, so limits
are given per length band. Whole documents are tested against their band, and fixed chunks
against the band of the chunk, which finds long documents that are only partly bad.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from chairside.llm.batches import add_columns, per_text

#: (bytes from, least ratio, largest ratio) of prose under zstandard level 3.
BANDS = (
    (0, 0.3, 1.8), (100, 0.6, 2.4), (200, 1.0, 2.8), (500, 1.2, 3.2), (1_000, 1.4, 3.6),
    (2_000, 1.45, 4.2), (5_000, 1.5, 4.8), (10_000, 1.5, 5.4), (30_000, 1.5, 6.0),
)
SYMBOLS = b"#*$%&|<>"
ADDED = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "ratio": "double", "bad_chunks": "double",
}


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside a window of ``width`` words that occurs at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = each[:n].copy()
    for k in range(1, width):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += each[k : k + n]
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():  # equal windows have equal hashes
        return 0
    windows = list(zip(*(words[k:] for k in range(width)), strict=False))
    times = Counter(windows)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero([times[w] > 1 for w in windows])
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges) > 0).sum())


def scan(bands=BANDS, chunk_bytes: int = 4096, most_bad_chunks: float = 0.25):
    """Per-text function giving the values of ``ADDED``."""
    edges = [b[0] for b in bands]
    pack = zstandard.ZstdCompressor(level=3).compress

    def ratio_within(raw: bytes) -> tuple[float, bool]:
        ratio = len(raw) / len(pack(raw))
        _, least, largest = bands[bisect_right(edges, len(raw)) - 1]
        return ratio, least <= ratio <= largest

    def one(raw: bytes) -> tuple:
        words = raw.split()  # bytes split at exactly the six ASCII white-space characters
        filled = [x for x in raw.split(b"\n") if x.strip()]
        repeats = repeated_words(words)
        chars = len(b"".join(words).decode())
        failed = len(words) < 10 or 100 * repeats > 20 * len(words)
        ratio, good = ratio_within(raw) if raw else (0.0, False)
        bad = 0.0
        if len(raw) > chunk_bytes:
            starts = [*range(0, len(raw) - chunk_bytes, chunk_bytes), len(raw) - chunk_bytes]  # the last one may overlap
            chunks = [raw[i : i + chunk_bytes] for i in starts]
            bad = sum(not ratio_within(c)[1] for c in chunks) / len(chunks)
        return (
            len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(filled) - len(set(filled)), repeats,
            failed, not failed and good and bad <= most_bad_chunks, ratio, bad,
        )

    return one


def compression_rules(docs: DataFrame, text: str = "text", keep=None, **limits) -> DataFrame:
    """``docs`` with word and line statistics, compression figures and the verdict ``kept``.

    NULL and empty texts have no words, so they fail. Every text is read whole. Repeated rows
    get equal results. Columns named like an added one are replaced.
    """
    return add_columns(docs, text, ADDED, lambda: per_text(scan(**limits)), keep)


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict and figures for every document in ``source_dir``."""
    return compression_rules(spark.read.parquet(f"{source_dir}/documents.parquet"), keep=["doc_id"])
