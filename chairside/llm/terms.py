"""Hashed terms of texts, and bounded samples of labelled rows to fit models on."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Bytes of the longest chunk that a memo keeps; longer ones hardly ever come again.
LONGEST_KEPT = 64


class TermIds(dict):
    """Memo from a white-space-separated chunk of text to the hash buckets of its terms; long chunks are not kept."""

    def __init__(self, buckets: int, terms: Callable[[str], list[str]]):
        super().__init__()
        self.buckets, self.terms = buckets, terms

    def __missing__(self, raw: bytes) -> tuple[int, ...]:
        own = tuple(zlib.crc32(t.encode()) % self.buckets for t in self.terms(raw.decode()))
        if len(raw) <= LONGEST_KEPT:
            self[raw] = own
        return own

    def of(self, text: bytes, most_chunks: int = 500_000) -> set[int]:
        """Distinct buckets of a whole text. Emptying the memo bounds memory and changes no result."""
        if len(self) > most_chunks:
            self.clear()
        return set().union(*map(self.__getitem__, set(text.split())))


def words_and_stems(chunk: str, stem: int = 5) -> list[str]:
    """Lower-case words, and the first letters of longer ones, which inflected and compound forms share."""
    words = WORD.findall(chunk.lower())
    return words + [w[:stem] + "-" for w in words if len(w) > stem]


def balanced_sample(labelled: DataFrame, key: str, label: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of each value of ``label`` (few values), chosen by a hash of ``key``.

    At most twice that many rows in all per label, so the result may be broadcast or collected.
    """
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).agg(F.count(F.lit(1))).collect()}
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    parts = [
        labelled.where((F.col(label) == value) & (draw < per_label / size)).limit(2 * per_label)
        for value, size in sorted((v, n) for v, n in sizes.items() if v is not None)
    ]
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else labelled.limit(0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def adam(start: dict[str, np.ndarray], gradient: Callable, steps: int, rate: float) -> dict[str, np.ndarray]:
    """Minimise with Adam: ``gradient`` gives one array per named parameter."""
    now = {k: v.astype(np.float64) for k, v in start.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in now.items()} for _ in range(2))
    for t in range(1, steps + 1):
        for k, g in gradient(now).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            now[k] -= rate * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
    return now
